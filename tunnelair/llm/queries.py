"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunnelair.llm import (
    corpus,
    html_text,
    language,
    line_dedup,
    nearest,
    packing,
    perplexity,
    sentence_pieces,
    simhash,
    surrogates,
)

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

# Reference SQL for `common_line_removal` (DuckDB dialect).
COMMON_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
judged AS (
    SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_common), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate connected component."""
    docs = corpus.table(spark, sf_dir, "documents")
    components = simhash.find_near_duplicates(docs, shingle_words=3, max_distance=2)
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_perplexity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    held_out = corpus.in_fold(7, 2)
    scores = perplexity.score_documents(
        corpus.table(spark, sf_dir, "documents"), ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII and credentials in each document with surrogate values."""
    docs = corpus.table(spark, sf_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogates.get_secret_key(spark))


def common_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and the remaining text's hash."""
    docs = corpus.table(spark, sf_dir, "documents")
    return line_dedup.drop_common_lines(docs, min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = html_text.with_main_text(corpus.table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of three quarters of the corpus."""
    docs = corpus.table(spark, sf_dir, "documents")
    held_out = corpus.in_fold(4, 2)
    predictions = language.with_language(
        docs, language.fit_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each embedding whose id is divisible by 50."""
    vectors = corpus.table(spark, sf_dir, "embeddings")
    return nearest.search(
        nearest.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in 4,096-token training sequences."""
    docs = corpus.table(spark, sf_dir, "documents")
    tokenizer_path = corpus.tokenizer_file(PACKING_TOKENIZER_FILE)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the same text."""
    model = sentence_pieces.load_model(corpus.tokenizer_file(SENTENCEPIECE_MODEL_FILE))
    docs = corpus.select_text_columns(corpus.table(spark, sf_dir, "documents"))
    return docs.withColumn("ids", sentence_pieces.encode("text", model)).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (sentence_pieces.decode("ids", model) == F.col("text")).alias("round_trips"),
    )
