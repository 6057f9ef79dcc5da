"""From a crawl of documents to packed training sequences, in five stages.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns and recompute `n_chars` when they modify the text. The first stage filters out texts
that are null or contain no letters. Every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunnelair.llm import corpus, language, line_dedup, packing, simhash, surrogates
from tunnelair.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER_FILE, SEQUENCE_TOKENS
from tunnelair.session import get_or_create_session
from tunnelair.sources.files import HadoopPath, require_disjoint_paths
from tunnelair.sources.tables import overwrite_table
from tunnelair.workspace import new_temp_dir, eager_shuffle_cleanup, scratch_space


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language in `lang`. If there are no labels, all are dropped."""
    return language.drop_unidentified(docs, language.fit_profiles(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents. Documents left empty are retained."""
    return _unwrap_with_updated_text(
        line_dedup.drop_common_lines(_wrap_rows(docs), min_documents=10), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with surrogate values. No rows are dropped."""
    key = surrogates.get_secret_key(spark)
    return _unwrap_with_updated_text(
        surrogates.replace_personal_data(_wrap_rows(docs), key), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token `ids`, checksum and sequence position."""
    tokenizer_path = corpus.tokenizer_file(PACKING_TOKENIZER_FILE)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    return packing.pack(pieces, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir` and return the packed sequences.

    Each stage's output is written to shared storage as Parquet and read back, so losing an
    executor only reruns that executor's tasks. A stage's intermediate input and scratch tables
    are deleted once it completes.
    """
    docs = corpus.table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = HadoopPath(spark, new_temp_dir(spark, name))
        with scratch_space(), eager_shuffle_cleanup(spark):
            docs = overwrite_table(stage(spark, docs, sf_dir), stage_dir.path)
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the table of packed pieces")
    args = parser.parse_args(argv)
    spark = get_or_create_session("corpus-pipeline")
    require_disjoint_paths(spark, f"{args.data_dir}/documents.parquet", args.output)
    overwrite_table(run(spark, args.data_dir), args.output)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ID and text, and nest the full row so columns added by operators cannot collide."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _unwrap_with_updated_text(wrapped_df: DataFrame, docs: DataFrame) -> DataFrame:
    updates = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return wrapped_df.select(
        *(updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns)
    )


if __name__ == "__main__":
    main()
