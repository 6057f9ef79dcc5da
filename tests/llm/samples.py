"""Small test corpora. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq

from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE école İ ß ΣΑΣ",
    "no\xa0break wide\x1cseparator\x85next",
    "nul\x00byte and é J̌",
    "換気は良好です 😀 𝒜",
    "12 345 !!! ...",
    "It's  <|endoftext|> we'll\r\n",
]

# Possible input column names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = (
    "id key fact n count row score component fingerprint mask line line_no line_hash batch_no "
    "n_lines n_replaced lang_pred token kind names trains shard block piece length offset "
    "pool chunk"
).split()


def documents(spark, texts):
    return frame(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def generate_text(
    seed,
    n_words,
    syllables=("ta", "ri", "mon", "es", "ul", "ka", "ne", "so", "bi", "dra"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def read_table_rows(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
