"""Helpers for reading corpus tables and joining operator results back to the documents."""

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunnelair import settings
from tunnelair.sources.files import HadoopPath
from tunnelair.workspace import store

_ROW_OVERHEAD_BYTES = 96
_MIN_BYTES_PER_TASK = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning if its files are too few and small to use the cores."""
    path = f"{data_dir}/{name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if 2 * (n_files := len(df.inputFiles())) > n_cores:
        return df
    n_bytes = HadoopPath(spark, path).size()
    n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_tasks > max(n_files, n_bytes / _ROW_GROUP_BYTES)
        else df
    )


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_text_columns(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text_or_empty()` and `extra_cols`, to avoid column name collisions."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id.alias("doc_id"), text_or_empty().alias("text"), *extra_cols
    )


def row_key() -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids, unless texts match."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold` of `n_folds`, based only on a hash of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def attach(
    docs: DataFrame, join_key: Column, results: DataFrame, output_col: str
) -> DataFrame:
    """Left-join the `fact` column of `results` to `docs` as `output_col`, null where unmatched.

    `results` has one row per `key`, and a key identifies one document, so the join has no skew.
    It is broadcast if its measured size is small enough, which avoids shuffling the texts.
    """
    row_bytes = F.octet_length(F.col("fact").cast("string")) + _ROW_OVERHEAD_BYTES
    stored = store(results, n_bytes=F.zeroifnull(F.sum(row_bytes)))
    key_col = temp_column_name()
    lookup_df = stored.frame.select(
        F.col("key").alias(key_col), F.col("fact").alias(output_col)
    )
    if stored.metrics["n_bytes"] <= settings.get_broadcast_threshold(docs.sparkSession):
        lookup_df = F.broadcast(lookup_df)
    return docs.join(lookup_df, join_key.eqNullSafe(F.col(key_col)), "left").drop(
        key_col
    )
