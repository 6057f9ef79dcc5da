"""Parquet I/O for the four input tables in a data directory and for job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tunnelair.sources.files import require_safe_to_overwrite
from tunnelair.sources.schemas import (
    EXPORT_LINES_SCHEMA,
    NUMBERED_FEED_SCHEMA,
    READINGS_SCHEMA,
    TEXT_SCHEMA,
)

# Streams detect completed writes by the _SUCCESS marker, which some clusters disable by default.
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed readings, each with a unique `reading_id`."""
    return _read(spark, f"{data_dir}/readings.parquet", READINGS_SCHEMA)


def readings_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw, uncleaned readings with all columns as strings."""
    return _read(spark, f"{data_dir}/readings_raw.parquet", TEXT_SCHEMA)


def readings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw feed readings, each with a unique `record_id` and its `delivery_no`."""
    return _read(spark, f"{data_dir}/readings_feed.parquet", NUMBERED_FEED_SCHEMA)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unparsed CSV lines, one row per `file_id` and `line_no`."""
    return _read(spark, f"{data_dir}/export_lines.parquet", EXPORT_LINES_SCHEMA)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and conform it to `schema`. Raise if a column is missing."""
    return spark.read.parquet(path).select(*schema.names).to(schema)


def overwrite_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the written table."""
    require_safe_to_overwrite(df.sparkSession, path)
    writer = df.write.option(SUCCESS_MARKER_KEY, True).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers of `createDataFrame`."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = F.array(*(F.struct(*map(F.lit, row)).cast(struct_type) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(records.cast(ArrayType(struct_type)))
    )
