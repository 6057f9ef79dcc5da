"""Scans of the CSV exports stored in a data directory's `export_lines` table."""

from pyspark.sql import DataFrame, SparkSession

from tunnelair.sources import export_lines, tables
from tunnelair.sources.schemas import FIELDS


def _load_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_lines.filter_data_lines(tables.export_lines(spark, data_dir))


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported line into eleven string fields; malformed lines are kept and flagged."""
    fields_df = export_lines.split_fields(_load_data_lines(spark, data_dir))
    return fields_df.select("file_id", *FIELDS, "malformed")


def csv_scan_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return lines that match the typed schema; quarantine the rest with file id and raw text."""
    valid_df, _ = export_lines.scan_typed(
        _load_data_lines(spark, data_dir), output and f"{output}/lines"
    )
    return valid_df


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per exported file, to detect numeric columns that drift to strings."""
    return export_lines.infer_types(_load_data_lines(spark, data_dir))
