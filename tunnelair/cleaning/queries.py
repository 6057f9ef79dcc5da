"""Cleaning and data-quality queries over the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tunnelair.cleaning import archive, quality, rules
from tunnelair.sources import readings, tables
from tunnelair.workspace import new_temp_dir

log = logging.getLogger(__name__)


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all raw readings into typed, renamed columns; unparsable values become null."""
    return rules.normalize(tables.readings_raw(spark, data_dir))


def complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings with no missing values and a valid timestamp."""
    return readings.prepare_complete_readings(tables.readings(spark, data_dir))


def etl_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that pass validation and those rejected for each reason."""
    return rules.outcome_counts(tables.readings_raw(spark, data_dir))


def etl_reject_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine rejected raw rows with their rejection reason so they can be repaired."""
    output = output or new_temp_dir(spark, "rejects")
    rejected_df = rules.rejected(tables.readings_raw(spark, data_dir))
    quarantined_df = tables.overwrite_table(rejected_df, f"{output}/quarantine")
    log.info("Quarantined rows: %s", rules.count_reject_reasons(quarantined_df))
    return quarantined_df


def etl_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded and unparsable values per raw column."""
    return quality.profile_column_quality(tables.readings_raw(spark, data_dir))


def etl_partitioned_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned readings partitioned by date and summarise each partition."""
    raw_df = tables.readings_raw(spark, data_dir)
    return archive.date_summary(
        archive.export_by_date(raw_df, output or new_temp_dir(spark, "export"))
    )


def etl_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the history, load each delivery exactly once, and count rows by date and source."""
    table = archive.IncrementalTable(spark, output or new_temp_dir(spark, "archive"))
    table.load_history(tables.readings_raw(spark, data_dir))
    table.load_deliveries(tables.readings_feed(spark, data_dir))
    return archive.load_summary(table.read())


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readings per station the ML and network jobs exclude as incomplete."""
    return quality.station_completeness(tables.readings(spark, data_dir))


def station_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag station names whose numeric ID is missing or shared with another name."""
    return quality.station_id_audit(tables.readings(spark, data_dir))
