"""Parsing, validation and enrichment of raw readings. All rules support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.functions import clock, labels
from tunnelair.functions.parsing import parse_count, parse_measure, parse_time
from tunnelair.operators.once import with_pushdown_barrier
from tunnelair.sources.schemas import (
    DECIMAL_FIELDS,
    FIELDS,
    RESULT_FIELDS,
    COLUMN_RENAMES,
)

# Exclusive bounds for a plausible PM2.5 value, in micrograms per cubic metre.
PM25_FLOOR, PM25_CEILING = 0, 1000


def typed_field_exprs() -> dict[str, Column]:
    """Return the parsing expression for each raw field; unparsable values become null."""
    return {
        "timestamp": parse_time(F.col("timestamp")),
        "station": F.trim("station"),
        "line": F.trim("line"),
        **{name: parse_measure(F.col(name)) for name in DECIMAL_FIELDS},
        "weather": F.coalesce(F.trim("weather"), F.lit(labels.UNKNOWN_WEATHER)),
        "passenger_traffic": parse_count(F.col("passenger_traffic")),
        "event": F.coalesce(F.trim("event"), F.lit(labels.NO_EVENT)),
    }


def normalize(raw_df: DataFrame, keep_sources: bool = False) -> DataFrame:
    """Parse and rename the eleven fields, preserving all rows and any other columns, such as IDs.

    With `keep_sources`, the raw strings of the four renamed fields are kept under their raw names.
    """
    passthrough_cols = [name for name in raw_df.columns if name not in FIELDS]
    typed_cols = [
        expr.alias(COLUMN_RENAMES.get(name, name))
        for name, expr in typed_field_exprs().items()
    ]
    return raw_df.select(
        *passthrough_cols, *typed_cols, *(COLUMN_RENAMES if keep_sources else ())
    )


def clean(raw_df: DataFrame, keep_sources: bool = False) -> DataFrame:
    """Return normalized rows with a valid timestamp, a station ID and a plausible PM2.5 value."""
    df = with_pushdown_barrier(normalize(raw_df, keep_sources), "timestamp", "pm25")
    return df.filter(
        _reject_reason(*map(F.col, ("timestamp", "station_id", "pm25"))).isNull()
    )


def rejected(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that `clean` drops, with an added `reason` column."""
    parsed_cols = {
        "time": parse_time(F.col("timestamp")),
        "value": parse_measure(F.col("pm25")),
    }
    reason = _reject_reason(*map(F.col, ("time", "station", "value"))).alias("reason")
    flagged_df = with_pushdown_barrier(
        raw_df.withColumns(parsed_cols), *parsed_cols
    ).select(*raw_df.columns, reason)
    return flagged_df.filter(F.isnotnull("reason"))


def count_reject_reasons(rejected_df: DataFrame) -> dict[str, int]:
    """Count rejected rows for each of the four reasons, omitting reasons with no rows."""
    return dict(sorted(rejected_df.groupBy("reason").count().collect()))


def outcome_counts(raw_df: DataFrame) -> DataFrame:
    """Count raw rows by validation `outcome`: either 'clean' or the rejection reason."""
    timestamp = parse_time(F.col("timestamp"))
    pm25 = parse_measure(F.col("pm25"))
    parsed_df = raw_df.select(timestamp.alias("time"), "station", pm25.alias("value"))
    outcome = F.coalesce(_reject_reason(*map(F.col, parsed_df.columns)), F.lit("clean"))
    return parsed_df.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("n_rows"))


def _reject_reason(timestamp: Column, station: Column, pm25: Column) -> Column:
    """Return the first validation rule that the parsed values fail, or null for a valid row."""
    return (
        F.when(timestamp.isNull(), "bad_timestamp")
        .when(station.isNull(), "no_station")
        .when(pm25.isNull() | F.isnan(pm25), "bad_pm25")
        .when((pm25 <= PM25_FLOOR) | (pm25 >= PM25_CEILING), "pm25_out_of_range")
    )


def enrich(df: DataFrame) -> DataFrame:
    """Add calendar columns, labels and the logarithm of PM2.5 to clean rows."""
    timestamp = F.col("timestamp")
    return df.withColumns(
        {
            "date": F.to_date(timestamp),
            "hour": F.hour(timestamp),
            "day_of_week": clock.iso_weekday(timestamp),
            "month": F.month(timestamp),
            "is_weekend": labels.flag(clock.iso_weekday(timestamp).isin(6, 7)),
            "is_holiday": labels.flag(F.col("event") == labels.HOLIDAY),
            "rush_hour": labels.rush_period(F.hour(timestamp)),
            "temp_bin": labels.temperature_band(F.col("temperature")),
            "pm25_log": F.ln("pm25"),
        }
    )


def build_export_rows(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the cleaned export's 24 columns (typed, raw and derived), plus `passthrough_cols`."""
    return enrich(
        clean(raw_df, keep_sources=True).select(
            *RESULT_FIELDS, *COLUMN_RENAMES, *passthrough_cols
        )
    )
