"""Preparation and filtering of typed readings for the analysis, ML and graph code."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.functions.measures import is_finite
from tunnelair.functions.parsing import parse_time
from tunnelair.operators.once import with_pushdown_barrier
from tunnelair.sources.schemas import DECIMAL_FIELDS, FIELDS, MEASURES, COLUMN_RENAMES

_NUMERIC_FIELDS = {*DECIMAL_FIELDS, *MEASURES}


def prepare_readings(readings: DataFrame) -> DataFrame:
    """Parse the timestamp (null if invalid) and apply the output column names, keeping all rows."""
    parsed_df = readings.withColumn("timestamp", parse_time(F.col("timestamp")))
    return parsed_df.withColumnsRenamed(COLUMN_RENAMES)


def filter_valid_time(df: DataFrame) -> DataFrame:
    """Keep rows whose parsed timestamp is not null."""
    return with_pushdown_barrier(df, "timestamp").filter(F.isnotnull("timestamp"))


def filter_valid_station_and_time(df: DataFrame) -> DataFrame:
    """Keep prepared readings that have a station id and a valid timestamp."""
    return filter_valid_time(df.filter(F.isnotnull("station_id")))


def has_no_missing_values(fields: tuple[str, ...] = FIELDS) -> Column:
    """Return a predicate for no null, NaN or infinity in `fields`; the timestamp need not parse."""
    conditions = [
        is_finite(name) if name in _NUMERIC_FIELDS else F.isnotnull(name)
        for name in fields
    ]
    return reduce(operator.and_, conditions)


def prepare_complete_readings(
    readings: DataFrame, fields: tuple[str, ...] = FIELDS
) -> DataFrame:
    """Return prepared readings with no missing values in `fields` and a valid timestamp."""
    return filter_valid_time(
        prepare_readings(readings.filter(has_no_missing_values(fields)))
    )
