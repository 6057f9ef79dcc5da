"""Date and time arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

Spark's `date_trunc`, `unix_seconds` and casts to TIMESTAMP use the session time zone and shift
timestamps that fall in a daylight-saving gap. These functions do neither.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def duration(seconds: Column | int) -> Column:
    return F.expr("INTERVAL 1 SECOND") * F.lit(seconds).cast("bigint")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Return whole wall-clock seconds since 1970-01-01."""
    return (timestamp - F.expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    return F.expr(_EPOCH) + duration(seconds)


def floor_time(timestamp: Column, seconds: int) -> Column:
    """Return the start of the timestamp's tumbling window. Drops rows with a null timestamp."""
    return F.window(timestamp, f"{seconds} seconds")["start"]


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO weekday (Monday=1, Sunday=7), unlike `dayofweek` (Sunday=1, Saturday=7)."""
    return F.weekday(timestamp) + 1
