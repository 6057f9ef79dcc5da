"""The base table for analysis and the filters shared by the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunnelair.functions.measures import is_finite
from tunnelair.sources.readings import filter_valid_time


def with_calendar(df: DataFrame) -> DataFrame:
    """Add calendar columns to prepared readings; weekdays run from 1 (Sunday) to 7 (Saturday).

    The analysis has no holiday calendar, so `is_holiday` is always 0 here. The cleaned export
    derives it from the event.
    """
    return df.withColumns(
        {
            "date": F.to_date("timestamp"),
            "hour": F.hour("timestamp"),
            "day_of_week": F.dayofweek("timestamp"),
            "month": F.month("timestamp"),
            "is_holiday": F.lit(0),
        }
    )


def filter_station_pm25(df: DataFrame) -> DataFrame:
    """Keep prepared readings with a non-null station ID and a finite PM2.5 value."""
    return df.filter(F.isnotnull("station_id") & is_finite("pm25"))


def filter_timestamped_station_pm25(df: DataFrame) -> DataFrame:
    """Keep prepared readings with a non-null station ID, finite PM2.5 and a valid timestamp."""
    return filter_valid_time(filter_station_pm25(df))
