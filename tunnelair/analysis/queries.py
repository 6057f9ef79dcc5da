"""Descriptive queries over the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tunnelair.analysis import base, index, profiles, timeline
from tunnelair.analysis.index import BaselineStats
from tunnelair.cleaning.rules import build_export_rows
from tunnelair.sources import tables
from tunnelair.sources.readings import prepare_readings
from tunnelair.workspace import store

log = logging.getLogger(__name__)


def _load_prepared_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_readings(tables.readings(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with output column names and calendar features."""
    return base.with_calendar(_load_prepared_readings(spark, data_dir))


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5, CO2 and noise statistics per station, ranked by mean PM2.5."""
    return profiles.rank_stations(_load_prepared_readings(spark, data_dir))


def top_polluters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest mean PM2.5."""
    return profiles.top_polluters(_load_prepared_readings(spark, data_dir))


def line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5, CO2 and noise statistics per line."""
    return profiles.line_profile(_load_prepared_readings(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide mean PM2.5 per hour of day."""
    return profiles.hourly_profile(_load_prepared_readings(spark, data_dir))


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide mean PM2.5 per event."""
    return profiles.event_profile(_load_prepared_readings(spark, data_dir))


def rush_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide mean PM2.5 for peak and off-peak hours."""
    return profiles.rush_hour_profile(_load_prepared_readings(spark, data_dir))


def weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pollution and PM2.5 correlations with humidity and temperature by weather."""
    return profiles.weather_profile(_load_prepared_readings(spark, data_dir))


def condition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned raw readings by rush period, temperature band, weekend and holiday."""
    return profiles.condition_profile(
        build_export_rows(tables.readings_raw(spark, data_dir))
    )


def station_rush_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak-hour PM2.5 uplift per station."""
    return profiles.rush_uplift(_load_prepared_readings(spark, data_dir))


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's PM2.5 uplift over a no-event baseline matched on station and hour."""
    return profiles.event_uplift(_load_prepared_readings(spark, data_dir))


def pollution_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the three measures in the pollution index."""
    return index.moments(_load_prepared_readings(spark, data_dir))


def global_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's pollution index: a weighted sum of PM2.5, CO2 and noise z-scores."""
    df = _load_prepared_readings(spark, data_dir)
    return index.with_pollution_index(df, BaselineStats.of(df))


def station_index_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by mean pollution index."""
    df = _load_prepared_readings(spark, data_dir)
    return index.station_index_ranking(df, BaselineStats.of(df))


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and max PM2.5 and reading counts by pollution band per station and date."""
    return timeline.daily_summary(_load_prepared_readings(spark, data_dir))


def daily_top_polluters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest mean PM2.5 for each date."""
    return timeline.daily_top_polluters(_load_prepared_readings(spark, data_dir))


def station_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's days with mean PM2.5 in the High band and find its longest streak."""
    return timeline.days_over_limit(_load_prepared_readings(spark, data_dir))


def station_hourly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by mean PM2.5 for each station."""
    return timeline.hourly_peaks(_load_prepared_readings(spark, data_dir))


def high_pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a station's mean PM2.5 is in the High band."""
    return timeline.find_high_pollution_episodes(
        _load_prepared_readings(spark, data_dir)
    )


def hourly_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's PM2.5 to hourly means, interpolating gaps of up to twelve hours."""
    return timeline.hourly_series(_load_prepared_readings(spark, data_dir))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's PM2.5 trend with statistics that are robust to outlier days."""
    return timeline.estimate_trends(_load_prepared_readings(spark, data_dir))


def rolling_day_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped reading with its station's rolling 24-hour mean PM2.5."""
    return timeline.with_rolling_24h_mean(_load_prepared_readings(spark, data_dir))
