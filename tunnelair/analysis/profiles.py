"""Pollution profiles of prepared readings by station, line, hour, event, weather and condition.

Each profile is a hash aggregation with map-side partial aggregation, so a hot key costs no more to
shuffle than any other key. Non-finite values are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.analysis.base import filter_station_pm25, filter_timestamped_station_pm25
from tunnelair.functions import labels
from tunnelair.functions.measures import (
    TOP_N,
    finite_or_null,
    ranking_sort_keys,
    is_finite,
    pearson,
)
from tunnelair.operators.lookup import LookupTable
from tunnelair.operators.ordering import with_rank


def _n_rows() -> Column:
    return F.count("*").alias("n_rows")


def _mean(measure: str) -> Column:
    return F.avg(finite_or_null(measure)).alias(f"{measure}_avg")


def pollution_aggregates() -> list[Column]:
    """Return aggregate expressions for mean and max PM2.5, mean CO2 and mean noise."""
    return [
        _mean("pm25"),
        F.max(finite_or_null("pm25")).alias("pm25_max"),
        _mean("co2"),
        _mean("noise"),
    ]


def station_profile(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate pollution metrics per station, followed by any `extra_aggs`."""
    return df.groupBy("station_id").agg(_n_rows(), *pollution_aggregates(), *extra_aggs)


def rank_stations(df: DataFrame) -> DataFrame:
    """Rank all station profiles by mean PM2.5 in descending order."""
    sort_keys = ranking_sort_keys("pm25_avg", "station_id")
    return with_rank(station_profile(df), "polluter_rank", sort_keys)


def top_polluters(df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the `top_n` station profiles by mean PM2.5 in descending order."""
    return (
        station_profile(df)
        .orderBy(*ranking_sort_keys("pm25_avg", "station_id"))
        .limit(top_n)
    )


def line_profile(df: DataFrame) -> DataFrame:
    """Aggregate pollution metrics per line, averaging over readings rather than stations."""
    n_stations = F.count_distinct("station_id").alias("n_stations")
    return df.groupBy("line_id").agg(_n_rows(), n_stations, *pollution_aggregates())


def _mean_pm25_by(df: DataFrame, key_name: str, key_expr: Column) -> DataFrame:
    means_df = df.groupBy(key_expr.alias(key_name)).agg(_n_rows(), _mean("pm25"))
    return means_df.orderBy(*ranking_sort_keys("pm25_avg", key_name))


def hourly_profile(df: DataFrame) -> DataFrame:
    """Compute mean PM2.5 per hour of day, highest first. Null timestamps form their own group."""
    return _mean_pm25_by(df, "hour", F.hour("timestamp"))


def event_profile(df: DataFrame) -> DataFrame:
    """Compute mean PM2.5 per event, highest first."""
    return _mean_pm25_by(df, "event", F.col("event"))


def rush_hour_profile(df: DataFrame) -> DataFrame:
    """Compute mean PM2.5 for peak and off-peak hours."""
    return _mean_pm25_by(df, "rush_hour", labels.traffic_period(F.hour("timestamp")))


def weather_profile(df: DataFrame) -> DataFrame:
    """Compute means and PM2.5 correlations with humidity and temperature per weather type."""

    def correlate_with_pm25(measure: str) -> Column:
        pm25 = F.when(is_finite(measure), finite_or_null("pm25"))
        other = F.when(is_finite("pm25"), finite_or_null(measure))
        return pearson(pm25, other).alias(f"corr_{measure}")

    means = map(_mean, ("pm25", "co2", "noise"))
    correlations = map(correlate_with_pm25, ("humidity", "temperature"))
    return df.groupBy("weather").agg(_n_rows(), *means, *correlations)


def condition_profile(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate pollution metrics by the four label columns of the cleaned export."""
    return cleaned_df.groupBy("rush_hour", "temp_bin", "is_weekend", "is_holiday").agg(
        _n_rows(),
        F.avg("pm25").alias("pm25_avg"),
        F.avg("pm25_log").alias("pm25_log_avg"),
        _mean("co2"),
    )


def rush_uplift(df: DataFrame) -> DataFrame:
    """Compare each station's peak-hour mean PM2.5 with the mean of all its other readings."""
    is_rush = F.col("is_rush")
    return (
        filter_station_pm25(df)
        .withColumn("is_rush", labels.is_peak(F.hour("timestamp")))
        .groupBy("station_id")
        .agg(
            F.count_if(is_rush).alias("n_rush"),
            F.count_if(~is_rush).alias("n_normal"),
            F.avg(F.when(is_rush, F.col("pm25"))).alias("pm25_rush"),
            F.avg(F.when(~is_rush, F.col("pm25"))).alias("pm25_normal"),
        )
        .withColumn("uplift", F.try_divide("pm25_rush", "pm25_normal"))
    )


def event_uplift(df: DataFrame) -> DataFrame:
    """Compare each event's mean PM2.5 with a no-event baseline matched on station and hour."""
    df = filter_timestamped_station_pm25(df).withColumn("hour", F.hour("timestamp"))
    join_keys = ["station_id", "hour"]
    no_event_df = df.filter(F.col("event") == labels.NO_EVENT)
    baselines = LookupTable.of(
        no_event_df.groupBy(*join_keys).agg(F.avg("pm25").alias("baseline")), join_keys
    )
    events_df = (
        df.filter(F.col("event") != labels.NO_EVENT)
        .groupBy("event", *join_keys)
        .agg(F.count("*").alias("n"), F.sum("pm25").alias("total"))
    )
    has_baseline = F.isnotnull("baseline")
    n_matched = F.sum(F.when(has_baseline, F.col("n")).otherwise(0))
    return (
        baselines.join_to(events_df, "left")
        .groupBy("event")
        .agg(
            F.sum("n").alias("n"),
            n_matched.alias("n_matched"),
            F.try_divide(F.sum(F.when(has_baseline, F.col("total"))), n_matched).alias(
                "pm25_avg"
            ),
            F.try_divide(F.sum(F.col("baseline") * F.col("n")), n_matched).alias(
                "baseline_avg"
            ),
        )
        .withColumn("uplift", F.try_divide("pm25_avg", "baseline_avg"))
    )
