"""PM2.5 time series analysis per station.

Readings of high-volume stations are pre-aggregated by day, hour or second before any window
function runs, so window partition size depends on the time range rather than the reading count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunnelair.analysis.base import filter_timestamped_station_pm25
from tunnelair.functions import clock, labels
from tunnelair.functions.measures import TOP_N, round_for_comparison, ranking_sort_keys
from tunnelair.operators.intervals import with_run_start
from tunnelair.operators.rolling import with_rolling_24h_totals

# The longest gap to interpolate, and the tolerance below which a change in mean is treated as zero.
MAX_INTERPOLATED_HOURS = 12
NEGLIGIBLE_CHANGE = 1e-6


def _aggregate_by_station_period(
    df: DataFrame, period: Column, *extra_aggs: Column
) -> DataFrame:
    return (
        filter_timestamped_station_pm25(df)
        .groupBy("station_id", period)
        .agg(F.count("*").alias("n"), F.avg("pm25").alias("pm25_avg"), *extra_aggs)
    )


def daily_summary(df: DataFrame) -> DataFrame:
    """Compute mean and max PM2.5, earliest peak time and counts by band per station and date."""
    band = labels.pm25_band(F.col("pm25"))
    peak = F.min(F.struct((-F.col("pm25")).alias("negated"), "timestamp"))
    return _aggregate_by_station_period(
        df,
        F.to_date("timestamp").alias("date"),
        F.max("pm25").alias("pm25_max"),
        peak["timestamp"].alias("peak_time"),
        *(
            F.count_if(band == name).alias(f"n_{name.lower()}")
            for name in labels.PM25_BANDS
        ),
    )


def daily_top_polluters(df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the `top_n` stations by mean PM2.5 for each date.

    Spark also applies the rank limit before the shuffle, so each upstream task sends at most
    `top_n` stations per date.
    """
    rank_window = Window.partitionBy("date").orderBy(
        *ranking_sort_keys("pm25_avg", "station_id")
    )
    return (
        _aggregate_by_station_period(df, F.to_date("timestamp").alias("date"))
        .withColumn("polluter_rank", F.row_number().over(rank_window))
        .filter(F.col("polluter_rank") <= top_n)
        .select("date", "polluter_rank", "station_id", "n", "pm25_avg")
    )


def days_over_limit(df: DataFrame, limit: float = labels.HIGH_PM25) -> DataFrame:
    """Count each station's days with mean PM2.5 at or above `limit` and find its longest streak.

    A day without readings ends a streak.
    """
    is_over = F.col("is_over")
    streak_window = Window.partitionBy("station_id", is_over).orderBy("date")
    exceedance_days = F.when(is_over, F.col("length")).otherwise(0)
    return (
        _aggregate_by_station_period(df, F.to_date("timestamp").alias("date"))
        .withColumn("is_over", round_for_comparison("pm25_avg") >= limit)
        .withColumn("run", F.unix_date("date") - F.row_number().over(streak_window))
        .groupBy("station_id", is_over, "run")
        .agg(F.count("*").alias("length"), F.max("pm25_avg").alias("worst"))
        .groupBy("station_id")
        .agg(
            F.sum("length").alias("n_days"),
            F.sum(exceedance_days).alias("n_days_over"),
            F.max(exceedance_days).alias("longest_run"),
            F.max("worst").alias("worst_day_avg"),
        )
    )


def hourly_peaks(df: DataFrame) -> DataFrame:
    """Rank the hours of the day by mean PM2.5 for each station, highest first."""
    rank_window = Window.partitionBy("station_id").orderBy(
        *ranking_sort_keys("pm25_hourly", "hour")
    )
    return (
        _aggregate_by_station_period(df, F.hour("timestamp").alias("hour"))
        .withColumnRenamed("pm25_avg", "pm25_hourly")
        .withColumn("hour_rank", F.row_number().over(rank_window))
    )


def find_high_pollution_episodes(df: DataFrame) -> DataFrame:
    """Find runs of consecutive clock hours in which a station's mean PM2.5 is in the High band."""
    hour_start = clock.floor_time(F.col("timestamp"), clock.HOUR).alias("hour_start")
    high_hours_df = (
        _aggregate_by_station_period(df, hour_start, F.max("pm25").alias("pm25_max"))
        .filter(round_for_comparison("pm25_avg") >= labels.HIGH_PM25)
        .withColumn("hour_end", F.col("hour_start") + clock.duration(clock.HOUR))
    )
    return (
        with_run_start(high_hours_df, "station_id", "hour_start", "hour_end")
        .groupBy("station_id", F.col("run_start").alias("start_time"))
        .agg(
            F.max("hour_end").alias("end_time"),
            F.count("*").alias("n_hours"),
            F.sum("n").alias("n"),
            (F.sum(F.col("pm25_avg") * F.col("n")) / F.sum("n")).alias("pm25_avg"),
            F.max("pm25_max").alias("pm25_max"),
        )
    )


def hourly_series(
    df: DataFrame, max_gap_hours: int = MAX_INTERPOLATED_HOURS
) -> DataFrame:
    """Resample each station's PM2.5 to hourly means, linearly interpolating short gaps.

    Interpolated hours have no readings, so `n` is 0. Gaps over `max_gap_hours` are not filled.
    """
    start = F.col("hour_start")
    mean = F.col("pm25_avg")
    step = F.col("step")
    station_window = Window.partitionBy("station_id").orderBy(start)
    hours_to_next = (
        (F.lead(start).over(station_window) - start).cast("bigint") / clock.HOUR
    ).cast("int")
    n_steps = F.when(hours_to_next <= max_gap_hours + 1, hours_to_next).otherwise(1)
    change = F.zeroifnull(F.lead(mean).over(station_window) - mean)
    return (
        _aggregate_by_station_period(
            df, clock.floor_time(F.col("timestamp"), clock.HOUR).alias("hour_start")
        )
        .withColumns({"n_steps": n_steps, "change": change})
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("n_steps") - 1)))
        .select(
            "station_id",
            (start + clock.duration(step * clock.HOUR)).alias("hour_start"),
            F.when(step == 0, F.col("n")).otherwise(0).alias("n"),
            (mean + F.col("change") * step / F.col("n_steps")).alias("pm25_hourly"),
        )
    )


def estimate_trends(df: DataFrame) -> DataFrame:
    """Estimate the trend in each station's daily mean PM2.5 from all pairs of dates.

    `slope_per_day` is the median pairwise slope (Theil-Sen), which is robust to outlier days.
    `consistency` is the fraction of rising pairs minus that of falling pairs (Mann-Kendall).
    """
    days, slopes = F.col("days"), F.col("slopes")

    def compute_pairwise_slopes(later: Column, n_earlier: Column) -> Column:
        def compute_slope(earlier: Column) -> Column:
            change = later["pm25_avg"] - earlier["pm25_avg"]
            slope_per_day = change / F.date_diff(later["date"], earlier["date"])
            return F.when(F.abs(change) < NEGLIGIBLE_CHANGE, 0.0).otherwise(
                slope_per_day
            )

        return F.transform(F.slice(days, F.lit(1), n_earlier), compute_slope)

    n_pairs = F.size(slopes)
    n_rising = F.size(F.filter(slopes, lambda slope: slope > 0)).cast("bigint")
    n_falling = F.size(F.filter(slopes, lambda slope: slope < 0)).cast("bigint")
    middle_slopes = [F.get(slopes, F.shiftright(n, 1)) for n in (n_pairs - 1, n_pairs)]
    return (
        _aggregate_by_station_period(df, F.to_date("timestamp").alias("date"))
        .groupBy("station_id")
        .agg(F.sort_array(F.collect_list(F.struct("date", "pm25_avg"))).alias("days"))
        .withColumn(
            "slopes",
            F.sort_array(F.flatten(F.transform(days, compute_pairwise_slopes))),
        )
        .select(
            "station_id",
            F.size(days).cast("bigint").alias("n_days"),
            n_rising.alias("n_rising"),
            n_falling.alias("n_falling"),
            (sum(middle_slopes) / 2).alias("slope_per_day"),
            F.try_divide(n_rising - n_falling, n_pairs).alias("consistency"),
        )
    )


def with_rolling_24h_mean(df: DataFrame) -> DataFrame:
    """Return each timestamped reading with its station's trailing 24-hour mean PM2.5."""
    pm25_df = filter_timestamped_station_pm25(df).select(
        "reading_id", "station_id", "timestamp", "pm25"
    )
    return with_rolling_24h_totals(
        pm25_df, "station_id", "timestamp", "pm25", "reading_id"
    ).select(
        *pm25_df.columns,
        F.col("n").alias("n_24h"),
        (F.col("total") / F.col("n")).alias("pm25_24h"),
    )
