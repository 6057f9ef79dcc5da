"""Tables with one row per station, updated incrementally from the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.analysis.profiles import station_profile
from tunnelair.cleaning.rules import clean
from tunnelair.functions.labels import pm25_band
from tunnelair.functions.measures import finite_or_null
from tunnelair.sources.feed import Feed
from tunnelair.streaming.runner import StreamJob
from tunnelair.streaming.sinks import INITIAL_BATCH_ID
from tunnelair.streaming.totals import RunningTotals, largest, pooled_mean, total

# Maps each mean column to the count column used as its weight.
_WEIGHT_COLUMNS = {"pm25_avg": "n_rows", "co2_avg": "n_co2", "noise_avg": "n_noise"}


def keep_latest_status(feed: Feed, output: str) -> StreamJob:
    """Keep each station's newest clean reading of a numbered feed, whenever it arrives."""
    latest = F.max(F.struct("timestamp", "record_id", "line_id", "pm25"))
    status_aggs = [
        latest[name].alias(name)
        for name in ("record_id", "timestamp", "line_id", "pm25")
    ]
    status_aggs.append(pm25_band(latest["pm25"]).alias("band"))

    def aggregate_batch(raw_df: DataFrame) -> DataFrame:
        return clean(raw_df).groupBy("station_id").agg(*status_aggs)

    return RunningTotals(
        feed, output, aggregate_batch, ["station_id"], status_aggs
    ).start()


def keep_profiles(feed: Feed, output: str, raw_history: DataFrame) -> StreamJob:
    """Profile the history once, then merge each batch into the stored profiles."""
    merge_aggs = [
        *(
            pooled_mean(mean_col, count_col)
            for mean_col, count_col in _WEIGHT_COLUMNS.items()
        ),
        *map(total, ("n_feed", *_WEIGHT_COLUMNS.values())),
        largest("pm25_max"),
    ]
    profiles = RunningTotals(
        feed,
        output,
        lambda raw_df: _build_station_profiles(raw_df, n_feed=F.count("*")),
        ["station_id"],
        merge_aggs,
    )
    if not profiles.table.has(INITIAL_BATCH_ID):
        profiles.table.upsert(
            _build_station_profiles(raw_history, F.lit(0).cast("bigint")),
            INITIAL_BATCH_ID,
        )
    return profiles.start()


def _build_station_profiles(raw_df: DataFrame, n_feed: Column) -> DataFrame:
    counts = [
        F.count(finite_or_null(name)).alias(f"n_{name}") for name in ("co2", "noise")
    ]
    return station_profile(clean(raw_df), n_feed.alias("n_feed"), *counts)
