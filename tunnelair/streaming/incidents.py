"""Incrementally sessionize each station's high PM2.5 readings into incidents.

Spark's session windows require a watermark and drop late data. Here the incident table holds the
state, so arbitrarily late rows are still counted and can merge two existing incidents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunnelair.cleaning.rules import clean
from tunnelair.functions import clock
from tunnelair.functions.labels import HIGH_PM25
from tunnelair.operators.intervals import with_run_start
from tunnelair.sources.feed import Feed
from tunnelair.streaming.runner import StreamJob, for_each_batch
from tunnelair.streaming.sinks import KeyedTable
from tunnelair.workspace import materialize, store

MAX_GAP_SECONDS = 30 * clock.MINUTE


def keep_incidents(
    feed: Feed, output: str, max_gap_seconds: int = MAX_GAP_SECONDS
) -> StreamJob:
    """Maintain an incident table in which each merged incident replaces those it combines."""
    schema = _build_partial_incidents(feed.no_rows(), max_gap_seconds).schema
    keys = ["station_id", "start_time"]
    table = KeyedTable(feed.spark, output, schema, keys, "start_time", live=feed.follow)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_start = clock.to_epoch_seconds(F.min("start_time"))
        partials = store(
            _build_partial_incidents(batch_df, max_gap_seconds),
            reach=min_start - max_gap_seconds,
        )
        if not partials.n_rows:
            return
        # This predicate is pushed down to the Parquet scan, skipping files of older incidents.
        is_candidate = F.col("last_time") >= clock.from_epoch_seconds(
            F.lit(partials.metrics["reach"])
        )
        mergeable_df = _find_mergeable_incidents(
            table.read().filter(is_candidate), partials.frame, max_gap_seconds
        )
        merged_df = _merged(partials.frame.unionByName(mergeable_df), max_gap_seconds)
        table.upsert(merged_df, batch_id, deleted=mergeable_df)

    query = for_each_batch(feed.as_available(), feed, output, process_batch)
    return StreamJob(query, table.read, table.compact)


def _build_partial_incidents(raw_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Pre-aggregate high readings map-side: rows in one gap-sized time bucket share an incident."""
    time_bucket = clock.floor_time(F.col("timestamp"), max_gap_seconds).alias("period")
    return (
        clean(raw_df)
        .filter(F.col("pm25") >= HIGH_PM25)
        .groupBy("station_id", time_bucket)
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("last_time"),
            F.count("*").alias("n"),
            F.max("pm25").alias("pm25_max"),
        )
        .drop("period")
    )


def _find_mergeable_incidents(
    incidents_df: DataFrame, partials_df: DataFrame, max_gap_seconds: int
) -> DataFrame:
    gap = clock.duration(max_gap_seconds)
    join_conditions = [
        F.col("stored.station_id") == F.col("new.station_id"),
        F.col("stored.last_time") + gap >= F.col("new.start_time"),
        F.col("new.last_time") + gap >= F.col("stored.start_time"),
    ]
    return materialize(
        incidents_df.alias("stored").join(
            partials_df.alias("new"), join_conditions, "left_semi"
        )
    )


def _merged(partials_df: DataFrame, max_gap_seconds: int) -> DataFrame:
    return (
        with_run_start(
            partials_df, "station_id", "start_time", "last_time", max_gap_seconds
        )
        .groupBy("station_id", F.col("run_start").alias("start_time"))
        .agg(
            F.max("last_time").alias("last_time"),
            F.sum("n").alias("n"),
            F.max("pm25_max").alias("pm25_max"),
        )
    )
