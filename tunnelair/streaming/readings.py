"""Append-only streams for cleaning, alerting on and deduplicating individual readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunnelair.analysis.anomalies import network_anomalies
from tunnelair.analysis.index import BaselineStats
from tunnelair.cleaning.rules import clean, enrich
from tunnelair.functions import clock
from tunnelair.sources.feed import Feed
from tunnelair.sources.schemas import RESULT_FIELDS
from tunnelair.streaming.runner import (
    Delivery,
    StreamJob,
    append_to_table,
    for_each_delivery,
)
from tunnelair.streaming.sinks import BatchLog
from tunnelair.workspace import store


def append_cleaned(feed: Feed, output: str) -> StreamJob:
    """Clean and enrich incoming rows with the batch job's rules and append them exactly once."""
    return append_to_table(
        lambda raw_df: enrich(clean(raw_df)).drop("delivery_no"), feed, output
    )


def append_alerts(feed: Feed, output: str, norms: BaselineStats) -> StreamJob:
    """Append an alert for each clean row of a numbered feed above the threshold of `norms`."""

    def detect_anomalies(raw_df: DataFrame) -> DataFrame:
        clean_df = clean(raw_df).select("record_id", "station_id", "timestamp", "pm25")
        return network_anomalies(clean_df, norms)

    return append_to_table(detect_anomalies, feed, output)


def append_distinct(feed: Feed, output: str) -> StreamJob:
    """Append the first copy of each clean reading of a numbered feed, however late the others come.

    Readings are copies if all eleven typed fields are equal. The table itself is the memory. Copies
    share their time, so a delivery reads only the stored files whose times overlap its own.
    """
    table = BatchLog(
        feed.spark, f"{output}/table", _deduplicate_records(feed.no_rows()).schema
    )
    dedup_key = F.struct(*RESULT_FIELDS).alias("reading")

    def process_delivery(delivery: Delivery) -> None:
        if table.has(delivery.batch_id):
            return
        epoch_seconds = clock.to_epoch_seconds(F.col("timestamp"))
        staged = store(
            _deduplicate_records(delivery.rows),
            first=F.min(epoch_seconds),
            last=F.max(epoch_seconds),
        )
        time_range = [
            clock.from_epoch_seconds(F.lit(staged.metrics[bound]))
            for bound in ("first", "last")
        ]
        existing_df = (
            table.read()
            .filter(F.col("timestamp").between(*time_range))
            .select(dedup_key)
        )
        new_df = staged.frame.select("*", dedup_key).join(
            existing_df, "reading", "left_anti"
        )
        table.append(
            new_df.drop("reading").sortWithinPartitions("timestamp"), delivery.batch_id
        )

    return StreamJob(for_each_delivery(feed, output, process_delivery), table.read)


def _deduplicate_records(raw_df: DataFrame) -> DataFrame:
    min_ids = [F.min(name).alias(name) for name in ("record_id", "delivery_no")]
    distinct_df = clean(raw_df).groupBy(*RESULT_FIELDS).agg(*min_ids)
    return distinct_df.select("record_id", "delivery_no", *RESULT_FIELDS)
