"""Start streaming queries on an input directory and await their results.

A job's `output` directory holds its tables and `checkpoint/`. Restarting with the same directory
resumes the job. Unreadable files are recorded in `quarantine/` and left in place.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunnelair import settings
from tunnelair.sources.feed import FileBatch, Feed
from tunnelair.sources.files import HadoopPath
from tunnelair.sources.tables import create_literal_df
from tunnelair.streaming.sinks import BatchLog
from tunnelair.workspace import scratch_space, store

log = logging.getLogger(__name__)

_REJECTED_FILES_SCHEMA = "path string, reason string"
_MIN_DELIVERY_NO = -(1 << 31)

# State grows with the number of stations, so use RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query with a `read` callback that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    tidy: Callable[[], None] = lambda: None

    def result(self) -> DataFrame:
        """Await termination and return the output table, propagating any query failure."""
        self.query.awaitTermination()
        self.tidy()
        return self.read()


@dataclass(frozen=True)
class Delivery:
    """All `rows` that share a delivery `number`."""

    number: int
    rows: DataFrame

    @property
    def batch_id(self) -> int:
        """The batch ID used by sinks: non-negative and increasing with the delivery number."""
        return self.number - _MIN_DELIVERY_NO


def for_each_file_batch(
    files_df: DataFrame,
    feed: Feed,
    output: str,
    handler: Callable[[FileBatch, int], None],
) -> StreamingQuery:
    """Pass each micro-batch's files and batch ID to `handler`, which must be idempotent."""
    quarantine = BatchLog(feed.spark, f"{output}/quarantine", _REJECTED_FILES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_batch = feed.inspect(sorted(row.path for row in batch_df.collect()))
        if rejected := list(file_batch.refused.items()):
            log.warning("Files set aside: %s", file_batch.refused)
            quarantine.append(
                create_literal_df(feed.spark, rejected, _REJECTED_FILES_SCHEMA),
                batch_id,
            )
        with scratch_space():
            handler(file_batch, batch_id)

    return _start(files_df.writeStream.foreachBatch(process_batch), feed, output)


def for_each_batch(
    files_df: DataFrame,
    feed: Feed,
    output: str,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Pass each micro-batch's rows and batch ID to `handler`, which must be idempotent."""
    return for_each_file_batch(
        files_df,
        feed,
        output,
        lambda batch, batch_id: handler(feed.read(batch.layouts), batch_id),
    )


def for_each_delivery(
    feed: Feed, output: str, handler: Callable[[Delivery], None]
) -> StreamingQuery:
    """Pass each whole delivery of a numbered feed to `handle`, in rising `delivery_no`.

    The rows say where deliveries end, so each may have any number of files. Rows of a delivery that
    is already done, or of an earlier one, stop the stream with an error. `handle` must tolerate a
    repeat of the latest delivery.
    """
    commit_dir = HadoopPath(feed.spark, f"{output}/deliveries")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = store(batch_df, numbers=F.collect_set("delivery_no"))
        delivery_nos = sorted(staged.metrics["numbers"])
        committed = dict(map(int, name.split("_in_")) for name in commit_dir.names())
        for number in (
            number for number in delivery_nos if committed.get(number) != batch_id
        ):
            if committed and number <= max(committed):
                raise ValueError(
                    f"Rows of delivery {number} came after delivery {max(committed)} ended"
                )
            # Embedded header rows have no delivery number, so assign them to the first delivery.
            in_delivery = F.coalesce("delivery_no", F.lit(delivery_nos[0])) == number
            handler(Delivery(number, staged.frame.filter(in_delivery)))
            (commit_dir / f"{number}_in_{batch_id}").write_text()

    return for_each_batch(feed.by_delivery(), feed, output, process_batch)


def append_to_table(
    transform: Callable[[DataFrame], DataFrame], feed: Feed, output: str
) -> StreamJob:
    """Apply `transform` to each micro-batch and append the result to `table/` exactly once."""
    table = BatchLog(feed.spark, f"{output}/table", transform(feed.no_rows()).schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(transform(batch_df), batch_id)

    return StreamJob(
        for_each_batch(feed.as_available(), feed, output, append_batch), table.read
    )


def append_finalized_rows(stream_df: DataFrame, feed: Feed, output: str) -> StreamJob:
    """Append rows finalized by the watermark to `table/` using Spark's built-in file sink."""
    spark, path = feed.spark, f"{output}/table"
    state_conf = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_DEFAULTS.items()
    }
    with settings.overridden(spark, state_conf):
        query = _start(
            stream_df.writeStream.format("parquet").option("path", path), feed, output
        )
    return StreamJob(query, lambda: spark.read.schema(stream_df.schema).parquet(path))


def _start(writer: DataStreamWriter, feed: Feed, output: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    return (writer if feed.follow else writer.trigger(availableNow=True)).start()
