"""Idempotent Parquet sinks that apply each micro-batch exactly once, even when it is retried.

Both sinks identify batches by batch ID, so each table is tied to one stream and its checkpoint.
"""

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunnelair.sources.files import HadoopPath
from tunnelair.sources.tables import overwrite_table, create_literal_df

# Batch ID for rows loaded into a keyed table before its stream starts.
INITIAL_BATCH_ID = -1

_COMPACT_EVERY = 16
_LIVE_ROWS_PER_CHANGE = 4
_COMPACTED = "compacted"
_VERSION = "_version"
_DELETED = "_deleted"
_HOUR = "hour"


class BatchLog:
    """An append-only table with one directory per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._folder = HadoopPath(spark, path)
        self._schema = schema

    def has(self, batch_id: int) -> bool:
        return (self._folder / f"batch={batch_id}").is_complete()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. A retry overwrites the same directory."""
        overwrite_table(df, f"{self._folder.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        batch_dirs = [self._folder / name for name in self._folder.names()]
        paths = [batch_dir.path for batch_dir in batch_dirs if batch_dir.is_complete()]
        return self._folder.spark.read.schema(self._schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Late data spans many hourly partitions, and rewriting them on every trigger would cost far more
    than the batch itself. Each batch is instead written once to `changes/`, and `read` merges the
    changes with the base table in `table/`, which is plain Parquet. Every few batches, and at the
    end of a run, `compact` applies them to the base table. If the table is partitioned by the hour
    of the key column `timed_by`, only affected partitions are rewritten. `read` remains correct
    after a failure at any point.

    A `live` table, which external consumers read while its stream is idle, is also compacted as
    soon as the pending changes reach a significant fraction of the rows that would be rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        timed_by: str | None = None,
        live: bool = False,
    ):
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._timed_by = timed_by
        self._table = HadoopPath(spark, f"{path}/table")
        self._changes = HadoopPath(spark, f"{path}/changes")
        self._live = live
        self._made_here: list[HadoopPath] = []

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is already committed. Only the latest batch can be retried."""
        compacted_version, pending = self._state()
        latest_version = max([compacted_version, *pending.values()])
        if INITIAL_BATCH_ID < batch_id < latest_version:
            raise RuntimeError(
                f"{self._table.path} was filled by a stream with another checkpoint"
            )
        return batch_id <= latest_version

    def upsert(
        self, df: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Upsert the rows of `df` and delete keys that are in `deleted` but not in `df`."""
        if self.has(batch_id):
            return
        changes_df = df.withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            changes_df = changes_df.unionByName(
                deleted.withColumn(_DELETED, F.lit(True))
            )
        self._write_changes(changes_df, batch_id)
        pending = self._state()[1]
        if len(pending) >= _COMPACT_EVERY or (
            self._live and self._are_worth_compacting(pending)
        ):
            self.compact()

    def read(self) -> DataFrame:
        """Return the current snapshot, including pending changes."""
        return self._current(self._state()[1]).select(*self._schema.names)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching a materialized `keys_df`, pruning other hour partitions."""
        key = F.struct(*self._keys).alias("_key")
        pruned_df = self._current(self._state()[1], self._near(keys_df))
        return (
            pruned_df.select("*", key)
            .join(keys_df.select(key), "_key", "semi")
            .drop("_key", _HOUR)
        )

    def compact(self) -> None:
        """Merge the pending changes into `table/`."""
        pending = self._state()[1]
        if not pending:
            return
        version = max(pending.values())
        merged_df = self._current(pending)
        affected_hours = set()
        if self._table.exists():
            if self._timed_by:
                affected_hours = self._hours(self._read_changes(pending))
                merged_df = merged_df.filter(F.col(_HOUR).isin(*affected_hours))
            # The overwrite is not atomic, so first stage the affected rows as another change set.
            staging_dir = self._write_changes(
                merged_df.withColumn(_DELETED, F.lit(False)), version
            )
            merged_df = self._read_changes([staging_dir.path]).drop(_VERSION, _DELETED)
        self._overwrite(merged_df, affected_hours)

        marker = self._changes / f"{version}_{_COMPACTED}"
        marker.write_text()
        for superseded in self._made_here:
            superseded.remove()
        self._made_here = [marker]

    def _are_worth_compacting(self, pending: Collection[str]) -> bool:
        changes_df = self._read_changes(pending)
        affected_df = self._current([], self._near(changes_df))
        return affected_df.count() <= _LIVE_ROWS_PER_CHANGE * changes_df.count()

    def _near(self, df: DataFrame) -> Column:
        return F.col(_HOUR).isin(*self._hours(df)) if self._timed_by else F.lit(True)

    def _overwrite(self, df: DataFrame, affected_hours: set) -> None:
        if not self._timed_by:
            overwrite_table(df, self._table.path)
            return
        writer = df.hint("rebalance", _HOUR).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy(_HOUR).parquet(self._table.path)
        if not affected_hours:
            return
        # Dynamic overwrite skips partitions whose rows were all deleted, so clear them explicitly.
        for empty_hour in affected_hours - self._hours(df):
            empty_df = create_literal_df(self._spark, [], self._schema)
            overwrite_table(empty_df, f"{self._table.path}/{_HOUR}={empty_hour}")

    def _state(self) -> tuple[int, dict[str, int]]:
        """Return the last compacted batch ID and `{path: batch ID}` for later committed changes."""
        entries = {name: int(name.split("_")[0]) for name in self._changes.names()}
        marker_versions = [
            version for name, version in entries.items() if name.endswith(_COMPACTED)
        ]
        compacted_version = max(marker_versions, default=INITIAL_BATCH_ID - 1)
        pending = {
            self._changes / name: v
            for name, v in entries.items()
            if v > compacted_version
        }
        return compacted_version, {
            folder.path: v for folder, v in pending.items() if folder.is_complete()
        }

    def _write_changes(self, changes_df: DataFrame, version: int) -> HadoopPath:
        change_dir = self._changes / f"{version}_{uuid4().hex}"
        version_col = F.lit(version).cast("bigint").alias(_VERSION)
        self._made_here.append(change_dir)
        overwrite_table(
            changes_df.select(*self._schema.names, version_col, _DELETED),
            change_dir.path,
        )
        return change_dir

    def _read_changes(self, paths: Collection[str]) -> DataFrame:
        schema = (
            StructType([*self._schema]).add(_VERSION, "long").add(_DELETED, "boolean")
        )
        changes_df = self._spark.read.schema(schema).parquet(*paths)
        return (
            changes_df.withColumn(_HOUR, self._hour()) if self._timed_by else changes_df
        )

    def _current(
        self, pending: Collection[str], predicate: Column | bool = True
    ) -> DataFrame:
        schema = (
            StructType([*self._schema]).add(_HOUR, "long")
            if self._timed_by
            else self._schema
        )
        table_paths = [self._table.path] if self._table.exists() else []
        base_df = (
            self._spark.read.schema(schema)
            .parquet(*table_paths)
            .filter(F.lit(predicate))
        )
        if not pending:
            return base_df
        changes_df = self._read_changes(pending).filter(F.lit(predicate))
        key = F.struct(*self._keys).alias("_key")
        latest = F.max_by(
            F.struct(*schema.names, _DELETED), F.struct(_VERSION, ~F.col(_DELETED))
        )
        upserts_df = (
            changes_df.groupBy(*self._keys).agg(latest.alias("row")).select("row.*")
        )
        upserts_df = upserts_df.filter(~F.col(_DELETED)).drop(_DELETED)
        if not table_paths:
            return upserts_df
        unchanged_df = (
            base_df.select("*", key)
            .join(changes_df.select(key), "_key", "left_anti")
            .drop("_key")
        )
        return unchanged_df.unionByName(upserts_df)

    def _hour(self) -> Column:
        """Return the hour partition value as a yyyyMMddHH integer, e.g. 2024030410."""
        timestamp = F.col(self._timed_by)
        day = F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.day(timestamp)
        return day.cast("long") * 100 + F.hour(timestamp)

    def _hours(self, df: DataFrame) -> set:
        return {row[0] for row in df.select(self._hour()).distinct().collect()}
