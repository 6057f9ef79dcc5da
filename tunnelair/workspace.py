"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or that end an iteration step are written as Parquet under
`spark.checkpoint.dir`. This truncates lineage, tolerates executor loss, and gives the next step a
row count. Each process uses its own subdirectory, which is deleted on exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tunnelair import settings
from tunnelair.sources.files import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RUN_DIR_NAME = f"tunnelair-{uuid4().hex}"
_scratch_dirs: ContextVar[list[HadoopPath] | None] = ContextVar("scratch", default=None)


@dataclass(frozen=True)
class Stored:
    """A table materialized by `store`, with the metrics observed during the write.

    `in_parts` reads it with as much parallelism as its files allow, which suits rows that are
    large or expensive to process.
    """

    in_parts: DataFrame
    n_rows: int
    metrics: dict[str, Any]
    folder: HadoopPath

    @cached_property
    def frame(self) -> DataFrame:
        """The stored rows, coalesced to one partition to avoid shuffles if they fit in a block."""
        is_small = self.n_rows <= settings.block_rows(self.in_parts.sparkSession)
        return self.in_parts.coalesce(1) if is_small else self.in_parts

    def discard(self) -> None:
        """Delete the table's files. Nothing derived from `frame` may be evaluated afterwards."""
        self.folder.remove()


def store(frame: DataFrame, **metrics: Column) -> Stored:
    """Write `frame` to the workspace, collecting its row count and `metrics` in the same pass."""
    spark = frame.sparkSession
    path = new_temp_dir(spark, "table")
    observation = Observation()
    aggregates = [column.alias(name) for name, column in metrics.items()]
    frame.observe(observation, F.count("*").alias("n_rows"), *aggregates).write.parquet(
        path
    )
    observed_metrics = dict(observation.get)
    n_rows = observed_metrics.pop("n_rows")
    stored_df = spark.read.schema(frame.schema).parquet(path)
    return Stored(stored_df, n_rows, observed_metrics, HadoopPath(spark, path))


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and return a DataFrame backed by its files in the workspace."""
    return store(frame).frame


def new_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, deleted when its `scratch_space` or process exits."""
    run_dir = HadoopPath(spark, _get_checkpoint_dir(spark)) / _RUN_DIR_NAME
    if not run_dir.exists():
        run_dir.make_folder()
        run_dir.remove_at_exit()
    temp_dir = run_dir / f"{purpose}-{uuid4().hex}"
    if (tracked_dirs := _scratch_dirs.get()) is not None:
        tracked_dirs.append(temp_dir)
    return temp_dir.path


@contextmanager
def scratch_space() -> Iterator[None]:
    """Delete workspace directories created in this context on exit, e.g. after a job or trigger."""
    tracked_dirs: list[HadoopPath] = []
    token = _scratch_dirs.set(tracked_dirs)
    try:
        yield
    finally:
        _scratch_dirs.reset(token)
        for temp_dir in tracked_dirs:
            temp_dir.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Configure Spark to delete each action's shuffle files as soon as the action completes.

    Otherwise they remain until the next garbage collection and accumulate across iterations.
    Use this around steps that materialize their results and never reuse earlier shuffle output.
    """
    return settings.overridden(spark, {_SHUFFLE_CLEANUP_KEY: "true"})


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it if needed. MLlib also uses it."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured_dir or _get_local_dir(spark))
    return configured_dir or context.getCheckpointDir()


def _get_local_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    temp_dir = HadoopPath(spark, "file://" + tempfile.mkdtemp(prefix="tunnelair-"))
    temp_dir.remove_at_exit()
    return temp_dir.path
