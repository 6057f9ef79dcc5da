"""Tests for intermediate tables: storage location, cleanup and recovery from task failures."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tunnelair import workspace
from tunnelair.concurrency import map_concurrently, run_concurrently


def test_stores_tables_in_configured_checkpoint_dir(spark):
    stored = workspace.store(spark.range(5), total=F.sum("id"))
    assert (
        Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
        in Path(stored.folder.path).parents
    )
    assert (stored.n_rows, stored.metrics) == (5, {"total": 10})


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.new_temp_dir(cluster_session, "table")


def test_scratch_space_deletes_only_scoped_tables_across_threads(spark):
    existing_table = workspace.store(spark.range(1))
    with workspace.scratch_space():
        scoped_tables = map_concurrently(
            spark, lambda n: workspace.store(spark.range(n)), [1, 2]
        )
        assert [table.n_rows for table in scoped_tables] == [1, 2]
    assert not any(table.folder.exists() for table in scoped_tables)
    assert existing_table.frame.count() == 1


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_task_retries_do_not_drop_or_double_count_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This task attempt is meant to fail")

    df = spark.range(0, 50_000, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    stored = workspace.store(df, total=F.sum("id"))
    assert (stored.n_rows, stored.metrics["total"]) == (50_000, sum(range(50_000)))
    assert stored.frame.count() == stored.frame.distinct().count() == 50_000
