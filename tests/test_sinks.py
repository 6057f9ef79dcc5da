"""Tests that streaming sinks apply each batch exactly once, wherever a run is interrupted."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql.types import StructType

from tests.helpers import assert_rows_equal, configured, frame
from tunnelair.sources.files import HadoopPath
from tunnelair.streaming import sinks
from tunnelair.streaming.sinks import BatchLog, KeyedTable

SCHEMA = "station string, start timestamp_ntz, n int"
MONDAY = datetime(2024, 3, 4, 10)
TUESDAY = datetime(2024, 3, 5, 10)


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, SCHEMA)


@pytest.fixture
def open_table(spark, tmp_path):
    schema = StructType.fromDDL(SCHEMA)
    keys = ["station", "start"]
    return lambda timed_by="start": KeyedTable(
        spark, str(tmp_path), schema, keys, timed_by
    )


def test_batch_log_keeps_one_copy_of_each_committed_batch(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1, 2):
        log.append(rows(("a", MONDAY, batch_id)), batch_id)
    (tmp_path / "batch=2" / "_SUCCESS").unlink()
    assert_rows_equal(log.read(), [("a", MONDAY, 0), ("a", MONDAY, 1)])
    assert log.has(1) and not log.has(2)


def test_batches_commit_when_success_markers_are_disabled(spark, rows, open_table):
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        open_table().upsert(rows(("a", MONDAY, 1)), 0)
    assert_rows_equal(open_table().read(), [("a", MONDAY, 1)])


@pytest.mark.parametrize("timed_by", ["start", None])
def test_upserts_deletes_and_null_keys(spark, tmp_path, rows, open_table, timed_by):
    table = open_table(timed_by)
    table.upsert(rows(("a", MONDAY, 1), (None, MONDAY, 1), ("b", TUESDAY, 1)), 0)
    table.compact()
    table.upsert(
        rows((None, MONDAY, 2)), 1, deleted=rows(("b", TUESDAY, 1), (None, MONDAY, 1))
    )
    table.upsert(rows(("a", MONDAY, 99)), 1)
    expected = [("a", MONDAY, 1), (None, MONDAY, 2)]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "table")).drop("hour"), expected
    )


def test_compaction_rewrites_only_changed_partitions_and_clears_change_log(
    tmp_path, rows, open_table, monkeypatch
):
    monkeypatch.setattr(sinks, "_COMPACT_EVERY", 2)
    table = open_table()
    for batch_id, start in enumerate([MONDAY, TUESDAY]):
        table.upsert(rows(("a", start, batch_id)), batch_id)
    [monday_file] = (tmp_path / "table" / "hour=2024030410").glob("*.parquet")
    for batch_id in (2, 3):
        table.upsert(rows(("a", TUESDAY, batch_id)), batch_id)
    assert monday_file.exists()
    assert not list((tmp_path / "changes").rglob("*.parquet"))
    assert_rows_equal(table.read(), [("a", MONDAY, 0), ("a", TUESDAY, 3)])


def test_late_row_compaction_is_deferred_and_rewrites_only_its_partition(
    spark, tmp_path, rows
):
    def list_data_files():
        return set((tmp_path / "table").rglob("*.parquet"))

    day_rows = [
        (str(n), MONDAY.replace(hour=hour), 1) for n in range(20) for hour in range(24)
    ]
    keys = ["station", "start"]
    table = KeyedTable(spark, str(tmp_path), rows().schema, keys, "start", live=True)
    table.upsert(rows(*day_rows), 0)
    files_before = list_data_files()
    table.upsert(rows(("0", MONDAY, 2)), 1)
    assert list_data_files() == files_before
    assert_rows_equal(
        table.lookup(rows(("0", MONDAY, 0), ("new", MONDAY, 0))), [("0", MONDAY, 2)]
    )
    table.compact()
    assert (
        spark.read.parquet(*map(str, list_data_files() - files_before)).count()
        == len(day_rows) / 24
    )


@pytest.mark.parametrize("timed_by", ["start", None])
def test_interrupted_compaction_does_not_lose_data(
    tmp_path, rows, open_table, timed_by
):
    table = open_table(timed_by)
    table.upsert(rows(("a", MONDAY, 1), ("b", MONDAY, 1)), 0)
    table.compact()
    table.upsert(rows(("b", MONDAY, 2)), 1)
    with patch.object(HadoopPath, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.compact()
    for uncommitted_file in (tmp_path / "table").rglob("*.parquet"):
        uncommitted_file.unlink()

    reopened = open_table(timed_by)
    assert_rows_equal(reopened.read(), [("a", MONDAY, 1), ("b", MONDAY, 2)])
    reopened.upsert(rows(("c", MONDAY, 3)), 2)
    reopened.compact()
    assert_rows_equal(
        reopened.read(), [("a", MONDAY, 1), ("b", MONDAY, 2), ("c", MONDAY, 3)]
    )


def test_rejects_stream_restarted_with_new_checkpoint(rows, open_table):
    open_table().upsert(rows(("a", MONDAY, 1)), 5)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        open_table().upsert(rows(("a", MONDAY, 1)), 0)
