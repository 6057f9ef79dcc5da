"""Tests for CSV reading and writing. The malformed lines are synthetic test data."""

import math
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import (
    assert_rows_equal,
    configured,
    executed_plan,
    frame,
    collect_tuples,
)
from tests.messy_tables import EDGE_CASE_LABELS, reading, make_raw_reading
from tunnelair.sources import csv_files, export_lines, queries, replay, tables
from tunnelair.sources.schemas import (
    FIELDS,
    NUMBERED_FEED_SCHEMA,
    READINGS_SCHEMA,
    TEXT_SCHEMA,
)
from tunnelair.streaming.runner import for_each_batch

HEADER = "timestamp,station,line,CO2,PM25,noise_dB,humidity,temperature,weather,passenger_traffic,event"
LINE = "01/03/2024 10:00,ST_001,L1,500,20.5,60,50,15,clear,100,none"


def test_csv_round_trip_preserves_strings(spark):
    texts = [
        *EDGE_CASE_LABELS,
        "#",
        '"',
        '""',
        " \t",
        "a\r\nb",
        "a\rb",
        "null",
        "\\N",
        "x" * 100_000,
    ]
    rows = [dict.fromkeys(FIELDS, text) for text in texts] + [dict(zip(FIELDS, FIELDS))]
    csv_copy = replay.write_csv_copy(frame(spark, rows, TEXT_SCHEMA))
    assert_rows_equal(
        csv_files.read_text_readings(spark, *csv_copy),
        [tuple(row.values()) for row in rows],
    )


def test_csv_round_trip_preserves_numbers_in_splittable_files(spark):
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e-300, -1.5e300]
    df = frame(
        spark, [reading(n, pm25=x) for n, x in enumerate(numbers)], READINGS_SCHEMA
    )
    csv_copy = replay.write_csv_copy(df)
    assert not csv_copy.multiline
    assert_rows_equal(
        csv_files.read_typed_readings(spark, *csv_copy), collect_tuples(df), tolerance=0
    )


def test_resolves_columns_by_header_and_assigns_sequential_ids(spark, tmp_path):
    lines = [f"{HEADER},operator", f"{LINE},x", f"{LINE.replace('20.5', 'n/a')},y"]
    reordered_lines = [",".join(reversed(line.split(","))) for line in lines]
    (tmp_path / "in.csv").write_text("\n".join(reordered_lines))
    first, second = csv_files.read_typed_readings(spark, str(tmp_path)).collect()
    assert first.asDict() == reading(first.reading_id, pm25=20.5)
    assert second.asDict() == reading(first.reading_id + 1, pm25=None)


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_ids_match_row_positions_regardless_of_split_size(
    spark, tmp_path, either_scale, split_bytes
):
    for name, numbers in (("b.csv", range(70, 200)), ("a.csv", range(70))):
        lines = [LINE.replace("20.5", str(number)) for number in numbers]
        (tmp_path / name).write_text("\n".join([HEADER, *lines]))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        readings_df = csv_files.read_typed_readings(spark, str(tmp_path))
    assert_rows_equal(
        readings_df.select("reading_id", "pm25"), [(n, float(n)) for n in range(200)]
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "in.csv").write_text(HEADER.replace("PM25", "dust"))
    with pytest.raises(ValueError, match="lacks pm25"):
        csv_files.read_text_readings(spark, str(tmp_path))


@pytest.mark.parametrize("multiline", [False, True])
def test_rejects_file_with_mismatched_column_order(spark, tmp_path, multiline):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{LINE}\n")
    (tmp_path / "b.csv").write_text(f"{HEADER.lower()}\n{LINE}\n")
    readings_df = csv_files.read_typed_readings(spark, str(tmp_path), multiline)
    assert readings_df.count() == 2
    assert_rows_equal(readings_df.select("pm25"), [(20.5,), (20.5,)])

    (tmp_path / "c.csv").write_text(
        f"{HEADER.replace('CO2,PM25', 'PM25,CO2')}\n{LINE}\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_typed_readings(spark, str(tmp_path), multiline).collect()


def test_rejects_table_with_missing_column(spark, tmp_path):
    incomplete_df = frame(spark, [reading(1)], READINGS_SCHEMA).drop("pm25")
    incomplete_df.write.parquet(str(tmp_path / "readings.parquet"))
    with pytest.raises(AnalysisException, match="pm25"):
        tables.readings(spark, str(tmp_path))


def test_malformed_lines_do_not_affect_valid_lines(spark, tmp_path):
    malformed_lines = {
        "logger restarted": "field_count",
        LINE.replace("20.5", "20,5"): "field_count",
        LINE.replace("clear", '"unclosed'): "field_count",
        LINE.replace("20.5", '"20,5"'): "not_a_number",
        LINE.replace("100", "  "): "not_a_number",
        HEADER: "not_a_number",
    }
    valid_lines = [LINE, LINE.replace("01/03", "31/02").replace("none", '"a, ""b"""')]
    (tmp_path / "in.csv").write_text(
        "\n".join([HEADER, "", "  ", *malformed_lines, *valid_lines])
    )

    valid_df, rejected_df = export_lines.scan_typed(
        export_lines.read_data_lines(spark, str(tmp_path))
    )
    assert_rows_equal(
        rejected_df.select("line_text", "reason"), list(malformed_lines.items())
    )
    expected = [(datetime(2024, 3, 1, 10), "none"), (None, 'a, "b"')]
    assert_rows_equal(valid_df.select("timestamp", "event"), expected)
    assert rejected_df.first().file_id.endswith("in.csv")


def test_typed_and_quarantined_counts_sum_to_input_count(spark, messy_tables, tmp_path):
    valid_df = queries.csv_scan_typed(spark, messy_tables, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "lines" / "outcome=quarantined"))
    quarantined_df = quarantined_df.select(
        "file_id", "line_no", "line_text", "reason"
    ).dropna()
    assert "from_csv" not in executed_plan(valid_df)
    n_lines = queries.csv_scan_raw(spark, messy_tables).count()
    assert valid_df.count() + quarantined_df.count() == n_lines


def test_multi_file_delivery_replays_as_single_micro_batch(
    spark, messy_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "MAX_ROWS_PER_FILE", 80)
    small_delivery = [make_raw_reading() | {"record_id": -500, "delivery_no": 5}]
    archived_df = tables.readings_feed(spark, messy_tables)
    archived_df = archived_df.unionByName(
        frame(spark, small_delivery, NUMBERED_FEED_SCHEMA)
    )
    feed = replay.replay_as_feed(archived_df)
    batches = []
    assert feed.files_per_delivery == 3

    def collect_batch(batch_df, batch_id):
        batches.append(collect_tuples(batch_df))

    for_each_batch(
        feed.by_delivery(), feed, str(tmp_path), collect_batch
    ).awaitTermination()
    assert [{row[1] for row in batch} for batch in batches] == [
        {-1},
        {2},
        {3},
        {5},
        {10},
    ]
    assert_rows_equal(
        [row for batch in batches for row in batch], collect_tuples(archived_df)
    )
