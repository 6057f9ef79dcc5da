"""Test the cleaning rules and the persisted cleaned table. All invalid values are synthetic."""

import math
from datetime import date, datetime

import pytest

from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    count_jobs,
    frame,
    collect_tuples,
)
from tests.messy_tables import make_raw_reading
from tunnelair.cleaning import archive, rules
from tunnelair.sources import tables
from tunnelair.sources.schemas import TEXT_SCHEMA
from tunnelair.workspace import materialize


def make_readings_for_days(spark, *days):
    return frame(
        spark,
        [make_raw_reading(time=f"{d:02}/03/2024 10:00") for d in days],
        TEXT_SCHEMA,
    )


def delivery(spark, delivery_no, *days):
    return make_readings_for_days(spark, *days).selectExpr(
        "*", f"{delivery_no} AS delivery_no"
    )


def get_parquet_mtimes(directory):
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_export_casts_types_and_adds_derived_columns(spark):
    raw_row = make_raw_reading(
        time="03/03/2024 10:59",
        station=" ST_001 ",
        pm25=" 12,5 ",
        temperature="n/a",
        weather=None,
        passenger_traffic="64.7",
        event="holiday ",
    )
    assert rules.build_export_rows(
        frame(spark, [raw_row], TEXT_SCHEMA)
    ).first().asDict() == {
        "timestamp": datetime(2024, 3, 3, 10, 59),
        "station_id": "ST_001",
        "line_id": "L1",
        "co2": 500.0,
        "pm25": 12.5,
        "noise": 60.0,
        "humidity": 50.0,
        "temperature": None,
        "weather": "unknown",
        "passengers": 64,
        "event": "holiday",
        "station": " ST_001 ",
        "line": "L1",
        "noise_db": "60.0",
        "passenger_traffic": "64.7",
        "date": date(2024, 3, 3),
        "hour": 10,
        "day_of_week": 7,
        "month": 3,
        "is_weekend": 1,
        "is_holiday": 1,
        "rush_hour": "morning",
        "temp_bin": "hot",
        "pm25_log": pytest.approx(math.log(12.5)),
    }


def test_rejection_reason_is_first_failed_rule(spark):
    rejected_rows = [
        (make_raw_reading(time="junk", station=None, pm25="0"), "bad_timestamp"),
        (make_raw_reading(station=None, pm25="n/a"), "no_station"),
        (make_raw_reading(pm25="NaN"), "bad_pm25"),
        *(
            (make_raw_reading(pm25=x), "pm25_out_of_range")
            for x in ("0", "1e3", "Infinity")
        ),
    ]
    valid_rows = [
        make_raw_reading(station=" "),
        make_raw_reading(pm25="999,9"),
        make_raw_reading(pm25="1e-9"),
    ]
    raw_df = frame(spark, [row for row, _ in rejected_rows] + valid_rows, TEXT_SCHEMA)
    assert_rows_equal(
        rules.rejected(raw_df),
        [(*row.values(), reason) for row, reason in rejected_rows],
    )
    assert rules.clean(raw_df).count() == len(valid_rows)


def test_export_overwrites_previous_export_and_preserves_other_files(
    spark, messy_tables, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    archive.export_by_date(make_readings_for_days(spark, 1), str(tmp_path))
    raw_df = tables.readings_raw(spark, messy_tables)
    assert_tables_equal(
        archive.export_by_date(raw_df, str(tmp_path)),
        rules.build_export_rows(raw_df).toArrow(),
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_late_rows_are_appended_idempotently_without_rewriting_files(spark, tmp_path):
    table = archive.IncrementalTable(spark, str(tmp_path))
    assert table.load_history(make_readings_for_days(spark, 1, 2, 2))
    history_mtimes = get_parquet_mtimes(tmp_path)
    assert table.load_deliveries(delivery(spark, 8, 2, 3, 3)) == 1
    assert (
        table.load_deliveries(delivery(spark, 7, 3).union(delivery(spark, 8, 2, 3, 3)))
        == 1
    )
    loaded_mtimes = get_parquet_mtimes(tmp_path)
    assert history_mtimes.items() <= loaded_mtimes.items()

    reopened = archive.IncrementalTable(spark, str(tmp_path))
    assert not reopened.load_history(make_readings_for_days(spark, 1, 2, 2))
    assert not reopened.load_deliveries(delivery(spark, 8, 2, 3, 3))
    assert get_parquet_mtimes(tmp_path) == loaded_mtimes
    counts = {1: (1, 0, 0), 2: (2, 1, 1), 3: (0, 3, 2)}
    expected = [(date(2024, 3, day), *n, 20.0) for day, n in counts.items()]
    assert_rows_equal(archive.load_summary(reopened.read()), expected)


def test_uncommitted_load_is_retried_without_duplicates(spark, tmp_path):
    table = archive.IncrementalTable(spark, str(tmp_path))
    table.load_deliveries(delivery(spark, 1, 1, 2))
    [commit_file] = (tmp_path / "receipts").glob("*.parquet")
    commit_file.unlink()
    assert table.load_deliveries(delivery(spark, 1, 1, 2))
    assert len(collect_tuples(table.read())) == 2


def test_job_count_is_independent_of_delivery_count(spark, tmp_path):
    def count_load_jobs(n_deliveries):
        feed = delivery(spark, f"explode(sequence(1, {n_deliveries}))", 1)
        table = archive.IncrementalTable(spark, str(tmp_path / str(n_deliveries)))
        return count_jobs(spark, lambda: table.load_deliveries(materialize(feed)))

    assert count_load_jobs(30) == count_load_jobs(2)
