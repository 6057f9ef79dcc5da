"""Test queries on small synthetic inputs against hand-computed results.

Each example covers its query's edge cases: boundary values, ties, null groups and parallel edges.
"""

import math
from datetime import date, datetime

import pytest

from tests.helpers import QUERIES, assert_rows_equal
from tests.messy_tables import reading, make_raw_reading, write_tables
from tunnelair.sources.schemas import FIELDS


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on typed readings, with defaults for omitted fields."""

    def run_query(name, values=(), feed=(), **tables):
        readings = [
            reading(reading_id, **overrides)
            for reading_id, overrides in enumerate(values)
        ]
        feed_rows = [
            make_raw_reading(**overrides)
            | {"record_id": record_id, "delivery_no": delivery_no}
            for record_id, (delivery_no, overrides) in enumerate(feed)
        ]
        data_dir = write_tables(
            tmp_path, readings=readings, readings_feed=feed_rows, **tables
        )
        return QUERIES[name](spark, data_dir)

    return run_query


def at(time_of_day="10:00", pm25=20.0, station="ST_001", day=1, **overrides):
    return {
        "time": f"{day:02}/03/2024 {time_of_day}",
        "pm25": pm25,
        "station": station,
    } | overrides


def make_timestamp(hour, minute=0, day=1):
    return datetime(2024, 3, day, hour, minute)


# Stations 1 and 2 share two lines, 3 shares one line with both, and 9 is isolated.
SMALL_NETWORK = [
    at(pm25=10.0, line="A"),
    at(pm25=10.0, line="B"),
    at(pm25=30.0, station="ST_2", line="A"),
    at(pm25=50.0, station="ST_002", line="B"),
    at("11:00", 70.0, "ST_003", line="B"),
    at(pm25=5.0, station="ST_009", line="b"),
    at(pm25=900.0, station="DEPOT", line="A"),
    at(pm25=900.0, station="ST_009", line="A", co2=None),
]

# Over ten days, station 1 correlates positively with 2 and negatively with 3. Station 4 is
# effectively constant, 5 has one day too few, and 6 is correlated with 2 but no other neighbor.
DAILY_SERIES = [
    at(pm25=float(pm25_for_day(day)), station=f"ST_{station_no}", day=day, line=line)
    for station_no, lines, n_days, pm25_for_day in [
        (1, "AB", 11, lambda day: day),
        (2, "ABC", 10, lambda day: 5 + 2 * day),
        (3, "B", 10, lambda day: 50 - day),
        (4, "C", 10, lambda day: 7 + day * 1e-9),
        (5, "A", 9, lambda day: day),
        (6, "C", 10, lambda day: 3 * day),
    ]
    for line in lines
    for day in range(1, n_days + 1)
]


def test_csv_schema_inference(run):
    lines = [
        ",".join(FIELDS),
        '2024-03-01 10:00:00,01/03/2024 10:00,,2147483647,2147483648,1,"1,5",NaN,x, -7 ,1e3',
        "2024-03-01 10:00:01,01/03/2024 10:00,,-1,1,1.5,2,3,,8,99999999999999999999",
        " ",
        "too,short",
    ]
    export_rows = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    types = "timestamp string string int bigint double string double string int double".split()
    counts = [
        (2, 2),
        (2, 2),
        (0, 0),
        *[(2, 0)] * 3,
        (2, 1),
        (2, 0),
        (1, 1),
        (2, 0),
        (2, 0),
    ]
    expected = [(1, i + 1, FIELDS[i], types[i], *counts[i]) for i in range(11)]
    assert_rows_equal(run("csv_schema_inference", export_lines=export_rows), expected)


def test_etl_column_quality(run):
    texts = [None, "", "  ", " 1,5", "n/a ", "NaN", "7.9"]
    raw_rows = [
        make_raw_reading(pm25=text, passenger_traffic=text, event=text)
        for text in texts
    ]
    result = run("etl_column_quality", readings_raw=raw_rows).filter("n_null > 0")
    unparsable = {"pm25": 1, "passenger_traffic": 3, "event": 0}
    assert_rows_equal(result, [(name, 7, 1, 2, 2, n) for name, n in unparsable.items()])


def test_etl_row_counts(run):
    values = [
        at(pm25="999,9"),
        at(pm25="999,9"),
        at(pm25=0),
        at(pm25=1000),
        at(pm25="NaN"),
    ]
    raw_rows = [
        make_raw_reading(**overrides)
        for overrides in [*values, at(station=None), at("24:00", 0, None)]
    ]
    rejected_counts = [
        ("pm25_out_of_range", 2),
        ("bad_pm25", 1),
        ("no_station", 1),
        ("bad_timestamp", 1),
    ]
    assert_rows_equal(
        run("etl_row_counts", readings_raw=raw_rows), [("clean", 2), *rejected_counts]
    )


def test_station_completeness(run):
    values = [at(), at("bad"), at(pm25=math.nan, co2=math.inf), at(event=None)]
    result = run("station_completeness", [*values, at(station=None, noise_db=None)])
    assert_rows_equal(
        result,
        [("ST_001", 4, 1, 1, 0, 1, 2, 1, 0.25), (None, 1, 0, 0, 1, 0, 0, 0, 0.0)],
    )


def test_station_id_audit(run):
    invalid = [None, "st_8", "ST_8 ", "ST_" + "1" * 19]
    values = [at(station=name) for name in ["ST_7", "ST_7", "ST_007", "ST_8", *invalid]]
    expected = [
        ("ST_7", 7, 2, "collision"),
        ("ST_007", 7, 1, "collision"),
        ("ST_8", 8, 1, "ok"),
    ]
    expected += [(name, None, 1, "invalid") for name in invalid]
    assert_rows_equal(run("station_id_audit", values), expected)


def test_hourly_station_series_interpolates_gaps_up_to_twelve_hours(run):
    values = [at("20:00", 5.0), at("20:59", 15.0), at("09:00", 23.0, day=2)]
    values.append(at("23:00", 1.0, day=2))
    interpolated = [
        (make_timestamp(h % 24, day=1 + h // 24), 0, h - 10.0) for h in range(21, 33)
    ]
    measured = [
        (make_timestamp(20), 2, 10.0),
        (make_timestamp(9, day=2), 1, 23.0),
        (make_timestamp(23, day=2), 1, 1.0),
    ]
    assert_rows_equal(
        run("hourly_station_series", values).drop("station_id"), measured + interpolated
    )


def test_station_trends(run):
    # The six pairwise slopes are 0, 2, 0.5, 3, 2/3 and -4.
    means = {1: 10.0, 2: 10.0000001, 4: 16.0, 5: 12.0}
    values = [
        *(at(pm25=pm25, day=day) for day, pm25 in means.items()),
        at(station="new"),
    ]
    expected = [
        ("ST_001", 4, 4, 1, (0.5 + 2 / 3) / 2, 0.5),
        ("new", 1, 0, 0, None, None),
    ]
    assert_rows_equal(run("station_trends", values), expected, tolerance=1e-6)


def test_station_high_days(run):
    means = [(1, 50.0), (1, 70.0), (2, 80.0), (4, 61.0), (5, 59.9)]
    result = run("station_high_days", [at(pm25=pm25, day=day) for day, pm25 in means])
    assert_rows_equal(result, [("ST_001", 4, 3, 2, 80.0)])


def test_feed_drift(run):
    history = [at(pm25=pm25) for pm25 in (10.0, 20.0, 30.0)]
    feed = [(1, at(pm25=pm25)) for pm25 in (30, 50, 70, 1000)] + [(2, at(pm25=15))]
    result = run("feed_drift", history, feed).filter("measure IN ('pm25', 'co2')")
    expected_pm25 = [(1, "pm25", 3, 3.0, 2.0, 1), (2, "pm25", 1, -0.5, None, 0)]
    expected_constant_co2 = [
        (1, "co2", 3, None, None, None),
        (2, "co2", 1, None, None, None),
    ]
    assert_rows_equal(result, expected_pm25 + expected_constant_co2)


def test_feed_lateness(run):
    late_rows = [
        (5, at(time_of_day))
        for time_of_day in ("12:00", "11:50", "11:49", "11:30", "09:59", "bad")
    ]
    expected = [
        (1, 1, 1, None, 0, 0, 0, 0, 0),
        (5, 6, 5, make_timestamp(12), 4, 3, 1, 1, 7260),
    ]
    assert_rows_equal(
        run("feed_lateness", feed=[*late_rows, (1, at("12:00"))]), expected
    )


def test_event_uplift(run):
    baseline = [
        at("10:00", 10.0),
        at("10:59", 30.0, day=2),
        at("11:00", 50.0),
        at(event=None),
    ]
    market = [
        at(time_of_day, 60.0, event="market")
        for time_of_day in ("10:10", "10:20", "11:10", "12:00")
    ]
    result = run(
        "event_uplift", [*baseline, *market, at(station="other", event="None")]
    )
    assert_rows_equal(
        result, [("market", 4, 3, 60.0, 30.0, 2.0), ("None", 1, 0, None, None, None)]
    )


def test_station_rush_uplift(run):
    rush_hour = [
        at(time_of_day, 30.0) for time_of_day in ("07:00", "09:59", "17:00", "19:59")
    ]
    off_peak = [
        at(time_of_day, 20.0) for time_of_day in ("06:59", "10:00", "20:00", "bad")
    ]
    values = [
        *rush_hour,
        *off_peak,
        at("08:00", 5.0, "zero"),
        at("12:00", 0.0, "zero"),
        at(station=None),
    ]
    expected = [("ST_001", 4, 4, 30.0, 20.0, 1.5), ("zero", 1, 1, 5.0, 0.0, None)]
    assert_rows_equal(run("station_rush_uplift", values), expected)


def test_station_hourly_peaks(run):
    values = [at("09:00", 20.0000001), at("08:00", 10.0), at("08:59", 30.0, day=2)]
    values.append(at("23:00", 21.0))
    expected = [(23, 1, 21.0, 1), (8, 2, 20.0, 2), (9, 1, 20.0000001, 3)]
    assert_rows_equal(
        run("station_hourly_peaks", [*values, at("bad")]).drop("station_id"), expected
    )


def test_station_index_ranking(run):
    # Each measure has the z-scores -1, -1, 0, 1 and 1.
    stations = [("b", 1), ("a", 1), ("c", -1), ("c", 0), (None, -1)]
    values = [
        at(pm25=20.0 + z, station=s, co2=9.0 * z, noise_db=-1.0 * z)
        for s, z in stations
    ]
    expected = [("a", 1, 0.6, 0.6, 1), ("b", 1, 0.6, 0.6, 2), ("c", 2, -0.3, 0.0, 3)]
    assert_rows_equal(run("station_index_ranking", values), expected)


def test_daily_station_summary(run):
    values = [
        at("23:59", 60.0),
        at("09:00", 60.0),
        at(pm25=25.0),
        at(pm25=-1.0),
        at(pm25=math.inf),
    ]
    expected = [("ST_001", date(2024, 3, 1), 4, 36.0, 60.0, make_timestamp(9), 1, 1, 2)]
    assert_rows_equal(run("daily_station_summary", values), expected)


def test_line_stats(run):
    values = [
        at(pm25=10.0),
        at(pm25=10.0),
        at("bad", 40.0, "b"),
        at(pm25=math.nan, station=None),
    ]
    expected = [
        ("L1", 4, 2, 20.0, 40.0, 500.0, 60.0),
        (None, 1, 1, 20.0, 20.0, None, 60.0),
    ]
    assert_rows_equal(run("line_stats", [*values, at(line=None, co2=None)]), expected)


def test_weather_profile(run):
    pairs = [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (10.0, None)]
    values = [
        *(at(pm25=pm25, humidity=humidity) for pm25, humidity in pairs),
        at(weather=None),
    ]
    expected = [
        ("clear", 4, 4.0, 500.0, 60.0, 0.5, None),
        (None, 1, 20.0, 500.0, 60.0, None, None),
    ]
    assert_rows_equal(run("weather_profile", values), expected)


def test_co_pollution_edges(run):
    correlations = {
        (1, 2): 1.0,
        (1, 3): -1.0,
        (2, 3): -1.0,
        (2, 4): None,
        (2, 6): 1.0,
        (4, 6): None,
    }
    expected = [(*pair, 10, corr) for pair, corr in correlations.items()]
    assert_rows_equal(run("co_pollution_edges", DAILY_SERIES), expected)


def test_co_pollution_clusters(run):
    expected = [(1, 1, 3), (2, 1, 3), (6, 1, 3), (3, 3, 1), (4, 4, 1), (5, 5, 1)]
    assert_rows_equal(run("co_pollution_clusters", DAILY_SERIES), expected)


def test_unseen_categories(run):
    history = [at(), at(station="ST_002"), at(station="incomplete", co2=None)]
    feed = [
        at(station=" ST_001 ", line=None),
        *[at(station="incomplete", weather=None)] * 2,
    ]
    feed += [at(event=" "), at(pm25=0, station="dropped")]
    expected = [
        ("station", "incomplete", 2, 2),
        ("weather", "unknown", 2, 1),
        ("event", "", 1, 1),
    ]
    assert_rows_equal(
        run("unseen_categories", history, [(1, row) for row in feed]), expected
    )


@pytest.mark.parametrize("hours, n_train", [((1, 2, 3, 4, 5), 4), ((1, 2, 3, 4, 4), 5)])
def test_time_ordered_split(run, hours, n_train):
    result = run(
        "time_ordered_split", [*(at(f"0{hour}:00") for hour in hours), at(co2=None)]
    )
    splits = ["train"] * n_train + ["test"]
    assert_rows_equal(
        result,
        [
            (n, make_timestamp(hour), make_timestamp(4), splits[n])
            for n, hour in enumerate(hours)
        ],
    )


def test_stream_drop_resent(run):
    original = at(pm25="20.5", co2="NaN", humidity=None, temperature="0")
    reformatted = original | {
        "time": "2024-03-01 10:00:00",
        "pm25": " 20,5",
        "temperature": "-0",
    }
    feed = [
        (2, reformatted),
        (1, original),
        (1, reformatted),
        (2, at(pm25=21)),
        (2, at("01:00")),
    ]
    result = run("stream_drop_resent", feed=feed)
    assert_rows_equal(result["record_id", "delivery_no"], [(1, 1), (3, 2), (4, 2)])
