"""Generate small synthetic input tables with malformed and edge-case values for the tests."""

import csv
import io
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tunnelair.sources.schemas import (
    DECIMAL_FIELDS,
    EXPORT_LINES_SCHEMA,
    FIELDS,
    NUMBERED_FEED_SCHEMA,
    READINGS_SCHEMA,
    TEXT_SCHEMA,
)

SCHEMAS = {
    "readings": to_arrow_schema(READINGS_SCHEMA),
    "readings_raw": to_arrow_schema(TEXT_SCHEMA),
    "readings_feed": to_arrow_schema(NUMBERED_FEED_SCHEMA),
    "export_lines": to_arrow_schema(EXPORT_LINES_SCHEMA),
}

HUB, STUCK = "ST_017", "ST_009"
LINES = {
    HUB: [f"L{n}" for n in range(1, 9)],
    **{f"ST_{n:03}": ["L1"] for n in range(1, 13)},
    **{f"ST_{n:03}": ["L2", "L3"] for n in (20, 21, 22)},
    **{f"ST_{n:03}": [f"L{n}", f"L{n + 1}"] for n in (34, 31, 35, 30, 33, 32)},
    "ST_7": ["L2", "l2"],
    "ST_999999999999999999": ["L8"],
    "ST_050": ["L50"],
}
INVALID_STATIONS = [
    None,
    "",
    "  ",
    "DEPOT",
    "ST_",
    "st_001",
    "ST_001 ",
    "ST_001\n",
    "ST_١",
    "ST_" + "1" * 19,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    " ",
    "timestamp",
    "####",
    "31/02/2024 10:00",
    "7/3/2024 9:05",
    "01/04/2024 24:00",
    " 01/04/2024 10:00",
    "01/04/2024 10:00\n",
    "2024-04-01 10:00",
    "2024-04-01T10:00:00",
    "2024-04-01 10:00:60",
    "01/04/0000 10:00",
    "29/02/2023 10:00",
    "01/04/2024 10:00:00",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "  ",
    " 12,5 ",
    "1e3",
    "4.25E+1",
    "+18.5",
    ".8",
    "5.",
    "1.234,5",
    "NaN",
    "Infinity",
    "-Infinity",
    "0",
    "-1",
    "1000",
    "999,9",
    "n/a",
    "\t12",
    "12\n",
    "١٢",
    ".",
    "1e",
    "1 2",
]
EDGE_CASE_COUNTS = [
    None,
    "",
    " 7 ",
    "64.7",
    "-3.9",
    "+5",
    "87,0",
    "1 204",
    "2147483647",
    "2147483648",
    "1e2",
]
EDGE_CASE_LABELS = [
    None,
    "",
    " ",
    " holiday ",
    "Holiday",
    "none ",
    'a, "b"',
    "two\nlines",
    "back\\",
    "換気",
    "😀",
    "～",
]


def reading(
    reading_id,
    station="ST_001",
    line="L1",
    time="01/03/2024 10:00",
    pm25=20.0,
    **overrides,
):
    """Build a typed reading, using valid defaults for any fields not given."""
    row = {
        "reading_id": reading_id,
        "timestamp": time,
        "station": station,
        "line": line,
    }
    row |= {
        "co2": 500.0,
        "pm25": pm25,
        "noise_db": 60.0,
        "humidity": 50.0,
        "temperature": 15.0,
    }
    return (
        row
        | {"weather": "clear", "passenger_traffic": 100, "event": "none"}
        | overrides
    )


def make_raw_reading(**overrides):
    """Build a reading with raw string values and no ID."""
    row = reading(None, **overrides)
    return {name: None if row[name] is None else str(row[name]) for name in FIELDS}


def write_tables(output_dir, **rows_by_table) -> str:
    """Write the four input tables; those not given are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)
    return str(output_dir)


def write_messy_tables(output_dir) -> str:
    rng = random.Random(7)
    history_start = datetime(2024, 3, 22)
    feed_start = datetime(2024, 3, 30, 22)
    readings = [
        _generate_typed_reading(rng, history_start, 14 * 24 * 60) for _ in range(3000)
    ]
    readings += readings[:40] + [dict.fromkeys(FIELDS)]
    raw_rows = [
        _generate_raw_reading(rng, history_start, 14 * 24 * 60) for _ in range(900)
    ]
    feed = [
        _generate_raw_reading(
            rng, feed_start + timedelta(hours=2 * i - rng.choice([0] * 8 + [1, 5])), 120
        )
        | {"delivery_no": delivery_no}
        for i, delivery_no in enumerate((-1, 2, 3, 10))
        for _ in range(200)
    ]
    return write_tables(
        output_dir,
        readings=_assign_ids(rng, readings, "reading_id"),
        readings_raw=raw_rows + raw_rows[:30] + [dict.fromkeys(FIELDS)],
        readings_feed=_assign_ids(rng, feed + feed[::40], "record_id"),
        export_lines=_generate_export_lines(rng, raw_rows),
    )


def write_extreme_tables(output_dir) -> str:
    """Write tables with timestamps from year 1 to 9999, constant measures and many duplicates."""
    times = [
        "01/01/0001 00:00",
        "10/10/1582 12:00",
        "01/01/1900 00:09",
        "1969-12-31 23:59:59",
        "01/01/1970 00:00",
        "31/03/2024 02:30",
        "27/10/2024 02:30",
        "30/12/9999 23:59",
    ]
    values = [
        {"station": station, "time": time, "pm25": 55.0 + 2 * i}
        for station in ("ST_0", "ST_001")
        for i, time in enumerate(times)
    ]
    values += [{"station": HUB, "pm25": 70.1}] * 40
    raw_rows = [make_raw_reading(**overrides) for overrides in values]
    return write_tables(
        output_dir,
        readings=[
            reading(reading_id, **overrides)
            for reading_id, overrides in enumerate(values)
        ],
        readings_raw=raw_rows,
        readings_feed=[
            row | {"record_id": n, "delivery_no": n % 2}
            for n, row in enumerate(raw_rows)
        ],
    )


def _assign_ids(rng, rows, id_column):
    ids = rng.sample(range(-100, 10 * len(rows)), len(rows))
    return [row | {id_column: row_id} for row, row_id in zip(rows, ids)]


def _generate_base_reading(rng, start, span_minutes):
    station = HUB if rng.random() < 1 / 3 else rng.choice(list(LINES))
    time = start + timedelta(
        minutes=rng.randrange(0, span_minutes, rng.choice([1, 30, 60]))
    )
    day_first = time.strftime("%d/%m/%Y %H:%M")
    iso = str(time.replace(second=rng.choice([0, 59])))
    pm25_level = (
        20 + 12 * (time.day % 4) * (len(LINES[station]) % 2) + rng.expovariate(1 / 14)
    )
    row = reading(
        None,
        station,
        rng.choice(LINES[station]),
        rng.choice([day_first, day_first, iso]),
        pm25=0.1 if station == STUCK else round(pm25_level, 1),
        co2=round(400 + 5 * pm25_level + rng.gauss(0, 20), 1),
        noise_db=round(rng.gauss(60, 5), 1),
        humidity=round(rng.uniform(30, 90), 1),
        temperature=float(rng.randrange(-5, 45, 5)),
        weather=rng.choice(["clear", "rain", "fog"]),
        passenger_traffic=rng.randrange(900),
        event=rng.choice(["none"] * 5 + ["holiday", "market"]),
    )
    del row["reading_id"]
    edge_cases = {
        "timestamp": INVALID_TIMESTAMPS,
        "station": INVALID_STATIONS,
        "line": [None, "", "L1 "],
    }
    return _inject_edge_cases(
        rng,
        row,
        edge_cases | {"weather": EDGE_CASE_LABELS, "event": EDGE_CASE_LABELS},
        0.03,
    )


def _generate_typed_reading(rng, start, span_minutes):
    edge_cases = dict.fromkeys(DECIMAL_FIELDS, [None, math.nan, math.inf, -math.inf])
    edge_cases["passenger_traffic"] = [None]
    row = _inject_edge_cases(
        rng, _generate_base_reading(rng, start, span_minutes), edge_cases, 0.02
    )
    boundary_values = {"pm25": [0.0, -1.0, 25.0, 60.0]}
    return (
        row
        if row["station"] == STUCK
        else _inject_edge_cases(rng, row, boundary_values, 0.03)
    )


def _generate_raw_reading(rng, start, span_minutes):
    row = {
        k: v if v is None else str(v)
        for k, v in _generate_base_reading(rng, start, span_minutes).items()
    }
    edge_cases = dict.fromkeys(DECIMAL_FIELDS, EDGE_CASE_NUMBERS) | {
        "passenger_traffic": EDGE_CASE_COUNTS
    }
    return _inject_edge_cases(rng, row, edge_cases, 0.08)


def _inject_edge_cases(rng, row, edge_cases, probability):
    return row | {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < probability
    }


def _generate_export_lines(rng, raw_rows):
    def to_csv_line(values):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ")

    header = to_csv_line(FIELDS)
    well_formed_row = make_raw_reading(
        time="2024-03-01 10:00:00", co2=2**31, pm25=" 7", event=None
    )
    files = {
        1: [to_csv_line(row.values()) for row in raw_rows]
        + ["", "  ", header, "logger restarted", "," * 10],
        2: [
            to_csv_line([*row.values(), "x", None][: rng.randrange(2, 14)])
            for row in raw_rows[:60]
        ],
        3: [to_csv_line(well_formed_row.values())],
        4: ["too,short", "a" + ",1" * 30000],
        5: [],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in files.items()
        for line_no, text in enumerate([header, *lines], 1)
    ]
