"""Helpers for running queries and their reference SQL, and comparing the results."""

import math
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunnelair import settings
from tunnelair.catalog import all_queries
from tunnelair.definitions import sql_definitions, with_shared_views

TABLES = ("readings", "readings_raw", "readings_feed", "export_lines")
DEFINITIONS = sql_definitions()
QUERIES = all_queries()

# This time zone has a DST gap on 31 March 2024, within the date range of the readings.
CLUSTER_LIKE_CONF = {
    settings.BLOCK_ROWS_KEY: "4",
    settings.BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Europe/Paris",
}


@contextmanager
def configured(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def losing_executors(spark):
    """Simulate losing the host and its shuffle output, once per shuffle that has map output."""
    context = spark._jsc.sc()
    tracker = context.env().mapOutputTracker()
    host = context.env().blockManager().blockManagerId().host()
    first_id = context.newShuffleId() + 1
    lost_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        latest_id = first_id
        while not stop_event.wait(0.002):
            for shuffle_id in (
                set(range(max(first_id, latest_id - 4), latest_id + 8)) - lost_ids
            ):
                if tracker.getNumAvailableOutputs(shuffle_id):
                    context.dagScheduler().workerRemoved(
                        "worker", host, "lost for the test"
                    )
                    lost_ids.add(shuffle_id)
                    latest_id = max(latest_id, shuffle_id)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert lost_ids, "No shuffle output was lost"


@contextmanager
def started_queries(spark, data_dir, names):
    """Submit the queries and yield a mapping from query name to a future of its Arrow table.

    Queries run concurrently because a single query on small tables leaves cores idle.
    """

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def frame(spark, rows, schema):
    """Create a DataFrame from tuples or dicts, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _run_duckdb_query(data_dir, statement) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(statement).to_arrow_table()


def sql(data_dir, statement) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables and the library's shared views."""
    return _run_duckdb_query(data_dir, with_shared_views(statement))


def run_reference_query(data_dir, query_name) -> pa.Table:
    return _run_duckdb_query(data_dir, DEFINITIONS[query_name])


def collect_tuples(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. Floats may differ by `tolerance`."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_tables_equal(actual, expected: pa.Table, tolerance=1e-9):
    """Assert that the column names, types and rows match."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows_equal(
        _cast_timestamps_to_string(actual),
        collect_tuples(_cast_timestamps_to_string(expected)),
        tolerance,
    )


def assert_schema(table: pa.Table, expected_ddl: str):
    """Assert that the column names and types match `expected_ddl`."""
    assert _columns(table) == _columns(
        to_arrow_schema(StructType.fromDDL(expected_ddl)).empty_table()
    )


def count_jobs(spark, action) -> int:
    """Return the number of Spark jobs triggered by `action`."""
    context = spark.sparkContext
    job_group_id = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return len(context.statusTracker().getJobIdsForGroup(job_group_id))


def executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def _cast_timestamps_to_string(table):
    """Cast timestamps to strings, since `datetime` cannot represent window starts before year 1."""
    fields = [
        f.with_type(pa.string()) if f.type == pa.timestamp("us") else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _columns(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]


def _values_equal(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
