"""Tests that generic operators match plain Python and keep partitions balanced under key skew."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    configured,
    executed_plan,
    frame,
    collect_tuples,
)
from tunnelair import settings
from tunnelair.operators import ordering, skew
from tunnelair.operators.components import with_component
from tunnelair.operators.fixpoint import settle
from tunnelair.operators.intervals import with_run_start
from tunnelair.operators.lookup import LookupTable
from tunnelair.operators.ordering import Ordering, with_rank
from tunnelair.operators.rolling import with_rolling_24h_totals
from tunnelair.operators.skew import SkewedGroups

KEYS = ["hot"] * 5 + [None] * 3 + ["", "a", "b"]
MIDNIGHT = datetime(2024, 3, 30)


def make_skewed_rows(n_rows=400):
    """Generate (key, place, value) rows skewed toward one hot key and the null key."""
    rng = random.Random(3)
    positions = rng.sample(range(10 * n_rows), n_rows)
    return [
        (rng.choice(KEYS), position, rng.randrange(-50, 50)) for position in positions
    ] + [("z", -1, 7)]


def make_keyed_df(spark, rows):
    return frame(spark, rows, "key string, place bigint, value bigint")


@pytest.fixture
def hot_rows(spark):
    """Yield 90,000 rows, a third sharing one key and time, with shuffle partitions fixed at 32."""
    conf = {
        settings.BLOCK_ROWS_KEY: "500",
        settings.BROADCAST_BYTES_KEY: "0",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, conf):
        yield spark.range(90_000).selectExpr(
            "id",
            "if(id % 3 = 0, -1, id % 1000) AS key",
            "if(id % 3 = 0, 0, id) AS time",
        )


def largest_task_share(df):
    """Return the fraction of rows in the largest partition. Hashing prevents column pruning."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    sizes = [size for _, size, _ in collect_tuples(partition_stats_df)]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "how, expected",
    [
        (
            ordering.SUM,
            lambda preceding, current, following: sum(preceding)
            + current
            + sum(following),
        ),
        (
            ordering.MIN,
            lambda preceding, current, following: min(
                *preceding, current, *following, current
            ),
        ),
        (
            ordering.SUM_OF_OTHERS,
            lambda preceding, current, following: sum(preceding) + sum(following),
        ),
        (ordering.SUM_BEFORE, lambda preceding, current, following: sum(preceding)),
        (
            ordering.MAX_BEFORE,
            lambda preceding, current, following: max(preceding, default=None),
        ),
    ],
    ids=["sum", "min", "sum_of_others", "sum_before", "max_before"],
)
def test_window_aggregations(spark, either_scale, how, expected):
    rows = make_skewed_rows()
    df = make_keyed_df(spark, rows)
    result_df = Ordering.of(df, ["key"], ["place"]).accumulate(
        df, how, result=F.col("value")
    )

    def compute_expected(key, position, value):
        preceding = [v for k, p, v in rows if k == key and p < position]
        following = [v for k, p, v in rows if k == key and p > position]
        return expected(preceding, value, following)

    assert_rows_equal(result_df, [(*row, compute_expected(*row)) for row in rows])


@pytest.mark.parametrize("block_rows", [2, 5, 64, 100_000])
def test_lags_are_correct_across_block_boundaries(spark, block_rows):
    rows = make_skewed_rows(2000)
    df = make_keyed_df(spark, rows)
    expected, lags_by_key = [], {}
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        lags = lags_by_key.get(key, (0, 0))
        expected.append((key, position, value, *lags))
        lags_by_key[key] = (value, lags[0])
    with configured(spark, {settings.BLOCK_ROWS_KEY: str(block_rows)}):
        window = Ordering.of(df, ["key"], ["place"])
        assert (window.heavy is None) == (block_rows > len(rows))
        assert_rows_equal(window.lag(df, "value", ["one", "two"], 0), expected)


def test_global_rank(spark, either_scale):
    rows = make_skewed_rows()
    ranked_df = with_rank(
        make_keyed_df(spark, rows), "rank", [-F.col("value"), "place"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    assert_rows_equal(
        ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_plain_join(spark, either_scale, how):
    df = make_keyed_df(spark, make_skewed_rows())
    lookup_df = frame(
        spark, [("hot", 1), ("hot", 2), ("", 3), (None, 4)], "key string, found int"
    )
    joined_df = LookupTable.of(lookup_df, ["key"]).join_to(df, how)
    assert_rows_equal(joined_df, collect_tuples(df.join(lookup_df, "key", how)))


def test_lookup_broadcasts_by_measured_bytes_not_by_rows(spark):
    df = make_keyed_df(spark, make_skewed_rows())

    def get_join_plan(text):
        lookup_df = frame(spark, [("hot", text)], "key string, note string")
        return executed_plan(LookupTable.of(lookup_df, ["key"]).join_to(df))

    with configured(spark, {settings.BROADCAST_BYTES_KEY: "1000"}):
        assert "BroadcastHashJoin" in get_join_plan("short")
        assert "BroadcastHashJoin" not in get_join_plan("long" * 1000)


def test_long_sort_keys_produce_fewer_range_boundaries(hot_rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_MARK_BYTES", 500_000)
    short_key_bounds, long_key_bounds = (
        SkewedGroups.find(hot_rows, [], F.lit("x" * n)).most_marks for n in (1, 5000)
    )
    assert short_key_bounds > 1000
    assert long_key_bounds == pytest.approx(100, abs=40)


def test_rolling_24h_totals(spark, either_scale):
    rng = random.Random(5)
    offsets = [
        timedelta(hours=hours, seconds=s)
        for hours in range(0, 96, 2)
        for s in (-1, 0, 1)
    ]
    rows = [
        (row_id, key, MIDNIGHT + rng.choice(offsets), rng.uniform(-5, 100))
        for row_id, key in enumerate(["hot"] * 400 + ["a", "a", "a", "b"])
    ]
    df = frame(spark, rows, "id bigint, key string, time timestamp_ntz, value double")

    def compute_window_totals(key, time):
        values = [
            v
            for _, k, t, v in rows
            if k == key and time - timedelta(days=1) < t <= time
        ]
        return len(values), sum(values)

    result_df = with_rolling_24h_totals(df, "key", "time", "value", "id")
    assert_rows_equal(
        result_df, [(*row, *compute_window_totals(row[1], row[2])) for row in rows]
    )


def test_runs_continue_past_nested_intervals(spark):
    def minute_to_timestamp(minute):
        return MIDNIGHT + timedelta(minutes=minute)

    run_starts = {(0, 50): 0, (5, 6): 0, (51, 52): 0, (54, 55): 54}
    rows = [
        ("a", minute_to_timestamp(start), minute_to_timestamp(end))
        for start, end in run_starts
    ]
    df = frame(spark, rows, "key string, start timestamp_ntz, end timestamp_ntz")
    expected = [
        (*row, minute_to_timestamp(run_start))
        for row, run_start in zip(rows, run_starts.values())
    ]
    assert_rows_equal(
        with_run_start(df, "key", "start", "end", max_gap_seconds=60), expected
    )


def test_connected_components_of_long_path_star_and_random_edges(spark, either_scale):
    rng = random.Random(9)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    components = {vertex: {vertex} for vertex in range(302)}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)

    result_df = with_component(
        spark.range(302), frame(spark, edges, "src bigint, dst bigint")
    )
    assert_rows_equal(
        result_df,
        [(vertex, min(component)) for vertex, component in components.items()],
    )


def test_fixpoint_iterates_until_all_rows_converge(spark):
    def halve(df):
        return df.withColumn("id", F.shiftright("id", 1))

    initial_df = frame(spark, [(1,), (2**40,)], "id bigint")
    assert collect_tuples(settle(initial_df, halve, F.col("id") > 0, n_rows=2)) == [
        (0,),
        (0,),
    ]


def test_only_hot_key_is_skewed_and_its_range_boundaries_are_downsampled(hot_rows):
    skewed_groups = SkewedGroups.find(hot_rows, ["key"])
    non_skewed_df, skewed_df = skewed_groups.separate(hot_rows)
    assert (non_skewed_df.count(), skewed_df.count()) == (60_000, 30_000)
    assert skewed_groups.most_marks < 30_000 * skewed_groups.marks_per_block / 500


def test_windows_distribute_hot_key_across_partitions(hot_rows):
    window = Ordering.of(hot_rows, ["key"], ["time", "id"])
    assert largest_task_share(window.lag(hot_rows, "id", ["before"], 0)) < 0.1
    assert (
        largest_task_share(window.accumulate(hot_rows, ordering.SUM, n=F.lit(1))) < 0.1
    )


def test_global_rank_is_distributed_across_partitions(hot_rows):
    assert largest_task_share(with_rank(hot_rows, "rank", ["time", "id"])) < 0.12


def test_plan_stays_small_with_thousands_of_partitions(spark, hot_rows, capsys):
    with configured(
        spark, {"spark.sql.shuffle.partitions": "4000", settings.BLOCK_ROWS_KEY: "8"}
    ):
        with configured(spark, {"spark.sql.adaptive.enabled": "true"}):
            window = Ordering.of(hot_rows, ["key"], ["id"])
        window.accumulate(hot_rows, ordering.SUM_BEFORE, n=F.lit(1)).explain()
    assert window.heavy.most_marks == 30_000
    assert len(capsys.readouterr().out) < 50_000


def test_lookup_distributes_hot_key_across_partitions(hot_rows):
    counts = LookupTable.of(hot_rows.groupBy("key").count(), ["key"])
    assert largest_task_share(counts.join_to(hot_rows)) < 0.1
