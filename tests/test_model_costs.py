"""Tests for the per-row cost of training and scoring, using synthetic data."""

import random
from datetime import datetime, timedelta
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    configured,
    executed_plan,
    frame,
    collect_tuples,
)
from tests.messy_tables import reading
from tunnelair import settings, workspace
from tunnelair.functions.draws import deterministic_uniform
from tunnelair.learning import applications, features, growth, models, splits
from tunnelair.learning.growth import BinnedFeature
from tunnelair.learning.models import BOOSTED, FOREST, EnsembleConfig, train
from tunnelair.learning.trees import Tree
from tunnelair.learning.vocabulary import Vocabulary
from tunnelair.sources.readings import prepare_readings
from tunnelair.sources.schemas import DECIMAL_FIELDS, FIELDS, READINGS_SCHEMA
from tunnelair.workspace import materialize

SPARSE_CONF = {settings.DENSE_TREE_CELLS_KEY: "0"}
CANDIDATE_ENSEMBLES = [
    EnsembleConfig(FOREST, n_trees=2, depth=2),
    EnsembleConfig(BOOSTED, n_trees=1, depth=2),
]


def make_examples(spark, rows):
    return materialize(features.build_examples(frame(spark, rows, READINGS_SCHEMA)))


@pytest.fixture(scope="module")
def examples(spark):
    """Examples for 200 stations, where odd-numbered stations have high PM2.5."""
    rng = random.Random(1)
    stations = [rng.randrange(200) for _ in range(3000)]
    rows = [
        reading(n, f"ST_{s}", pm25=10.0 + 80 * (s % 2)) for n, s in enumerate(stations)
    ]
    return splits.random_split(make_examples(spark, rows))


def spy_on(target, name):
    return mock.patch.object(
        target, name, autospec=True, side_effect=getattr(target, name)
    )


def test_combined_columns_produce_same_histograms_in_fewer_passes():
    rng = np.random.default_rng(1)
    bin_counts = (2, 7, 24, 3, 500)
    binned_features = [
        BinnedFeature(str(n_bins), 2 * n_bins, n_bins == 500) for n_bins in bin_counts
    ]
    columns = [
        (2 * np.arange(n_bins), rng.integers(n_bins, size=20_000))
        for n_bins in bin_counts
    ]
    block = (columns, None, rng.integers(100, size=20_000).astype(float))
    combined = growth._combine_columns(block)
    assert len({id(codes) for _, codes in combined[0]}) == 3
    builder = growth._TreeBuilder(binned_features[:-1], 4, None)
    for _ in range(4):
        leaves = list(builder.open)
        level_broadcast = SimpleNamespace(value=[(builder.tree(), None, builder.open)])
        expected = dict(
            growth._build_histograms(binned_features, level_broadcast, 0, [block])
        )
        assert (
            dict(
                growth._build_histograms(
                    binned_features, level_broadcast, 0, [combined]
                )
            )
            == expected
        )
        for key, leaf in enumerate(leaves):
            builder.settle(
                leaf, *growth._find_best_split(binned_features, [expected[key]])
            )


def test_sixteen_features_are_losslessly_packed_into_two_words_for_shuffle(spark):
    bin_counts = [128] * 12 + [1_000_001, 4097, 1, 2]
    binned_features = [
        BinnedFeature(f"input{n}", n_bins, n >= 12)
        for n, n_bins in enumerate(bin_counts)
    ]
    rng = random.Random(2)
    binned_rows = [
        [n_bins - 1 for n_bins in bin_counts],
        *([*map(rng.randrange, bin_counts)] for _ in range(50)),
    ]
    column_names = [
        "reading_id",
        "timestamp",
        "pm25",
        *(feature.name for feature in binned_features),
    ]
    schema = ", ".join(f"{name} int" for name in column_names)
    df = frame(spark, [(n, n, n, *row) for n, row in enumerate(binned_rows)], schema)
    assert (
        len(
            growth.partition_by_label(df, 51, binned_features)
            .drop("input12", "pm25", "lot")
            .columns
        )
        == 2
    )
    with growth.TreeTrainer.on(df, 51, binned_features) as trainer:
        [(columns, _, _)] = trainer.blocks.collect()
    assert (
        np.transpose([bins[codes] for bins, codes in columns]).tolist() == binned_rows
    )


@pytest.mark.parametrize("n_rows", [10, 5000])
@pytest.mark.parametrize(
    "left", [range(0), range(256), range(1000), range(0, 1000, 3)], ids=str
)
def test_split_is_evaluated_per_row_or_per_bin_whichever_is_fewer(n_rows, left):
    bins = np.arange(1000)
    codes = np.random.default_rng(1).integers(1000, size=n_rows)
    builder = growth._TreeBuilder([BinnedFeature("station_idx", 1000, True)], 1, None)
    left_bitmask = np.packbits(np.isin(bins, left), bitorder="little").tobytes()
    builder.settle(0, 0.0, (1.0, 0, left_bitmask, [0.0, 0.0]))
    leaves = np.zeros(n_rows, int)
    with spy_on(Tree, "goes_left") as goes_left_spy:
        for leaf, row_indices in growth._rows_by_leaf(
            builder.tree(), [(bins, codes)], np.arange(n_rows)
        ):
            leaves[row_indices] = leaf
    assert leaves.tolist() == np.where(np.isin(codes, left), 1, 2).tolist()
    assert len(goes_left_spy.call_args.args[-1]) == min(n_rows, 1000)


def test_large_input_has_multiple_blocks_per_partition(spark):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(1000 * n_cores).selectExpr(
        "id AS reading_id", "0 AS timestamp", "double(id) AS pm25", "id % 24 AS hour"
    )
    with growth.TreeTrainer.on(
        df, n_cores * 2_000_000, [BinnedFeature("hour", 24, False)]
    ) as trainer:
        partitions = trainer.blocks.glom().collect()
    assert [len(blocks) for blocks in partitions] == [2] * n_cores
    labels = np.concatenate(
        [targets for blocks in partitions for _, _, targets in blocks]
    )
    assert sorted(labels) == list(range(1000 * n_cores))


def make_feed(spark, rows):
    string_cols = [F.col(name).cast("string") for name in FIELDS]
    typed_df = frame(spark, rows, READINGS_SCHEMA)
    return materialize(
        typed_df.select(F.col("reading_id").alias("record_id"), *string_cols)
    )


def test_each_feed_measure_is_parsed_once_per_row(spark):
    rows = [
        reading(n, "ST_1", co2=co2) for n, co2 in enumerate([400.0, None, float("nan")])
    ]
    scorable_df = features.get_scorable_rows(make_feed(spark, rows))
    assert collect_tuples(scorable_df.select("record_id", "co2")) == [(0, 400.0)]
    plan = scorable_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("|NaN)") == len(DECIMAL_FIELDS)


def test_scoring_udf_receives_bit_packed_features_with_station_preserved(
    spark, examples
):
    with configured(spark, SPARSE_CONF):
        scored_df = (
            train(examples, CANDIDATE_ENSEMBLES[1])
            .predict(examples)
            .select("pm25", "prediction")
        )
    assert set(collect_tuples(scored_df)) == {(10.0, 10.0), (90.0, 90.0)}
    [udf_node] = [
        line
        for line in executed_plan(scored_df).splitlines()
        if "ArrowEvalPython" in line
    ]
    assert "shiftleft" in udf_node and "array(" not in udf_node


def test_history_is_pruned_before_computing_lags_for_new_rows(spark):
    def make_row(reading_id, station, minute):
        time = datetime(2024, 3, 1) + timedelta(minutes=minute)
        return reading(
            reading_id, station, time=f"{time:%d/%m/%Y %H:%M}", pm25=float(reading_id)
        )

    stations = ["ST_1", "ST_2", "ST_3"]
    history_df = make_examples(
        spark, [make_row(n, stations[n // 100], n % 100 // 4) for n in range(300)]
    )
    new_rows = [
        make_row(501, "ST_1", 30),
        make_row(502, "ST_2", 23),
        make_row(503, "ST_2", 40),
        make_row(504, "ST_4", 0),
    ]
    with spy_on(features, "with_lags") as with_lags_spy:
        lagged_df = features.build_feed_examples(history_df, make_feed(spark, new_rows))
    expected = [
        (501, 99.0, 98.0),
        (502, 195.0, 194.0),
        (503, 199.0, 198.0),
        (504, 0.0, 0.0),
    ]
    assert_rows_equal(lagged_df.select("record_id", *features.LAGS), expected)
    assert with_lags_spy.call_args.args[0].filter("NOT is_new").count() == 12


@pytest.mark.parametrize("n_ids, n_scans", [(5000, 1), (3, 2)])
def test_bin_edge_sampling_prefilters_and_rescans_only_if_sample_is_too_small(
    spark, n_ids, n_scans
):
    df = spark.range(5000).selectExpr(
        f"id % {n_ids} AS reading_id", "id AS timestamp", "id"
    )
    expected = (
        df.orderBy(deterministic_uniform("reading_id", "bins"), "timestamp")
        .select("id")
        .take(50)
    )
    with mock.patch.object(models, "_EDGE_SAMPLE_ROWS", 50), spy_on(
        type(df), "orderBy"
    ) as order_by_spy:
        assert models._sample_for_bin_edges(df, ["id"], 5000) == expected
    assert order_by_spy.call_count == n_scans
    assert order_by_spy.call_args_list[0].args[0].count() < 150


@pytest.fixture(scope="module")
def gappy(spark):
    """20 stations, with high PM2.5 at odd-numbered ones. Only readings 0-19 should be imputed."""
    missing_values = [None, float("nan"), float("inf")]
    rows = [reading(n, f"ST_{n}", pm25=missing_values[n % 3]) for n in range(20)]
    rows += [
        reading(n, f"ST_{n % 20}", pm25=10.0 + 80 * (n % 2)) for n in range(20, 1000)
    ]
    rows += [reading(n, None, pm25=500.0 if n % 2 else None) for n in range(1000, 1020)]
    rows += [
        reading(n, "ST_1", time="31/02/2024 08:00", pm25=500.0)
        for n in range(1020, 1040)
    ]
    return prepare_readings(materialize(frame(spark, rows, READINGS_SCHEMA)))


ONE_TREE = EnsembleConfig(FOREST, n_trees=1, depth=2)
FILLED = [(n, 10.0 + 80 * (n % 2), 1.0) for n in range(20)]


@pytest.mark.parametrize("values", [{}, SPARSE_CONF], ids=["dense", "sparse"])
def test_imputation_does_not_materialize_a_copy_of_the_readings(spark, gappy, values):
    with configured(spark, values), spy_on(workspace, "Stored") as stored_spy:
        imputed_df = applications.impute_pm25(gappy, ONE_TREE)
    assert_rows_equal(
        imputed_df.select("reading_id", "pm25_estimate", "holdout_r2"), FILLED
    )
    assert max(call.args[1] for call in stored_spy.call_args_list) < 50


def test_imputation_works_when_stations_exceed_broadcast_threshold(spark, gappy):
    with configured(spark, SPARSE_CONF | {settings.BROADCAST_BYTES_KEY: "200"}):
        imputed_df = applications.impute_pm25(gappy, ONE_TREE)
    assert_rows_equal(
        imputed_df.select("reading_id", "pm25_estimate", "holdout_r2"), FILLED
    )


def test_training_row_and_label_counts_reuse_station_means_aggregation(gappy):
    with spy_on(applications, "train") as train_spy, spy_on(
        type(gappy), "count"
    ) as count_spy:
        applications.impute_pm25(gappy, ONE_TREE)
    train_df, *_, train_stats = train_spy.call_args.args
    assert not any(call.args[0] is train_df for call in count_spy.call_args_list)
    assert train_stats.n_rows == train_df.count()
    expected = collect_tuples(Vocabulary.learn(train_df).table)
    assert_rows_equal(
        Vocabulary.learn(train_df.limit(0), train_stats.labels).table, expected
    )


@pytest.mark.parametrize("sample", [None, 0x9E3779B1], ids=["all_rows", "bootstrap"])
def test_chunked_tree_traversal_matches_whole_block_histograms(sample):
    rng, n_rows = np.random.default_rng(1), 150_000
    binned_features = [
        BinnedFeature(str(n_bins), n_bins, n_bins == 500)
        for n_bins in (2, 24, 128, 500)
    ]
    feature_codes = [
        rng.integers(feature.n_bins, size=n_rows) for feature in binned_features
    ]
    feature_codes[2].sort()
    columns = [
        (np.arange(feature.n_bins), codes)
        for feature, codes in zip(binned_features, feature_codes)
    ]
    row_seeds = rng.integers(1 << 32, size=n_rows, dtype=np.uint32)
    block = (
        columns,
        row_seeds,
        feature_codes[2] + feature_codes[3] % 40 + rng.random(n_rows),
    )
    block = block if sample else growth._combine_columns(block)
    builder = growth._TreeBuilder(binned_features, 4, sample)
    for _ in range(4):
        leaves = list(builder.open)
        level_broadcast = SimpleNamespace(
            value=[(builder.tree(), sample, builder.open)]
        )
        with spy_on(growth, "_rows_by_leaf") as rows_by_leaf_spy:
            histograms = sorted(
                growth._build_histograms(binned_features, level_broadcast, 0, [block])
            )
        assert (
            max(len(call.args[2]) for call in rows_by_leaf_spy.call_args_list)
            < n_rows / 2
        )
        with mock.patch.object(growth, "_MIN_SLAB_ROWS", n_rows):
            assert histograms == sorted(
                growth._build_histograms(binned_features, level_broadcast, 0, [block])
            )
        for key, histogram in histograms:
            builder.settle(
                leaves[key], *growth._find_best_split(binned_features, [histogram])
            )


def test_packing_batches_by_row_count_and_preserves_session_byte_limit(spark):
    df = spark.range(1000).selectExpr(
        "id AS reading_id", "0 AS timestamp", "double(id) AS pm25", "id % 24 AS hour"
    )
    max_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_pack = growth._pack
    n_batches = spark.sparkContext.accumulator(0)

    def count_and_pack(binned_features, batches):
        batches = list(batches)
        n_batches.add(len(batches))
        return original_pack(binned_features, batches)

    with configured(spark, {max_bytes_key: "1000"}), mock.patch.object(
        growth, "_pack", count_and_pack
    ):
        with growth.TreeTrainer.on(df, 1000, [BinnedFeature("hour", 24, False)]):
            assert spark.conf.get(max_bytes_key) == "1000"
    assert n_batches.value == 1
