"""Tests for tree training with sparse histograms, using synthetic data."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    configured,
    frame,
    losing_executors,
    collect_tuples,
)
from tests.messy_tables import reading
from tunnelair import settings
from tunnelair.learning import features, growth
from tunnelair.learning.growth import BinnedFeature
from tunnelair.learning.models import BOOSTED, EnsembleConfig, train
from tunnelair.sources.schemas import READINGS_SCHEMA
from tunnelair.workspace import materialize

SPARSE_CONF = {settings.DENSE_TREE_CELLS_KEY: "0", settings.BLOCK_ROWS_KEY: "1000"}


@pytest.fixture(scope="module")
def examples(spark):
    """Training examples for 300 stations, each with its own PM2.5 intercept and CO2 slope."""
    rng, rows = random.Random(3), []
    coefficients = [(rng.uniform(10, 90), rng.uniform(0, 2)) for _ in range(300)]
    for n in range(3600):
        (intercept, slope), co2 = coefficients[n % 300], float(rng.randrange(40))
        pm25 = intercept + slope * co2 + rng.random()
        rows.append(reading(n, f"ST_{n % 300}", pm25=pm25, co2=co2))
    return materialize(features.build_examples(frame(spark, rows, READINGS_SCHEMA)))


def grown(examples, *train_args):
    with configured(examples.sparkSession, SPARSE_CONF):
        model = train(examples, *train_args)
    assert model.grown
    return model


def predictions(model, df):
    return collect_tuples(model.predict(df).select("reading_id", "prediction"))


def test_boosted_trees_match_mllib(examples):
    config = EnsembleConfig(BOOSTED, n_trees=4, depth=3)
    mllib_model = train(examples, config)
    sparse_model = grown(examples, config)
    assert not mllib_model.grown
    assert sparse_model.importances() == pytest.approx(mllib_model.importances())
    for df in (examples, examples.withColumn("station_id", F.lit("new"))):
        assert_rows_equal(predictions(sparse_model, df), predictions(mllib_model, df))


def test_large_network_uses_sparse_training_with_one_bin_per_station(spark):
    rng = random.Random(4)
    rows = [reading(n, f"ST_{n}", pm25=rng.choice([10.0, 90.0])) for n in range(25_000)]
    train_df = materialize(features.build_examples(frame(spark, rows, READINGS_SCHEMA)))
    model = train(train_df, EnsembleConfig(BOOSTED, n_trees=1, depth=3))
    [tree] = model.grown.members
    assert len(tree.value) == 3
    assert model.predict(train_df).where("prediction != pm25").isEmpty()


def test_task_emits_only_non_empty_bins():
    binned_features = [BinnedFeature("station_idx", 1_000_000, True)]
    builder = growth._TreeBuilder(binned_features, 1, None)
    level_broadcast = SimpleNamespace(value=[(builder.tree(), None, builder.open)])
    block = (
        [(np.array([7, 999_999]), np.array([0, 1, 1]))],
        None,
        np.array([1.0, 2.0, 4.0]),
    )
    [(_, (_, cells, totals))] = growth._build_histograms(
        binned_features, level_broadcast, 0, [block]
    )
    assert np.frombuffer(cells, np.int32).tolist() == [7, 999_999]
    assert np.frombuffer(totals, complex).tolist() == [1 + 1j, 2 + 6j]


def test_partitioning_splits_hot_station_but_not_small_stations(spark):
    station_col = (
        F.when(F.col("id") % 2 == 0, 0)
        .otherwise(F.col("id") % 20_000)
        .alias("station_idx")
    )
    constant_cols = F.lit(0).alias("timestamp"), F.lit(1.0).alias("pm25")
    df = spark.range(100_000).select(
        F.col("id").alias("reading_id"), station_col, *constant_cols
    )
    partitioned_df = growth.partition_by_label(
        df, 8_000_000, [BinnedFeature("station_idx", 20_001, True)]
    )
    assignments = (
        partitioned_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    )
    assert (
        len(assignments) == 100_000 and assignments.task.value_counts().max() < 25_000
    )
    assert (
        assignments.query("station_idx > 10000")
        .groupby("station_idx")
        .task.nunique()
        .max()
        == 1
    )


def test_training_is_unaffected_by_row_order_and_executor_loss(spark, examples):
    config = EnsembleConfig(BOOSTED, n_trees=3, depth=2)
    with losing_executors(spark):
        recovered_model = grown(examples.orderBy("co2"), config)
    assert_rows_equal(
        predictions(recovered_model, examples),
        predictions(grown(examples, config), examples),
    )
