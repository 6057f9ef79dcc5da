"""Test that results and counts stay exact when completed tasks are recomputed."""

import pytest

from tests.helpers import (
    QUERIES,
    assert_rows_equal,
    assert_tables_equal,
    run_reference_query,
    losing_executors,
    collect_tuples,
)
from tunnelair.learning import features
from tunnelair.learning.models import FOREST, EnsembleConfig, train
from tunnelair.sources import tables
from tunnelair.workspace import materialize

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16k"}


@pytest.mark.parametrize(
    "name", ["lag_features", "station_stats", "stream_high_sessions"]
)
def test_split_groups_and_streams_match_reference_after_executor_loss(
    spark, messy_tables, cluster_like, name
):
    with losing_executors(spark):
        result = QUERIES[name](spark, messy_tables).toArrow()
    assert_tables_equal(result, run_reference_query(messy_tables, name))


def test_training_is_unaffected_by_executor_loss(spark, medium_tables):
    examples = materialize(
        features.build_examples(tables.readings(spark, medium_tables))
    )

    def train_and_predict():
        model = train(examples, EnsembleConfig(FOREST, n_trees=3, depth=3))
        return collect_tuples(
            model.predict(examples).select("reading_id", "prediction")
        )

    with losing_executors(spark):
        recovered_rows = train_and_predict()
    assert_rows_equal(recovered_rows, train_and_predict())
