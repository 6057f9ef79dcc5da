"""Test statistics against hand-computed values and approximations against exact results."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, frame, sql, collect_tuples
from tests.messy_tables import reading
from tunnelair.analysis import index, timeline
from tunnelair.analysis.index import BaselineStats
from tunnelair.sources import tables
from tunnelair.sources.readings import prepare_readings
from tunnelair.sources.schemas import READINGS_SCHEMA


@pytest.fixture(params=["large_tables", "messy_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_prepared_readings(spark, values):
    return prepare_readings(
        frame(spark, [reading(n, **v) for n, v in enumerate(values)], READINGS_SCHEMA)
    )


def sorted_values(data_dir, query):
    return {
        key: np.sort(values) for key, values in collect_tuples(sql(data_dir, query))
    }


def assert_quantile(values, quantile, estimate):
    """Assert that the estimate occurs in `values` with a rank error of at most 0.1% plus one row."""
    min_rank = np.searchsorted(values, estimate) + 1
    max_rank = np.searchsorted(values, estimate, "right")
    tolerance = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_pollution_index_is_invariant_to_unit_conversion(spark, messy_tables):
    readings_df = prepare_readings(tables.readings(spark, messy_tables))
    converted_df = readings_df.withColumns(
        {"co2": F.col("co2") * 1.8 + 1e6, "noise": F.col("noise") / 10}
    )
    expected = collect_tuples(
        index.with_pollution_index(readings_df, BaselineStats.of(readings_df))
    )
    assert_rows_equal(
        index.with_pollution_index(converted_df, BaselineStats.of(converted_df)),
        expected,
    )


def test_episode_spans_midnight_but_ends_at_missing_hour(spark):
    times = ["01/03/2024 23:59", "02/03/2024 00:00", "02/03/2024 02:00"]
    episodes = timeline.find_high_pollution_episodes(
        make_prepared_readings(spark, [{"time": t, "pm25": 60.0} for t in times])
    )
    expected = [(datetime(2024, 3, 1, 23), 2), (datetime(2024, 3, 2, 2), 1)]
    assert_rows_equal(episodes.select("start_time", "n_hours"), expected)
