"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from tests.helpers import QUERIES, executed_plan
from tunnelair.sources import tables


@pytest.fixture(scope="module")
def plan_of(spark, small_tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda name: executed_plan(QUERIES[name](spark, small_tables))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_profile_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<pm25:double,event:string>" in plan_of("event_profile")


def test_pair_correlation_and_filter_need_no_shuffle_after_join(
    spark, messy_tables, cluster_like
):
    plan = executed_plan(
        QUERIES["co_pollution_edges"](spark, messy_tables).filter("corr >= 0.7")
    )
    post_join_plan = plan[: plan.index("SortMergeJoin")]
    assert "0.7" in post_join_plan and "Exchange" not in post_join_plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_polluters")
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("daily_top_polluters"))


@pytest.mark.parametrize(
    "name", ["condition_profile", "daily_station_summary", "lag_features"]
)
def test_timestamp_is_parsed_once_per_row(plan_of, name):
    assert plan_of(name).count(r"\d{4}-\d\d-\d\d") == 1
