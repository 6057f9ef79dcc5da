"""Tests for parsing, labeling and deterministic sampling. All malformed values are synthetic."""

import math
import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, configured, frame, collect_tuples
from tests.messy_tables import INVALID_TIMESTAMPS
from tunnelair.functions import clock, labels, measures, parsing
from tunnelair.functions.draws import deterministic_uniform


def assert_function_outputs(spark, function, cases: dict, sql_type="string"):
    df = frame(spark, enumerate(cases), f"place int, value {sql_type}")
    assert_rows_equal(
        df.select("place", function(F.col("value"))), list(enumerate(cases.values()))
    )


@pytest.mark.parametrize("policy", ["EXCEPTION", "LEGACY"])
def test_parse_time_is_strict_and_timezone_naive(spark, cluster_like, policy):
    cases = dict.fromkeys(INVALID_TIMESTAMPS) | {
        "07/01/2024 10:00": datetime(2024, 1, 7, 10),
        "29/02/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "31/03/2024 02:30": datetime(2024, 3, 31, 2, 30),
        "2024-01-07 10:00:59": datetime(2024, 1, 7, 10, 0, 59),
    }
    with configured(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert_function_outputs(spark, parsing.parse_time, cases)


def test_parse_time_matches_strptime_on_mutated_input(spark):
    def parse_with_strptime(text):
        for time_format in ("%d/%m/%Y %H:%M", "%Y-%m-%d %H:%M:%S"):
            regex = re.sub("%.", r"\\d\\d", time_format.replace("%Y", "%y%y"))
            try:
                if re.fullmatch(regex, text, re.ASCII):
                    return datetime.strptime(text, time_format)
            except ValueError:
                return None
        return None

    def mutate_one_char(texts):
        return {
            text[:index] + character + text[index + 1 :]
            for text in texts
            for index in range(len(text) + 1)
            for character in [*"0123456789/-: T+Z.\t\x7f١", ""]
        }

    texts = mutate_one_char(
        mutate_one_char({"29/02/2024 23:50", "2024-12-31 23:59:50"})
    )
    assert_function_outputs(
        spark, parsing.parse_time, {text: parse_with_strptime(text) for text in texts}
    )


def test_parse_measure_and_parse_decimal(spark):
    numbers = {" 12,5 ": 12.5, "1e3": 1000.0, "-.5": -0.5, "5,": 5.0, "+1,5E-1": 0.15}
    non_finite = {
        "NaN": math.nan,
        " Infinity": math.inf,
        "-Infinity": -math.inf,
        "1e999": math.inf,
    }
    invalid = dict.fromkeys(
        [None, "", " ", "1.234,5", "n/a", ",", "1e", "1 2", "\t1", "١"]
    )
    assert_function_outputs(
        spark, parsing.parse_measure, numbers | non_finite | invalid
    )
    assert_function_outputs(
        spark,
        parsing.parse_decimal,
        {"12.5": 12.5, "12,5": None} | non_finite | invalid,
    )


def test_parse_count_truncates_fractions_and_rejects_overflow(spark):
    counts = {"64.7": 64, " -3.9 ": -3, "+5": 5, "007": 7, "2147483647.9": 2**31 - 1}
    invalid = dict.fromkeys(
        [None, "", "2147483648", "1 204", "87,0", "1e2", ".5", "1.2.3"]
    )
    assert_function_outputs(spark, parsing.parse_count, counts | invalid)


def test_parses_station_numbers(spark):
    valid = {"ST_007": 7, "ST_7": 7, "ST_0": 0, "ST_" + "9" * 18: 10**18 - 1}
    invalid = dict.fromkeys(
        [None, "ST_", "st_7", "ST_7 ", "ST_7\n", "ST_-7", "ST_" + "1" * 19]
    )
    assert_function_outputs(spark, parsing.station_number, valid | invalid)


def test_band_lower_bounds_are_inclusive(spark):
    pm25 = {
        -1.0: "Low",
        24.99: "Low",
        25.0: "Moderate",
        59.99: "Moderate",
        60.0: "High",
    }
    assert_function_outputs(spark, labels.pm25_band, pm25, "double")
    known = {-math.inf: "cold", 4.9: "cold", 5.0: "mild", 20.0: "warm", 35.0: "hot"}
    assert_function_outputs(
        spark, labels.temperature_band, known | {None: "hot", math.nan: "hot"}, "double"
    )
    unknown = known | {None: "unknown", math.nan: "unknown"}
    assert_function_outputs(
        spark,
        lambda value: labels.temperature_band(value, "unknown"),
        unknown,
        "double",
    )


def test_rush_periods_are_an_hour_longer_than_peak_hours(spark):
    periods = {
        6: "none",
        7: "morning",
        10: "morning",
        11: "none",
        20: "evening",
        None: "none",
    }
    assert_function_outputs(spark, labels.rush_period, periods, "int")
    peaks = {
        7: "rush",
        9: "rush",
        10: "normal",
        17: "rush",
        20: "normal",
        None: "normal",
    }
    assert_function_outputs(spark, labels.traffic_period, peaks, "int")


def test_floor_time_ignores_dst_and_handles_pre_epoch_timestamps(spark, cluster_like):
    cases = {
        datetime(2024, 3, 31, 2, 59, 59): datetime(2024, 3, 31, 2),
        datetime(1969, 12, 31, 23, 0, 1): datetime(1969, 12, 31, 23),
    }
    assert_function_outputs(
        spark, lambda time: clock.floor_time(time, clock.HOUR), cases, "timestamp_ntz"
    )


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1000, 1, 7).select(
        F.lit(0.1).alias("x"), F.sin("id").alias("y")
    )
    assert collect_tuples(
        df.agg(measures.safe_stddev("x"), measures.pearson("x", "y"))
    ) == [(0.0, None)]


def test_random_values_are_uniform_uncorrelated_and_independent_of_row_order(spark):
    random_df = spark.range(50_000).select(
        deterministic_uniform("id", "a").alias("a"),
        deterministic_uniform("id", "b").alias("b"),
    )
    minimum, mean, maximum, corr = random_df.agg(
        F.min("a"), F.avg("a"), F.max("a"), F.corr("a", "b")
    ).first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert (mean, corr) == pytest.approx((0.5, 0), abs=0.015)

    shuffled_df = frame(
        spark, zip(random.Random(1).sample(range(100), 100)), "id bigint"
    )
    expected = collect_tuples(
        spark.range(100).select("id", deterministic_uniform("id", "a"))
    )
    assert_rows_equal(
        shuffled_df.repartition(3).select("id", deterministic_uniform("id", "a")),
        expected,
    )
