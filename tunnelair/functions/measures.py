"""Statistics over sensor values, which may be null, NaN, infinite or constant."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Round means to this precision before comparing, so that summation order cannot affect rankings.
COMPARISON_DECIMALS = 6

# Number of rows in a top-N ranking.
TOP_N = 10


def is_finite(col_name: str) -> Column:
    """Check for finite values with a range filter that supports Parquet predicate pushdown.

    NaN is excluded because Spark orders it above infinity.
    """
    value = F.col(col_name)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinity with null."""
    return F.when(is_finite(col_name), F.col(col_name).cast("double"))


def round_for_comparison(value: Column | str) -> Column:
    return F.round(value, COMPARISON_DECIMALS)


def is_non_constant(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values.

    Variance is unreliable for this check: merging partial aggregates leaves a tiny positive
    floating-point error for a constant such as 0.1.
    """
    return F.min(value) < F.max(value)


def safe_stddev(value: Column | str) -> Column:
    """Return a group's sample standard deviation.

    The result is exactly 0 for constant input and null for fewer than two values.
    """
    return F.when(is_non_constant(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return a group's Pearson correlation, or null if either column is constant.

    Expects rows in which both values are present.
    """
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        correlation(F.covar_pop(x, y), F.var_pop(x), F.var_pop(y)),
    )


def correlation(covariance: Column, variance_x: Column, variance_y: Column) -> Column:
    """Return the correlation coefficient, clamped to [-1, 1] in case of floating-point error."""
    ratio = F.try_divide(covariance, F.sqrt(variance_x * variance_y))
    return F.when(ratio > 1, 1.0).when(ratio < -1, -1.0).otherwise(ratio)


def ranking_sort_keys(mean_col: str, tie_breaker: str) -> list[Column]:
    """Return ascending sort keys that rank by descending mean, then `tie_breaker`, nulls last."""
    return [
        F.isnull(mean_col),
        -round_for_comparison(mean_col),
        F.isnull(tie_breaker),
        F.col(tie_breaker),
    ]
