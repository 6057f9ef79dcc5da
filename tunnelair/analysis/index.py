"""Network-wide baseline statistics and the pollution index that scores readings against them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.functions.measures import (
    safe_stddev,
    finite_or_null,
    ranking_sort_keys,
    is_non_constant,
)
from tunnelair.operators.ordering import with_rank

# Weights of the standardised measures in the pollution index.
INDEX_WEIGHTS = {"pm25": 0.5, "co2": 0.3, "noise": 0.2}

# A value is an anomaly if it lies more than this many standard deviations above the mean.
ANOMALY_Z_THRESHOLD = 3


def moments(
    df: DataFrame, measures: tuple[str, ...] = tuple(INDEX_WEIGHTS)
) -> DataFrame:
    """Compute the mean and sample standard deviation of each measure's finite values in one pass."""
    finite_df = df.select(*(finite_or_null(name).alias(name) for name in measures))
    moment_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.when(is_non_constant(name), F.avg(name))
            .otherwise(F.max(name))
            .alias("mean"),
            safe_stddev(name).alias("stddev"),
        )
        for name in measures
    ]
    return finite_df.agg(F.array(*moment_structs).alias("moments")).select(
        F.inline("moments")
    )


@dataclass(frozen=True)
class BaselineStats:
    """Mean and standard deviation per measure, collected to the driver.

    Used as literals, they avoid a join, allow Parquet predicate pushdown, and work in streaming.
    """

    mean: dict[str, float | None]
    stddev: dict[str, float | None]

    @classmethod
    def of(
        cls, df: DataFrame, measures: tuple[str, ...] = tuple(INDEX_WEIGHTS)
    ) -> BaselineStats:
        return cls.from_moments(moments(df, measures))

    @classmethod
    def from_moments(cls, moments_df: DataFrame) -> BaselineStats:
        rows = moments_df.collect()
        return cls(
            {row.measure: row.mean for row in rows},
            {row.measure: row.stddev for row in rows},
        )

    def threshold(self, measure: str = "pm25") -> Column:
        """Return a measure's upper anomaly threshold, or null if it has fewer than two values."""
        mean = self.mean[measure]
        stddev = self.stddev[measure]
        upper_bound = None if stddev is None else mean + ANOMALY_Z_THRESHOLD * stddev
        return F.lit(upper_bound).cast("double")

    def index(self) -> Column:
        """Return the weighted z-score sum; null if a value is missing or a measure is constant."""
        if not all(self.stddev[name] for name in INDEX_WEIGHTS):
            return F.lit(None).cast("double")
        return sum(
            weight * ((finite_or_null(name) - self.mean[name]) / self.stddev[name])
            for name, weight in INDEX_WEIGHTS.items()
        )


def with_pollution_index(df: DataFrame, baseline: BaselineStats) -> DataFrame:
    """Return each reading with its pollution index."""
    return df.select(
        "reading_id",
        "timestamp",
        "station_id",
        "pm25",
        baseline.index().alias("global_index"),
    )


def station_index_ranking(df: DataFrame, baseline: BaselineStats) -> DataFrame:
    """Rank stations by mean pollution index in descending order."""
    stations_df = (
        df.filter(F.isnotnull("station_id"))
        .withColumn("index", baseline.index())
        .groupBy("station_id")
        .agg(
            F.count("index").alias("n"),
            F.avg("index").alias("index_avg"),
            F.max("index").alias("index_max"),
        )
        .filter(F.col("n") > 0)
    )
    return with_rank(
        stations_df, "index_rank", ranking_sort_keys("index_avg", "station_id")
    )
