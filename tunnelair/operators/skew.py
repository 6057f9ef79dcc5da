"""Skew detection for groups that are too large for one task.

A small random sample of the rows provides candidate partition boundaries (`mark` values). A group
with more than one block's worth of them is skewed, and its boundaries determine both how many
blocks it needs and where to split it. The sample only affects partitioning, never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tunnelair import settings
from tunnelair.functions.draws import SEED, deterministic_uniform
from tunnelair.workspace import store

BOUNDARIES_COLUMN = "_marks"
_GROUP_COLUMN = "_group"

# Boundaries are downsampled to at most roughly this estimated size, regardless of input size or
# key length. This bounds every array and broadcast built from them.
MAX_MARK_BYTES = 64 << 20
_OVERHEAD_BYTES = 64
_BOUNDARIES_PER_BLOCK = 32
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class SkewedGroups:
    """A `table` with one row per skewed group, holding up to `most_marks` sorted boundaries."""

    keys: tuple[str, ...]
    table: DataFrame
    marks_per_block: int
    most_marks: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        mark: Column | int = 0,
        row_id: Column | str | None = None,
    ) -> SkewedGroups | None:
        """Detect skewed groups by sampling `mark` values from `df`; return None if there are none.

        A block is a quarter of the average task input, and never less than the configured block
        size. Given a `row_id` that is unique within each group, sampling is a filter on it, which
        Spark applies before computing the other columns.
        """
        spark = df.sparkSession
        samples_per_block = min(_BOUNDARIES_PER_BLOCK, settings.block_rows(spark))
        target_samples = (
            samples_per_block
            * _BLOCKS_PER_TASK
            * settings.get_shuffle_parallelism(spark)
        )
        random_value = (
            F.rand(SEED)
            if row_id is None
            else deterministic_uniform(F.xxhash64(*keys, row_id), "marks")
        )
        sample_df = (
            df.filter(random_value < samples_per_block / settings.block_rows(spark))
            .select(_group_key(keys), F.lit(mark).alias(BOUNDARIES_COLUMN))
            .persist()
        )
        try:
            n_sampled, max_group_samples, n_bytes = _compute_boundary_stats(sample_df)
            if not n_sampled:
                return None
            fraction = min(1.0, target_samples / n_sampled, MAX_MARK_BYTES / n_bytes)
            if max_group_samples * fraction <= samples_per_block:
                return None
            skewed = store(
                sample_df.sample(fraction, SEED + 1)
                .groupBy(_GROUP_COLUMN)
                .agg(
                    F.sort_array(F.collect_list(BOUNDARIES_COLUMN)).alias(
                        BOUNDARIES_COLUMN
                    )
                )
                .filter(F.size(BOUNDARIES_COLUMN) > samples_per_block),
                most_marks=F.max(F.size(BOUNDARIES_COLUMN)),
            )
        finally:
            sample_df.unpersist()
        if not skewed.n_rows:
            return None
        return cls(
            tuple(keys), skewed.frame, samples_per_block, skewed.metrics["most_marks"]
        )

    def attach(self, df: DataFrame, name: str, boundary_expr: Column) -> DataFrame:
        """Add a column computed once from each group's boundaries; null for non-skewed groups."""
        if not self.keys:
            return df.withColumn(name, self.table.select(boundary_expr).scalar())
        return self._join(df, "left", boundary_expr.alias(name))

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows of non-skewed groups and the rows of skewed groups."""
        return self._join(df, "left_anti"), self._join(df, "left_semi")

    def _join(self, df: DataFrame, how: str, *columns: Column) -> DataFrame:
        groups_df = F.broadcast(self.table.select(_GROUP_COLUMN, *columns))
        return (
            df.select("*", _group_key(self.keys))
            .join(groups_df, _GROUP_COLUMN, how)
            .drop(_GROUP_COLUMN)
        )


def _compute_boundary_stats(sample_df: DataFrame) -> Row:
    """Return the total boundary count, the maximum count per group and the total size in bytes."""
    row_bytes = (
        F.octet_length(F.struct(_GROUP_COLUMN, BOUNDARIES_COLUMN).cast("string"))
        + _OVERHEAD_BYTES
    )
    stats_df = sample_df.groupBy(_GROUP_COLUMN).agg(
        F.count("*").alias("n"), F.sum(row_bytes).alias("bytes")
    )
    return stats_df.agg(F.sum("n"), F.max("n"), F.sum("bytes")).first()


def _group_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a single null-safe join key."""
    return (F.struct(*keys) if keys else F.lit(0)).alias(_GROUP_COLUMN)
