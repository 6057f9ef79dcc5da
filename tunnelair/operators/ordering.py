"""Skew-tolerant window functions for groups of any size.

A regular window sends a whole group to one task. `Ordering` range-partitions skewed groups into
blocks by sort key and evaluates the window per block. Values needed from other blocks are added
as a few helper rows and dropped afterwards, so results are exact. Without skewed groups the plan
is a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunnelair import settings
from tunnelair.operators.once import with_pushdown_barrier
from tunnelair.operators.skew import BOUNDARIES_COLUMN, SkewedGroups
from tunnelair.workspace import store

_ORDER = "_order"
_BLOCK = "_block"
_GUEST = "_guest"
_CUTS, _NEAR_CUT = "_cuts", "_near_cut"


@dataclass(frozen=True)
class Accumulation:
    """A mergeable aggregate function and the window frame it covers."""

    aggregate: Callable[[str], Column]
    covers: Literal["all", "others", "before"] = "all"

    def over(self, value_col: str, window: WindowSpec, order_col: str) -> Column:
        if self.covers == "before":
            preceding_window = window.orderBy(order_col).rowsBetween(
                Window.unboundedPreceding, -1
            )
            running_agg = self.aggregate(value_col).over(preceding_window)
            return F.zeroifnull(running_agg) if self.aggregate is F.sum else running_agg
        total = self.aggregate(value_col).over(window)
        return total - F.col(value_col) if self.covers == "others" else total

    def between_blocks(self) -> Accumulation:
        """Return the cross-block aggregation; a sum must not count the current block twice."""
        return SUM_OF_OTHERS if self == SUM else self


SUM = Accumulation(F.sum)
MIN = Accumulation(F.min)
SUM_OF_OTHERS = Accumulation(F.sum, "others")
SUM_BEFORE = Accumulation(F.sum, "before")
MAX_BEFORE = Accumulation(F.max, "before")


@dataclass(frozen=True)
class Ordering:
    """Partition keys, a sort order unique within each group, and any skewed groups' boundaries."""

    keys: tuple[str, ...]
    order: tuple[Column, ...]
    heavy: SkewedGroups | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        max_group_rows: int | None = None,
    ) -> Ordering:
        """Sample `df` for skewed groups, unless a known `max_group_rows` rules them out.

        `order_by` is ascending, and its last column must be unique within each group.
        """
        sort_keys = tuple(
            F.col(key) if isinstance(key, str) else key for key in order_by
        )
        if max_group_rows is not None and max_group_rows <= settings.block_rows(
            df.sparkSession
        ):
            return cls(tuple(keys), sort_keys, None)
        skewed = SkewedGroups.find(
            df, keys, mark=_composite_sort_key(sort_keys), row_id=sort_keys[-1]
        )
        return cls(tuple(keys), sort_keys, skewed)

    def accumulate(
        self, df: DataFrame, agg: Accumulation, **values: Column
    ) -> DataFrame:
        """Add one column per named value, aggregated over each row's group with `agg`.

        Each block of a skewed group gets one helper row with the other blocks' partial aggregate.
        """
        output_columns = list(dict.fromkeys([*df.columns, *values]))
        df = df.withColumns({_ORDER: _composite_sort_key(self.order), **values})
        group_window = Window.partitionBy(*self.keys)
        if self.heavy is None:
            agg_exprs = {name: agg.over(name, group_window, _ORDER) for name in values}
            return df.withColumns(agg_exprs).drop(_ORDER)

        df = self._with_block(df)
        partials_df = (
            df.filter(F.col(_BLOCK).isNotNull())
            .groupBy(*self.keys, _BLOCK)
            .agg(*(agg.aggregate(name).alias(name) for name in values))
            .withColumns(
                {
                    name: agg.between_blocks().over(name, group_window, _BLOCK)
                    for name in values
                }
            )
        )
        block_window = Window.partitionBy(*self.keys, _BLOCK)
        return (
            df.unionByName(partials_df, allowMissingColumns=True)
            .withColumns(
                {name: agg.over(name, block_window, _ORDER) for name in values}
            )
            .filter(F.col(_ORDER).isNotNull())
            .select(*output_columns)
        )

    def lag(
        self, df: DataFrame, value_col: str, names: Sequence[str], default: float
    ) -> DataFrame:
        """Add `value_col` lagged by 1, 2, ... rows as the columns `names`, in a single shuffle.

        `df` must be the DataFrame that the ordering was sampled from. Sampled boundaries are then
        actual rows, so an overlap starting n boundaries before a split point contains the n rows
        that the next block needs.
        """
        output_columns = [*df.columns, *names]

        def build_lag_columns(*partition_cols: str) -> dict[str, Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return {
                name: F.lag(value_col, n, default).over(window)
                for n, name in enumerate(names, 1)
            }

        if self.heavy is None:
            return df.withColumns(build_lag_columns(*self.keys))
        block_offsets = F.when(F.col(_NEAR_CUT), F.lit([0, 1])).otherwise(F.lit([0]))
        return (
            self._with_block(
                df.withColumn(_ORDER, _composite_sort_key(self.order)),
                lead_in=len(names),
            )
            .withColumn(_GUEST, F.explode(block_offsets))
            .withColumn(_BLOCK, F.col(_BLOCK) + F.col(_GUEST))
            .withColumns(build_lag_columns(*self.keys, _BLOCK))
            .filter(F.col(_GUEST) == 0)
            .select(*output_columns)
        )

    def _with_block(self, df: DataFrame, lead_in: int = 0) -> DataFrame:
        """Add the block index (null outside skewed groups) by binary search of the split points.

        `_NEAR_CUT` is true for rows within `lead_in` sampled boundaries of the end of their block.
        """
        boundaries = F.col(BOUNDARIES_COLUMN)
        step = self.heavy.marks_per_block
        if lead_in > step:
            raise ValueError(f"Blocks of {step} marks cannot look back {lead_in} rows")
        split_points = F.transform(
            F.sequence(F.lit(step), F.size(boundaries) - 1, F.lit(step)),
            lambda i: F.struct(
                boundaries[i].alias("at"), boundaries[i - lead_in].alias("near")
            ),
        )
        assigned_df = self.heavy.attach(df, _CUTS, split_points)
        assigned_df = assigned_df.withColumn(
            _BLOCK, F.when(F.col(_CUTS).isNotNull(), 0)
        )

        sort_key, block = F.col(_ORDER), F.col(_BLOCK)
        max_split_points = (self.heavy.most_marks - 1) // step
        for bit in reversed(range(max_split_points.bit_length())):
            candidate = block + (1 << bit)
            reaches_split = sort_key >= F.get(_CUTS, candidate - 1)["at"]
            assigned_df = assigned_df.withColumn(
                _BLOCK, F.when(reaches_split, candidate).otherwise(block)
            )
        in_overlap = sort_key >= F.get(_CUTS, block)["near"]
        assigned_df = assigned_df.select(
            *df.columns, _BLOCK, in_overlap.alias(_NEAR_CUT)
        )
        # A predicate pushed down through the binary search would triple in size at each step.
        return with_pushdown_barrier(assigned_df, _BLOCK, _NEAR_CUT)


def with_rank(
    df: DataFrame,
    rank_col: str,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number by the unique, ascending `order_by`, globally or per `keys`."""
    stored = store(df)
    ordering = Ordering.of(stored.frame, keys, order_by, stored.n_rows)
    ranked_df = ordering.accumulate(stored.frame, SUM_BEFORE, **{rank_col: F.lit(1)})
    return ranked_df.withColumn(rank_col, F.col(rank_col) + 1)


def _composite_sort_key(sort_keys: Sequence[Column]) -> Column:
    """Combine the sort keys into a single struct with the same ordering."""
    return F.struct(*(key.alias(f"key{i}") for i, key in enumerate(sort_keys)))
