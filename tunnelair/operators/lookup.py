"""Broadcast and salted joins to lookup tables with few rows per key, at any size or skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tunnelair import settings
from tunnelair.operators.skew import BOUNDARIES_COLUMN, SkewedGroups
from tunnelair.workspace import store

_SLICES, _SALT = "_slices", "_salt"
_FIELD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of a row of numbers, strings and arrays of either."""
    size = F.lit(_FIELD_BYTES * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size += F.zeroifnull(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            size += _FIELD_BYTES * F.zeroifnull(F.array_size(field.name))
            if isinstance(field.dataType.elementType, StringType):
                size += F.octet_length(F.concat_ws("", field.name))
    return size


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with its join keys and estimated size in bytes."""

    frame: DataFrame
    keys: tuple[str, ...]
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, join_keys: Sequence[str]) -> LookupTable:
        stored = store(df, n_bytes=F.sum(estimate_row_bytes(df)))
        return cls(stored.frame, tuple(join_keys), stored.metrics["n_bytes"] or 0)

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= settings.get_broadcast_threshold(self.frame.sparkSession)

    def join_to(
        self, df: DataFrame, how: str = "inner", same_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` (distinct rows) to this table: broadcast if it fits, otherwise salted."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.frame), list(self.keys), how)
        return salted_join(df, self.frame, self.keys, how, same_keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Sort-merge join `df` (distinct rows) to a lookup table with few rows per key.

    Supports inner, left, semi and anti joins. Rows with a skewed key are salted across several
    tasks, and the matching lookup rows are replicated for each salt value. Pass `same_keys` to
    detect skew on a DataFrame that has the same keys as `df` but is cheaper to compute.
    """
    skewed = SkewedGroups.find(df if same_keys is None else same_keys, join_keys)
    if skewed is None:
        return df.join(lookup_df.hint("merge"), list(join_keys), how)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        sized_df = skewed.attach(
            side_df, _SLICES, F.ceil(F.size(BOUNDARIES_COLUMN) / skewed.marks_per_block)
        )
        return sized_df.select(*side_df.columns, salt.alias(_SALT))

    n_salts = F.coalesce(_SLICES, F.lit(1))
    salted_df = with_salt(df, F.pmod(F.xxhash64(*df.columns), n_salts))
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, _SALT], how).drop(
        _SALT
    )
