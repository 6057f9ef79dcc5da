"""A predicate pushdown barrier that avoids re-evaluating expensive expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, with predicate pushdown blocked for `columns`.

    Spark pushes a filter below a projection by inlining the projected expression into each of its
    conditions, which can run a parser several times per row. It does not do so for a generator's
    output. Filters on other columns are still pushed down to the scan.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )
