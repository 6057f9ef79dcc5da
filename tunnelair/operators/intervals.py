"""Sessionization of time intervals into contiguous runs (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunnelair.functions import clock


def with_run_start(
    intervals: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    max_gap_seconds: int = 0,
) -> DataFrame:
    """Add `run_start`, the start time of the contiguous run that each interval belongs to.

    A gap longer than `max_gap_seconds` ends a run. All intervals of a key go to one task, so
    aggregate readings to one interval per period first; the time range then bounds their count.
    """
    window = Window.partitionBy(key_col).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = F.col(start_col) <= prev_max_end + clock.duration(max_gap_seconds)
    starts_df = intervals.withColumn(
        "run_start", F.when(is_contiguous, None).otherwise(F.col(start_col))
    )
    return starts_df.withColumn("run_start", F.max("run_start").over(window))
