"""Measure event-time lateness per delivery to help choose a watermark delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.functions import clock
from tunnelair.functions.parsing import parse_time
from tunnelair.operators.lookup import LookupTable
from tunnelair.operators.ordering import MAX_BEFORE, Ordering
from tunnelair.workspace import materialize, store

LATENESS_THRESHOLDS_MINUTES = (10, 30, 120)


def compute_lateness(
    deliveries: DataFrame,
    thresholds_minutes: tuple[int, ...] = LATENESS_THRESHOLDS_MINUTES,
) -> DataFrame:
    """Count each delivery's rows that are older than the max event time of earlier deliveries."""
    event_time = parse_time(F.col("timestamp")).alias("time")
    raw_counts_df = deliveries.groupBy("delivery_no", "timestamp").count()
    counts_df = materialize(raw_counts_df.select("delivery_no", event_time, "count"))
    max_times = store(
        counts_df.groupBy("delivery_no").agg(F.max("time").alias("newest_before"))
    )
    ordering = Ordering.of(max_times.frame, [], ["delivery_no"], max_times.n_rows)
    prior_max_df = ordering.accumulate(
        max_times.frame, MAX_BEFORE, newest_before=F.col("newest_before")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    lateness_seconds = (F.col("newest_before") - F.col("time")).cast("bigint")
    return (
        LookupTable.of(prior_max_df, ["delivery_no"])
        .join_to(counts_df)
        .groupBy("delivery_no")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(F.isnotnull("time")).alias("n_timed"),
            F.max("newest_before").alias("newest_before"),
            count_rows_where(lateness_seconds > 0).alias("n_behind"),
            *(
                count_rows_where(lateness_seconds > m * clock.MINUTE).alias(
                    f"n_over_{m}"
                )
                for m in thresholds_minutes
            ),
            F.greatest(F.max(lateness_seconds), F.lit(0)).alias("max_behind_seconds"),
        )
    )
