"""Rolling 24-hour totals computed in linear time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunnelair.functions import clock
from tunnelair.operators.lookup import LookupTable
from tunnelair.operators.skew import SkewedGroups


def with_rolling_24h_totals(
    df: DataFrame, key_col: str, time_col: str, value_col: str, row_id: str
) -> DataFrame:
    """Add the count `n` and sum `total` of each key's values over the trailing 24 hours.

    Non-skewed keys need a single shuffle. Skewed keys are pre-aggregated to one row per second,
    which bounds their rows per task, and the totals are then joined back to the input rows.
    """

    def compute_row_level_totals(input_df: DataFrame) -> DataFrame:
        return _compute_rolling_sums(
            input_df.withColumns({"n": F.lit(1), "total": F.col(value_col)}),
            key_col,
            time_col,
        )

    skewed = SkewedGroups.find(df, [key_col], row_id=row_id)
    if skewed is None:
        return compute_row_level_totals(df)
    non_skewed_df, skewed_df = skewed.separate(df)
    per_second_df = skewed_df.groupBy(key_col, time_col).agg(
        F.count("*").alias("n"), F.sum(value_col).alias("total")
    )
    totals_lookup = LookupTable.of(
        _compute_rolling_sums(per_second_df, key_col, time_col), [key_col, time_col]
    )
    return compute_row_level_totals(non_skewed_df).unionByName(
        totals_lookup.join_to(skewed_df)
    )


def _compute_rolling_sums(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Replace `n` and `total` with their sums over the trailing 24 hours.

    Spark re-evaluates a sliding range frame for every row. To avoid that, the window is split
    into two running sums: the current day so far and the remainder of the previous day.
    """
    exploded_df = df.withColumn("days_ago", F.explode(F.lit([0, 1]))).withColumns(
        {
            "day": F.date_add(F.to_date(time_col), "days_ago"),
            "second": F.pmod(clock.to_epoch_seconds(F.col(time_col)), F.lit(clock.DAY)),
        }
    )
    is_current_day = F.col("days_ago") == 0
    day_window = Window.partitionBy(key_col, "day")
    elapsed_window = day_window.orderBy("second").rangeBetween(
        Window.unboundedPreceding, 0
    )
    remainder_window = day_window.orderBy(F.desc("second")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    rolling_sums = {
        name: F.sum(F.when(is_current_day, F.col(name))).over(elapsed_window)
        + F.zeroifnull(
            F.sum(F.when(~is_current_day, F.col(name))).over(remainder_window)
        )
        for name in ("n", "total")
    }
    return (
        exploded_df.withColumns(rolling_sums).filter(is_current_day).select(*df.columns)
    )
