"""Reports on input data-quality issues and the data they exclude from downstream jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunnelair.cleaning.rules import typed_field_exprs
from tunnelair.functions.measures import is_finite
from tunnelair.functions.parsing import parse_time, station_number
from tunnelair.sources.readings import has_no_missing_values

_QUALITY_METRICS = ("n_null", "n_blank", "n_padded", "n_unparsable")


def profile_column_quality(raw_df: DataFrame) -> DataFrame:
    """Count null, blank, padded and unparsable values per raw column in one pass."""
    column_stats = []
    for name, typed_expr in typed_field_exprs().items():
        text, trimmed = F.col(name), F.trim(name)
        is_non_blank = trimmed != ""
        checks = (
            text.isNull(),
            ~is_non_blank,
            is_non_blank & (text != trimmed),
            is_non_blank & typed_expr.isNull(),
        )
        counts = [
            F.count_if(check).alias(metric)
            for metric, check in zip(_QUALITY_METRICS, checks)
        ]
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"), F.count("*").alias("n_rows"), *counts
            )
        )
    return raw_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def station_completeness(readings_df: DataFrame) -> DataFrame:
    """Report each station's missing values and the fraction of typed readings usable by models."""
    flagged_df = readings_df.withColumns(
        {
            "is_timed": parse_time(F.col("timestamp")).isNotNull(),
            "is_whole": has_no_missing_values(),
        }
    )
    n_rows = F.count("*")
    return (
        flagged_df.groupBy(F.col("station").alias("station_id"))
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - F.count_if(is_finite("pm25"))).alias("n_no_pm25"),
            (n_rows - F.count_if(is_finite("co2"))).alias("n_no_co2"),
            (n_rows - F.count_if(is_finite("noise_db"))).alias("n_no_noise"),
            F.count_if(~F.col("is_timed")).alias("n_bad_time"),
            F.count_if("is_whole").alias("n_without_gaps"),
            F.count_if(F.col("is_whole") & F.col("is_timed")).alias("n_complete"),
        )
        .withColumn("complete_share", F.col("n_complete") / F.col("n_rows"))
    )


def station_id_audit(readings_df: DataFrame) -> DataFrame:
    """Parse the numeric ID of each distinct station name and flag invalid or colliding IDs."""
    station_names_df = (
        readings_df.groupBy(F.col("station").alias("station_id"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("id", station_number(F.col("station_id")))
    )
    # An ID has at most 18 name variants. Names with a null ID each get their own window partition.
    id_window = Window.partitionBy("id", F.when(F.isnull("id"), F.col("station_id")))
    status = (
        F.when(F.isnull("id"), "invalid")
        .when(F.count("*").over(id_window) > 1, "collision")
        .otherwise("ok")
    )
    return station_names_df.select("station_id", "id", "n_rows", status.alias("status"))
