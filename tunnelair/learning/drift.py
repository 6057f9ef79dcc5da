"""Measure data drift between new readings and the models' training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.analysis.index import ANOMALY_Z_THRESHOLD, BaselineStats
from tunnelair.functions.measures import safe_stddev, finite_or_null


def measure_drift(df: DataFrame, baseline: BaselineStats, group_key: str) -> DataFrame:
    """Compute drift metrics per `group_key` and baseline measure, over its `n` finite values.

    mean_shift: group mean minus baseline mean, in baseline standard deviations.
    spread_ratio: group standard deviation divided by baseline standard deviation.
    n_far: number of values beyond the anomaly threshold on either side of the baseline mean.

    All three are null for a measure with no variance in the baseline.
    """

    def build_drift_metrics(measure: str) -> Column:
        value = finite_or_null(measure)
        baseline_mean = F.lit(baseline.mean[measure])
        baseline_stddev = F.lit(baseline.stddev[measure] or None).cast("double")
        n_outliers = F.count_if(
            F.abs(value - baseline_mean) > ANOMALY_Z_THRESHOLD * baseline_stddev
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("n"),
            ((F.avg(value) - baseline_mean) / baseline_stddev).alias("mean_shift"),
            (safe_stddev(value) / baseline_stddev).alias("spread_ratio"),
            F.when(baseline_stddev.isNotNull(), n_outliers).alias("n_far"),
        )

    metrics_df = df.groupBy(group_key).agg(
        F.array(*map(build_drift_metrics, baseline.mean)).alias("measures")
    )
    return metrics_df.select(group_key, F.inline("measures"))
