"""Model applications: scoring new readings, anomaly detection and missing-value imputation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunnelair.analysis.index import BaselineStats
from tunnelair.concurrency import map_concurrently, run_concurrently
from tunnelair.functions.draws import deterministic_uniform
from tunnelair.functions.measures import finite_or_null
from tunnelair.learning import evaluation, features, splits
from tunnelair.learning.features import LABEL
from tunnelair.learning.models import (
    LIGHT_FOREST,
    TrainingStats,
    EnsembleConfig,
    Model,
    train,
)
from tunnelair.learning.vocabulary import label_counts
from tunnelair.operators.lookup import LookupTable
from tunnelair.sources.readings import filter_valid_station_and_time
from tunnelair.workspace import materialize, store

PREDICTION_SCHEMA = (
    "record_id bigint, station_id string, pm25 double, pm25_lag1 double, pm25_lag2 double, "
    "prediction double"
)

# Lower than any real measurement, so that trees can split missing values into a separate branch.
_MISSING_MEASURE_SENTINEL = -1e9


def build_prediction_table(model: Model, examples_df: DataFrame) -> DataFrame:
    """Return each feed record with its measured PM2.5, lag features and model prediction."""
    scored_df = model.predict(examples_df)
    return scored_df.select(
        "record_id", "station_id", LABEL, *features.LAGS, "prediction"
    )


def residual_anomalies(
    examples_df: DataFrame, n_folds: int = 2, config: EnsembleConfig = LIGHT_FOREST
) -> DataFrame:
    """Flag readings whose PM2.5 is far above the out-of-fold prediction.

    Each fold is scored by a model trained on the other folds, so its spikes cannot leak into
    that model's training data.
    """
    fold = F.floor(deterministic_uniform("reading_id", "fold") * n_folds)

    def predict_fold(fold_index: int) -> DataFrame:
        model = train(examples_df.filter(fold != fold_index), config)
        return model.predict(examples_df.filter(fold == fold_index))

    fold_predictions = map_concurrently(
        examples_df.sparkSession, predict_fold, range(n_folds)
    )
    residuals_df = materialize(
        reduce(DataFrame.unionByName, fold_predictions)
        .select(
            "reading_id", "station_id", LABEL, F.col("prediction").alias("expected")
        )
        .withColumn("residual", F.col(LABEL) - F.col("expected"))
    )
    is_anomaly = F.col("residual") > BaselineStats.of(
        residuals_df, ("residual",)
    ).threshold("residual")
    return residuals_df.withColumn("is_anomaly", F.coalesce(is_anomaly, F.lit(False)))


def impute_pm25(df: DataFrame, config: EnsembleConfig = LIGHT_FOREST) -> DataFrame:
    """Impute missing PM2.5 in prepared readings and return the estimates with holdout R-squared.

    An offline sensor has no recent values, so the station's training-set mean replaces the lag
    features. A random forest averages training labels, so its estimates stay within their range.

    `df` is scanned several times, so it should be read directly from a table. Each scan prepares
    only the rows it needs, which is far cheaper than materializing all rows with their features.
    """
    filled_measures = {
        name: F.coalesce(finite_or_null(name), F.lit(_MISSING_MEASURE_SENTINEL))
        for name in features.OTHER_MEASURES
    }
    df = features.with_context_features(filter_valid_station_and_time(df)).withColumns(
        {LABEL: finite_or_null(LABEL), **filled_measures}
    )
    df = splits.random_split(df)

    counts = label_counts(splits.training_rows(df).filter(F.isnotnull(LABEL)), LABEL)
    is_station = F.col("feature") == "station"
    counts = store(counts, n_training=F.sum(F.when(is_station, F.col("n"))))
    training_stats = TrainingStats(counts.metrics["n_training"] or 0, counts.frame)

    station_means = counts.frame.filter(is_station).selectExpr(
        "label AS station_id", f"{LABEL} AS usual"
    )
    station_means = LookupTable.of(station_means, ["station_id"])
    baseline_pm25 = F.coalesce(
        "usual", F.lit(station_means.frame.agg(F.avg("usual")).first()[0])
    )
    examples_df = station_means.join_to(df, "left").withColumn("usual", baseline_pm25)
    if not station_means.fits_broadcast:
        # Materialize the join to avoid repeating the shuffle on every scan.
        examples_df = materialize(examples_df)

    labelled_df = examples_df.filter(F.isnotnull(LABEL))
    feature_cols = [
        "usual",
        *(name for name in features.FEATURES if name not in features.LAGS),
    ]
    model = train(
        splits.training_rows(labelled_df), config, feature_cols, training_stats
    )
    holdout_df = model.predict(splits.held_out_rows(labelled_df))
    imputed_df = model.predict(examples_df.filter(F.isnull(LABEL)))
    r2, imputed_df = run_concurrently(
        df.sparkSession,
        lambda: holdout_df.agg(evaluation.r_squared()).first()[0],
        lambda: materialize(
            imputed_df.select("reading_id", "station_id", "timestamp", "prediction")
        ),
    )
    return imputed_df.select(
        "reading_id",
        "station_id",
        "timestamp",
        F.col("prediction").alias("pm25_estimate"),
        F.lit(r2).cast("double").alias("holdout_r2"),
    )
