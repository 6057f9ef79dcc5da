"""Feature, split and model queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunnelair.analysis.index import BaselineStats
from tunnelair.cleaning.rules import clean
from tunnelair.concurrency import run_concurrently
from tunnelair.learning import applications, features, forecast, splits
from tunnelair.learning.drift import measure_drift
from tunnelair.learning.models import (
    FULL_BOOSTED,
    FULL_FOREST,
    EnsembleConfig,
    Model,
    train,
)
from tunnelair.learning.station_types import cluster_stations
from tunnelair.learning.vocabulary import Vocabulary
from tunnelair.network.graph import Network
from tunnelair.sources import tables
from tunnelair.sources.readings import prepare_complete_readings, prepare_readings
from tunnelair.sources.schemas import MEASURES
from tunnelair.workspace import materialize, new_temp_dir

_READING_COLUMNS = ("reading_id", "station_id", "timestamp", "pm25")


def _load_complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_complete_readings(tables.readings(spark, data_dir))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.build_examples(tables.readings(spark, data_dir)))


def _predictions(
    spark: SparkSession, data_dir: str, config: EnsembleConfig
) -> DataFrame:
    examples = splits.random_split(_load_examples(spark, data_dir))
    predictions = train(splits.training_rows(examples), config).predict(examples)
    return predictions.select("reading_id", "station_id", "pm25", "split", "prediction")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete reading with its station's two previous PM2.5 values."""
    return features.with_lags(
        _load_complete_readings(spark, data_dir).select(*_READING_COLUMNS)
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station, line, weather and event values, indexed by frequency."""
    return Vocabulary.learn(_load_complete_readings(spark, data_dir)).table


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PM2.5 label and the sixteen features for each complete reading."""
    readings = tables.readings(spark, data_dir)
    examples, vocabulary = run_concurrently(
        spark,
        lambda: features.build_examples(readings),
        lambda: Vocabulary.learn(prepare_complete_readings(readings)),
    )
    return vocabulary.encode(examples).select(
        "reading_id", features.LABEL, *features.FEATURES
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's stations, lines, weather and events missing from the historical vocabulary."""
    vocabulary = Vocabulary.learn(_load_complete_readings(spark, data_dir))
    return vocabulary.unseen(clean(tables.readings_feed(spark, data_dir)))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's drift from the historical training data, per delivery."""
    baseline = BaselineStats.of(_load_complete_readings(spark, data_dir), MEASURES)
    return measure_drift(
        clean(tables.readings_feed(spark, data_dir)), baseline, "delivery_no"
    )


def sample_to_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of about 100,000 complete readings for quick experiments."""
    return splits.sample(_load_complete_readings(spark, data_dir)).select(
        *_READING_COLUMNS
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete readings 80/20 at random, reproducibly across runs."""
    return splits.random_split(_load_complete_readings(spark, data_dir)).select(
        "reading_id", "station_id", "split"
    )


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete readings 80/20 by time, so future values cannot leak through lag features."""
    split_df = splits.temporal_split(_load_complete_readings(spark, data_dir))
    return split_df.select("reading_id", "timestamp", "cutoff", "split")


def rf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict PM2.5 for each complete reading with the random forest."""
    return _predictions(spark, data_dir, FULL_FOREST)


def gbt_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict PM2.5 for each complete reading with the gradient-boosted trees."""
    return _predictions(spark, data_dir, FULL_BOOSTED)


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each complete reading with the prediction for its station, weather and crowding."""
    return applications.residual_anomalies(_load_examples(spark, data_dir))


def score_new_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model on historical data, reload it, and write its predictions for the feed."""
    output_dir = output_dir or new_temp_dir(spark, "scoring")
    history = _load_examples(spark, data_dir)
    train(history).save(f"{output_dir}/model")
    examples = features.build_feed_examples(
        history, tables.readings_feed(spark, data_dir)
    )
    predictions = applications.build_prediction_table(
        Model.load(spark, f"{output_dir}/model"), examples
    )
    return tables.overwrite_table(predictions, f"{output_dir}/predictions")


def pm25_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute PM2.5 for readings with a missing sensor value."""
    return applications.impute_pm25(prepare_readings(tables.readings(spark, data_dir)))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's daily PM2.5 for the last week from the preceding days."""
    return forecast.next_day_forecast(Network(tables.readings(spark, data_dir)))


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by pollution and crowding."""
    return cluster_stations(Network(tables.readings(spark, data_dir)).vertices())
