"""Predict PM2.5 for incoming readings."""

from pyspark.sql import DataFrame

from tunnelair.learning import features
from tunnelair.learning.applications import PREDICTION_SCHEMA, build_prediction_table
from tunnelair.learning.models import Model, train
from tunnelair.sources.feed import Feed
from tunnelair.streaming.lags import for_each_delivery_of_examples
from tunnelair.streaming.runner import Delivery, StreamJob
from tunnelair.streaming.sinks import BatchLog
from tunnelair.workspace import materialize, scratch_space


def append_predictions(feed: Feed, output: str, history: DataFrame) -> StreamJob:
    """Score each delivery of a numbered feed with a model of `history`, trained on first start."""
    spark, model_path = feed.spark, f"{output}/model"
    if Model.is_saved(spark, model_path):
        model = Model.load(spark, model_path)
    else:
        with scratch_space():
            model = train(materialize(features.build_examples(history))).save(
                model_path
            )
    predictions = BatchLog(spark, f"{output}/table", PREDICTION_SCHEMA)

    def score_delivery(delivery: Delivery) -> None:
        predictions.append(
            build_prediction_table(model, delivery.rows), delivery.batch_id
        )

    return StreamJob(
        for_each_delivery_of_examples(feed, output, score_delivery), predictions.read
    )
