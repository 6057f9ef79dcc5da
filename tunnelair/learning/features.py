"""Feature engineering for the sixteen inputs to the PM2.5 models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunnelair.cleaning.rules import clean
from tunnelair.functions import labels
from tunnelair.operators.lookup import LookupTable
from tunnelair.operators.once import with_pushdown_barrier
from tunnelair.operators.ordering import Ordering
from tunnelair.sources.readings import prepare_complete_readings, has_no_missing_values
from tunnelair.sources.schemas import RESULT_FIELDS
from tunnelair.workspace import materialize

LABEL = "pm25"
LAGS = ("pm25_lag1", "pm25_lag2")
MISSING_LAG_DEFAULT = 0.0

# Maps each categorical feature to its source column.
CATEGORIES = {
    "station": "station_id",
    "line": "line_id",
    "weather": "weather",
    "event": "event",
}

OTHER_MEASURES = ("co2", "noise", "humidity", "temperature", "passengers")
CALENDAR_FEATURES = ("hour", "day_of_week", "month")
FLAG_FEATURES = ("rush_hour", "is_event")
INDEX_FEATURES = tuple(f"{category}_idx" for category in CATEGORIES)
FEATURES = (*OTHER_MEASURES, *CALENDAR_FEATURES, *LAGS, *FLAG_FEATURES, *INDEX_FEATURES)


def with_lags(
    df: DataFrame,
    order_by: Sequence[str] = ("timestamp", "reading_id"),
    max_station_rows: int | None = None,
) -> DataFrame:
    """Add the two previous PM2.5 values per station. Skewed stations are split across tasks."""
    ordering = Ordering.of(df, ["station_id"], order_by, max_station_rows)
    return ordering.lag(df, LABEL, LAGS, MISSING_LAG_DEFAULT)


def with_context_features(df: DataFrame) -> DataFrame:
    """Add calendar features (`day_of_week` starts at Sunday=1) and rush-hour and event flags."""
    hour = F.hour("timestamp")
    return df.withColumns(
        {
            "hour": hour,
            "day_of_week": F.dayofweek("timestamp"),
            "month": F.month("timestamp"),
            "rush_hour": labels.flag(labels.is_peak(hour)),
            "is_event": labels.flag(F.col("event") != labels.NO_EVENT),
        }
    )


def build_examples(readings: DataFrame) -> DataFrame:
    """Return complete readings with all features except category indices, which each model adds."""
    return with_context_features(with_lags(prepare_complete_readings(readings)))


def get_scorable_rows(raw_df: DataFrame) -> DataFrame:
    """Clean a raw batch or stream and keep the rows that have all values required for scoring."""
    return with_pushdown_barrier(clean(raw_df), *OTHER_MEASURES).filter(
        has_no_missing_values(RESULT_FIELDS)
    )


def build_feed_examples(history: DataFrame, raw_feed_df: DataFrame) -> DataFrame:
    """Build examples from the scorable feed rows, using `history` as lookback for lag features."""
    history = history.selectExpr(
        "station_id", "timestamp", LABEL, "reading_id AS record_id"
    )
    new_df = materialize(get_scorable_rows(raw_feed_df))
    history = _get_lookback_history(history, new_df)
    combined_df = new_df.withColumn("is_new", F.lit(True))
    combined_df = combined_df.unionByName(
        history.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    lagged_df = with_lags(combined_df, ("timestamp", "is_new", "record_id"))
    return with_context_features(lagged_df.filter("is_new").drop("is_new"))


def _get_lookback_history(history: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return history from each station's first new row onward, plus the rows needed for its lags.

    Spark applies the window limit in each task before the shuffle, so a skewed station does not
    overload a single task.
    """
    first_timestamps_df = new_df.groupBy("station_id").agg(
        F.min("timestamp").alias("first_new")
    )
    joined_df = LookupTable.of(first_timestamps_df, ["station_id"]).join_to(history)
    is_earlier = F.col("timestamp") < F.col("first_new")
    latest_first_window = Window.partitionBy("station_id").orderBy(
        F.desc("timestamp"), F.desc("record_id")
    )
    ranked_df = joined_df.filter(is_earlier).withColumn(
        "place", F.row_number().over(latest_first_window)
    )
    lookback_df = ranked_df.filter(F.col("place") <= len(LAGS)).drop("place")
    return materialize(
        lookback_df.unionByName(joined_df.filter(~is_earlier)).drop("first_new")
    )
