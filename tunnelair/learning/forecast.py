"""Forecast each station's daily PM2.5 from its own history and that of its neighbours."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunnelair.functions import clock, labels
from tunnelair.network.graph import Network
from tunnelair.network.neighbours import daily_neighbour_means
from tunnelair.workspace import store

TEST_DAYS = 7

_FEATURES = (
    "previous_avg",
    "nearby",
    "week_avg",
    "long_avg",
    "weekend_level",
    "weekend_change",
)
_RIDGE_PENALTY = 0.01


def next_day_forecast(network: Network, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast the last `test_days` dates with a ridge regression trained on earlier dates.

    Falls back to the previous day's mean if there is no training data.
    """
    daily_features = store(
        _build_daily_features(network), last_date=F.max(F.unix_date("date"))
    )
    is_test = (
        F.unix_date("date") > (daily_features.metrics["last_date"] or 0) - test_days
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    assembled_df = assembler.transform(
        daily_features.frame.filter(F.isnotnull("previous_avg"))
    )
    train_df = assembled_df.filter(~is_test)
    test_df = assembled_df.filter(is_test)
    if train_df.isEmpty():
        forecasts_df = test_df.withColumn("forecast", F.col("previous_avg"))
    else:
        ridge = LinearRegression(
            labelCol="pm25_avg", predictionCol="forecast", regParam=_RIDGE_PENALTY
        )
        forecasts_df = ridge.fit(train_df).transform(test_df)
    return forecasts_df.select(
        "id", "date", "pm25_avg", "previous_avg", "neighbour_previous_avg", "forecast"
    )


def _build_daily_features(network: Network) -> DataFrame:
    """Return mean PM2.5 per vertex and date, with features as of the end of the previous day."""
    date_window = Window.partitionBy("id").orderBy(F.unix_date("date"))

    def trailing_mean(col_name: str, start_offset: int) -> Column:
        return F.avg(col_name).over(date_window.rangeBetween(start_offset, -1))

    def is_weekend(days_ago: int) -> Column:
        return labels.flag(clock.iso_weekday(F.date_sub("date", days_ago)) >= 6)

    return (
        daily_neighbour_means(network)
        .withColumns(
            {
                "previous_avg": trailing_mean("pm25_avg", -1),
                "neighbour_previous_avg": trailing_mean("neighbour_pm25_avg", -1),
                "week_avg": trailing_mean("pm25_avg", -7),
                "long_avg": trailing_mean("pm25_avg", Window.unboundedPreceding),
            }
        )
        .withColumns(
            {
                "nearby": F.coalesce("neighbour_previous_avg", "previous_avg"),
                "weekend_level": is_weekend(0) * F.col("long_avg"),
                "weekend_change": (is_weekend(0) - is_weekend(1)) * F.col("long_avg"),
            }
        )
    )
