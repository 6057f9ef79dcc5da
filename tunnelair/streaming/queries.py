"""Run streaming jobs over a full replay of a data directory's archived feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tunnelair.analysis.index import BaselineStats
from tunnelair.sources import replay, tables
from tunnelair.sources.readings import prepare_readings
from tunnelair.streaming import incidents, readings, scoring, stations
from tunnelair.streaming.lateness import compute_lateness
from tunnelair.streaming.runner import StreamJob
from tunnelair.workspace import new_temp_dir, scratch_space


def _replay_stream(
    spark: SparkSession, data_dir: str, start_job: Callable[..., StreamJob], *args
) -> DataFrame:
    """Run `start_job` on the archived feed with a new output directory and wait for its result."""
    output = new_temp_dir(spark, "stream")
    with scratch_space():
        feed = replay.replay_as_feed(tables.readings_feed(spark, data_dir))
        return start_job(feed, output, *args).result()


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table built by cleaning and appending each incoming file."""
    return _replay_stream(spark, data_dir, readings.append_cleaned)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per incoming reading above the historical anomaly threshold."""
    baseline = BaselineStats.of(tables.readings(spark, data_dir), ("pm25",))
    return _replay_stream(spark, data_dir, readings.append_alerts, baseline)


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated clean readings, regardless of how often or how late they were resent."""
    return _replay_stream(spark, data_dir, readings.append_distinct)


def stream_station_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station profiles initialized from the raw history and upserted from the feed."""
    history_df = tables.readings_raw(spark, data_dir)
    return _replay_stream(spark, data_dir, stations.keep_profiles, history_df).select(
        "station_id", "n_rows", "n_feed", "pm25_avg", "pm25_max", "co2_avg", "noise_avg"
    )


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest reading and pollution band for a live dashboard."""
    return _replay_stream(spark, data_dir, stations.keep_latest_status)


def stream_high_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's high PM2.5 readings into incidents instead of alerting on each."""
    return _replay_stream(spark, data_dir, incidents.keep_incidents)


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict PM2.5 for incoming readings, carrying lag features across deliveries."""
    return _replay_stream(
        spark, data_dir, scoring.append_predictions, tables.readings(spark, data_dir)
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-time lateness per delivery to help choose a watermark delay."""
    return compute_lateness(tables.readings_feed(spark, data_dir))
