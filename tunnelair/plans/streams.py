"""Registry of streaming jobs that can be started by name on a watched directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tunnelair.analysis.index import BaselineStats
from tunnelair.sources.csv_files import read_text_readings, read_typed_readings
from tunnelair.sources.feed import Feed
from tunnelair.sources.files import require_disjoint_paths
from tunnelair.sources.readings import prepare_readings
from tunnelair.streaming import (
    columns,
    incidents,
    readings,
    refresh,
    scoring,
    stations,
    windows,
)
from tunnelair.streaming.runner import StreamJob


class StreamSpec(NamedTuple):
    """A stream's start function, optional history reader and whether it needs a numbered feed."""

    start: Callable[..., StreamJob]
    read_history: (
        Callable[[SparkSession, str, bool], DataFrame | BaselineStats] | None
    ) = None
    numbered: bool = False


def _read_baselines(spark: SparkSession, path: str, multiline: bool) -> BaselineStats:
    return BaselineStats.of(
        prepare_readings(read_typed_readings(spark, path, multiline))
    )


STREAMS = {
    "clean": StreamSpec(readings.append_cleaned),
    "alerts": StreamSpec(readings.append_alerts, _read_baselines, numbered=True),
    "closed-averages": StreamSpec(windows.publish_closed_averages),
    "revisions": StreamSpec(windows.log_revisions, numbered=True),
    "trigger-reports": StreamSpec(windows.report_deliveries, numbered=True),
    "distinct": StreamSpec(readings.append_distinct, numbered=True),
    "columns": StreamSpec(columns.profile_columns),
    "line-index": StreamSpec(windows.keep_line_index, _read_baselines),
    "profiles": StreamSpec(stations.keep_profiles, read_text_readings),
    "status": StreamSpec(stations.keep_latest_status, numbered=True),
    "incidents": StreamSpec(incidents.keep_incidents),
    "predictions": StreamSpec(
        scoring.append_predictions, read_typed_readings, numbered=True
    ),
    "retraining": StreamSpec(refresh.refresh_model, read_typed_readings, numbered=True),
}


def start_stream(
    name: str, feed: Feed, output: str, history: str | None = None, **options
) -> StreamJob:
    """Start a stream, or resume it from `output`.

    `history` is the path to CSV files of historical readings. `options` are passed to the stream's
    start function.
    """
    if name not in STREAMS:
        raise ValueError(f"Unknown stream {name!r}; choose from {', '.join(STREAMS)}")
    spec = STREAMS[name]
    require_disjoint_paths(feed.spark, feed.path, output)
    if spec.numbered and not feed.numbered:
        raise ValueError(f"The stream {name!r} needs a numbered feed")
    if spec.read_history is None:
        return spec.start(feed, output, **options)
    if history is None:
        raise ValueError(f"The stream {name!r} needs a history")
    historical_data = spec.read_history(feed.spark, history, feed.multiline)
    return spec.start(feed, output, historical_data, **options)
