"""Profile the header position and values of each column in incoming files."""

import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.concurrency import map_concurrently
from tunnelair.functions.measures import finite_or_null
from tunnelair.functions.parsing import parse_measure, parse_time
from tunnelair.sources.feed import FileBatch, Feed
from tunnelair.sources.schemas import DECIMAL_FIELDS, FIELDS
from tunnelair.streaming.runner import StreamJob, for_each_file_batch
from tunnelair.streaming.sinks import BatchLog
from tunnelair.streaming.totals import pooled_mean, total
from tunnelair.streaming.windows import StationAverages
from tunnelair.workspace import materialize

_DELIVERY_PARTITION_PATTERN = re.compile(r".*/delivery=(-?\d+)")


def profile_columns(feed: Feed, output: str) -> StreamJob:
    """Maintain station averages from files with any column order, and profile the input rows.

    The result has one row per delivery and field: its header `position`, its non-blank count among
    rows with a valid timestamp, and the mean for measures. This exposes misaligned columns.
    The delivery number is parsed from the file path, e.g. `delivery=7/export.csv`.
    """
    averages = StationAverages(feed, output)
    schema = _profile_columns(feed.no_rows(), None, FIELDS).schema
    profiles = BatchLog(feed.spark, f"{output}/columns", schema)

    def process_batch(file_batch: FileBatch, batch_id: int) -> None:
        file_groups = defaultdict(list)
        for columns, paths in file_batch.layouts.items():
            for path in paths:
                match = _DELIVERY_PARTITION_PATTERN.match(path)
                file_groups[match and int(match[1]), columns].append(path)
        if not file_groups:
            return
        scans = [
            feed.read({columns: paths}) for (_, columns), paths in file_groups.items()
        ]
        group_dfs = map_concurrently(feed.spark, materialize, scans)
        profile_dfs = [
            _profile_columns(df, *key) for df, key in zip(group_dfs, file_groups)
        ]
        profiles.append(reduce(DataFrame.union, profile_dfs), batch_id)
        averages.absorb(reduce(DataFrame.union, group_dfs), batch_id)

    def read_profiles() -> DataFrame:
        by_field = profiles.read().groupBy("delivery_no", "column_name", "position")
        return by_field.agg(total("n_values"), pooled_mean("value_avg", "n_finite"))

    query = for_each_file_batch(feed.as_available(), feed, output, process_batch)
    return StreamJob(query, read_profiles, averages.table.compact)


def _profile_columns(
    raw_df: DataFrame, delivery_no: int | None, columns: tuple[str, ...]
) -> DataFrame:
    def build_column_stats(name: str) -> Column:
        value = (
            finite_or_null(f"{name}_value")
            if name in DECIMAL_FIELDS
            else F.lit(None).cast("double")
        )
        position = columns.index(name) + 1 if name in columns else None
        return F.struct(
            F.lit(delivery_no).cast("int").alias("delivery_no"),
            F.lit(name).alias("column_name"),
            F.lit(position).cast("int").alias("position"),
            F.count_if(F.trim(name) != "").alias("n_values"),
            F.count(value).alias("n_finite"),
            F.avg(value).alias("value_avg"),
        )

    return (
        raw_df.filter(parse_time(F.col("timestamp")).isNotNull())
        .withColumns(
            {f"{name}_value": parse_measure(F.col(name)) for name in DECIMAL_FIELDS}
        )
        .agg(F.array(*map(build_column_stats, FIELDS)).alias("fields"))
        .select(F.inline("fields"))
    )
