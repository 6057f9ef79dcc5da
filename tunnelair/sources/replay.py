"""Export archived tables as CSV input files for backfills and reruns."""

import math
import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tunnelair import settings
from tunnelair.concurrency import map_concurrently
from tunnelair.sources.csv_files import WRITE_OPTIONS
from tunnelair.sources.feed import Feed
from tunnelair.sources.files import HadoopPath
from tunnelair.sources.schemas import FIELDS, NUMBERED_FEED_SCHEMA
from tunnelair.workspace import new_temp_dir

# Files of this size fit in one input split, so unsplittable multiline CSV costs no parallelism.
MAX_ROWS_PER_FILE = 1_000_000
_MIN_ROWS_PER_FILE = 100_000


class CsvCopy(NamedTuple):
    """A directory of CSV files and whether reading it requires the `multiline` option."""

    path: str
    multiline: bool


def write_csv_copy(table: DataFrame) -> CsvCopy:
    """Write `table` unchanged as CSV to a new temporary directory."""
    path = new_temp_dir(table.sparkSession, "csv")
    observation = Observation()
    writer = table.observe(
        observation, F.count_if(has_line_break(table)).alias("line_breaks")
    ).write
    writer.options(**WRITE_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(path)
    return CsvCopy(path, multiline=observation.get["line_breaks"] > 0)


def replay_as_feed(
    deliveries: DataFrame, numbered: bool = True, few_files: bool = False
) -> Feed:
    """Write an archived feed to a new streaming input directory in `delivery_no` order.

    Every delivery is split into the same number of files, so a stream can consume exactly one
    delivery per trigger while large deliveries are still written in parallel. Set `few_files` to
    minimize the file count for streams that process one file per trigger.
    """
    spark = deliveries.sparkSession
    input_dir = HadoopPath(spark, new_temp_dir(spark, "feed"))
    columns = NUMBERED_FEED_SCHEMA.names if numbered else FIELDS

    max_delivery_rows, n_multiline_rows = (
        deliveries.groupBy("delivery_no")
        .agg(
            F.count("*").alias("n"),
            F.count_if(has_line_break(deliveries)).alias("breaks"),
        )
        .agg(F.coalesce(F.max("n"), F.lit(1)), F.sum("breaks"))
        .first()
    )
    parallelism = 1 if few_files else spark.sparkContext.defaultParallelism
    min_parts = math.ceil(max_delivery_rows / MAX_ROWS_PER_FILE)
    n_parts = max(min_parts, min(parallelism, max_delivery_rows // _MIN_ROWS_PER_FILE))
    part_expr = F.pmod(F.xxhash64("record_id"), F.lit(n_parts))
    (
        deliveries.withColumns({"delivery": F.col("delivery_no"), "part": part_expr})
        .select(*columns, "delivery", "part")
        .repartition(settings.get_shuffle_parallelism(spark), "delivery", "part")
        .write.partitionBy("delivery", "part")
        .options(**WRITE_OPTIONS, maxRecordsPerFile=0)
        .csv(input_dir.path)
    )

    delivery_nos = sorted(
        int(name.partition("=")[2]) for name in input_dir.names() if "=" in name
    )
    base_mtime = int(time.time()) - len(delivery_nos)

    def set_file_mtime(file_index: int) -> None:
        """Set the mtime that streams order files by. Empty partitions get a header-only file."""
        delivery_index, part = divmod(file_index, n_parts)
        part_dir = input_dir / f"delivery={delivery_nos[delivery_index]}/part={part}"
        file = part_dir / next(
            (n for n in part_dir.names() if n.startswith("part-")), "empty.csv"
        )
        if not file.exists():
            file.write_text(",".join(columns) + "\n")
        file.set_modified((base_mtime + delivery_index) * 1000)

    map_concurrently(spark, set_file_mtime, range(len(delivery_nos) * n_parts))
    return Feed(
        spark, input_dir.path, numbered, n_parts, multiline=bool(n_multiline_rows)
    )


def has_line_break(table: DataFrame) -> Column:
    row_text = F.concat_ws(
        "", *(name for name, sql_type in table.dtypes if sql_type == "string")
    )
    return row_text.contains("\n") | row_text.contains("\r")
