"""Streaming file source for the directory where sensor files are delivered.

Spark's streaming CSV source applies one column order to all files. These streams therefore emit
new file paths, and each trigger reads its files by their own headers, with an explicit schema.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tunnelair.concurrency import map_concurrently
from tunnelair.sources.csv_files import READ_OPTIONS, align_schema_to_header
from tunnelair.sources.files import HadoopPath
from tunnelair.sources.schemas import FIELDS, NUMBERED_FEED_SCHEMA, TEXT_SCHEMA
from tunnelair.sources.tables import create_literal_df

# Every file must contain these fields; the other reading fields are optional.
REQUIRED_FIELDS = ("timestamp", "station", "pm25")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BACKLOG_BYTES_PER_CORE = 256 << 20

# By default Spark skips files modified more than a week before the newest one it has seen, which
# could drop late-arriving files from a station that was offline.
_MAX_FILE_AGE = "36500d"


class FileBatch(NamedTuple):
    """A trigger's readable files grouped by column order, and its rejected files with reasons."""

    layouts: dict[tuple[str, ...], list[str]]
    refused: dict[str, str]


@dataclass(frozen=True)
class Feed:
    """A directory of CSV files with headers, read recursively in order of modification time.

    numbered: the files also have the columns `record_id` and `delivery_no`.
    files_per_delivery: fixed file count per delivery, so a trigger can read exactly one delivery.
    multiline: quoted fields may contain line breaks.
    follow: keep watching for new files instead of stopping after the existing ones.
    columns_like: path to a sample export that defines the column order for headerless files.
    """

    spark: SparkSession
    path: str
    numbered: bool = False
    files_per_delivery: int | None = None
    multiline: bool = False
    follow: bool = False
    columns_like: str | None = None

    @property
    def schema(self) -> StructType:
        return NUMBERED_FEED_SCHEMA if self.numbered else TEXT_SCHEMA

    def by_file(self) -> DataFrame:
        """Stream file paths, one file per trigger."""
        return self._paths(maxFilesPerTrigger=1)

    def by_delivery(self) -> DataFrame:
        """Stream file paths, one delivery per trigger (all pending files if its size is unset)."""
        return self._paths(maxFilesPerTrigger=self.files_per_delivery)

    def as_available(self) -> DataFrame:
        """Stream all pending file paths, splitting a large backlog across triggers."""
        cores = self.spark.sparkContext.defaultParallelism
        return self._paths(maxBytesPerTrigger=cores * _BACKLOG_BYTES_PER_CORE)

    def rows_by_delivery(self) -> DataFrame:
        """Stream rows, as required for watermarks. Fails if a header's column order differs."""
        columns = (
            self._columns(self.columns_like) if self.columns_like else self.schema.names
        )
        base_reader = self._watcher(maxFilesPerTrigger=self.files_per_delivery)
        reader = base_reader.schema(
            align_schema_to_header(self.schema, columns)
        ).options(**self._dialect)
        return self._in_usual_order(reader.csv(self.path, enforceSchema=False))

    def inspect(self, paths: Sequence[str]) -> FileBatch:
        """Validate headers case-insensitively and group the valid files by column order."""
        header_paths = [self.columns_like or path for path in paths]
        headers = map_concurrently(self.spark, self._columns, header_paths)
        required_columns = [
            n for n in self.schema.names if n in REQUIRED_FIELDS or n not in FIELDS
        ]
        layouts, rejected = defaultdict(list), {}
        for path, columns in zip(paths, headers):
            if missing := [name for name in required_columns if name not in columns]:
                rejected[path] = f"the header lacks {', '.join(missing)}"
            elif len(set(columns)) < len(columns):
                rejected[path] = "the header repeats a field"
            else:
                layouts[columns].append(path)
        return FileBatch(dict(layouts), rejected)

    def read(self, layouts: dict[tuple[str, ...], list[str]]) -> DataFrame:
        """Read the files into the feed's `schema`, filling missing columns with null."""
        dfs = [
            self.spark.read.schema(align_schema_to_header(self.schema, columns))
            .options(**self._dialect)
            .csv([re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths])
            for columns, paths in layouts.items()
        ]
        return reduce(
            DataFrame.union, map(self._in_usual_order, dfs or [self.no_rows()])
        )

    def no_rows(self) -> DataFrame:
        """Return an empty batch, from which a job can derive its output schema."""
        return create_literal_df(self.spark, [], self.schema)

    @property
    def _dialect(self) -> dict[str, object]:
        return {
            **READ_OPTIONS,
            "multiLine": self.multiline,
            "header": not self.columns_like,
        }

    def _columns(self, path: str) -> tuple[str, ...]:
        """Return a file's lowercase column names. Unknown columns are named by position."""
        [names] = csv.reader([HadoopPath(self.spark, path).first_line().lower()])
        names = map(str.strip, names)
        return tuple(
            n if n in self.schema.names else f"_{i}" for i, n in enumerate(names)
        )

    def _in_usual_order(self, df: DataFrame) -> DataFrame:
        null_columns = {
            name: F.lit(None).cast("string")
            for name in FIELDS
            if name not in df.columns
        }
        return df.withColumns(null_columns).select(*self.schema.names)

    def _paths(self, **rate_limits: int | None) -> DataFrame:
        files_df = (
            self._watcher(**rate_limits)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(self.path)
        )
        return files_df.select("path")

    def _watcher(self, **rate_limits: int | None) -> DataStreamReader:
        if not HadoopPath(self.spark, self.path).exists():
            raise FileNotFoundError(f"The folder to watch does not exist: {self.path}")
        active_limits = {
            option: limit for option, limit in rate_limits.items() if limit
        }
        return self.spark.readStream.options(
            **active_limits, maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True
        )
