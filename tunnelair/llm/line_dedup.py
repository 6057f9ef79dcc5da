"""Cross-document line deduplication, backed by an LSM-style index of sorted runs.

A run is a table of line hashes and their document counts, bucketed and sorted by hash. Each new
batch is sort-merge anti-joined against the runs to skip lines that are already common in a run,
and the rest is written as a level-0 run. A full level is compacted into one run at the next level.
Each batch is therefore joined with a logarithmic number of runs, none of which needs a shuffle.

Lines are normalised by trimming ASCII whitespace and lowercasing A-Z, then stored as 128-bit
hashes. Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunnelair import settings
from tunnelair.llm import corpus
from tunnelair.operators.lookup import salted_join
from tunnelair.sources.files import HadoopPath
from tunnelair.sources.tables import SUCCESS_MARKER_KEY
from tunnelair.workspace import materialize, new_temp_dir, store

WHITESPACE = " \t\n\x0b\x0c\r"
_RUN_SCHEMA = "line_hash binary, n_documents long"
_RUN_NAME_PATTERN = re.compile(
    r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-common-at-(\d+)-(\d+)"
)


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, n_batches: int = 4
) -> DataFrame:
    """Remove every line whose normalised form appears in at least `min_documents` documents.

    Rewrites `text` with the remaining lines, and adds or replaces `n_lines` (the original count) and
    `n_dropped`. Other columns are preserved. A null or empty text counts as one empty line, and
    blank lines are always kept. Rows with the same `doc_id`, including null, count as one document.
    Texts are never truncated, and empty input gives empty output.

    Documents are added to a new index in `n_batches` batches. Lines are removed only after the last
    batch, so the result does not depend on the number of batches.
    """
    spark = docs.sparkSession
    lines = store(hash_lines(docs))
    index = LineIndex(spark, new_temp_dir(spark, "line-runs"), min_documents)
    batch_expr = F.pmod(F.xxhash64("key.doc_id"), n_batches)
    for batch_id in range(n_batches):
        index.add(lines.in_parts.filter(batch_expr == batch_id), batch_id)
    cleaned = index.without_common_lines(docs, lines.in_parts)
    lines.discard()
    index.folder.remove()
    return cleaned


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with the document `key`, `line_no` and `line_hash`."""
    stripped = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    return (
        docs.select(corpus.row_key().alias("key"), "text")
        .select("key", F.posexplode(stripped).alias("line_no", "line"))
        .filter(F.col("line") != "")
        .select(
            "key",
            "line_no",
            F.unhex(F.md5(_ascii_lower(F.col("line")))).alias("line_hash"),
        )
    )


class RunMetadata(NamedTuple):
    """Metadata encoded in a run's directory name."""

    first_batch: int
    last_batch: int
    level: int
    n_buckets: int
    min_documents: int
    attempt_id: int

    @property
    def name(self) -> str:
        return "batches-{}-{}-level-{}-buckets-{}-common-at-{}-{}".format(*self)

    def covers(self, batch_id: int) -> bool:
        return self.first_batch <= batch_id <= self.last_batch


class LineIndex:
    """A directory of sorted runs that persists across sessions. Supports one writer at a time.

    A run is visible only once fully written, and a compacted run supersedes its inputs, so the
    index stays valid if a job fails at any point.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_documents: int = 10,
        runs_per_level: int = 4,
    ):
        if runs_per_level < 2:
            raise ValueError("Compaction needs at least two runs per level")
        self.spark = spark
        self.folder = HadoopPath(spark, index_dir)
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self._written: set[RunMetadata] = set()
        runs = self.runs()
        if any(run.min_documents != min_documents for run in runs):
            raise ValueError(
                f"{index_dir} stops counting at {runs[0].min_documents} documents"
            )
        self.n_buckets = (
            runs[0].n_buckets if runs else settings.get_shuffle_parallelism(spark)
        )

    def runs(self) -> list[RunMetadata]:
        """List the committed runs not superseded by compaction, oldest first."""
        matches = filter(None, map(_RUN_NAME_PATTERN.fullmatch, self.folder.names()))
        all_runs = [RunMetadata(*map(int, match.groups())) for match in matches]
        committed = [run for run in all_runs if (self.folder / run.name).is_complete()]
        return sorted(
            run
            for run in committed
            if not any(
                other.level > run.level and other.covers(run.first_batch)
                for other in committed
            )
        )

    def clean_batch(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of documents and return them without the lines that are common so far."""
        lines = materialize(hash_lines(docs))
        self.add(lines, batch_id)
        return self.without_common_lines(docs, lines)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index `hash_lines` output. Batch ids must be consecutive from 0; replays are ignored."""
        runs = self.runs()
        next_batch_id = runs[-1].last_batch + 1 if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(f"Batch {next_batch_id} must come before batch {batch_id}")
        if batch_id == next_batch_id:
            line_doc_pairs = lines.select("line_hash", "key.doc_id").distinct()
            counts = line_doc_pairs.groupBy("line_hash").agg(
                F.count("*").alias("n_documents")
            )
            for run in runs:
                common_hashes = self._common(self._read(run))
                counts = counts.join(
                    common_hashes.hint("merge"), "line_hash", "left_anti"
                )
            self._write(counts, batch_id, batch_id, level=0)
        self._compact()

    def without_common_lines(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Clean `docs` as `drop_common_lines` does, given their already indexed `hash_lines` output."""
        common_hashes = materialize(self._common(self._counts_for(lines)))
        lines_to_drop = (
            salted_join(lines, common_hashes, ["line_hash"], "left_semi")
            .groupBy("key")
            .agg(F.collect_set("line_no").alias("fact"))
        )
        drop_indices_col = corpus.temp_column_name()
        lines_col = corpus.temp_column_name()
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines_col) - 1), drop_indices_col
        )
        cleaned_text = F.array_join(
            F.transform(keep_indices, lambda idx: F.col(lines_col)[idx]), "\n"
        )
        output_columns = {
            "text": F.coalesce(cleaned_text, corpus.text_or_empty()),
            "n_lines": F.size(lines_col).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(drop_indices_col)).cast("long"),
        }
        joined = corpus.attach(
            docs, corpus.row_key(), lines_to_drop, drop_indices_col
        ).withColumn(lines_col, _split_lines())
        return joined.withColumns(output_columns).drop(drop_indices_col, lines_col)

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self.runs_per_level :]
            if (
                len(latest_runs) < self.runs_per_level
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            first, last = latest_runs[0], latest_runs[-1]
            self._write(
                self._merged(latest_runs),
                first.first_batch,
                last.last_batch,
                last.level + 1,
            )
            for run in self._written.intersection(latest_runs):
                (self.folder / run.name).remove()

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("n_documents") >= self.min_documents).select(
            "line_hash"
        )

    def _counts_for(self, lines: DataFrame) -> DataFrame:
        """Return document counts for the given lines, summed across all runs."""
        runs = self.runs()
        if len(runs) == 1:
            return self._read(runs[0])
        counts = lines.select("line_hash").distinct().withColumn("so_far", F.lit(0))
        for run in runs:
            counts = counts.join(
                self._read(run).hint("merge"), "line_hash", "left"
            ).select(
                "line_hash",
                (F.col("so_far") + F.zeroifnull("n_documents")).alias("so_far"),
            )
        return counts.withColumnRenamed("so_far", "n_documents")

    def _merged(self, runs: list[RunMetadata]) -> DataFrame:
        # Read as plain Parquet: Spark 4.1 treats a union of bucketed scans as bucketed itself, and
        # would aggregate each run separately.
        counts = self.spark.read.schema(_RUN_SCHEMA).parquet(*map(self._path, runs))
        return counts.groupBy("line_hash").agg(
            F.sum("n_documents").alias("n_documents")
        )

    def _write(
        self, counts: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> None:
        """Write a run. Each attempt uses a new directory, so existing data is never overwritten."""
        run = RunMetadata(
            first_batch,
            last_batch,
            level,
            self.n_buckets,
            self.min_documents,
            uuid4().node,
        )
        with self._catalog_entry() as table:
            (
                counts.repartition(run.n_buckets, "line_hash")
                .write.bucketBy(run.n_buckets, "line_hash")
                .sortBy("line_hash")
                .option(SUCCESS_MARKER_KEY, True)
                .saveAsTable(table, "parquet", path=self._path(run))
            )
        self._written.add(run)

    def _read(self, run: RunMetadata) -> DataFrame:
        location = self._path(run).replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.n_buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self.spark.table(table)

    def _path(self, run: RunMetadata) -> str:
        return (self.folder / run.name).qualified()

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since bucketing metadata requires the catalog."""
        table = f"line_run{corpus.temp_column_name()}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


def _split_lines() -> Column:
    return F.split(corpus.text_or_empty(), "\n")


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster, but would also change non-ASCII letters."""
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        translated
    )
