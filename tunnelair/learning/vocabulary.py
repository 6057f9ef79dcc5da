"""Frequency-ordered label indexing for categorical features.

Indexes match those of MLlib's `StringIndexer` with `handleInvalid="keep"`. However, that class
collects all labels in one process, and the cardinality of stations and free-text events grows with
the data. Here the vocabulary is a table and encoding is a join.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunnelair.learning.features import CATEGORIES
from tunnelair.operators.lookup import LookupTable, estimate_row_bytes
from tunnelair.operators.ordering import with_rank
from tunnelair.sources.tables import overwrite_table
from tunnelair.workspace import store

_SCHEMA = "feature string, label string, n bigint, idx int"


def label_counts(df: DataFrame, *mean_cols: str) -> DataFrame:
    """Count non-null labels of all four categories in one pass, as (`feature`, `label`, `n`).

    Also computes the per-label mean of each column in `mean_cols`.
    """
    columns = [F.col(column).alias(category) for category, column in CATEGORIES.items()]
    return (
        df.unpivot(list(mean_cols), columns, "feature", "label")
        .filter(F.isnotnull("label"))
        .groupBy("feature", "label")
        .agg(F.count("*").alias("n"), *(F.avg(name).alias(name) for name in mean_cols))
    )


@dataclass(frozen=True)
class Vocabulary:
    """A (`feature`, `label`, `n`, `idx`) table, with label counts and byte sizes per category."""

    table: DataFrame
    n_labels: dict[str, int]
    n_bytes: dict[str, int]

    @classmethod
    def learn(cls, df: DataFrame, counts: DataFrame | None = None) -> Vocabulary:
        """Index each category's labels from 0 by descending frequency, breaking ties by byte order.

        Pass a precomputed `label_counts(df)` as `counts` to avoid recomputing it.
        """
        counts = (
            label_counts(df)
            if counts is None
            else counts.select("feature", "label", "n")
        )
        ranked = with_rank(counts, "idx", [-F.col("n"), "label"], keys=["feature"])
        table = ranked.withColumn("idx", (F.col("idx") - 1).cast("int"))
        stored = store(table, **_size_aggregates(table))
        return cls._with_sizes(stored.frame, stored.metrics)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        table = spark.read.schema(_SCHEMA).parquet(path)
        aggregates = [
            column.alias(name) for name, column in _size_aggregates(table).items()
        ]
        return cls._with_sizes(table, table.agg(*aggregates).first().asDict())

    @classmethod
    def _with_sizes(cls, table: DataFrame, sizes: dict[str, int]) -> Vocabulary:
        n_labels = {category: sizes[f"{category}_labels"] for category in CATEGORIES}
        n_bytes = {category: sizes[f"{category}_bytes"] or 0 for category in CATEGORIES}
        return cls(table, n_labels, n_bytes)

    def save(self, path: str) -> Vocabulary:
        """Write the table to `path` and return a vocabulary backed by the saved copy."""
        return replace(self, table=overwrite_table(self.table, path))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add `<category>_idx` columns. Unseen and null labels map to `n_labels[category]`."""
        encoded = df
        for category, column in CATEGORIES.items():
            indexes = self.table.filter(F.col("feature") == category).select(
                F.col("label").alias(column), F.col("idx").alias(f"{category}_idx")
            )
            lookup = LookupTable(indexes, (column,), self.n_bytes[category])
            encoded = lookup.join_to(encoded, "left", same_keys=df)
        return encoded.fillna(
            {f"{category}_idx": n for category, n in self.n_labels.items()}
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the out-of-vocabulary labels in `df`, with the index they would be encoded as."""
        oov_index = F.create_map(
            *map(F.lit, chain.from_iterable(self.n_labels.items()))
        )
        return (
            label_counts(df)
            .join(self.table, ["feature", "label"], "left_anti")
            .withColumn("idx", oov_index[F.col("feature")])
        )


def _size_aggregates(table: DataFrame) -> dict[str, Column]:
    aggregates = {}
    row_bytes = estimate_row_bytes(table)
    for category in CATEGORIES:
        in_category = F.col("feature") == category
        aggregates[f"{category}_labels"] = F.count_if(in_category)
        aggregates[f"{category}_bytes"] = F.sum(F.when(in_category, row_bytes))
    return aggregates
