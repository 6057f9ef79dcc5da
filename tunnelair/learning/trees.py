"""Regression trees over binned features, with each split stored as a bitset of its left bins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunnelair.learning.bins import BinnedFeature, unpack_bins, pack_bins
from tunnelair.sources.tables import overwrite_table

_SCHEMA = (
    "number int, inputs array<string>, depth int, feature array<bigint>, right array<bigint>, "
    "start array<bigint>, value array<double>, gain array<double>, bits binary"
)


def take_unchecked(values: np.ndarray, indices: np.ndarray | int) -> np.ndarray:
    """Return the values at `indices`, which must be valid. Bounds checks would double the time."""
    return values.take(indices, mode="wrap")


class Tree(NamedTuple):
    """A tree stored as per-node arrays, root first, with the bitsets of all splits in `bits`.

    A row goes to node `right`, or to `right - 1` if the bit at `start` plus its bin for
    `feature` is set. For a leaf, `right` points to itself and `start` points to unset bits.
    """

    feature: np.ndarray
    right: np.ndarray
    start: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    bits: np.ndarray

    def goes_left(self, nodes: np.ndarray | int, bins: np.ndarray) -> np.ndarray:
        bit_idx = take_unchecked(self.start, nodes) + bins
        return (
            take_unchecked(self.bits, bit_idx >> 3) >> (bit_idx.astype(np.uint8) & 7)
            & 1
        ).view(bool)

    def predict(self, bins: np.ndarray, depth: int) -> np.ndarray:
        """Return the leaf value for each row of `bins`."""
        row_offsets = np.arange(0, bins.size, bins.shape[1])
        nodes = np.zeros(len(bins), np.intp)
        for _ in range(depth):
            feature_bins = take_unchecked(
                bins, row_offsets + take_unchecked(self.feature, nodes)
            )
            nodes = take_unchecked(self.right, nodes) - self.goes_left(
                nodes, feature_bins
            )
        return take_unchecked(self.value, nodes)


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees of at most `depth` over the `inputs` columns. The prediction is the sum of their values."""

    spark: SparkSession
    inputs: list[str]
    depth: int
    members: list[Tree]

    def transform(self, df: DataFrame, inputs: Sequence[BinnedFeature]) -> DataFrame:
        """Add a `prediction` column. `inputs` gives the number of bins for each feature."""
        broadcast_trees, depth = self._shared, self.depth

        @F.arrow_udf("double")
        def predict(*words: pa.Array) -> pa.Array:
            columns = unpack_bins(inputs, [word.to_numpy() for word in words])
            bins = np.stack(list(columns), axis=1, dtype=np.int32)
            return pa.array(
                sum(
                    Tree(*tree_arrays).predict(bins, depth)
                    for tree_arrays in broadcast_trees.value
                )
            )

        return df.withColumn("prediction", predict(*pack_bins(inputs)))

    def importances(self) -> list[float]:
        """Return each feature's share of the total split gain, or all zeros if there are no splits."""
        gains = sum(
            np.bincount(tree.feature, tree.gain, len(self.inputs))
            for tree in self.members
        )
        return (gains / (gains.sum() or 1)).tolist()

    def save(self, path: str) -> None:
        rows = [
            (
                tree_idx,
                self.inputs,
                self.depth,
                *(array.tolist() for array in node_arrays),
                bits.tobytes(),
            )
            for tree_idx, (*node_arrays, bits) in enumerate(self.members)
        ]
        trees_rdd = self.spark.sparkContext.parallelize(rows, len(rows))
        overwrite_table(self.spark.createDataFrame(trees_rdd, _SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        rows = sorted(spark.read.schema(_SCHEMA).parquet(path).collect())
        trees = [
            Tree(*map(np.array, node_arrays), np.frombuffer(bits, np.uint8))
            for _, _, _, *node_arrays, bits in rows
        ]
        return cls(spark, rows[0].inputs, rows[0].depth, trees)

    @cached_property
    def _shared(self) -> Broadcast:
        """Broadcast the trees as plain tuples, which executors can deserialize without this package."""
        return self.spark.sparkContext.broadcast([tuple(tree) for tree in self.members])
