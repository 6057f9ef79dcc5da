"""Random forest and gradient-boosted tree training for large, high-cardinality datasets.

The algorithm follows MLlib's, with one bin per category value. In MLlib, however, each task sends
every bin of every node, so the cost is tasks times cardinality, and both grow with the network.
Here rows are partitioned by the highest-cardinality feature and tasks send only non-empty bins.
Each tree level is one job: per-block histograms are grouped by node to find its best split.
"""

from __future__ import annotations

import math
import pickle
import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunnelair import settings
from tunnelair.functions.draws import SEED
from tunnelair.learning.bins import BinnedFeature, unpack_bins, pack_bins
from tunnelair.learning.features import LABEL
from tunnelair.learning.trees import Tree, TreeEnsemble, take_unchecked

# Together these bound the rows and the histograms that one task holds in memory.
_MAX_BLOCK_ROWS = 1_000_000
_TREES_PER_PASS = 16

# Task startup costs about as much as one boosted tree level on one block, so tasks batch blocks.
_BLOCKS_PER_TASK = 4

# Combining columns pays off while their totals fit the CPU cache and are far fewer than the rows.
_MAX_COMBINATIONS = 1 << 14
_MIN_ROWS_PER_COMBINATION = 32

# Blocks traverse a tree in chunks that fit the CPU cache but still give each leaf enough rows.
_MIN_SLAB_ROWS = 1 << 16
_CHUNK_ROWS_PER_LEAF = 1 << 13

# With a lower limit Spark checks the batch size after every row, which costs more than filling it.
# Packed rows are a few words wide, so the per-batch row limit already bounds the size in bytes.
_UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}

_SLICES_PER_BLOCK = 16
_MIN_NODES_PER_TASK = 4
_WORD_PREFIX = "_word"
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# MLlib's learning rate, applied to every boosted tree except the first.
_STEP_SIZE = 0.1

# Means within this relative tolerance differ only by floating-point error.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TreeTrainer:
    """Trains trees on rows cached as a few (columns, row hashes, targets) blocks per partition.

    Each column is dictionary-encoded as the block's distinct bins and each row's index into them.
    """

    spark: SparkSession
    inputs: Sequence[BinnedFeature]
    blocks: RDD

    @classmethod
    @contextmanager
    def on(
        cls, df: DataFrame, n_rows: int, inputs: Sequence[BinnedFeature]
    ) -> Iterator[TreeTrainer]:
        packed_df = partition_by_label(df, n_rows, inputs).mapInArrow(
            partial(_pack, inputs), "block binary"
        )
        cores = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = cores * math.ceil(
            n_rows / (cores * _BLOCKS_PER_TASK * _MAX_BLOCK_ROWS)
        )
        with settings.overridden(df.sparkSession, _UNLIMITED_BATCH_BYTES_CONF):
            blocks = packed_df.rdd.coalesce(n_tasks).map(
                lambda row: pickle.loads(row.block)
            )
        blocks.persist(_STORAGE_LEVEL)
        try:
            blocks.count()
            yield cls(df.sparkSession, inputs, blocks)
        finally:
            blocks.unpersist()
            blocks.cleanShuffleDependencies()

    def forest(self, n_trees: int, depth: int) -> TreeEnsemble:
        """Fit a random forest with a bootstrap sample per tree and a third of the features per node."""
        max_features = (
            math.ceil(len(self.inputs) / 3) if n_trees > 1 else len(self.inputs)
        )
        rng, trees = random.Random(SEED), []
        bootstrap_seeds = [rng.getrandbits(32) | 1 for _ in range(n_trees)]
        for start in range(0, n_trees, _TREES_PER_PASS):
            batch_seeds = bootstrap_seeds[start : start + _TREES_PER_PASS]
            for tree in self._grow(self.blocks, batch_seeds, depth, max_features):
                normalized_gains = tree.gain / (tree.gain.sum() or 1)
                trees.append(
                    tree._replace(value=tree.value / n_trees, gain=normalized_gains)
                )
        return TreeEnsemble(
            self.spark, [feature.name for feature in self.inputs], depth, trees
        )

    def boosted(self, n_trees: int, depth: int) -> TreeEnsemble:
        """Fit the first tree to the label and the rest to the negative gradient of squared error."""
        blocks = self.blocks.map(_combine_columns).persist(_STORAGE_LEVEL)
        cached_rdds, trees = [blocks], []
        try:
            for iteration in range(n_trees):
                if iteration:
                    latest = blocks.context.broadcast(tuple(trees[-1]))
                    blocks = blocks.map(
                        partial(_update_residuals, latest, iteration == 1)
                    ).persist(_STORAGE_LEVEL)
                    cached_rdds.append(blocks)
                [tree] = self._grow(blocks, [None], depth, len(self.inputs))
                trees.append(
                    tree._replace(value=tree.value * (_STEP_SIZE if iteration else 1))
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return TreeEnsemble(
            self.spark, [feature.name for feature in self.inputs], depth, trees
        )

    def _grow(
        self,
        blocks: RDD,
        bootstrap_seeds: Sequence[int | None],
        depth: int,
        max_features: int,
    ) -> list[Tree]:
        """Grow one tree per bootstrap seed, level by level. A seed of None uses every row once."""
        builders = [
            _TreeBuilder(self.inputs, max_features, seed) for seed in bootstrap_seeds
        ]
        for _ in range(depth):
            leaves = [(builder, node) for builder in builders for node in builder.open]
            if not leaves:
                break
            level = blocks.context.broadcast(
                [
                    (tuple(builder.tree()), builder.sample, builder.open)
                    for builder in builders
                ]
            )
            n_tasks = min(
                blocks.getNumPartitions(), math.ceil(len(leaves) / _MIN_NODES_PER_TASK)
            )
            splits = (
                blocks.mapPartitionsWithIndex(
                    partial(_build_histograms, self.inputs, level)
                )
                .groupByKey(n_tasks)
                .mapValues(partial(_find_best_split, self.inputs))
            )
            best_splits = splits.collectAsMap()
            splits.cleanShuffleDependencies()
            level.destroy()
            for leaf_key, (builder, node) in enumerate(leaves):
                builder.settle(node, *best_splits.get(leaf_key, (0.0, None)))
        return [builder.tree() for builder in builders]


class _TreeBuilder:
    """Builds one tree. `open` maps each leaf that may still split to its candidate features."""

    def __init__(
        self,
        inputs: Sequence[BinnedFeature],
        max_features: int,
        bootstrap_seed: int | None,
    ):
        self._draw = partial(
            random.Random(bootstrap_seed or SEED).sample,
            range(len(inputs)),
            max_features,
        )
        self._nodes = []
        self._bits = bytearray(math.ceil(inputs[0].n_bins / 8))
        self.sample, self.open = bootstrap_seed, {}
        self._add_leaf(0.0)

    def settle(self, node: int, mean: float, split: tuple | None) -> None:
        del self.open[node]
        if split is None:
            self._nodes[node] = (0, node, 0, mean, 0.0)
            return
        gain, feature, bits, child_means = split
        self._nodes[node] = (
            feature,
            len(self._nodes) + 1,
            8 * len(self._bits),
            mean,
            gain,
        )
        self._bits += bits
        for child_mean in child_means:
            self._add_leaf(child_mean)

    def tree(self) -> Tree:
        return Tree(
            *map(np.array, zip(*self._nodes)),
            np.frombuffer(bytes(self._bits), np.uint8),
        )

    def _add_leaf(self, mean: float) -> None:
        node = len(self._nodes)
        self._nodes.append((0, node, 0, mean, 0.0))
        self.open[node] = sorted(self._draw())


def partition_by_label(
    df: DataFrame, n_rows: int, inputs: Sequence[BinnedFeature]
) -> DataFrame:
    """Return the packed features, a row hash (`lot`) and the label in balanced partitions.

    The partition key is the highest-cardinality categorical feature, salted against skew, so each
    partition holds few of its values. The n-th most frequent value has at most 1/n of the rows,
    which determines how many salt buckets keep each one to a small fraction of a block.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    parallelism = min(cores, math.ceil(n_rows / settings.block_rows(spark)))
    n_blocks = parallelism * math.ceil(n_rows / (parallelism * _MAX_BLOCK_ROWS))
    row_hash = F.xxhash64(F.lit(SEED), "reading_id", "timestamp").alias("lot")
    words = [
        word.alias(f"{_WORD_PREFIX}{i}") for i, word in enumerate(pack_bins(inputs))
    ]
    categorical_features = [feature for feature in inputs if feature.is_category]
    if not categorical_features:
        return df.select(LABEL, row_hash, *words).repartition(n_blocks, "lot")
    partition_key = F.col(
        max(categorical_features, key=lambda feature: feature.n_bins).name
    )
    n_salt_buckets = F.ceil(_SLICES_PER_BLOCK * n_blocks / (partition_key + 1))
    df = df.select(partition_key, LABEL, row_hash, *words)
    return df.repartition(n_blocks, partition_key, F.pmod("lot", n_salt_buckets))


def _pack(
    inputs: Sequence[BinnedFeature], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition as one block with a deterministic row order."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    row_hashes = table["lot"].to_numpy()
    labels = table[LABEL].to_numpy()
    order = np.lexsort((row_hashes, labels))
    words = [
        table[name].to_numpy()[order]
        for name in table.column_names
        if name.startswith(_WORD_PREFIX)
    ]
    columns = [_dictionary_encode(bins) for bins in unpack_bins(inputs, words)]
    block = (columns, row_hashes[order].astype(np.uint32), labels[order].astype(float))
    yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each row's code (its index into them)."""
    is_present = np.bincount(values) > 0
    codes = (np.cumsum(is_present) - is_present).astype(
        np.min_scalar_type(is_present.sum())
    )
    return np.flatnonzero(is_present), take_unchecked(codes, values)


def _combine_columns(block: tuple) -> tuple:
    """Re-encode a block so that columns with few bin combinations share one array of codes.

    Each such column stores its bin for every combination, so one pass aggregates them all.
    """
    columns, row_hashes, targets = block
    max_combinations = min(_MAX_COMBINATIONS, len(targets) // _MIN_ROWS_PER_COMBINATION)
    groups = []
    for column_idx, (bins, codes) in sorted(
        enumerate(columns), key=lambda item: len(item[1][0])
    ):
        for group_idx, (n_combinations, group_bins, shared_codes) in enumerate(groups):
            if n_combinations * len(bins) > len(targets):
                continue
            pairs, pair_codes = _dictionary_encode(
                shared_codes.astype(np.intp) * len(bins) + codes
            )
            if len(pairs) <= max_combinations:
                group_codes, column_codes = np.divmod(pairs, len(bins))
                group_bins = {
                    i: take_unchecked(member_bins, group_codes)
                    for i, member_bins in group_bins.items()
                }
                groups[group_idx] = (
                    len(pairs),
                    group_bins | {column_idx: take_unchecked(bins, column_codes)},
                    pair_codes,
                )
                break
        else:
            groups.append((len(bins), {column_idx: bins}, codes))
    combined = {
        i: (bins, shared_codes)
        for _, group_bins, shared_codes in groups
        for i, bins in group_bins.items()
    }
    return [combined[i] for i in range(len(columns))], row_hashes, targets


def _rows_by_leaf(
    tree: Tree, columns: list, row_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    features = tree.feature.tolist()
    right_children = tree.right.tolist()
    stack = [(0, row_indices)]
    while stack:
        node, row_indices = stack.pop()
        if not len(row_indices):
            continue
        right = right_children[node]
        if right == node:
            yield node, row_indices
        else:
            bins, codes = columns[features[node]]
            is_left = _left_child_mask(
                tree, node, bins, take_unchecked(codes, row_indices)
            )
            for child, mask in ((right, ~is_left), (right - 1, is_left)):
                stack.append((child, take_unchecked(row_indices, mask.nonzero()[0])))


def _left_child_mask(
    tree: Tree, node: int, bins: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows that go left, evaluated per bin or per row, whichever are fewer."""
    if len(codes) < len(bins):
        return tree.goes_left(node, take_unchecked(bins, codes))
    is_left = tree.goes_left(node, bins)
    n_left = int(np.count_nonzero(is_left))
    # For threshold splits (all continuous features), a comparison is much faster than a lookup.
    return (
        codes < n_left if is_left.argmin() == n_left else take_unchecked(is_left, codes)
    )


def _update_residuals(latest: Broadcast, from_labels: bool, block: tuple) -> tuple:
    """Return the block with its targets set to twice the residual after the `latest` tree."""
    (columns, row_hashes, targets), tree = block, Tree(*latest.value)
    targets = targets * (2 if from_labels else 1)
    for leaf, row_indices in _rows_by_leaf(tree, columns, np.arange(len(targets))):
        targets[row_indices] -= 2 * tree.value[leaf]
    return columns, row_hashes[:0], targets


def _build_histograms(
    inputs: Sequence[BinnedFeature],
    level: Broadcast,
    block_no: int,
    blocks: Iterable[tuple],
) -> Iterator[tuple[int, tuple]]:
    """Yield the non-empty cells and their totals per open leaf. A cell is one bin of one feature.

    Totals are complex numbers (row count + i * target sum), so one addition updates both.
    """
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)
    ).astype(np.uint8)
    for columns, row_hashes, targets in blocks:
        aggregator = _HistogramAggregator(inputs, columns)
        key_offset = 0
        for tree_arrays, seed, features_by_leaf in level.value:
            leaf_keys = {
                leaf: key for key, leaf in enumerate(features_by_leaf, key_offset)
            }
            key_offset += len(features_by_leaf)
            # Leaf sums are buffered until the last chunk. This size keeps them proportional to the rows.
            size = max(
                _MIN_SLAB_ROWS,
                len(features_by_leaf) * max(_CHUNK_ROWS_PER_LEAF, aggregator.most_bins),
            )
            for chunk, chunk_columns in _iter_row_chunks(columns, len(targets), size):
                counts = (
                    take_unchecked(
                        poisson_lookup, row_hashes[chunk] * np.uint32(seed) >> 16
                    )
                    if seed
                    else None
                )
                sampled_indices = (
                    np.flatnonzero(counts > 0)
                    if seed
                    else np.arange(len(targets[chunk]))
                )
                for leaf, row_indices in _rows_by_leaf(
                    Tree(*tree_arrays), chunk_columns, sampled_indices
                ):
                    if leaf not in features_by_leaf:
                        continue
                    row_stats = np.empty(len(row_indices), complex)
                    row_stats.real = weights = (
                        take_unchecked(counts, row_indices).astype(float) if seed else 1
                    )
                    row_stats.imag = weights * take_unchecked(
                        targets[chunk], row_indices
                    )
                    aggregator.add(
                        leaf,
                        features_by_leaf[leaf],
                        chunk_columns,
                        row_indices,
                        row_stats,
                    )
                    if chunk.stop >= len(targets):
                        yield leaf_keys[leaf], (
                            block_no,
                            *aggregator.pop(leaf, features_by_leaf[leaf]),
                        )
            for leaf in list(aggregator.waiting):
                yield leaf_keys[leaf], (
                    block_no,
                    *aggregator.pop(leaf, features_by_leaf[leaf]),
                )


def _iter_row_chunks(
    columns: list, n_rows: int, size: int
) -> Iterator[tuple[slice, list]]:
    """Yield the slice and column views for each chunk of `size` consecutive rows."""
    for start in range(0, n_rows, size):
        chunk = slice(start, start + size)
        yield chunk, [(bins, codes[chunk]) for bins, codes in columns]


class _HistogramAggregator:
    """Aggregates one block's rows by leaf and cell. Columns that share codes share their sums."""

    def __init__(self, inputs: Sequence[BinnedFeature], columns: list):
        distinct = [np.unique(bins, return_inverse=True) for bins, _ in columns]
        owner_by_codes = {}
        self._cells = [
            np.int32(offset + bins)
            for offset, (bins, _) in zip(_cell_offsets(inputs), distinct)
        ]
        self._owners = [
            owner_by_codes.setdefault(id(codes), i)
            for i, (_, codes) in enumerate(columns)
        ]
        self._spots = [
            None if np.array_equal(bins, unique_bins) else inverse
            for (bins, _), (unique_bins, inverse) in zip(columns, distinct)
        ]
        self.most_bins = max(len(bins) for bins, _ in columns)
        self.waiting: dict[int, dict[int, np.ndarray]] = {}

    def add(
        self,
        leaf: int,
        features: Sequence[int],
        columns: list,
        row_indices: np.ndarray,
        row_stats: np.ndarray,
    ) -> None:
        """Add the given rows of a chunk's `columns` to the leaf's histograms for `features`."""
        if leaf not in self.waiting:
            owners = {self._owners[i] for i in features}
            self.waiting[leaf] = {
                i: np.zeros(len(columns[i][0]), complex) for i in owners
            }
        for i, sums in self.waiting[leaf].items():
            np.add.at(
                sums,
                take_unchecked(columns[i][1], row_indices).astype(np.intp),
                row_stats,
            )

    def pop(self, leaf: int, features: Sequence[int]) -> tuple[bytes, ...]:
        """Remove the leaf's sums and return its non-empty cells for `features` and their totals."""
        sums = self.waiting.pop(leaf)
        totals = np.concatenate(
            [self._by_cell(i, sums[self._owners[i]]) for i in features]
        )
        cells = np.concatenate([self._cells[i] for i in features])
        [non_empty] = (totals.real > 0).nonzero()
        return (
            take_unchecked(cells, non_empty).tobytes(),
            take_unchecked(totals, non_empty).tobytes(),
        )

    def _by_cell(self, column_idx: int, sums: np.ndarray) -> np.ndarray:
        if self._spots[column_idx] is None:
            return sums
        totals = np.zeros(len(self._cells[column_idx]), complex)
        np.add.at(totals, self._spots[column_idx], sums)
        return totals


def _find_best_split(
    inputs: Sequence[BinnedFeature], histograms: Iterable[tuple]
) -> tuple[float, tuple | None]:
    """Return a leaf's mean and the split that most reduces its squared error, if any does.

    The optimal categorical split is a cut through the category values sorted by mean target.
    Values with no rows in the leaf go to the right child.
    """
    offsets = _cell_offsets(inputs)
    _, cells, subtotals = zip(*sorted(histograms))
    totals = np.zeros(offsets[-1], complex)
    cells = np.frombuffer(b"".join(cells), np.int32)
    subtotals = np.frombuffer(b"".join(subtotals), complex)
    np.add.at(totals, cells, subtotals)
    non_empty = np.flatnonzero(totals.real > 0)
    best_gain, best_split = 0.0, None
    for feature, feature_cells in enumerate(
        np.split(non_empty, np.searchsorted(non_empty, offsets[1:-1]))
    ):
        if not len(feature_cells):
            continue
        if inputs[feature].is_category:
            feature_cells = feature_cells[
                np.argsort(
                    totals.imag[feature_cells] / totals.real[feature_cells],
                    kind="stable",
                )
            ]
        cumulative = totals[feature_cells].cumsum()
        parent = cumulative[-1]
        left = cumulative[:-1]
        right = totals[feature_cells[:0:-1]].cumsum()[::-1]
        if len(feature_cells) == 1:
            continue
        means = left.imag / left.real, right.imag / right.real
        gains = left.real * right.real / parent.real * (means[0] - means[1]) ** 2
        cut = gains.argmax()
        if gains[cut] > best_gain:
            best_gain = float(gains[cut])
            best_split = (
                feature,
                feature_cells[: cut + 1] - offsets[feature],
                [float(side[cut]) for side in means],
            )
    mean = float(parent.imag / parent.real)
    if best_split is None or math.isclose(*best_split[-1], rel_tol=_ROUNDING_TOLERANCE):
        return mean, None
    feature, left_bins, means = best_split
    is_left = np.zeros(inputs[feature].n_bins, bool)
    is_left[left_bins if inputs[feature].is_category else slice(left_bins[-1] + 1)] = (
        True
    )
    return mean, (
        best_gain,
        feature,
        np.packbits(is_left, bitorder="little").tobytes(),
        means,
    )


def _cell_offsets(inputs: Sequence[BinnedFeature]) -> np.ndarray:
    """Return the offset of each feature's first cell, followed by the total number of cells."""
    return np.cumsum([0, *(feature.n_bins for feature in inputs)])
