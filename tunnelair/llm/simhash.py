"""Near-duplicate detection with SimHash, using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance k match in at least 8 - k of their eight bytes. The index maps
(position, byte) to a posting list; a pair's match count is the number of lists containing both.
Pairs with at least 8 - k matches are verified by exact Hamming distance.

A single index over the corpus would have 2,048 huge posting lists, so it is partitioned into
buckets keyed by a subset of *anchor* bytes, chosen so that every close pair shares a bucket. Anchor
bytes always count as matches, and a bucket's posting lists cover the other positions. Oversized
buckets are split on additional anchors. Fingerprints are deduplicated first, and each bucket emits
a spanning forest instead of all pairs, so neither exact nor near duplicates inflate the row count.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tunnelair.llm import arrays, corpus
from tunnelair.operators.components import with_component
from tunnelair.operators.lookup import LookupTable
from tunnelair.workspace import materialize

HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_BUCKET_KEYS = ("mask", "anchors")
_TALLIES_AT_ONCE = 1 << 20


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, cell_size: int = 256
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each row.

    Fingerprints within `max_distance` bits are connected, and each component is labelled with its
    smallest id. Null texts and texts without words get fingerprint zero and are matched normally.
    Long texts are not truncated. A row with a null id only joins a component containing its exact
    fingerprint. Duplicate rows are preserved, other columns are ignored, and empty input returns no
    rows. `cell_size` is the threshold for splitting a bucket; it never affects the result.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("n")
        )
    )
    edges = find_spanning_edges(distinct_fingerprints, max_distance, cell_size)
    duplicates = with_component(distinct_fingerprints, edges).filter(
        "n > 1 OR component != id"
    )
    components = LookupTable.of(
        duplicates.select("fingerprint", "component"), ["fingerprint"]
    )
    return components.join_to(doc_fingerprints, "left").select(
        "doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, preserving all columns.

    Rows with the same id, including null, are treated as duplicates and only one is kept.
    """
    is_canonical = F.coalesce(
        F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()
    )
    duplicate_ids = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.count_if(is_canonical).alias("n_first"), F.count("*").alias("n"))
        .filter("n > 1 OR n_first = 0")
        .select("key", (F.col("n_first") > 0).alias("fact"))
    )
    duplicate_ids = materialize(duplicate_ids)
    keep_one_col = corpus.temp_column_name()
    flagged_docs = corpus.attach(docs, F.col("doc_id"), duplicate_ids, keep_one_col)
    deduplicated = flagged_docs.filter(F.col(keep_one_col).isNull())
    if not duplicate_ids.filter("fact").isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter(F.col(keep_one_col)).dropDuplicates(["doc_id"])
        )
    return deduplicated.drop(keep_one_col)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and its SimHash `fingerprint`, the bitwise majority of XXH64 shingle hashes.

    Ties give a zero bit. Text is split on ASCII whitespace, with A-Z lower-cased. A text with fewer
    than `shingle_words` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            values = [
                _compute_fingerprint(text.as_py(), shingle_words) for text in texts
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": pa.array(values, pa.int64())}
            )

    return corpus.select_text_columns(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int = 256
) -> DataFrame:
    """Return edges (src, dst) between the `id`s of distinct fingerprints.

    The edges form the same connected components as the set of all pairs within `max_distance`.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"Shared bytes guarantee only distances from 0 to {_FINGERPRINT_BYTES - 1}"
        )
    masks = _anchor_masks(max_distance)
    split_masks = F.create_map(
        *chain.from_iterable(
            (
                _signed_long_literal(mask),
                F.array(*map(_signed_long_literal, masks[mask])),
            )
            for mask in masks
        )
    )
    entries = _assign_buckets(
        fingerprints_df, F.array(*map(_signed_long_literal, masks))
    )
    oversized_buckets = LookupTable.of(
        entries.groupBy(*_BUCKET_KEYS).count().filter(F.col("count") > cell_size),
        _BUCKET_KEYS,
    )
    final_masks = F.when(F.col("count").isNull(), F.array("mask")).otherwise(
        split_masks[F.col("mask")]
    )

    def build_bucket_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in _rebatch_by_bucket(batches):
            ids = buckets["id"].to_numpy()
            roots = np.arange(buckets.num_rows)
            for left, right in _find_close_pairs(buckets, max_distance):
                roots = _union_components(roots, left, right)
            has_parent = ids != ids[roots]
            yield pa.record_batch(
                {"src": ids[has_parent], "dst": ids[roots[has_parent]]}
            )

    return (
        _assign_buckets(
            oversized_buckets.join_to(entries, "left").filter("id IS NOT NULL"),
            final_masks,
        )
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS, "id")
        .mapInArrow(build_bucket_edges, "src long, dst long")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _anchor_masks(max_distance: int) -> dict[int, list[int]]:
    """Map each anchor bitmask to the finer masks used to split its oversized buckets.

    Any set of `max_distance` byte positions is excluded by some mask and by one of its finer masks.
    At least one extra position is left unmasked, so a close pair always shares a posting list.
    """

    def build_mask(free_positions: Iterable[int]) -> int:
        return sum(
            0xFF << 8 * position
            for position in range(_FINGERPRINT_BYTES)
            if position not in free_positions
        )

    blocks = [
        block.tolist()
        for block in np.array_split(range(_FINGERPRINT_BYTES), max_distance + 2)
    ]
    masks = {}
    for free_blocks in combinations(blocks, max_distance):
        free_positions = list(chain(*free_blocks))
        other_positions = [
            position
            for position in range(_FINGERPRINT_BYTES)
            if position not in free_positions
        ]
        free_positions += other_positions[
            : max(0, max_distance + 1 - len(free_positions))
        ]
        masks[build_mask(free_positions)] = [
            build_mask(subset)
            for subset in combinations(free_positions, max_distance + 1)
        ]
    return masks


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def _assign_buckets(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    entries = fingerprints_df.select(
        "id", "fingerprint", F.explode(masks).alias("mask")
    )
    return entries.withColumn("anchors", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _number_buckets(entries: pa.Table) -> np.ndarray:
    mask, anchors = (entries[name].to_numpy() for name in _BUCKET_KEYS)
    return arrays.lengths_to_offsets(
        (mask[1:] != mask[:-1]) | (anchors[1:] != anchors[:-1])
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no bucket spans two tables."""
    pending_batches = []
    for batch in batches:
        entries = pa.Table.from_batches([*pending_batches, batch])
        last_bucket_start = int(np.argmax(_number_buckets(entries)))
        if last_bucket_start:
            yield entries[:last_bucket_start]
        pending_batches = entries[last_bucket_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _find_close_pairs(
    buckets: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of pairs within `max_distance`, counting matches in bounded chunks."""
    simhashes, masks = (
        buckets[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
    )
    row_ids = np.arange(len(simhashes))
    bucket_ids = _number_buckets(buckets)
    byte_values = simhashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    is_anchor = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) > 0

    index = []
    for position in range(_FINGERPRINT_BYTES):
        posting_keys = bucket_ids * 256 + byte_values[:, position]
        postings = np.argsort(posting_keys, kind="stable")
        next_offsets = np.argsort(postings) + 1
        n_following = (
            np.searchsorted(posting_keys[postings], posting_keys, "right")
            - next_offsets
        )
        index.append(
            (postings, next_offsets, np.where(is_anchor[:, position], 0, n_following))
        )

    for probes in arrays.slices_by_weight(
        sum(n_following for _, _, n_following in index), _TALLIES_AT_ONCE
    ):
        candidate_pairs = [
            np.repeat(row_ids[probes], n_following[probes]) * len(row_ids)
            + postings[arrays.concat_ranges(next_offsets[probes], n_following[probes])]
            for postings, next_offsets, n_following in index
        ]
        pairs, match_counts = np.unique(
            np.concatenate(candidate_pairs), return_counts=True
        )
        left, right = np.divmod(pairs, len(row_ids))
        meets_threshold = (
            match_counts + np.bitwise_count(masks[left]) // 8
            >= _FINGERPRINT_BYTES - max_distance
        )
        left = left[meets_threshold]
        right = right[meets_threshold]
        is_close = np.bitwise_count(simhashes[left] ^ simhashes[right]) <= max_distance
        yield left[is_close], right[is_close]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair with vectorised union-find and return each row's root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
