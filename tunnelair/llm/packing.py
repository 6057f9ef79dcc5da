"""Pack tokenised documents into training sequences with best-two-fit bin packing.

The method is from Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Each
sequence is filled greedily with the longest piece that fits. Its shortest piece is then swapped for
the best-fitting pair of unpacked pieces, if that leaves less unused capacity.
"""

import math
import os
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from tunnelair.llm import arrays, corpus
from tunnelair.llm.shared import Shared
from tunnelair.llm.word_memo import WordCache
from tunnelair.workspace import store

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_POOL_COLUMNS = ("length", "doc_id", "piece", "row_no", "pool")
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BYTES_AT_ONCE = 2 << 20
_WORDS_PER_CALL = 128


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it only if it exceeds `capacity` tokens.

    Output rows have `doc_id`, `piece` (0-based), `start` (token offset), `length`, and `ids` as
    little-endian uint32 values. A null or empty text yields only `end_id`. Duplicate rows produce
    duplicate pieces, other columns are ignored, and empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    shared = Shared(docs.sparkSession, (tokenizer_json, WordCache()))

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in arrays.rebatch_by_text_size(batches, _TEXT_BYTES_AT_ONCE):
            encoder = encoder or _CachingTokenizer(*shared.value)
            ids, n_tokens = encoder.encode(batch["text"])
            ids = np.insert(ids.astype(_TOKEN_ID_DTYPE), np.cumsum(n_tokens), end_id)
            n_tokens = n_tokens + 1
            n_pieces = -(-n_tokens // capacity)
            row_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece_indices = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(
                n_tokens[row_indices] - piece_indices * capacity, capacity
            )
            packed = arrays.binary_array(
                ids, arrays.lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": packed.cast(pa.binary()),
                }
            )

    return corpus.select_text_columns(docs).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int = 4096, pool_size: int = 25_000) -> DataFrame:
    """Add `sequence_id` and a contiguous `offset` to rows with `doc_id`, `piece` and `length`.

    Pieces are hash-partitioned into pools of about `pool_size`, each a representative sample of the
    lengths. Pools are packed in parallel, then their least-filled sequences are repacked together.
    Packing uses only ids and lengths. Within a pool, equal-length pieces are placed in id order.
    Duplicate rows are placed separately, other columns are preserved, and empty input gives empty
    output.
    """
    row_id_col = corpus.temp_column_name()
    stored = store(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        n_unfit=F.count_if(~F.col("length").between(1, capacity).eqNullSafe(True)),
    )
    if stored.metrics["n_unfit"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    n_pools = max(1, math.ceil(stored.n_rows / pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool, sequence_indices, offset = _pack_pool(pool, capacity)
        return _with_placements(
            pool, sequence_indices * n_pools + pool["pool"][0].as_py(), offset
        )

    pool_id = F.pmod(F.xxhash64(F.coalesce("doc_id", row_id_col), "piece"), n_pools)
    pooled = stored.in_parts.select(
        "length", "doc_id", "piece", row_id_col, pool_id
    ).toDF(*_POOL_COLUMNS)
    placement_schema = StructType.fromDDL(
        "sequence_id long, offset long, is_leftover boolean"
    )
    placements = pooled.groupBy("pool").applyInArrow(
        pack_pool, StructType([*pooled.schema, *placement_schema])
    )
    placements = _repack_leftovers(placements, n_pools, capacity, pool_size)
    placements = placements.select(
        F.col("row_no").alias(row_id_col), "sequence_id", "offset"
    )
    return stored.in_parts.join(placements.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def _repack_leftovers(
    placements: DataFrame, n_pools: int, capacity: int, pool_size: int
) -> DataFrame:
    """Repack each pool's least-filled sequence into progressively fewer pools until one remains.

    New sequences reuse the old ids. The old packing is kept if repacking would need more sequences.
    """

    def repack_pool(pool: pa.Table) -> pa.Table:
        pool, sequence_indices, offset = _pack_pool(pool, capacity)
        free_ids = np.unique(old_ids := pool["sequence_id"].to_numpy())
        if sequence_indices.max() >= len(free_ids):
            return _with_placements(pool, old_ids, pool["offset"].to_numpy())
        return _with_placements(pool, free_ids[sequence_indices], offset)

    final_placements = []
    while n_pools > 1:
        stored = store(placements, n_leftover=F.count_if("is_leftover"))
        final_placements.append(stored.in_parts.filter("NOT is_leftover"))
        n_pools = min(math.ceil(stored.metrics["n_leftover"] / pool_size), n_pools // 2)
        placements = (
            stored.in_parts.filter("is_leftover")
            .withColumn("pool", F.col("pool") % n_pools)
            .groupBy("pool")
            .applyInArrow(repack_pool, placements.schema)
        )
    return reduce(DataFrame.union, final_placements, placements)


def _pack_pool(
    pool: pa.Table, capacity: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Pack a pool and return its pieces sorted by length, with their sequence indices and offsets."""
    pool = pool.sort_by([(name, "ascending") for name in _POOL_COLUMNS])
    sequences = best_two_fit(pool["length"].to_numpy(), capacity)
    lengths = np.fromiter(chain.from_iterable(sequences), np.int64)
    n_pieces = np.fromiter(map(len, sequences), np.int64)
    sequence_indices = np.repeat(np.arange(len(sequences)), n_pieces)
    pool_offsets = arrays.lengths_to_offsets(lengths)
    offset = (
        pool_offsets[:-1]
        - pool_offsets[arrays.lengths_to_offsets(n_pieces)[sequence_indices]]
    )
    length_order = np.argsort(lengths, kind="stable")
    return pool, sequence_indices[length_order], offset[length_order]


def _with_placements(
    pool: pa.Table, sequence_id: np.ndarray, offset: np.ndarray
) -> pa.Table:
    """Add placement columns, flagging the pieces of the least-filled sequence as `is_leftover`."""
    _, sequence_indices = np.unique(sequence_id, return_inverse=True)
    least_filled = np.bincount(sequence_indices, pool["length"].to_numpy()).argmin()
    placements = {
        "sequence_id": sequence_id,
        "offset": offset,
        "is_leftover": sequence_indices == least_filled,
    }
    return pa.table({name: pool[name] for name in _POOL_COLUMNS} | placements)


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Run best-two-fit bin packing and return the piece lengths in each sequence."""
    unpacked = _UnpackedPieces(lengths, capacity)
    sequences = []
    while unpacked.lengths:
        sequence, free_space = [], capacity
        while True:
            while length := unpacked.longest_within(free_space):
                sequence.append(unpacked.take(length))
                free_space -= length
            shortest = min(sequence)
            pair = (
                unpacked.best_pair(free_space + shortest)
                if free_space and len(sequence) > 1
                else ()
            )
            if sum(pair) <= shortest:
                break
            sequence.remove(shortest)
            sequence.extend(map(unpacked.take, pair))
            unpacked.put_back(shortest)
            free_space += shortest - sum(pair)
        sequences.append(sequence)
    return sequences


class _UnpackedPieces:
    """A multiset of unpacked piece lengths. `lengths` holds the distinct values in ascending order."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self._counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self._counts).tolist()

    def longest_within(self, free_space: int) -> int:
        idx = bisect_right(self.lengths, free_space)
        return self.lengths[idx - 1] if idx else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths that best fill `free_space`. Ties go to the most balanced pair."""
        available = np.flatnonzero(self._counts[:free_space])
        shorter = available[: np.searchsorted(available, free_space // 2, "right")][
            ::-1
        ]
        longer = available[
            np.searchsorted(available, free_space - shorter, "right") - 1
        ]
        sums = np.where(
            (longer > shorter) | (self._counts[shorter] > 1), shorter + longer, 0
        )
        if not sums.any():
            return ()
        best_idx = sums.argmax()
        return int(longer[best_idx]), int(shorter[best_idx])

    def take(self, length: int) -> int:
        self._counts[length] -= 1
        if not self._counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return length

    def put_back(self, length: int) -> None:
        if not self._counts[length]:
            insort(self.lengths, length)
        self._counts[length] += 1


class _CachingTokenizer:
    """A tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str, cache: WordCache):
        # Each task has one core, and every extra tokenizer thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._memo = cache
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's  two,\t3 of\r\nthe\x0bwords.\x0c! "
        self._by_word = np.array_equal(
            self._ask([probe])[0], self._ask(probe.split())[0]
        )
        if self._by_word:
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count per text."""
        if not self._by_word:
            return self._ask(texts.to_pylist())
        distinct_words, word_indices, n_words = arrays.split_words(texts)
        ids_per_word = self._memo.ids_of(distinct_words, self._encode_words).take(
            word_indices
        )
        n_tokens = np.diff(
            ids_per_word.offsets.to_numpy()[arrays.lengths_to_offsets(n_words)]
        )
        return ids_per_word.flatten().to_numpy(), n_tokens

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenise words in batches, using a dedicated newline token as the delimiter."""
        word_strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._ask(
            "\n".join([*word_strings[start : start + _WORDS_PER_CALL], ""])
            for start in starts
        )
        delimiter_indices = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        offsets = arrays.lengths_to_offsets(np.diff(delimiter_indices, prepend=-1) - 1)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, delimiter_indices))

    def _ask(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids_per_text = [np.array(encode([text])[0].ids, np.int32) for text in texts]
        return np.concatenate([np.empty(0, np.int32), *ids_per_text]), np.fromiter(
            map(len, ids_per_text), int
        )
