"""Count the bigrams (consecutive word pairs) of a corpus in shards of bounded size.

Each pair is sharded by its rarer word, and pairs of two very frequent words are hash-partitioned.
This prevents frequent words from skewing a shard while keeping a rare word's pairs co-located.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tunnelair.functions.draws import deterministic_uniform, sample_fraction
from tunnelair.llm import arrays, blocks

SIDES = ("context", "word")
TEXT_BATCH_BYTES = 3 << 20

# Two indices into the shard's vocabulary, the training count (`customers`) and total count (`uses`).
PAIR_DTYPE = np.dtype(
    [("context", "i4"), ("word", "i4"), ("customers", "i8"), ("uses", "i8")]
)
_PAIR_COUNT_MESSAGE = blocks.message_dtype(
    ("context", "i8"), ("word", "i8"), ("uses", "i4"), ("trains", "?")
)

# The most frequent words in a sample get small ids. This affects shard assignment, not the counts.
_FEWEST_RANKS, _MOST_RANKS = 1 << 16, 1 << 21
_SAMPLE_BYTES_PER_RANK = 512
_ROW_BYTES = 16


@dataclass(frozen=True)
class ShardLayout:
    """Word id and shard assignment. End-of-text is 0, frequent words use their rank, others a hash."""

    ranked: pa.Array
    n_shards: int

    @property
    def exchange(self) -> blocks.Exchange:
        return blocks.Exchange(self.n_shards)

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct ids, each token's index into them, and token counts per text.

        Each text ends with an end-of-text token, also the context for the next text's first word.
        """
        hashes, word_indices, n_words = _split_and_hash_words(texts)
        rank = pc.index_in(hashes, self.ranked).fill_null(-1).to_numpy() + 1
        ids, inverse = np.unique(
            np.append(np.where(rank, rank, hashes), 0), return_inverse=True
        )
        return ids, np.insert(inverse[word_indices], np.cumsum(n_words), 0), n_words + 1

    def shard_of(self, pairs: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the shard for each pair.

        The word of rank r accounts for at most 1/r of all tokens, which bounds the shard size.
        """
        rarer_id = np.maximum(pairs["context"], pairs["word"])
        return (
            np.where(rarer_id > 8 * self.n_shards, rarer_id, hash_pairs(pairs) >> 20)
            % self.n_shards
        )


def hash_pairs(pairs: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash for each pair of ids."""
    return (pairs["context"] * 0x5851F42D4C957F2D + pairs["word"]) * 0x2545F4914F6CDD1D


def plan_layout(texts: DataFrame, shard_bytes: int) -> ShardLayout:
    """Derive the shard count from the corpus size and rank frequent words from a sample."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
            hashes, word_indices, _ = _split_and_hash_words(batch["text"])
            yield pa.record_batch(
                {"id": hashes, "n": np.bincount(word_indices, minlength=len(hashes))}
            )

    [n_bytes] = texts.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + _ROW_BYTES))
    ).first()
    n_shards = max(1, math.ceil(n_bytes / shard_bytes))
    n_ranks = min(max(_FEWEST_RANKS, n_shards), _MOST_RANKS)
    sampling_rate = sample_fraction(n_ranks * _SAMPLE_BYTES_PER_RANK, n_bytes)
    top_words = (
        texts.filter(deterministic_uniform("doc_id", "frequent words") < sampling_rate)
        .mapInArrow(count_words, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "id")
        .limit(n_ranks)
        .toArrow()
    )
    return ShardLayout(top_words["id"].combine_chunks(), n_shards)


def count_pairs_by_shard(texts: DataFrame, layout: ShardLayout) -> GroupedData:
    """Pre-aggregate pair counts within each task and group them by shard for `merge_pair_counts`.

    `texts` must have the columns `text` and `trains`.
    """

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, TEXT_BATCH_BYTES):
            ids, tokens, n_tokens = layout.tokens(batch["text"])
            is_training = np.repeat(
                batch["trains"].to_numpy(zero_copy_only=False), n_tokens
            )
            pair_keys = (np.roll(tokens, 1) * len(ids) + tokens) * 2 + is_training
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            pairs = dict(zip(SIDES, ids[np.array(np.divmod(pair_keys >> 1, len(ids)))]))
            fields = {
                "shard": layout.shard_of(pairs),
                "uses": counts,
                "trains": pair_keys & 1,
            }
            yield layout.exchange.send(
                blocks.make_records(_PAIR_COUNT_MESSAGE, **pairs, **fields)
            )

    return layout.exchange.deliver(
        texts.mapInArrow(count_pairs, blocks.SHARD_BLOCK_SCHEMA)
    ).groupBy("shard")


def merge_pair_counts(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted distinct word ids and its distinct pairs with their total counts."""
    partial_counts = blocks.unpack_messages(group, _PAIR_COUNT_MESSAGE)
    encoded = pa.array(
        np.append(partial_counts["context"], partial_counts["word"])
    ).dictionary_encode()
    word_ids, inverse = np.unique(encoded.dictionary, return_inverse=True)
    context, word = inverse[encoded.indices.to_numpy()].reshape(2, -1)
    pair_keys, pair_indices = np.unique(
        context * len(word_ids) + word, return_inverse=True
    )
    return word_ids, blocks.make_records(
        PAIR_DTYPE,
        context=pair_keys // len(word_ids),
        word=pair_keys % len(word_ids),
        customers=np.bincount(
            pair_indices, partial_counts["uses"] * partial_counts["trains"]
        ),
        uses=np.bincount(pair_indices, partial_counts["uses"]),
    )


def _split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `split_words`, but lower-case A-Z and hash the distinct words to ids above any rank."""
    words, word_indices, n_words = arrays.split_words(pc.ascii_lower(texts))
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    return (hashes >> 2 | 1 << 62).view(np.int64), word_indices, n_words
