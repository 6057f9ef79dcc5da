"""Document fingerprinting with content-defined chunking.

Chunking follows Xia et al., "FastCDC" (2016). A rolling gear hash of the last 16 bytes determines
chunk boundaries, so an insertion moves only nearby boundaries. Chunk sizes are *normalised*: a
boundary requires more zero bits in the hash before the normal size, and fewer after it.

A fingerprint is the sorted set of a text's chunks. Each is encoded as a 64-bit integer (48-bit
digest, 16-bit length), so fingerprints can be compared with Spark's array functions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from tunnelair.llm import arrays, corpus
from tunnelair.operators.lookup import LookupTable
from tunnelair.workspace import materialize

GEAR = np.array([xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32)
GEAR_SHIFT = 2
_WINDOW = 32 // GEAR_SHIFT
_LENGTH_MASK = 0xFFFF
_TEXT_BYTES_AT_ONCE = 4 << 20


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes, and the normalisation level (bit shift of the two hash thresholds)."""

    smallest: int = 16
    normal: int = 48
    largest: int = 192
    normalisation: int = 2

    def __post_init__(self):
        if not _WINDOW <= self.smallest <= self.normal <= self.largest <= _LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must ascend from {_WINDOW} to at most {_LENGTH_MASK}"
            )

    @property
    def limits(self) -> tuple[int, int]:
        """Hash thresholds below which a chunk ends: strict before the normal size, then loose."""
        base_limit = 1 << (33 - self.normal.bit_length())
        return base_limit >> self.normalisation, base_limit << self.normalisation

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute chunk boundary offsets from the text `offsets`, vectorised across all texts."""
        hashes, (strict_limit, loose_limit) = _gear_hashes(data), self.limits
        loose_cuts = np.flatnonzero(hashes < loose_limit)
        strict_cuts = np.append(
            loose_cuts[hashes[loose_cuts] < strict_limit] + 1, len(data) + self.largest
        )
        loose_cuts = np.append(loose_cuts + 1, len(data) + self.largest)

        cut_points = [offsets[:1]]
        pos = offsets[:-1]
        ends = offsets[1:]
        while (unfinished := pos < ends).any():
            pos, ends = pos[unfinished], ends[unfinished]
            next_strict = strict_cuts[strict_cuts.searchsorted(pos + self.smallest)]
            next_loose = loose_cuts[loose_cuts.searchsorted(pos + self.normal)]
            pos = np.minimum(
                np.minimum(next_strict, next_loose),
                np.minimum(pos + self.largest, ends),
            )
            cut_points.append(pos)
        return np.sort(np.concatenate(cut_points))


def fingerprint(
    text: Column | str, config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Fingerprint the full text, whatever its length. Null or empty text gives an empty array.

    The result depends only on the text, so identical texts always have identical fingerprints.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        spans = arrays.slices_by_text_size(texts, _TEXT_BYTES_AT_ONCE)
        return pa.concat_arrays([_chunk_sets(texts[span], config) for span in spans])

    return F.arrow_udf(fingerprint_texts, "array<long>")(text)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the byte-weighted fraction of chunks in `query` that also occur in `reference`.

    An empty `query` fingerprint scores 1 if `reference` is also empty, and 0 otherwise.
    """
    ratio = F.try_divide(_n_bytes(F.array_intersect(query, reference)), _n_bytes(query))
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def as_hex(chunks: Column | str) -> Column:
    """Format a fingerprint as a hex string, with 16 digits per chunk."""
    return F.lower(
        F.array_join(F.transform(chunks, lambda c: F.lpad(F.hex(c), 16, "0")), "")
    )


def containment_in_corpus(
    docs: DataFrame,
    reference_docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Compute the `containment` of each `doc_id` in `docs` against all of `reference_docs`.

    This measures how much of a new crawl is already in an older one. Null and empty texts score 0,
    as do all texts if `reference_docs` is empty. Rows that share an id count as one document, other
    columns are ignored, and empty `docs` give no rows.
    """

    def explode_chunks(df: DataFrame) -> DataFrame:
        chunk = F.explode_outer(fingerprint("text", config)).alias("chunk")
        return corpus.select_text_columns(df).select("doc_id", chunk)

    known_chunks = (
        explode_chunks(reference_docs)
        .select("chunk")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    doc_chunks = materialize(explode_chunks(docs).distinct())
    length = _length(F.col("chunk"))
    ratio = F.try_divide(F.sum(F.when(F.col("is_known"), length)), F.sum(length))
    joined = LookupTable.of(known_chunks, ["chunk"]).join_to(doc_chunks, "left")
    return joined.groupBy("doc_id").agg(
        F.coalesce(ratio, F.lit(0.0)).alias("containment")
    )


def _length(chunk: Column) -> Column:
    return chunk.bitwiseAND(_LENGTH_MASK)


def _n_bytes(chunks: Column | str) -> Column:
    return F.aggregate(
        chunks, F.lit(0).cast("long"), lambda total, chunk: total + _length(chunk)
    )


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << GEAR_SHIFT) + GEAR[byte]` at every byte, by window doubling."""
    hashes, window_size = GEAR[data], 1
    while window_size < _WINDOW:
        hashes[window_size:] += hashes[:-window_size] << (window_size * GEAR_SHIFT)
        window_size *= 2
    return hashes


def _chunk_sets(texts: pa.Array, config: ChunkingConfig) -> pa.Array:
    data, offsets = arrays.utf8_bytes(texts)
    boundaries = config.boundaries(data, offsets)
    contents = arrays.binary_array(data, boundaries).to_numpy(zero_copy_only=False)
    digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64, len(contents))
    chunks = digests.view(np.int64) & ~_LENGTH_MASK | np.diff(boundaries)
    chunks_per_text = np.split(chunks, boundaries.searchsorted(offsets[1:-1]))
    return pa.array(
        [np.unique(text_chunks) for text_chunks in chunks_per_text],
        pa.list_(pa.int64()),
    )
