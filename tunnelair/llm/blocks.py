"""Pack small records into binary blocks, so that one shuffled row holds thousands of records.

With one row per record, the overhead would be several times the record size. Blocks use a
byte-stream-split layout (all first bytes, then all second bytes, etc.) so small numbers compress.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tunnelair.llm import arrays

SHARD_BLOCK_SCHEMA = "shard long, width long, block binary"

# A task partitions its records into at most this many blocks at a time, to keep blocks large.
MAX_FAN_OUT = 1024

_RELAY_BATCH_BYTES = 8 << 20
_TILE_SIZE = 1024


def message_dtype(*fields: tuple[str, str]) -> np.dtype:
    """Build a structured message dtype whose first field is the destination `shard`."""
    return np.dtype([("shard", "i4"), *fields])


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    records = np.empty(np.broadcast(*fields.values()).shape, dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def pack(values: np.ndarray) -> bytes:
    byte_matrix = values.view(np.uint8).reshape(len(values), values.itemsize)
    return zstandard.compress(_tiled_transpose(byte_matrix).ravel(), level=1)


def unpack(blocks: Iterable[pa.Scalar], dtype: np.dtype) -> np.ndarray:
    """Decompress `blocks` and concatenate their records."""
    buffers = [b"", *(zstandard.decompress(block.as_py()) for block in blocks)]
    byte_planes = [
        np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
        for buffer in buffers
    ]
    return _tiled_transpose(np.hstack(byte_planes)).ravel().view(dtype)


def unpack_messages(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack the messages of type `dtype` from a `SHARD_BLOCK_SCHEMA` table.

    Message types that share a shuffle must differ in width.
    """
    return unpack(
        table["block"].filter(pc.equal(table["width"], dtype.itemsize)), dtype
    )


@dataclass(frozen=True)
class Exchange:
    """Routes messages to their destination shards.

    With very many shards a task would have only a record or two per shard. It then partitions by
    shard range, and each further shuffle narrows the ranges. The delivered messages are the same.
    """

    n_shards: int

    def send(self, messages: np.ndarray) -> pa.RecordBatch:
        """Pack `messages` into `SHARD_BLOCK_SCHEMA` rows for the calling task to emit."""
        return _pack_by_shard(messages, self._range_sizes[0])

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Shuffle and split the emitted blocks until each holds messages for a single `shard`."""
        for range_size in self._range_sizes[1:]:
            shuffled = blocks_df.hint("rebalance", "shard").sortWithinPartitions(
                "shard", "width"
            )
            blocks_df = shuffled.mapInArrow(
                partial(_relay, range_size), SHARD_BLOCK_SCHEMA
            )
        return blocks_df

    @property
    def _range_sizes(self) -> list[int]:
        n_hops = max(1, math.ceil(math.log(self.n_shards, MAX_FAN_OUT)))
        fan_out = math.ceil(self.n_shards ** (1 / n_hops))
        return [fan_out**remaining_hops for remaining_hops in reversed(range(n_hops))]


def _pack_by_shard(messages: np.ndarray, range_size: int) -> pa.RecordBatch:
    range_ids = messages["shard"] // range_size
    partitions = dict(
        arrays.groups(range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))))
    )
    return pa.record_batch(
        {
            "shard": pa.array(list(partitions), pa.int64()),
            "width": pa.repeat(messages.itemsize, len(partitions)),
            "block": pa.array(
                [pack(messages.take(indices)) for indices in partitions.values()],
                pa.binary(),
            ),
        }
    )


def _relay(
    range_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for width, indices in arrays.groups(batch["width"].to_numpy()):
            blocks = batch["block"].take(indices)
            opaque_dtype = message_dtype(("content", f"V{width - 4}"))
            for span in arrays.slices_by_text_size(blocks, _RELAY_BATCH_BYTES):
                yield _pack_by_shard(unpack(blocks[span], opaque_dtype), range_size)


def _tiled_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in tiles that fit the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for row, column in product(*(range(0, size, _TILE_SIZE) for size in matrix.shape)):
        rows = slice(row, row + _TILE_SIZE)
        columns = slice(column, column + _TILE_SIZE)
        transposed[columns, rows] = matrix[rows, columns].T
    return transposed
