"""NumPy and Arrow helpers for use inside tasks, where memory must stay bounded."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most `limit`. An oversized item gets its own."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slices_by_text_size(
    texts: pa.Array, max_bytes: int, min_row_bytes: int = 16
) -> Iterator[slice]:
    """Yield row slices of about `max_bytes`, counting each text as at least `min_row_bytes`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slices_by_weight(np.maximum(sizes, min_row_bytes), max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, min_row_bytes: int = 16
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds up to about `max_bytes` of `text`."""
    for batch in batches:
        for span in slices_by_text_size(batch["text"], max_bytes, min_row_bytes):
            yield batch[span]
        # Workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over `data`, split at the byte `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace into (distinct words, dictionary indices, word count per text)."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    word_counts = segment_sums(is_word, word_lists.value_lengths().to_numpy())
    return encoded.dictionary, encoded.indices.to_numpy(), word_counts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum `counts` over consecutive segments of the given lengths."""
    return np.diff(lengths_to_offsets(counts)[lengths_to_offsets(lengths)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key in ascending order, with the indices where it occurs."""
    if len(keys):
        order = np.argsort(keys, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            yield int(keys[indices[0]]), indices


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(query_keys.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)
