"""Cache token ids by word, since most words in a text have already been encoded."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BYTES = 32 << 20


class WordCache:
    """Cache of token ids by word, limited to `MAX_BYTES`. Losing it only affects performance.

    Broadcast an empty instance to give each Python worker its own cache, reused across a job's tasks.
    """

    def __init__(self):
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(
        self, distinct_words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids for each word, calling `encode` on cache misses."""
        # Evict the newer half, since frequent words tend to be cached early.
        while self._words.nbytes + self._ids.nbytes > MAX_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        words = distinct_words.cast(pa.large_binary())
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, encode(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)
