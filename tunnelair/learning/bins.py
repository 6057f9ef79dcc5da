"""Bit-pack a row's bin indices into a few 64-bit words for shuffles and transfer to Python.

Each field of a Spark row costs eight bytes and a conversion, however small its value is.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BITS = 63


class BinnedFeature(NamedTuple):
    """A column of bin indices in [0, `n_bins`). Categories are indexed by descending frequency."""

    name: str
    n_bins: int
    is_category: bool


def pack_bins(features: Sequence[BinnedFeature]) -> list[Column]:
    """Pack the bin indices of `features` into 64-bit word columns."""
    words = {}
    for feature, (word_index, shift, _) in zip(features, _bit_layout(features)):
        words.setdefault(word_index, []).append(
            F.shiftleft(F.col(feature.name).cast("long"), shift)
        )
    return [reduce(Column.bitwiseOR, bit_fields) for bit_fields in words.values()]


def unpack_bins(
    features: Sequence[BinnedFeature], words: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield each feature's bin indices from the packed words."""
    for word_index, shift, width in _bit_layout(features):
        yield (words[word_index] >> shift) & ((1 << width) - 1)


def _bit_layout(features: Sequence[BinnedFeature]) -> Iterator[tuple[int, int, int]]:
    """Yield the word index, bit offset and bit width of each feature."""
    word_index = used_bits = 0
    for feature in features:
        width = (feature.n_bins - 1).bit_length()
        if used_bits + width > _WORD_BITS:
            word_index, used_bits = word_index + 1, 0
        yield word_index, used_bits, width
        used_bits += width
