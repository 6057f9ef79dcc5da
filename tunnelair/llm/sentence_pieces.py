"""SentencePiece encoding and decoding using a batched Viterbi search.

Each task splits its texts into words at boundaries that no piece can span, and encodes each
distinct word once. Words of equal length are processed as a batch, one character per step. Hashes
of the substrings ending at that position are looked up in the sorted piece index, and a vectorized
argmax stores the best final piece as the backpointer.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities, so
maximizing their sum does not reproduce BPE. Instead, two pieces may be adjacent only if running BPE
on their concatenation yields exactly those two pieces. The only path that satisfies this constraint
is the BPE result, so both model types produce the same ids as SentencePiece.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tunnelair.llm import arrays
from tunnelair.llm.shared import Shared
from tunnelair.llm.word_memo import WordCache

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Enum values for model types and piece types in the SentencePiece model proto.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)

_UNKNOWN_PENALTY = 10.0
_HASH_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 20
_PAIR_CACHE_SIZE = 1_000_003
_TEXT_BYTES_AT_ONCE = 6 << 20
_WORD_BATCH_SIZE = 1 << 15
_ID_BATCH_SIZE = 1 << 19
_OUT_OF_VOCAB_CHAR = "\udc00"
_UNDECODED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(text: Column | str, model: SentencePieceModel) -> Column:
    """Encode text as piece ids without truncation. Null or empty text returns an empty array.

    Ties between unigram paths are broken in favor of the longer final piece. The ids depend only
    on the text, not on other rows or columns.
    """
    shared = Shared(SparkSession.active(), (model, WordCache()))

    def encode_texts(texts: pa.Array) -> pa.Array:
        worker_model, cache = shared.value
        spans = arrays.slices_by_text_size(texts, _TEXT_BYTES_AT_ONCE)
        return pa.concat_arrays(
            [worker_model.encode(texts[span], cache) for span in spans]
        )

    return F.arrow_udf(encode_texts, "array<int>")(text)


def decode(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode piece ids to text. A null array returns an empty string.

    Null or out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD. Models
    represent a space as U+2581, so that character becomes a space after a round trip.
    """
    decode_table = model.surfaces

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        spans = arrays.slices_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
        )
        return pa.concat_arrays([decode_table.decode(id_lists[span]) for span in spans])

    return F.arrow_udf(decode_lists, "string")(ids)


@dataclass(frozen=True)
class SentencePieceModel:
    """An array-backed SentencePiece model. Memory use is proportional to the vocabulary size."""

    lattice: _Lattice
    surfaces: _DecodeTable
    joinable_bytes: np.ndarray
    byte_ids: np.ndarray | None
    prefix: str
    normaliser: bytes | None

    def encode(self, texts: pa.Array, cache: WordCache) -> pa.Array:
        data, offsets = arrays.utf8_bytes(
            self._normalised(texts.cast(pa.string()).fill_null(""))
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (
            _is_utf8_start_byte(data[1:]) & ~self.joinable_bytes[_byte_pairs(data)]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.binary_array(data, boundaries).dictionary_encode()

        ids_per_word = cache.ids_of(words.dictionary, self._encode_words).take(
            words.indices
        )
        ids = ids_per_word.flatten().to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[boundaries.searchsorted(offsets)]
        if self.byte_ids is None:
            ids, offsets = _merge_consecutive_unknowns(
                ids, offsets, self.lattice.unknown_id
            )
        return pa.ListArray.from_arrays(offsets, ids)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        """Normalize texts, calling SentencePiece only if the model has normalization rules."""
        if self.normaliser is not None:
            processor = SentencePieceProcessor(model_proto=self.normaliser)
            texts = pa.array(map(processor.normalize, texts.to_pylist()), pa.string())
        else:
            prefixes = pc.if_else(pc.equal(texts, ""), "", self.prefix)
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return pc.replace_substring(texts, _SPACE_MARKER, " ")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.utf8_bytes(words)
        is_char_start = _is_utf8_start_byte(data)
        chars = arrays.code_points(data.tobytes().decode())
        char_offsets = arrays.lengths_to_offsets(is_char_start)[offsets]

        piece_ending_at = np.empty(len(chars), np.int32)
        for length, members in arrays.groups(np.diff(char_offsets)):
            for batch in np.split(
                members, range(_WORD_BATCH_SIZE, len(members), _WORD_BATCH_SIZE)
            ):
                positions = np.arange(length)[:, None] + char_offsets[batch]
                piece_ending_at[positions] = self.lattice.best_paths(chars[positions])

        ids_per_byte = piece_ending_at[np.cumsum(is_char_start) - 1]
        emit_mask = is_char_start & (ids_per_byte >= 0)
        if self.byte_ids is not None:
            is_unknown = ids_per_byte == self.lattice.unknown_id
            ids_per_byte = np.where(is_unknown, self.byte_ids[data], ids_per_byte)
            emit_mask |= is_unknown
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(emit_mask)[offsets], ids_per_byte[emit_mask]
        )


@dataclass(frozen=True)
class _PieceHashIndex:
    """Sorted piece hashes and their `ids`, with a bitmap prefilter that avoids most searches."""

    hashes: np.ndarray
    ids: np.ndarray
    possible: np.ndarray

    @staticmethod
    def of(pieces: dict[str, int]) -> _PieceHashIndex:
        hashes = np.array([_hash(piece) for piece in pieces], np.uint64)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[hashes >> (64 - _FILTER_BITS)] = True
        order = np.argsort(hashes)
        return _PieceHashIndex(
            hashes[order], np.array(list(pieces.values()), np.int32)[order], prefilter
        )

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that match a piece, and the matching piece ids."""
        candidates = np.flatnonzero(
            self.possible[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        indices = arrays.find(self.hashes, hashes[candidates])
        return candidates[indices >= 0], self.ids[indices[indices >= 0]]


@dataclass(frozen=True)
class _MergeTable:
    """The BPE merge steps for each piece, stored as rows starting at `first_step[id]`.

    Each row holds the priority of the next merge (-inf once the piece is complete), the hashes of
    the current leftmost and rightmost symbols, and the hash base raised to the leftmost's length.
    """

    first_step: np.ndarray
    priority: np.ndarray
    left_hash: np.ndarray
    left_power: np.ndarray
    right_hash: np.ndarray

    def stay_apart(
        self,
        left: np.ndarray,
        right: np.ndarray,
        piece_index: _PieceHashIndex,
        scores: np.ndarray,
    ) -> np.ndarray:
        """Return whether BPE completes both pieces without merging across their boundary."""
        pairs = left.astype(np.int64) << 32 | right
        slots = pairs % _PAIR_CACHE_SIZE
        entries = self._answers[slots]
        if (is_miss := entries >> 1 != pairs).any():
            entries[is_miss] = pairs[is_miss] << 1 | self._replay(
                pairs[is_miss], piece_index, scores
            )
            self._answers[slots[is_miss]] = entries[is_miss]
        return entries & 1 == 1

    @cached_property
    def _answers(self) -> np.ndarray:
        """Direct-mapped cache. Each slot holds its latest pair key followed by one result bit."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _replay(
        self, pairs: np.ndarray, piece_index: _PieceHashIndex, scores: np.ndarray
    ) -> np.ndarray:
        """Replay both pieces' merges in priority order, breaking ties leftmost first."""
        a, b = (self.first_step[ids] for ids in np.divmod(pairs, 1 << 32))
        is_separate = np.ones(len(a), bool)
        pending = np.arange(len(a))
        while len(pending):
            hits, merged_ids = piece_index.probe(
                self.right_hash[a] * self.left_power[b] + self.left_hash[b]
            )
            priority_a = self.priority[a]
            priority_b = self.priority[b]
            boundary_merges = hits[
                (scores[merged_ids] > priority_a[hits])
                & (scores[merged_ids] >= priority_b[hits])
            ]
            is_separate[pending[boundary_merges]] = False
            is_active = np.maximum(priority_a, priority_b) > -np.inf
            is_active[boundary_merges] = False
            a = (a + (priority_a >= priority_b))[is_active]
            b = (b + (priority_a < priority_b))[is_active]
            pending = pending[is_active]
        return is_separate


@dataclass(frozen=True)
class _Lattice:
    """Piece data for the Viterbi search: the hash index, plus scores and lengths by piece id."""

    keys: _PieceHashIndex
    scores: np.ndarray
    lengths: np.ndarray
    unknown_id: int
    merges: _MergeTable | None

    def best_paths(self, words: np.ndarray) -> np.ndarray:
        """Return the id of the best-path piece ending at each position, or -1 if there is none.

        Each column of `words` holds the code points of one word.
        """
        length, n_words = words.shape
        columns = np.arange(n_words)
        max_piece_length = int(self.lengths.max())
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), self.unknown_id, np.int32)
        hashes = np.zeros((length, n_words), np.uint64)

        for end in range(1, length + 1):
            starts = slice(max(0, end - max_piece_length), end)
            hashes[starts] = (hashes[starts] + words[end - 1] + 1) * np.uint64(
                _HASH_BASE
            )
            edges, pieces = self.keys.probe(hashes[starts].ravel())
            if self.merges is not None:
                prev_pieces = last_piece[starts].ravel()[edges]
                allowed = self.merges.stay_apart(
                    prev_pieces, pieces, self.keys, self.scores
                )
                edges, pieces = edges[allowed], pieces[allowed]

            path_scores = np.full(best_scores[starts].shape, -np.inf)
            candidates = np.full(path_scores.shape, self.unknown_id, np.int32)
            if self.merges is None:
                path_scores[-1] = best_scores[end - 1] + self.scores[self.unknown_id]
            path_scores.ravel()[edges] = (
                best_scores[starts].ravel()[edges] + self.scores[pieces]
            )
            candidates.ravel()[edges] = pieces
            best_starts = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_starts, columns],
                candidates[best_starts, columns],
            )
            best_scores[end, np.isinf(best_scores[end])] = 0

        paths = np.full(words.shape, -1, np.int32)
        ends = np.full(n_words, length)
        while len(columns):
            paths[ends - 1, columns] = last_piece[ends, columns]
            ends = ends - self.lengths[last_piece[ends, columns]]
            columns, ends = columns[ends > 0], ends[ends > 0]
        return paths


@dataclass(frozen=True)
class _DecodeTable:
    """Maps each piece id to its bytes and whether it starts with a space added by the model."""

    spelled: pa.Array
    has_prefix: np.ndarray
    unknown_id: int

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spelled)), ids, self.unknown_id)
        data, piece_offsets = arrays.utf8_bytes(self.spelled.take(ids))
        offsets = piece_offsets[
            arrays.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty = piece_offsets.searchsorted(offsets[:-1], "right") - 1
        starts = (
            offsets[:-1]
            + self.has_prefix[np.append(ids, self.unknown_id)[first_nonempty]]
        )
        texts = (
            _decode_utf8(data[start:end].tobytes())
            for start, end in zip(starts, offsets[1:])
        )
        return pa.array(texts, pa.string())


def load_model(path: str) -> SentencePieceModel:
    """Load a unigram or BPE model. User-defined and unused pieces are not supported."""
    # Import lazily because only this function requires protobuf.
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    content = Path(path).read_bytes()
    model = ModelProto.FromString(content)
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    piece_types = np.array([piece.type for piece in model.pieces])
    if trainer.model_type not in (_UNIGRAM, _BPE):
        raise ValueError("Only unigram and BPE models are supported")
    if trainer.treat_whitespace_as_suffix or {_USER_DEFINED, _UNUSED} & set(
        piece_types
    ):
        raise ValueError(
            "Trailing space marks, user-defined and unused pieces are not supported"
        )

    piece_texts = [piece.piece.replace(_SPACE_MARKER, " ") for piece in model.pieces]
    pieces = {
        piece_texts[piece_id]: piece_id
        for piece_id in np.flatnonzero(piece_types == _NORMAL)
    }
    unknown_id = int(np.argmax(piece_types == _UNKNOWN))
    scores = np.array([piece.score for piece in model.pieces])
    scores[unknown_id] = scores[piece_types == _NORMAL].min() - _UNKNOWN_PENALTY
    lengths = np.where(piece_types == _NORMAL, [len(text) for text in piece_texts], 1)
    merges = None
    if trainer.model_type == _BPE:
        merges, pieces = _trace_merges(pieces, scores.tolist())

    joinable = np.zeros(1 << 16, bool)
    joinable[
        _byte_pairs(np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8))
    ] = True
    byte_ids = np.zeros(256, np.int32)
    surfaces = [
        b"" if piece_type == _CONTROL else text.encode()
        for text, piece_type in zip(piece_texts, piece_types)
    ]
    surfaces[unknown_id] = trainer.unk_surface.encode()
    for piece_id in np.flatnonzero(piece_types == _BYTE):
        value = int(piece_texts[piece_id].strip("<>"), 16)
        byte_ids[value], surfaces[piece_id] = piece_id, bytes([value])

    strips_space = normalizer.add_dummy_prefix or normalizer.remove_extra_whitespaces
    has_prefix = (piece_types == _NORMAL) & [
        strips_space and text[0] == " " for text in piece_texts
    ]
    return SentencePieceModel(
        _Lattice(_PieceHashIndex.of(pieces), scores, lengths, unknown_id, merges),
        _DecodeTable(pa.array(surfaces, pa.large_binary()), has_prefix, unknown_id),
        joinable,
        byte_ids if trainer.byte_fallback else None,
        " " if normalizer.add_dummy_prefix else "",
        (
            content
            if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            else None
        ),
    )


def _trace_merges(
    pieces: dict[str, int], scores: list[float]
) -> tuple[_MergeTable, dict[str, int]]:
    """Run BPE on each piece's text and return the merge table and the reachable pieces.

    A piece is unreachable if its text does not merge into a single symbol. Step zero is a sentinel
    for an unknown character or the start of a word, neither of which can merge.
    """
    priority_by_piece = {piece: scores[piece_id] for piece, piece_id in pieces.items()}
    first_step = np.zeros(len(scores), np.int64)
    reachable = {}
    steps = [(-np.inf, _OUT_OF_VOCAB_CHAR, _OUT_OF_VOCAB_CHAR)]
    for piece, piece_id in pieces.items():
        first_step[piece_id], symbols = len(steps), list(piece)
        while True:
            priorities = [
                priority_by_piece.get(a + b, -np.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            max_priority = max(priorities, default=-np.inf)
            steps.append((max_priority, symbols[0], symbols[-1]))
            if max_priority == -np.inf:
                break
            pos = priorities.index(max_priority)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable[piece] = piece_id

    priorities, left_symbols, right_symbols = zip(*steps)
    hash_by_symbol = {
        symbol: _hash(symbol) for symbol in {*left_symbols, *right_symbols}
    }
    merges = _MergeTable(
        first_step,
        np.array(priorities),
        np.array([hash_by_symbol[symbol] for symbol in left_symbols], np.uint64),
        np.uint64(_HASH_BASE)
        ** np.array([len(symbol) for symbol in left_symbols], np.uint64),
        np.array([hash_by_symbol[symbol] for symbol in right_symbols], np.uint64),
    )
    return merges, reachable


def _hash(text: str) -> int:
    value = 0
    for char in text:
        value = (value + ord(char) + 1) * _HASH_BASE % (1 << 64)
    return value


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _merge_consecutive_unknowns(
    ids: np.ndarray, offsets: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of unknown ids within a text into one, for models without byte fallback."""
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[offsets] = True
    return ids[keep_mask[:-1]], arrays.lengths_to_offsets(keep_mask)[offsets]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return _UNDECODED_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", escaped)
