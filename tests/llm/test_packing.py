"""Test token pieces against direct tokenizer output, and check sequence packing invariants."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, frame, collect_tuples
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tunnelair.llm import packing, queries, word_memo
from tunnelair.llm.corpus import tokenizer_file


def reference_pieces(rows, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def sequence_lengths(packed_df):
    """Return the token count of each sequence, asserting that it has no gaps or overlaps."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_output(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "_TEXT_BYTES_AT_ONCE", 200)
    monkeypatch.setattr(word_memo, "MAX_BYTES", 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 30_000),
        *(generate_text(n, 40) for n in range(9)),
    ]
    rows = [*enumerate(texts), (3, "again"), (3, "again"), (None, "nameless")]
    docs = with_clashing_columns(frame(spark, rows, DOCUMENT_SCHEMA)).coalesce(1)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_file(vocabulary), end_id=1, capacity=64
    )
    assert_rows_equal(pieces, list(reference_pieces(rows, vocabulary, 64)))


def test_best_two_fit_replaces_shortest_piece_with_a_pair():
    # Greedy packing alone would produce 5+4, 4+3+2 and 2.
    assert packing.best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10) == [
        [5, 3, 2],
        [4, 4, 2],
    ]
    assert packing.best_two_fit(np.array([6, 3, 2]), 10) == [[6, 3], [2]]


@pytest.mark.parametrize("seed", range(20))
def test_packs_each_piece_exactly_once_within_capacity(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(rng.choice([1, 8]), rng.choice([12, 30])) for _ in range(80)]
    sequences = packing.best_two_fit(np.array(lengths), 30)
    assert sorted(sum(sequences, [])) == sorted(lengths)
    assert max(map(sum, sequences)) <= 30


def test_pooled_packing_handles_ties_and_duplicates_and_preserves_extra_columns(spark):
    rows = [(n % 40 or None, 0, 1 + n % 10, "mine", "mine") for n in range(400)]
    pieces = frame(
        spark, rows, "doc_id long, piece int, length long, pool string, offset string"
    )
    packed_df = packing.pack(pieces, capacity=20, pool_size=100)
    assert_rows_equal(packed_df.select(pieces.columns[:4]), [row[:4] for row in rows])
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 20 and len(lengths) <= sum(lengths) / 20 + 6


@pytest.mark.parametrize("capacity, pool_size", [(30, 60), (300, 50)])
def test_repacks_leftover_pieces_across_pools(spark, capacity, pool_size):
    rows = [(n, 0, 3) for n in range(400)]
    pieces = frame(spark, rows, "doc_id long, piece int, length long")
    packed_df = packing.pack(pieces, capacity, pool_size)
    assert_rows_equal(packed_df.select(pieces.columns), rows)
    assert sequence_lengths(packed_df) == [capacity] * (1200 // capacity)


def test_skips_repacking_when_it_would_increase_sequence_count(spark):
    pools = ([5, 5, 5, 5], [14, 2, 2, 2])
    assert len(packing.best_two_fit(np.concatenate(pools), 20)) == 3
    pool_assignments = collect_tuples(
        spark.range(40).selectExpr("id", "pmod(xxhash64(id, 0), 2)")
    )
    rows = [
        (doc_id, 0, length)
        for pool_id, lengths in enumerate(pools)
        for doc_id, length in zip(
            (n for n, pool in pool_assignments if pool == pool_id), lengths
        )
    ]
    pieces = frame(spark, rows, "doc_id long, piece int, length long")
    assert sequence_lengths(packing.pack(pieces, capacity=20, pool_size=4)) == [20, 20]


def test_accepts_empty_input_and_rejects_oversized_piece(spark):
    tokenizer_path = tokenizer_file(queries.PACKING_TOKENIZER_FILE)
    assert packing.pack(
        packing.tokenize_into_pieces(documents(spark, []), tokenizer_path, 1)
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 4"):
        packing.pack(
            frame(spark, [(1, 0, 5)], "doc_id long, piece int, length long"), capacity=4
        )


def test_query_leaves_less_than_one_sequence_of_unused_capacity(spark, medium_tables):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(medium_tables)]
    pieces = reference_pieces(rows, queries.PACKING_TOKENIZER_FILE, 4096)
    packed_df = queries.packed_sequences(spark, medium_tables)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*p[:4], zlib.crc32(p[4])) for p in pieces],
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 4096 and len(lengths) < sum(lengths) / 4096 + 1
