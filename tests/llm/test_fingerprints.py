"""Test chunk fingerprints against a bytewise reference chunker, and containment under edits."""

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tests.helpers import assert_rows_equal, frame, collect_tuples
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tunnelair.llm import fingerprints
from tunnelair.llm.fingerprints import (
    ChunkingConfig,
    containment,
    containment_in_corpus,
    fingerprint,
)

TEXT = generate_text(1, 2000)
OTHER = generate_text(2, 2000)


def reference_chunks(text, chunking):
    data = (text or "").encode()
    start = 0
    rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (
            (rolling_hash << fingerprints.GEAR_SHIFT) + int(fingerprints.GEAR[byte])
        ) % 2**32
        size = end - start
        threshold = (
            chunking.limits[size >= chunking.normal] if size >= chunking.smallest else 0
        )
        if rolling_hash < threshold or size == chunking.largest or end == len(data):
            yield data[start:end]
            start = end


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(64, 256, 300, 1)]
)
def test_chunking_matches_reference_for_edge_case_long_and_duplicate_texts(
    spark, chunking
):
    texts = [
        *EDGE_CASE_TEXTS,
        TEXT,
        None,
        TEXT,
        "a" * 5000,
        "é" * 999,
        generate_text(3, 40_000),
        "",
    ]
    docs = with_clashing_columns(documents(spark, texts)).coalesce(1)
    for text, chunk_hashes in collect_tuples(
        docs.select("text", fingerprint("text", chunking))
    ):
        expected = {
            xxh3_64_intdigest(c) >> 16 << 16 | len(c)
            for c in reference_chunks(text, chunking)
        }
        assert chunk_hashes == sorted(
            np.array(list(expected), np.uint64).view(np.int64)
        )


def test_normalisation_reduces_chunk_size_variance():
    def chunk_size_std(level):
        return np.std(
            [
                len(c)
                for c in reference_chunks(TEXT, ChunkingConfig(16, 64, 1024, level))
            ]
        )

    assert chunk_size_std(2) < chunk_size_std(0) / 2


@pytest.mark.parametrize(
    "part, whole, lowest, highest",
    [
        (TEXT, TEXT, 1, 1),
        (TEXT, "x" + TEXT, 0.97, 1),
        (TEXT, OTHER + TEXT + OTHER, 0.97, 1),
        (TEXT + OTHER, TEXT, 0.47, 0.53),
        (TEXT, TEXT[6000:] + TEXT[:6000], 0.95, 1),
        (TEXT, OTHER, 0, 0),
        (None, "", 1, 1),
        ("", TEXT, 0, 0),
        (TEXT, None, 0, 0),
    ],
    ids="same shifted quoted half swapped unrelated both_empty part_empty whole_empty".split(),
)
def test_containment(spark, part, whole, lowest, highest):
    pair_df = frame(spark, [(part, whole)], "part string, whole string")
    fingerprints_df = pair_df.withColumns(
        {name: fingerprint(name) for name in pair_df.columns}
    )
    assert (
        lowest
        <= fingerprints_df.select(containment("part", "whole")).first()[0]
        <= highest
    )


def test_containment_weights_chunks_by_length(spark):
    long_chunk = 1 << 16 | 30
    short_chunk = -1 << 16 | 10
    fingerprints_df = frame(
        spark,
        [([long_chunk, short_chunk], [long_chunk])],
        "a array<long>, b array<long>",
    )
    result = fingerprints_df.select(
        containment("a", "b"), containment("b", "a"), fingerprints.as_hex("a")
    )
    assert_rows_equal(result, [(0.75, 1.0, "000000000001001effffffffffff000a")])


def test_containment_in_corpus(spark, either_scale):
    rows = [
        (1, TEXT),
        (1, TEXT),
        (2, TEXT + OTHER),
        (3, generate_text(5, 99)),
        (4, None),
        (None, OTHER),
    ]
    docs = with_clashing_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    corpus_df = documents(spark, [TEXT] * 20 + [OTHER, None])
    expected = [(1, 1.0), (2, 1.0), (3, 0.0), (4, 0.0), (None, 1.0)]
    assert_rows_equal(containment_in_corpus(docs, corpus_df), expected, tolerance=0.02)
    assert_rows_equal(
        containment_in_corpus(docs, corpus_df.limit(0)),
        [(row[0], 0.0) for row in expected],
    )
    assert containment_in_corpus(docs.limit(0), corpus_df).isEmpty()
