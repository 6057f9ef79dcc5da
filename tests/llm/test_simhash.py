"""Test SimHash against a bit-by-bit reference fingerprint and brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.helpers import assert_rows_equal, configured, frame, collect_tuples
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tunnelair.llm import queries, simhash


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words][
        : len(words)
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def min_reachable_ids(ids, edges):
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_components(fingerprints, max_distance=2):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return min_reachable_ids(fingerprints, edges)


def expected_rows(texts):
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    return [
        (doc_id, to_signed_int64(fingerprints[doc_id]), component)
        for doc_id, component in reference_components(fingerprints).items()
    ]


def to_signed_int64(bits):
    return int(np.uint64(bits).view(np.int64))


def collect_spanning_links(spark, fingerprints, max_distance, cell_size):
    df = frame(
        spark,
        [(n, to_signed_int64(fingerprints[n])) for n in fingerprints],
        "id long, fingerprint long",
    )
    return collect_tuples(simhash.find_spanning_edges(df, max_distance, cell_size))


def test_matches_reference_for_edge_case_long_and_near_duplicate_texts(
    spark, either_scale
):
    original = generate_text(1, 1500)
    edited = [f"{original} {generate_text(seed, 3)}" for seed in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        original,
        original.upper(),
        generate_text(2, 20_000),
    ]
    expected = expected_rows(texts)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows_equal(
        simhash.find_near_duplicates(with_clashing_columns(documents(spark, texts))),
        expected,
    )


def test_query_matches_brute_force(spark, small_tables):
    texts = [
        row["text"]
        for row in sorted(read_table_rows(small_tables), key=lambda r: r["doc_id"])
    ]
    expected = [
        (doc_id, f"{bits % 2**64:016x}", component)
        for doc_id, bits, component in expected_rows(texts)
    ]
    assert_rows_equal(queries.simhash_components(spark, small_tables), expected)


@pytest.mark.parametrize("cell_size", [1, 256])
def test_matches_hamming_distance_two_but_not_three(spark, cell_size):
    rng, fingerprints = random.Random(3), {}
    for i, (a, b) in enumerate(combinations(range(64), 2)):
        base, other_bits = rng.getrandbits(64), rng.sample(
            sorted(set(range(64)) - {a, b}), 3
        )
        variants = (
            base,
            base ^ 1 << a ^ 1 << b,
            base ^ sum(1 << bit for bit in other_bits),
        )
        fingerprints.update(enumerate(variants, 3 * i))
    edges = collect_spanning_links(spark, fingerprints, 2, cell_size)
    assert set(edges) == {(n + 1, n) for n in range(0, len(fingerprints), 3)}


@pytest.mark.parametrize("distance", range(8))
def test_dense_cluster_components_match_brute_force(spark, distance, monkeypatch):
    monkeypatch.setattr(simhash, "_TALLIES_AT_ONCE", 500)
    rng = random.Random(distance)
    cluster = [0x0123456789ABCDEF]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = dict(enumerate(set(cluster)))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        edges = collect_spanning_links(spark, fingerprints, distance, cell_size=8)
    assert min_reachable_ids(fingerprints, edges) == reference_components(
        fingerprints, distance
    )


def test_edge_count_is_linear_in_component_size(spark):
    fingerprints = dict(
        enumerate(1 << a | 1 << b for a, b in combinations(range(64), 2))
    )
    edges = collect_spanning_links(spark, fingerprints, 2, 256)
    assert set(min_reachable_ids(fingerprints, edges).values()) == {0}
    # Each fingerprint has 124 near-duplicates but belongs to at most 24 cells.
    assert len(edges) < 24 * len(fingerprints)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, first),
        (3, first),
        (7, second),
        (7, second),
        (None, third),
        (8, None),
        (9, " "),
    ]
    docs = with_clashing_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows_equal(
        deduped.select("doc_id", "text"),
        [(3, first), (7, second), (None, third), (8, None)],
    )


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distances"):
        simhash.find_near_duplicates(documents(spark, ["a"]), max_distance=8)
