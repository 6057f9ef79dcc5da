"""Test the Pitman-Yor model against exact seating probabilities, token counts and held-out text."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, frame, collect_tuples
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tunnelair.llm import blocks, queries, seating
from tunnelair.llm.perplexity import score_documents
from tunnelair.llm.pitman_yor import SamplingConfig
from tunnelair.llm.seating import PitmanYorParams

FAST_SAMPLING = SamplingConfig(burn_in=0, n_samples=1)
COUNT_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def reference_token_counts(rows, is_train):
    tokens = defaultdict(list)
    for doc_id, text in rows:
        tokens[doc_id] += [*(text or "").encode().lower().split(), None]
    counts = Counter(
        token for doc_id in tokens if is_train(doc_id) for token in tokens[doc_id]
    )
    n_train_tokens = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
        )
        yield doc_id, len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), n_train_tokens, base_score


def exact_table_counts(params, dishes, parent_probs):
    """Return the exact posterior of table counts per dish.

    Enumerates every seating arrangement of the Chinese restaurant process.
    """
    seatings = [(1.0, [])]
    for dish in dishes:
        next_seatings = []
        for weight, tables in seatings:
            new_table_weight = (
                params.strength + params.discount * len(tables)
            ) * parent_probs[dish]
            next_seatings.append((weight * new_table_weight, [*tables, (dish, 1)]))
            for i, (table_dish, size) in enumerate(tables):
                if table_dish == dish:
                    updated_tables = [*tables[:i], (dish, size + 1), *tables[i + 1 :]]
                    next_seatings.append(
                        (weight * (size - params.discount), updated_tables)
                    )
        seatings = next_seatings
    weights = Counter()
    for weight, tables in seatings:
        weights[tuple(np.bincount([table_dish for table_dish, _ in tables]))] += weight
    return {counts: weight / weights.total() for counts, weight in weights.items()}


def test_gibbs_sampler_matches_exact_posterior():
    params = PitmanYorParams(0.6, 1.5)
    parent_probs = np.array([0.3, 0.1])
    rng = np.random.default_rng(1)
    customer_counts = np.tile([4, 3], 40_000)
    table_counts = np.ones((40_000, 2), np.int64)
    for _ in range(12):
        new_table_weights = (
            params.draw_rates(table_counts.sum(axis=1), rng)[:, None] * parent_probs
        )
        table_counts = params.draw_tables(
            customer_counts, new_table_weights.ravel(), rng
        ).reshape(-1, 2)
    frequencies = Counter(map(tuple, table_counts))
    for counts, prob in exact_table_counts(
        params, [0, 0, 1, 0, 1, 1, 0], parent_probs
    ).items():
        assert frequencies[counts] / len(table_counts) == pytest.approx(prob, abs=0.008)


@pytest.mark.parametrize("appeal", [0.01, 3.0, 100.0, 1e3, 1e5])
def test_large_count_approximation_matches_exact_distribution(appeal, monkeypatch):
    def sample_table_counts():
        rng = np.random.default_rng(2)
        return PitmanYorParams(0.8, 10.0).draw_tables(
            np.full(8000, 600), np.full(8000, appeal), rng
        )

    approximate = sample_table_counts()
    monkeypatch.setattr(seating, "TABULATED_CUSTOMERS", 600)
    exact = sample_table_counts()
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.02)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.15)


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_all_shards_back_off_to_the_same_parent(spark, shard_bytes):
    """Unknown-word contexts have no counts, so document scores can isolate token probabilities."""
    train_texts = [generate_text(seed, 60, ("a", "b")) for seed in range(12)]
    words = sorted({word for text in train_texts for word in text.split()})
    probes = ["", "?", "? ?", *words, *(f"? {word}" for word in words)]
    docs = documents(spark, probes + train_texts)
    scored = score_documents(
        docs, F.col("doc_id") >= len(probes), FAST_SAMPLING, shard_bytes
    )
    probs = {
        probes[n]: 10**s
        for n, s in collect_tuples(scored["doc_id", "score"])
        if n < len(probes)
    }

    # P(word | start) / P(word | parent) is constant across words that never start a training text.
    first_words = {text.split()[0] for text in train_texts}
    backoff_weights = [
        probs[word] / probs[f"? {word}"] for word in words if word not in first_words
    ]
    assert backoff_weights == pytest.approx(
        [backoff_weights[0]] * len(backoff_weights), rel=1e-4
    )
    assert backoff_weights[0] * probs["? ?"] / probs["?"] == pytest.approx(1, rel=1e-4)
    assert all(
        probs[word] / probs[f"? {word}"] > backoff_weights[0] for word in first_words
    )


def test_single_seating_corpus_matches_closed_form_probabilities(spark):
    sampling = SamplingConfig(
        PitmanYorParams(0.5, 1.0), PitmanYorParams(0.25, 2.0), burn_in=1, n_samples=2
    )
    docs = documents(spark, ["a b", "A B", "b new"])
    # The parent has three tables with one customer each. The vocabulary is three tokens plus unknown.
    p_unknown = (2 + 0.25 * 3) / (2 + 3) / 4
    p_known = (1 - 0.25) / (2 + 3) + p_unknown
    p_seen = (1 - 0.5) / 2 + 0.75 * p_known
    backoff_weight = 0.75
    probs = [
        p_seen**3,
        p_seen**3,
        (backoff_weight * p_known) * (backoff_weight * p_unknown) * p_known,
    ]
    expected = [(n, math.log10(prob), prob ** (-1 / 3)) for n, prob in enumerate(probs)]
    scored = score_documents(docs, F.col("doc_id") == 0, sampling, shard_bytes=4)
    assert_rows_equal(
        scored.select("doc_id", "score", "perplexity"), expected, tolerance=1e-6
    )


def test_sharded_counts_are_exact_for_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        "of the " * 20_000,
        generate_text(2, 99),
    ]
    rows = [*enumerate(texts), (5, "twice"), (5, "twice"), (None, "one nameless")]
    docs = with_clashing_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    scored = score_documents(
        docs, F.col("doc_id") % 4 != 0, FAST_SAMPLING, shard_bytes=40_000
    )
    expected = reference_token_counts(
        rows, lambda doc_id: doc_id is not None and doc_id % 4 != 0
    )
    assert_rows_equal(scored.select(COUNT_COLUMNS), list(expected))
    assert all(
        -math.inf < score < 0 for (score,) in collect_tuples(scored.select("score"))
    )


def test_scores_are_independent_of_partitioning_and_fan_out(spark, monkeypatch):
    docs = documents(spark, [generate_text(seed, 200) for seed in range(30)])
    expected = collect_tuples(
        score_documents(docs.coalesce(1), F.lit(True), FAST_SAMPLING, shard_bytes=4000)
    )
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", 3)
    assert_rows_equal(
        score_documents(
            docs.repartition(5), F.lit(True), FAST_SAMPLING, shard_bytes=4000
        ),
        expected,
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scored = score_documents(documents(spark, ["a b"]), F.lit(None), FAST_SAMPLING)
    assert_rows_equal(scored, [(0, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert score_documents(documents(spark, []), F.lit(True), FAST_SAMPLING).isEmpty()


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_tables
):
    def is_train(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(medium_tables)]
    scored = queries.document_perplexity(spark, medium_tables).toArrow()
    assert_rows_equal(
        scored.select(COUNT_COLUMNS), list(reference_token_counts(rows, is_train))
    )
    held_out = [row for row in scored.to_pylist() if row["held_out"]]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, _ in rows if not is_train(doc_id)
    }
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) > 0.9
