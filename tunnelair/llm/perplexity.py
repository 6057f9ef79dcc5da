"""Perplexity scoring with a hierarchical Pitman-Yor language model trained on the same corpus."""

import math
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.llm import arrays, blocks, corpus, pitman_yor, word_pairs
from tunnelair.llm.pitman_yor import (
    COMMON_PAIR_DTYPE,
    PREDICTION_DTYPE,
    WORD_DTYPE,
    SamplingConfig,
)
from tunnelair.llm.word_pairs import SIDES, ShardLayout, hash_pairs

_SUM_DTYPES = {"n_tokens": "i8", "n_known": "i8", "log_counts": "f8", "score": "f8"}
_DOCUMENT_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, score double"
)
_PARTIAL_SUMS_MESSAGE = blocks.message_dtype(("doc_id", "i8"), *_SUM_DTYPES.items())
_OCCURRENCE_MESSAGE = blocks.message_dtype(
    ("doc_id", "i8"), ("context", "i8"), ("word", "i8")
)
_NULL_ID = -(1 << 63)


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    sampling: SamplingConfig = SamplingConfig(),
    shard_bytes: int = 7 << 20,
) -> DataFrame:
    """Train a model on the documents matching `train_filter` and score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Words are identified by 62-bit hashes. For each `doc_id`, the result has `n_tokens`, `n_known`
    (tokens seen in training), `train_tokens`, `score` (log10 probability), `perplexity`, and
    `base_score` (log10 probability under a unigram baseline with add-one smoothing).

    A null or empty text has only the end-of-text token, and long texts are never truncated.
    Identical texts get identical scores. Rows with the same id, including null, are aggregated into
    one result. Without training data, every score is 0. Other columns are ignored, and empty input
    returns no rows. Each model shard covers about `shard_bytes` of text.
    """
    texts = corpus.select_text_columns(
        docs, F.coalesce(train_filter, F.lit(False)).alias("trains")
    )
    texts = texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(_NULL_ID)))
    layout = word_pairs.plan_layout(texts, shard_bytes)
    model, totals = pitman_yor.fit(texts, layout, sampling)

    n_tokens = F.col("n_tokens")
    score = F.col("score")
    base_score = F.col("log_counts") - n_tokens * math.log10(
        totals.tokens + totals.words + 1
    )
    return _sum_token_scores(texts, model, layout).select(
        F.nullif("doc_id", F.lit(_NULL_ID)).alias("doc_id"),
        n_tokens,
        "n_known",
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score,
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )


def _sum_token_scores(
    texts: DataFrame, model: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Aggregate token counts and scores by document.

    Common pairs are broadcast and scored map-side, so a hot key cannot skew a shard. Their partial
    sums pass through the shuffle that routes all other occurrences to their pairs' shards. A second
    shuffle combines the partial sums for each document.
    """
    common_pairs = blocks.unpack(
        model.select("common").toArrow()["common"], COMMON_PAIR_DTYPE
    )
    common_pairs_bc = texts.sparkSession.sparkContext.broadcast(common_pairs)
    exchange = layout.exchange

    def sum_by_doc(doc_ids: np.ndarray, terms: Mapping[str, np.ndarray]) -> np.ndarray:
        encoded_ids = pa.array(doc_ids).dictionary_encode()
        doc_ids = encoded_ids.dictionary.to_numpy()
        doc_indices = encoded_ids.indices.to_numpy()
        target_shards = (doc_ids * 0x2545F4914F6CDD1D >> 20) % exchange.n_shards
        totals = {name: np.bincount(doc_indices, terms[name]) for name in _SUM_DTYPES}
        return blocks.make_records(
            _PARTIAL_SUMS_MESSAGE, shard=target_shards, doc_id=doc_ids, **totals
        )

    def score_or_route_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = common_pairs_bc.value
        for batch in arrays.rebatch_by_text_size(batches, word_pairs.TEXT_BATCH_BYTES):
            ids, tokens, n_tokens = layout.tokens(batch["text"])
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_tokens)
            words = ids[tokens]
            occurrences = {
                "doc_id": doc_ids,
                "context": np.roll(words, 1),
                "word": words,
            }
            indices = _find_indices(hash_pairs(occurrences), lookup["key"])
            hits = lookup.take(indices[indices >= 0])
            misses = {k: v[indices < 0] for k, v in occurrences.items()}
            yield exchange.send(
                sum_by_doc(
                    doc_ids[indices >= 0],
                    _token_contributions(hits["count"], hits["score"]),
                )
            )
            yield exchange.send(
                blocks.make_records(
                    _OCCURRENCE_MESSAGE, shard=layout.shard_of(misses), **misses
                )
            )

    def score_shard(messages: pa.Table, model_row: pa.Table) -> pa.Table:
        words = blocks.unpack(model_row["words"], WORD_DTYPE)
        pairs = blocks.unpack(model_row["pairs"], PREDICTION_DTYPE)
        occurrences = blocks.unpack_messages(messages, _OCCURRENCE_MESSAGE)
        keys = hash_pairs({side: words["id"][pairs[side]] for side in SIDES})
        hits = pairs.take(_find_indices(hash_pairs(occurrences), keys))
        shard_sums = sum_by_doc(
            occurrences["doc_id"],
            _token_contributions(words["count"][hits["word"]], hits["score"]),
        )
        return pa.table(
            exchange.send(
                np.append(
                    shard_sums, blocks.unpack_messages(messages, _PARTIAL_SUMS_MESSAGE)
                )
            )
        )

    def merge_partial_sums(messages: pa.Table) -> pa.Table:
        partial_sums = blocks.unpack_messages(messages, _PARTIAL_SUMS_MESSAGE)
        totals = sum_by_doc(partial_sums["doc_id"], partial_sums)
        return pa.table({name: totals[name] for name in ("doc_id", *_SUM_DTYPES)})

    messages_by_shard = exchange.deliver(
        texts.mapInArrow(score_or_route_pairs, blocks.SHARD_BLOCK_SCHEMA)
    ).groupBy("shard")
    with_model = messages_by_shard.cogroup(model.drop("common").groupBy("shard"))
    partial_sums_df = with_model.applyInArrow(score_shard, blocks.SHARD_BLOCK_SCHEMA)
    return (
        exchange.deliver(partial_sums_df)
        .groupBy("shard")
        .applyInArrow(merge_partial_sums, _DOCUMENT_SUMS_SCHEMA)
    )


def _find_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    return pc.index_in(keys, pa.array(lookup_keys)).fill_null(-1).to_numpy()


def _token_contributions(
    counts: np.ndarray, scores: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each token's contribution to its document's aggregates."""
    return dict(
        zip(
            _SUM_DTYPES,
            (np.ones(len(counts)), counts > 0, np.log10(counts + 1), scores),
        )
    )
