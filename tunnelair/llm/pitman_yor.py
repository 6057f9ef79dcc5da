"""A hierarchical Pitman-Yor bigram language model, trained with parallel Gibbs sampling.

The model is from Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes"
(2006). In Chinese restaurant process terms, each context word has a restaurant whose customers are
the tokens that follow it. Each of its tables is a customer of a shared parent (unigram) restaurant,
whose base distribution is uniform over the vocabulary plus one unknown word. Each Gibbs sweep
resamples the table counts, and predictions are averaged over the final sweeps.

Data is sharded by word pair, so a frequent context spans many shards. A sweep is one Spark job:
each shard resamples its pairs and emits per-word counts. The shard that owns each word aggregates
those counts, resamples the word at the parent level, and responds. The responses are materialized,
and only four totals are collected to the driver.
"""

from collections import deque
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunnelair.llm import blocks, word_pairs
from tunnelair.llm.seating import PitmanYorParams
from tunnelair.llm.word_pairs import PAIR_DTYPE, SIDES, ShardLayout
from tunnelair.workspace import Stored, eager_shuffle_cleanup, store

# A trained model shard holds its words, the log10 probabilities of its pairs, and a copy of its
# common pairs. The frequency threshold allows at most MAX_COMMON_PAIRS across all shards.
WORD_DTYPE = np.dtype([("id", "i8"), ("count", "i8")])
PREDICTION_DTYPE = np.dtype([("context", "i4"), ("word", "i4"), ("score", "f4")])
COMMON_PAIR_DTYPE = np.dtype([("key", "i8"), ("count", "i8"), ("score", "f4")])
MAX_COMMON_PAIRS = 1 << 21
_MIN_COMMON_PAIR_OCCURRENCES = 16

# Per word: its count, its customers in the parent, and its customers and tables as a context.
_SUM_FIELDS = [
    ("count", "i8"),
    ("parent_customers", "i8"),
    ("customers", "i8"),
    ("tables", "i8"),
]
_SAMPLED_FIELDS = [("parent_tables", "i8"), ("parent_weight", "f4"), ("rate", "f4")]
_COUNTS_MESSAGE = blocks.message_dtype(
    ("sender", "i4"), ("place", "i4"), ("id", "i8"), ("moves", "?"), *_SUM_FIELDS
)
_RESPONSE_MESSAGE = blocks.message_dtype(
    ("place", "i4"), *_SUM_FIELDS, *_SAMPLED_FIELDS
)

_CONTEXT_DRAWS, _WORD_DRAWS, _PARENT_RATE_DRAW = range(3)


@dataclass(frozen=True)
class SamplingConfig:
    """Hyperparameters for both model levels, and the number of burn-in and sampling sweeps."""

    contexts: PitmanYorParams = PitmanYorParams(discount=0.8, strength=10.0)
    parent: PitmanYorParams = PitmanYorParams(discount=0.7, strength=10.0)
    burn_in: int = 3
    n_samples: int = 3
    seed: int = 42

    def __post_init__(self):
        if self.burn_in < 0 or self.n_samples < 1:
            raise ValueError("At least one sweep must be averaged")

    def rng(self, sweep: int, stream_id: int, shard: int = 0) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries repeat the same draws."""
        return np.random.default_rng([self.seed, sweep, stream_id, shard])


class Totals(NamedTuple):
    """Training token count, vocabulary size, and parent-level customer and table counts."""

    tokens: int
    words: int
    customers: int
    tables: int


class _Sweep(NamedTuple):
    number: int
    answers: Stored
    totals: Totals


def fit(
    texts: DataFrame, layout: ShardLayout, sampling: SamplingConfig
) -> tuple[DataFrame, Totals]:
    """Train and return the materialized model (`shard`, `words`, `pairs`, `common`) and its totals.

    The model covers the pairs of all texts, but is trained only on rows where `trains` is true.
    """
    with eager_shuffle_cleanup(texts.sparkSession):
        shards = store(
            _build_shards(texts, layout), n_uses=F.zeroifnull(F.sum("n_uses"))
        )
        sweep_input = shards.in_parts.select("shard", "tallies", "movable")
        sweeps = deque([_run_sweep(sweep_input, None, layout, sampling)])
        for _ in range(sampling.burn_in + sampling.n_samples):
            sweeps.append(_run_sweep(sweep_input, sweeps[-1], layout, sampling))
            if len(sweeps) > sampling.n_samples + 1:
                sweeps.popleft().answers.discard()
        model = store(_average_sweeps(shards, list(sweeps), layout, sampling))
    for intermediate in (shards, *(sweep.answers for sweep in sweeps)):
        intermediate.discard()
    return model.in_parts, sweeps[-1].totals


class _Shard:
    """A shard's per-word counts (`tallies`) and the pairs that need resampling (`movable`).

    A pair with at most one customer has a fixed table count. Most pairs are fixed, and they are
    already included in the stored counts, so sweeps do not need to read them.
    """

    def __init__(self, row: pa.Table, sampling: SamplingConfig):
        self.number = row["shard"][0].as_py()
        self.sampling = sampling
        self.tallies = blocks.unpack(row["tallies"], _COUNTS_MESSAGE)
        self.movable = blocks.unpack(row["movable"], PAIR_DTYPE)

    def first_tables(self) -> np.ndarray:
        """Initialize table counts from their approximate power-law growth to shorten burn-in."""
        return (self.movable["customers"] ** self.sampling.contexts.discount).astype(
            np.int64
        )

    def reseat(self, sweep: int, word_stats: np.ndarray, totals: Totals) -> np.ndarray:
        """Resample the movable pairs' table counts, given the previous sweep's `word_stats`."""
        parent_probs = self._in_parent(word_stats["parent_weight"], 0, totals)
        table_rates = (
            word_stats["rate"][self.movable["context"]]
            * parent_probs[self.movable["word"]]
        )
        rng = self.sampling.rng(sweep, _CONTEXT_DRAWS, self.number)
        return self.sampling.contexts.draw_tables(
            self.movable["customers"], table_rates, rng
        )

    def predict(
        self,
        pairs: np.ndarray,
        tables: np.ndarray,
        word_stats: np.ndarray,
        totals: Totals,
    ) -> np.ndarray:
        """Return P(word | context) for each pair under one Gibbs sample."""
        parent_probs = self._in_parent(
            word_stats["parent_customers"], word_stats["parent_tables"], totals
        )
        context_totals = (
            word_stats[field][pairs["context"]] for field in ("customers", "tables")
        )
        return self.sampling.contexts.predict(
            pairs["customers"], tables, *context_totals, parent_probs[pairs["word"]]
        )

    def _in_parent(
        self, customers: np.ndarray, tables: np.ndarray, totals: Totals
    ) -> np.ndarray:
        parent = self.sampling.parent
        uniform_prob = 1 / (totals.words + 1)
        return parent.predict(
            customers, tables, totals.customers, totals.tables, uniform_prob
        )


def _build_shards(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Build one row per shard with its pairs and the counts that are constant across sweeps."""

    def build_shard_row(group: pa.Table) -> pa.Table:
        words, pairs = word_pairs.merge_pair_counts(group)
        is_movable = pairs["customers"] > 1
        movable = pairs.compress(is_movable)
        fixed = pairs.compress(~is_movable)
        counts = blocks.make_records(
            _COUNTS_MESSAGE,
            shard=words % layout.n_shards,
            sender=group["shard"][0].as_py(),
            place=np.arange(len(words)),
            id=words,
            moves=np.isin(np.arange(len(words)), [movable[side] for side in SIDES]),
            count=np.bincount(pairs["word"], pairs["customers"], len(words)),
            customers=np.bincount(pairs["context"], pairs["customers"], len(words)),
            parent_customers=0,
            tables=0,
        )
        return pa.table(
            {
                "shard": group["shard"][:1],
                "tallies": [
                    blocks.pack(_add_table_counts(counts, fixed, fixed["customers"]))
                ],
                "movable": [blocks.pack(movable)],
                "fixed": [blocks.pack(fixed)],
                "n_uses": [pairs["uses"].sum()],
            }
        )

    schema = "shard long, tallies binary, movable binary, fixed binary, n_uses long"
    return word_pairs.count_pairs_by_shard(texts, layout).applyInArrow(
        build_shard_row, schema
    )


def _add_table_counts(
    counts: np.ndarray, pairs: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Copy `counts`, adding each table to its context's tables and its word's parent customers."""
    updated = counts.copy()
    for side, field in zip(SIDES, ("tables", "parent_customers")):
        updated[field] += np.bincount(pairs[side], tables, len(counts)).astype(np.int64)
    return updated


def _run_sweep(
    shards: DataFrame,
    prev_sweep: _Sweep | None,
    layout: ShardLayout,
    sampling: SamplingConfig,
) -> _Sweep:
    """Resample the context level, then the parent level. Without `prev_sweep`, initialize both."""
    sweep_number, prev_totals = (
        (prev_sweep.number + 1, prev_sweep.totals) if prev_sweep else (0, None)
    )
    exchange = layout.exchange

    def emit_counts(shard: _Shard, tables: np.ndarray) -> pa.Table:
        return pa.table(
            exchange.send(_add_table_counts(shard.tallies, shard.movable, tables))
        )

    def initialize_contexts(row: pa.Table) -> pa.Table:
        shard = _Shard(row, sampling)
        return emit_counts(shard, shard.first_tables())

    def resample_contexts(row: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard(row, sampling)
        return emit_counts(
            shard,
            shard.reseat(
                sweep_number, _order_responses_by_word(responses), prev_totals
            ),
        )

    def resample_parent(counts: pa.Table) -> pa.Table:
        """Resample the parent level. The first output row also holds this shard's subtotals."""
        responses, subtotals = _build_responses(
            blocks.unpack_messages(counts, _COUNTS_MESSAGE),
            sweep_number,
            prev_totals,
            sampling,
        )
        rows = pa.table(exchange.send(responses))
        for name, total in subtotals._asdict().items():
            rows = rows.append_column(
                name, [np.where(np.arange(len(rows)) == 0, total, 0)]
            )
        return rows

    if prev_sweep is None:
        counts = shards.groupBy("shard").applyInArrow(
            initialize_contexts, blocks.SHARD_BLOCK_SCHEMA
        )
    else:
        with_responses = shards.groupBy("shard").cogroup(
            _route_responses(prev_sweep, layout).groupBy("shard")
        )
        counts = with_responses.applyInArrow(
            resample_contexts, blocks.SHARD_BLOCK_SCHEMA
        )
    schema = ", ".join(
        [blocks.SHARD_BLOCK_SCHEMA, *(f"{name} long" for name in Totals._fields)]
    )
    responses = store(
        exchange.deliver(counts).groupBy("shard").applyInArrow(resample_parent, schema)
    )
    totals = responses.in_parts.agg(
        *(F.zeroifnull(F.sum(name)) for name in Totals._fields)
    ).first()
    return _Sweep(sweep_number, responses, Totals(*totals))


def _build_responses(
    counts: np.ndarray, sweep: int, prev_totals: Totals | None, sampling: SamplingConfig
) -> tuple[np.ndarray, Totals]:
    """Aggregate a shard's counts by word, resample the parent level, and respond to each sender."""
    _, word_indices = np.unique(counts["id"], return_inverse=True)
    word_stats = {
        name: np.bincount(word_indices, counts[name]).astype(np.int64)
        for name, _ in _SUM_FIELDS
    }
    rng = sampling.rng(sweep, _WORD_DRAWS, counts["shard"][0])

    customers = word_stats["parent_customers"]
    tables = np.minimum(customers, 1)
    if prev_totals is not None:
        rate = sampling.parent.draw_rates(
            prev_totals.tables, sampling.rng(sweep, _PARENT_RATE_DRAW)
        )
        table_rates = np.full(len(customers), rate / (prev_totals.words + 1))
        tables = sampling.parent.draw_tables(customers, table_rates, rng)
    word_stats["parent_tables"] = tables
    word_stats["parent_weight"] = rng.gamma(
        customers - sampling.parent.discount * tables
    )
    word_stats["rate"] = sampling.contexts.draw_rates(word_stats["tables"], rng)

    response_fields = {
        name: values[word_indices] for name, values in word_stats.items()
    }
    # Random values do not compress, so zero them unless the receiver needs them to resample a pair.
    for name in ("parent_weight", "rate"):
        response_fields[name] *= counts["moves"]
    return (
        blocks.make_records(
            _RESPONSE_MESSAGE,
            shard=counts["sender"],
            place=counts["place"],
            **response_fields,
        ),
        Totals(
            word_stats["count"].sum(),
            np.count_nonzero(customers),
            customers.sum(),
            tables.sum(),
        ),
    )


def _route_responses(sweep: _Sweep, layout: ShardLayout) -> DataFrame:
    responses = layout.exchange.deliver(sweep.answers.in_parts.drop(*Totals._fields))
    return responses.withColumn("sweep", F.lit(sweep.number))


def _order_responses_by_word(responses: pa.Table) -> np.ndarray:
    """Unpack a shard's responses and sort them by local word index."""
    records = blocks.unpack_messages(responses, _RESPONSE_MESSAGE)
    return records.take(np.argsort(records["place"]))


def _average_sweeps(
    shards: Stored, sweeps: list[_Sweep], layout: ShardLayout, sampling: SamplingConfig
) -> DataFrame:
    """Build the model by averaging each pair's probability over all `sweeps` except the first.

    Per-pair table counts are not stored, so they are recomputed from the same random seeds.
    """
    totals = {sweep.number: sweep.totals for sweep in sweeps}
    common_threshold = max(
        _MIN_COMMON_PAIR_OCCURRENCES, shards.metrics["n_uses"] / MAX_COMMON_PAIRS
    )

    def build_model_row(row: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard(row, sampling)
        fixed = blocks.unpack(row["fixed"], PAIR_DTYPE)
        pairs = np.append(shard.movable, fixed)
        word_stats = None
        prob_sums = 0.0
        for sweep_number in totals:
            prev_stats = word_stats
            word_stats = _order_responses_by_word(
                responses.filter(pc.field("sweep") == sweep_number)
            )
            if prev_stats is not None:
                sampled_tables = shard.reseat(
                    sweep_number, prev_stats, totals[sweep_number - 1]
                )
                tables = np.append(sampled_tables, fixed["customers"])
                prob_sums += shard.predict(
                    pairs, tables, word_stats, totals[sweep_number]
                )
        scores = np.log10(prob_sums / sampling.n_samples)

        words = blocks.make_records(
            WORD_DTYPE, id=shard.tallies["id"], count=word_stats["count"]
        )
        is_common = pairs["uses"] >= common_threshold
        common_pairs = {side: words[pairs[side][is_common]] for side in SIDES}
        keys = word_pairs.hash_pairs({side: common_pairs[side]["id"] for side in SIDES})
        model = {
            "words": words,
            "pairs": blocks.make_records(
                PREDICTION_DTYPE, **{s: pairs[s] for s in SIDES}, score=scores
            ),
            "common": blocks.make_records(
                COMMON_PAIR_DTYPE,
                key=keys,
                count=common_pairs["word"]["count"],
                score=scores[is_common],
            ),
        }
        return pa.table(
            {"shard": row["shard"]} | {k: [blocks.pack(v)] for k, v in model.items()}
        )

    responses = reduce(
        DataFrame.union, (_route_responses(sweep, layout) for sweep in sweeps)
    )
    return (
        shards.in_parts.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(
            build_model_row, "shard long, words binary, pairs binary, common binary"
        )
    )
