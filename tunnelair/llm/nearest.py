"""Approximate nearest neighbour search by cosine similarity, using one-bit quantisation.

The method is from Gao and Long, "RaBitQ" (2024). Each vector is L2-normalised, centred, randomly
rotated and quantised to its sign bits. With three correction scalars, the packed bits give an
unbiased estimate of any inner product, and an error bound. Only vectors whose upper bound reaches
the top exact scores are reranked exactly.

Queries and index are partitioned into blocks of bounded size; each block pair is one unit of work.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunnelair.llm import arrays
from tunnelair.workspace import store

_CODE_SCHEMA = "code binary, scale float, shift float, spread float"
_QUERY_BITS = 4
_MAX_PAIRS_PER_BATCH = 1 << 19
_MAX_VALUES_PER_BATCH = 1 << 21
_INITIAL_CANDIDATES_PER_RESULT = 4


@dataclass(frozen=True)
class Quantiser:
    """The centroid and random rotation used to quantise vectors of one dimensionality."""

    centre: np.ndarray
    min_bits: int
    seed: int

    @property
    def n_bits(self) -> int:
        return 64 * math.ceil(max(len(self.centre), self.min_bits) / 64)

    @cached_property
    def rotation(self) -> np.ndarray:
        """Random rotation matrix for vectors implicitly zero-padded to `n_bits` dimensions."""
        gaussian = np.random.default_rng(self.seed).standard_normal(
            (self.n_bits, len(self.centre))
        )
        q, r = np.linalg.qr(gaussian)
        return (q * np.sign(np.diag(r))).T

    def encode(self, unit_vectors: np.ndarray) -> dict[str, pa.Array]:
        """Encode unit vectors as packed sign bits plus the correction scalars used by `estimate`."""
        rotated = (unit_vectors - self.centre) @ self.rotation
        distance = np.linalg.norm(rotated, axis=1)
        code_projection = np.abs(rotated).sum(axis=1) / math.sqrt(self.n_bits)
        correction = np.divide(
            distance, code_projection, np.ones_like(distance), where=distance > 0
        )
        scalars = {
            "scale": distance * correction / math.sqrt(self.n_bits),
            "shift": (unit_vectors - self.centre) @ self.centre,
            "spread": distance
            * np.sqrt(np.maximum(correction**2 - 1, 0) / (self.n_bits - 1)),
        }
        codes = pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary())
        return {"code": codes} | {
            k: pa.array(v.astype(np.float32)) for k, v in scalars.items()
        }

    def estimate(
        self, unit_vectors: np.ndarray, codes: dict[str, np.ndarray], z_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated cosine and its upper bound for each pair of unit vector and code.

        Queries are quantised to a few bits per dimension, so an inner product with a code takes
        only a few popcounts. The bound includes this rounding error.
        """
        rotated = ((unit_vectors - self.centre) @ self.rotation).astype(np.float32)
        min_value = rotated.min(axis=1, keepdims=True)
        step = np.maximum(
            np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1), 1e-30
        )
        quantised = np.rint((rotated - min_value) / step).astype(np.uint8)

        dot_products = np.zeros((len(unit_vectors), len(codes["scale"])), np.float32)
        for bit in range(_QUERY_BITS):
            bit_plane = np.packbits(quantised >> bit & 1, axis=1).view(np.uint64)
            for query_word, code_word in zip(bit_plane.T, codes["words"]):
                dot_products += np.bitwise_count(
                    query_word[:, None] & code_word
                ) * np.float32(2**bit)
        popcounts = np.bitwise_count(codes["words"]).sum(axis=0, dtype=np.float32)
        query_sum = (min_value + step * quantised).sum(axis=1, keepdims=True)
        signed_sum = 2 * (step * dot_products + min_value * popcounts) - query_sum

        estimates = (
            signed_sum * codes["scale"]
            + codes["shift"]
            + (unit_vectors @ self.centre)[:, None]
        )
        coding_error = np.linalg.norm(rotated, axis=1, keepdims=True) * codes["spread"]
        rounding_error = step * math.sqrt(self.n_bits / 12) * codes["scale"]
        return estimates, estimates + z_score * (coding_error + rounding_error) + 1e-6


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of valid vectors and their codes, with the quantisers that encoded them."""

    table: DataFrame
    n_values: int
    quantisers: dict[int, Quantiser]


def build_index(vectors: DataFrame, min_bits: int = 128, seed: int = 42) -> VectorIndex:
    """Encode the `embedding` of each `vec_id` with one bit per dimension, and at least `min_bits`.

    Skips rows with a null id, and vectors that are null, empty, all zero or contain a null or
    non-finite value. Other columns are ignored. The centroid is the mean of the unit vectors.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    quantisers = {
        dimensions: Quantiser(centroid, min_bits, seed)
        for dimensions, centroid in _compute_centroids(valid_vectors).items()
    }

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimensions, rows in _group_by_dimensions(batches):
            codes = quantisers[dimensions].encode(
                _l2_normalise(_to_scaled_matrix(rows))
            )
            yield pa.record_batch(dict(zip(rows.column_names, rows.columns)) | codes)

    schema = StructType([*valid_vectors.schema, *StructType.fromDDL(_CODE_SCHEMA)])
    stored = store(
        valid_vectors.mapInArrow(encode, schema), n_values=F.sum("dimensions")
    )
    return VectorIndex(stored.in_parts, stored.metrics["n_values"] or 0, quantisers)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    z_score: float = 2.5,
    values_per_block: int = 1 << 20,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the exact cosine similarity. Queries use the same columns and validation rules as
    `build_index`. Each query is compared with all vectors of the same dimensionality except the one
    with its own id; ties go to the smaller `vec_id`. Rows are deduplicated by id. The result is
    empty if either input is. `z_score` is the width of the error bound in standard deviations, and
    each block holds about `values_per_block` vector elements.
    """
    stored_queries = store(
        _filter_valid_vectors(queries), n_values=F.zeroifnull(F.sum("dimensions"))
    )
    n_query_blocks = max(
        1, math.ceil(stored_queries.metrics["n_values"] / values_per_block)
    )
    n_index_blocks = max(1, math.ceil(index.n_values / values_per_block))
    quantisers = index.quantisers

    def assign_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))

    def search_block_pair(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        results = [
            _build_result_table(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            )
        ]
        if query_rows.num_rows and index_rows.num_rows:
            quantiser = quantisers[index_rows["dimensions"][0].as_py()]
            results.extend(_search_block(quantiser, query_rows, index_rows, k, z_score))
        return pa.concat_tables(results)

    group_keys = ("dimensions", "query_block", "index_block")
    query_side = stored_queries.in_parts.withColumn(
        "query_block", assign_block(n_query_blocks)
    )
    index_side = index.table.withColumn("index_block", assign_block(n_index_blocks))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        query_side.withColumn("index_block", explode_blocks(n_index_blocks))
        .groupBy(*group_keys)
        .cogroup(
            index_side.withColumn(
                "query_block", explode_blocks(n_query_blocks)
            ).groupBy(*group_keys)
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        F.size("embedding").alias("dimensions"),
    )


def _compute_centroids(valid_vectors: DataFrame) -> dict[int, np.ndarray]:
    """Return the mean of the unit vectors for each dimensionality."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for dimensions, rows in _group_by_dimensions(batches):
            total = _l2_normalise(_to_scaled_matrix(rows)).sum(axis=0)
            yield pa.record_batch(
                {"dimensions": [dimensions], "n": [len(rows)], "total": [total]}
            )

    means = (
        valid_vectors.mapInArrow(
            compute_partial_sums, "dimensions long, n long, total array<double>"
        )
        .select("dimensions", "n", F.posexplode("total").alias("axis", "total"))
        .groupBy("dimensions", "axis")
        .agg((F.sum("total") / F.sum("n")).alias("mean"))
        .toArrow()
        .sort_by("axis")
    )
    dimension_groups = arrays.groups(means["dimensions"].to_numpy())
    return {
        dimensions: means["mean"].to_numpy()[indices]
        for dimensions, indices in dimension_groups
    }


def _search_block(
    quantiser: Quantiser,
    query_rows: pa.Table,
    index_rows: pa.Table,
    k: int,
    z_score: float,
) -> Iterator[pa.Table]:
    """Yield the top `k` matches per query within one block pair.

    The candidates with the best estimates are scored exactly first. Other vectors are reranked only
    if their upper bound reaches the k-th best of those scores.
    """
    query_rows, index_rows = _deduplicate_by_id(query_rows), _limit_duplicate_vectors(
        _deduplicate_by_id(index_rows), k + 1
    )
    query_ids = query_rows["vec_id"].to_numpy()
    queries = _to_scaled_matrix(query_rows)
    vec_ids = index_rows["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(index_rows)
    codes = {name: index_rows[name].to_numpy() for name in ("scale", "shift", "spread")}
    packed = arrays.utf8_bytes(index_rows["code"].combine_chunks())[0]
    codes["words"] = packed.view(np.uint64).reshape(len(vec_ids), -1).T.copy()
    n_candidates = min(len(vec_ids), _INITIAL_CANDIDATES_PER_RESULT * k)

    for span in arrays.slices_by_weight(
        np.full(len(query_ids), len(vec_ids)), _MAX_PAIRS_PER_BATCH
    ):
        query_batch = queries[span]
        is_self_match = query_ids[span, None] == vec_ids
        estimates, upper_bounds = quantiser.estimate(
            _l2_normalise(query_batch), codes, z_score
        )
        rows = np.repeat(np.arange(len(query_batch)), n_candidates)
        candidates = np.argpartition(estimates, -n_candidates, axis=1)[
            :, -n_candidates:
        ].ravel()
        scores = np.where(
            is_self_match[rows, candidates],
            -np.inf,
            _cosine_similarities(query_batch, rows, vectors, candidates),
        )
        threshold = np.sort(scores.reshape(len(query_batch), -1), axis=1)[
            :, [-min(k, n_candidates)]
        ]

        rows, columns = np.nonzero(
            (upper_bounds >= threshold) & ~is_self_match
            | _build_candidate_mask(is_self_match, candidates)
        )
        scores = _cosine_similarities(query_batch, rows, vectors, columns)
        order = np.lexsort((vec_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        yield _build_result_table(
            query_ids[span][rows[top_k]], vec_ids[columns[top_k]], scores[top_k]
        )


def _build_candidate_mask(
    is_self_match: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a mask of the initial candidates, which are kept even if their error bound is violated."""
    mask = np.zeros_like(is_self_match)
    np.put_along_axis(mask, candidates.reshape(len(mask), -1), True, axis=1)
    return mask & ~is_self_match


def _cosine_similarities(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute exact cosines, summing row by row so that equal vectors tie regardless of position."""
    cosines = np.empty(len(left_rows))
    for span in arrays.slices_by_weight(
        np.full(len(left_rows), left.shape[1]), _MAX_VALUES_PER_BATCH
    ):
        a = left[left_rows[span]]
        b = right[right_rows[span]]
        norm_products = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        cosines[span] = (a * b).sum(axis=1) / norm_products
    return cosines


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    return rows.take(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1])


def _limit_duplicate_vectors(rows: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first `max_copies` of each vector. Later duplicates would always lose the tie-break."""
    group_ids = (
        pa.array(map(bytes, _to_scaled_matrix(rows)), pa.binary())
        .dictionary_encode()
        .indices
    )
    order = np.argsort(group_ids, kind="stable")
    sorted_ids = group_ids.to_numpy()[order]
    return rows.take(
        order[
            np.arange(len(order)) - np.searchsorted(sorted_ids, sorted_ids) < max_copies
        ]
    )


def _group_by_dimensions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for dimensions, rows in arrays.groups(batch["dimensions"].to_numpy()):
            for span in arrays.slices_by_weight(
                np.full(len(rows), dimensions), _MAX_VALUES_PER_BATCH
            ):
                yield dimensions, batch.take(rows[span])


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack equal-length vectors as doubles. Scaling by powers of two is exact and prevents overflow."""
    values = np.asarray(pc.list_flatten(rows["embedding"]), np.float64).reshape(
        len(rows), -1
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_result_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
