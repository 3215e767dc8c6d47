"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into shards, each with one sorted list per dimension. A query scans the lists in
descending order for its positive components and in ascending order for its negative ones. The values seen so far
and the current value in each list give lower and upper bounds on every vector's score. The scan stops once no
other vector can beat the k highest lower bounds, and exact scores are computed only for those k vectors.

Each block of queries is cogrouped with each shard, and the per-shard results are merged into a top-k per query.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.llm.arrays import blocks, sequence_indices, concat_ranges
from ledgerloom.llm.strings import list_lengths

_TOP_K_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "query_hash", "vec_id", "score")]
)
# Number of (query, vector) pairs whose score bounds are held in memory at once.
_BOUNDS_BATCH_SIZE = 1 << 18


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a long; return null if any is null or not finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id, rank, vec_id, score``; ties go to the smaller id.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. A query never matches its own id, and returns
    all other vectors if there are fewer than ``k``. Rows with a null id, vector or component are dropped, and
    shorter vectors are zero-padded. Duplicate vectors count as separate candidates, while queries are
    deduplicated. Scores are exact; a result that overflows a long raises an error.

    Each task holds about ``shard_rows`` vectors and ``block_rows`` queries, and nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries).distinct()
    vectors = _filter_valid_vectors(vectors)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(
        vectors.sparkSession.sparkContext.defaultParallelism,
        math.ceil(vectors.count() / shard_rows),
    )

    # Collapse duplicates into one row with a count so that they cannot skew a shard.
    vectors = vectors.groupBy("vec_id", "vector").agg(F.count("*").alias("copies"))
    row_hash = F.xxhash64("vec_id", "vector")
    query_blocks = queries.select(
        "*",
        row_hash.alias("query_hash"),
        F.pmod(row_hash, n_blocks).alias("block"),
        _explode_range(n_shards).alias("shard"),
    )
    vector_shards = vectors.select(
        "*",
        _explode_range(n_blocks).alias("block"),
        F.pmod(row_hash, n_shards).alias("shard"),
    )
    query_blocks, vector_shards = (
        df.repartition(n_shards, "block", "shard").groupBy("block", "shard")
        for df in (query_blocks, vector_shards)
    )
    shard_top_k = query_blocks.cogroup(vector_shards).applyInArrow(
        partial(_search_shard, k), from_arrow_schema(_TOP_K_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class SortedLists:
    """Index of a shard's vectors (ordered by id) with each vector's ascending rank in every dimension."""

    def __init__(self, vectors: np.ndarray):
        order = np.argsort(vectors, axis=0)
        self._vectors = vectors
        self._values = np.take_along_axis(vectors, order, axis=0)
        self._places = np.empty_like(order)
        np.put_along_axis(self._places, order, np.arange(len(vectors))[:, None], axis=0)

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the unordered row indices of each query's top ``k`` vectors, and the scan depth it needed."""
        n_vectors = len(self._vectors)
        top_indices = np.zeros((len(queries), k), np.int64)
        depths = np.zeros(len(queries), np.int64)
        # Scale scores by the shard size to leave room for a tie-breaker that favours the smaller id.
        weights = (
            np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]) * n_vectors
        )
        tie_breaker = np.arange(n_vectors)[::-1].astype(queries.dtype)
        for depth in _stopping_check_depths(n_vectors, k):
            active_queries = np.flatnonzero(depths == 0)
            if not len(active_queries):
                break
            worst_case, best_case = self._component_bounds(depth)
            for chunk in blocks(
                len(active_queries), max(1, _BOUNDS_BATCH_SIZE // n_vectors)
            ):
                query_idx = active_queries[chunk]
                lower = weights[query_idx] @ worst_case.T + tie_breaker
                upper = weights[query_idx] @ best_case.T + tie_breaker
                is_candidate = (
                    upper
                    >= np.partition(lower, n_vectors - k, axis=1)[:, [n_vectors - k]]
                )
                done = is_candidate.sum(axis=1) == k
                top_indices[query_idx[done]] = np.nonzero(is_candidate[done])[
                    1
                ].reshape(-1, k)
                depths[query_idx[done]] = depth
        return top_indices, depths

    def _component_bounds(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the worst-case and best-case value of each component after scanning ``depth`` entries per list.

        The left half of each matrix is for descending scans, the right half for ascending scans.
        """
        values = self._values
        is_seen = np.hstack([self._places >= len(values) - depth, self._places < depth])
        exact_values = np.hstack([self._vectors, self._vectors])
        end_values = np.hstack([values[0], values[-1]])
        frontier = np.hstack([values[-depth], values[depth - 1]])
        return np.where(is_seen, exact_values, end_values), np.where(
            is_seen, exact_values, frontier
        )


def _stopping_check_depths(n_vectors: int, k: int) -> list[int]:
    """Return the depths at which to check the stopping condition, spaced more densely near both ends of the lists."""
    fractions = (1 / 64, 1 / 8, 1 / 2, 7 / 8, 63 / 64, 1)
    return sorted({max(k, math.ceil(n_vectors * fraction)) for fraction in fractions})


def _search_shard(k: int, asked: pa.Table, offered: pa.Table) -> pa.Table:
    if not asked.num_rows or not offered.num_rows:
        return _TOP_K_SCHEMA.empty_table()
    offered = offered.sort_by("vec_id")
    vec_ids = offered["vec_id"].to_numpy()
    query_ids = asked["vec_id"].to_numpy()
    queries, vectors = _to_exact_matrices(
        asked["vector"].combine_chunks(), offered["vector"].combine_chunks()
    )

    # Over-fetch to allow for self-matches (rows with the query's own id), which are dropped below.
    max_self_matches = int(
        (
            np.searchsorted(vec_ids, query_ids, "right")
            - np.searchsorted(vec_ids, query_ids)
        ).max()
    )
    top_indices, _ = SortedLists(vectors).search(
        queries, min(k + max_self_matches, len(vec_ids))
    )
    scores = np.column_stack(
        [(queries * vectors[vec_idx]).sum(axis=1) for vec_idx in top_indices.T]
    )

    n_copies = np.minimum(offered["copies"].to_numpy(), k)[top_indices] * (
        vec_ids[top_indices] != query_ids[:, None]
    )
    query_idx, result_idx = np.divmod(
        sequence_indices(n_copies.ravel()), top_indices.shape[1]
    )
    columns = [
        query_ids[query_idx],
        asked["query_hash"].to_numpy()[query_idx],
        vec_ids[top_indices[query_idx, result_idx]],
    ]
    return pa.table(
        [*columns, scores[query_idx, result_idx].astype(np.int64)], schema=_TOP_K_SCHEMA
    )


def _to_exact_matrices(queries: pa.Array, vectors: pa.Array) -> list[np.ndarray]:
    """Zero-pad both inputs into matrices of equal width: doubles if all bounds stay exact, else Python integers."""
    width = max(1, *(int(list_lengths(array).max()) for array in (queries, vectors)))
    matrices = []
    for array in (queries, vectors):
        matrix, lengths = np.zeros((len(array), width), np.int64), list_lengths(array)
        matrix[sequence_indices(lengths), concat_ranges(0, lengths)] = (
            array.flatten().to_numpy()
        )
        matrices.append(matrix)
    max_product = math.prod(
        max(int(matrix.max()), -int(matrix.min())) + 1 for matrix in matrices
    )
    is_exact = max_product * width * len(vectors) < 2**52
    return [matrix.astype(np.float64 if is_exact else object) for matrix in matrices]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.where(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
