import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.top_k import SortedLists, quantize, top_k_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def search(spark, queries, vectors, k, **options):
    conflicting_columns = dict.fromkeys(
        ["score", "rank", "shard", "block"], F.lit("other")
    )
    dfs = [
        spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(conflicting_columns)
        for rows in (queries, vectors)
    ]
    return sorted(map(tuple, top_k_inner_products(*dfs, k, **options).collect()))


def brute_force_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, row)), vec_id)
            for vec_id, row in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("largest", [1, 1000, 10**9])
def test_results_match_brute_force_with_ties_duplicates_and_mixed_dimensions(
    spark, largest
):
    rng = random.Random(largest)
    vectors = [
        (
            n,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([0, 3, 6, 6, 6]))
            ],
        )
        for n in range(400)
    ]
    vectors += [(n, vectors[10][1]) for n in range(400, 600)] + vectors[:40] * 3
    queries = vectors[:600:10]
    invalid_rows = [(None, [largest] * 6), (700, None), (710, [1, None])]
    actual = search(
        spark,
        queries * 2 + invalid_rows,
        vectors + invalid_rows,
        7,
        shard_rows=50,
        block_rows=25,
    )
    assert actual == brute_force_top_k(queries, vectors, 7)


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = [(1, [2, 0]), (2, [-1, 5]), (3, [4, 4])]
    assert search(spark, vectors[:1], vectors, 10) == [(1, 1, 3, 8), (1, 2, 2, -2)]
    assert search(spark, vectors, [], 10) == search(spark, [], vectors, 10) == []


def test_search_terminates_early_when_top_k_scores_dominate():
    vectors = np.random.default_rng(0).integers(-10, 10, (6400, 4)).astype(float)
    vectors[[5, 77, 300]] = [900, 900, -900, 900]
    top_indices, scan_depths = SortedLists(vectors).search(
        np.array([[1.0, 2, -3, 1]]), 3
    )
    assert (sorted(top_indices[0]), scan_depths[0]) == ([5, 77, 300], 100)


def test_only_finite_vectors_are_quantized(spark):
    rows = [([0.5, -0.0001],), ([math.nan],), ([-math.inf],), ([None, 1.0],), (None,)]
    quantized_df = spark.createDataFrame(rows, "x array<float>").select(
        quantize(F.col("x"), 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]
