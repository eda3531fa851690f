"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from loanscape.llm import vector_search
from loanscape.llm.queries import nearest_embeddings
from loanscape.llm.vector_search import (
    QueryBlock,
    build_index,
    to_fixed_point,
    top_k,
    find_candidates,
)
from loanscape.runtime import create_small_df
from tests.llm.support import SMALL_SCALE, sample, with_conflicting_columns
from tests.support import get_sample_tables_dir, tuples, unordered

VECTORS = "vec_id long, vector array<long>"
QUERIES = "query_id long, vector array<long>"


def brute_force_top_k(
    vectors: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    def score(left: list[int], right: list[int]) -> int:
        return max(min(sum(a * b for a, b in zip(left, right)), 2**63 - 1), -(2**63))

    results = []
    for query_id, query in queries:
        ranked = sorted(
            (-score(query, v), vec_id) for vec_id, v in vectors if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def test_nearest_embeddings_match_brute_force_on_sample_data(spark):
    vectors = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in sample("embeddings")
    ]
    expected = brute_force_top_k(
        vectors, [row for row in vectors if row[0] % 100 == 0], 10
    )
    assert (
        unordered(nearest_embeddings(spark, get_sample_tables_dir(SMALL_SCALE)))
        == expected
    )


def test_top_k_handles_ties_edge_cases_and_multiple_query_blocks(
    spark, scratch, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rng = random.Random(3)
    vectors = [(n, [rng.randint(-3, 3) for _ in range(4)]) for n in range(200)]
    vectors += [(n, [1, 2, 3, 0]) for n in range(200, 300)]
    vectors += [(300, []), (301, [5]), (302, [2**62, 1, -(2**62), 7]), vectors[7]]
    invalid_rows = [(None, [9, 9, 9, 9]), (400, None), (401, [9, None, 9, 9])]
    queries = [vectors[n] for n in (0, 1, 7, 250, 300, 301, 302)] + [
        (500, [1, -1, 0, 2, 99])
    ]

    vectors_df = with_conflicting_columns(
        create_small_df(spark, vectors + invalid_rows, VECTORS), "cells", "score"
    )
    queries_df = with_conflicting_columns(
        create_small_df(spark, queries + queries[:1] + invalid_rows, QUERIES), "rank"
    )
    result_df = top_k(
        build_index(vectors_df, scratch, n_cells=4), queries_df, 5, block_components=20
    )
    assert unordered(result_df) == brute_force_top_k(vectors, queries, 5)


def test_top_k_handles_fewer_than_k_candidates_and_empty_input(spark, scratch):
    vectors_df = create_small_df(spark, [(1, [1, 2]), (2, [-3, 1])], VECTORS)
    index = build_index(vectors_df, scratch)
    queries_df = vectors_df.toDF("query_id", "vector")
    assert unordered(top_k(index, queries_df)) == [(1, 1, 2, -1), (2, 1, 1, -1)]
    assert top_k(index, queries_df.limit(0)).count() == 0
    assert top_k(build_index(vectors_df.limit(0), scratch), queries_df).count() == 0


def test_vectors_with_invalid_components_become_null(spark):
    rows = [([0.5, -0.0001],), (None,), ([1.0, None],), ([math.nan],), ([-math.inf],)]
    vectors_df = create_small_df(spark, rows, "x array<float>").select(
        to_fixed_point(col("x"))
    )
    assert tuples(vectors_df) == [([512, -1],), *[(None,)] * 4]


def test_cell_filter_prunes_most_vectors_and_all_duplicates(spark, scratch):
    vectors = np.random.default_rng(0).integers(-300, 300, (5000, 32))
    vectors[::3] = vectors[0]
    index = build_index(
        create_small_df(spark, enumerate(vectors.tolist()), VECTORS), scratch
    )
    assert "vector" not in spark.read.parquet(*index.cells.inputFiles()).columns

    block = spark.sparkContext.broadcast(
        QueryBlock(np.arange(4), vectors[:4], 10, True)
    )
    repartitioned_index = replace(index, cells=index.cells.repartition(8))
    candidate_counts = unordered(
        find_candidates(repartitioned_index, block, scratch).groupBy("query_id").count()
    )
    assert len(candidate_counts) == 4 and all(
        10 <= n_vectors <= 25 for _, n_vectors in candidate_counts
    )


def test_refinement_stops_early_once_kth_result_is_final():
    block = SimpleNamespace(value=QueryBlock(np.array([7]), np.array([[1]]), 2, True))
    candidates = {
        "query_id": [7] * 4,
        "key": list("abcd"),
        "high": [9.0, 8.0, 6.0, 5.9],
    }
    batch = pa.record_batch({**candidates, "vector": [[6], [7], [6], [5]]})
    (refined,) = vector_search._refine_candidates([batch], block)
    assert refined["key"].to_pylist() == ["a", "b", "c"]
