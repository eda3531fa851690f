"""Test hard negative mining against brute force, and the score bounds used to prune candidates."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from loanscape.llm import hard_negatives
from loanscape.llm.bit_codes import Codes, QueryPlanes, random_rotations
from loanscape.llm.hard_negatives import (
    Anchors,
    BandSearch,
    MiningRules,
    mine_hard_negatives,
)
from loanscape.llm.integer_vectors import pair_products
from loanscape.llm.queries import training_triples
from loanscape.runtime import Scratch, create_small_df
from tests.llm.support import plan_of, sample, with_conflicting_columns
from tests.support import unordered

VECTORS_SCHEMA = "vec_id long, label int, vector array<long>"


def brute_force_hard_negatives(
    rows: list[tuple], anchors: list[tuple], rules: MiningRules
) -> list[tuple]:
    def score(left: list[int], right: list[int]) -> int:
        return max(min(sum(a * b for a, b in zip(left, right)), 2**63 - 1), -(2**63))

    results = []
    for anchor_id, anchor_label, anchor in anchors:
        ranked = sorted(
            (-score(anchor, v), n, label) for n, label, v in rows if n != anchor_id
        )
        positives = [(n, -s) for s, n, label in ranked if label == anchor_label]
        candidates = [(n, -s) for s, n, label in ranked if label != anchor_label]
        for positive_id, positive_score in positives[: rules.n_positives]:
            lower, upper = (
                rules.least_percent * positive_score,
                rules.most_percent * positive_score,
            )
            negatives = [(n, s) for n, s in candidates if lower <= 100 * s <= upper][
                : rules.n_negatives
            ]
            results += [
                (anchor_id, positive_id, rank, n, positive_score, s)
                for rank, (n, s) in enumerate(negatives, start=1)
            ]
    return sorted(results)


def test_sample_triples_match_brute_force_and_skip_invalid_embeddings(spark):
    input_rows = [
        (row["vec_id"], row["label"], row["embedding"]) for row in sample("embeddings")
    ]
    rows = [
        (n, label, [math.floor(256 * x) for x in vector])
        for n, label, vector in input_rows
    ]
    first_vector = input_rows[0][2]
    input_rows += [
        (9000, None, first_vector),
        (9100, 1, None),
        (9200, 1, [*first_vector[1:], None]),
    ]
    input_rows += [
        (9300, 1, [*first_vector[1:], math.nan]),
        (9400, 1, [math.inf, *first_vector[1:]]),
    ]
    embeddings = create_small_df(
        spark, input_rows, "vec_id long, label int, embedding array<float>"
    )
    expected = brute_force_hard_negatives(
        rows, [row for row in rows if row[0] % 100 == 0], MiningRules()
    )
    assert unordered(training_triples(embeddings)) == expected != []


def test_ties_and_edge_case_rows_across_multiple_blocks(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(3)
    rows = [(n, n % 3, [rng.randint(-3, 3) for _ in range(4)]) for n in range(300)]
    rows += [(n, n % 2, [1, 2, 3, 0]) for n in range(300, 400)]
    rows += [
        (400, 0, []),
        (401, 1, [5]),
        (402, 2, [2**62, 1, -(2**62), 7]),
        (403, 7, [1, 1]),
    ]
    rows += [(404, 8, [2, 0]), (405, 8, [-2, 0])]
    invalid_rows = [
        (None, 0, [9, 9]),
        (500, None, [9, 9]),
        (501, 0, None),
        (502, 0, [9, None]),
    ]
    df = create_small_df(spark, [*rows, rows[7], *invalid_rows], VECTORS_SCHEMA)
    df = with_conflicting_columns(df, "is_anchor", "bits", "score", "band")

    rules = MiningRules(n_positives=2, n_negatives=3)
    actual = mine_hard_negatives(
        df, lit(True), rules, n_codes=2, block_components=6 * 300
    )
    assert unordered(actual) == brute_force_hard_negatives(
        [*rows, rows[7]], rows, rules
    )
    assert mine_hard_negatives(df.limit(0), lit(True)).count() == 0


def test_no_job_broadcasts_more_than_one_block_of_anchors(spark, monkeypatch):
    plans, original_table = [], Scratch.table

    def spy_table(scratch, *dfs):
        plans.extend(map(plan_of, dfs))
        return original_table(scratch, *dfs)

    monkeypatch.setattr(Scratch, "table", spy_table)
    rows = [(n, n % 2, [n, 20 - n]) for n in range(21)]
    df = create_small_df(spark, rows, VECTORS_SCHEMA)
    is_anchor = col("vec_id") % 10 == 0
    actual = mine_hard_negatives(df, is_anchor, block_components=1)
    assert (
        unordered(actual)
        == brute_force_hard_negatives(rows, rows[::10], MiningRules())
        != []
    )
    assert max(plan.count("BroadcastExchange") for plan in plans) == 1


@pytest.mark.parametrize(
    "dimensions, n_codes", [(1, 1), (2, 6), (64, 1), (70, 4), (200, 3)]
)
def test_intervals_contain_exact_dot_product(dimensions, n_codes):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-99, 99, (200, dimensions)) * 10 ** rng.integers(
        0, 6, (200, 1)
    )
    vectors[:3] = 0
    rotations = random_rotations(dimensions, n_codes, seed=1)
    low, high = QueryPlanes(vectors, rotations).intervals(Codes.of(vectors, rotations))
    assert (low <= vectors @ vectors.T).all() and (vectors @ vectors.T <= high).all()


def test_intervals_prune_most_candidates_before_exact_scoring(monkeypatch):
    vectors = np.random.default_rng(0).normal(0, 32, (8192, 64)).astype(np.int64)
    ids = np.arange(8192)
    rotations = random_rotations(64, 4, seed=0)
    scored = []

    def spy_pair_products(*args: np.ndarray) -> np.ndarray:
        scored.extend(args[1])
        return pair_products(*args)

    monkeypatch.setattr(hard_negatives, "pair_products", spy_pair_products)
    anchors = Anchors(
        ids[:4], np.full(4, -1), vectors[:4], np.tile([8_000, 24_000], (4, 1, 1))
    )
    search = BandSearch(anchors, rotations, k=10, same_label=False)
    for batch_ids in np.split(ids, 32):
        exact_vectors = pa.array(list(vectors[batch_ids]))
        search.add(
            batch_ids,
            batch_ids % 10,
            Codes.of(vectors[batch_ids], rotations),
            exact_vectors,
        )
    in_band_scores = [score for score in vectors @ vectors[0] if score <= 24_000]
    assert search.best[2, :10].tolist() == sorted(in_band_scores, reverse=True)[:10]
    assert len(scored) < 0.2 * 4 * 8192


@pytest.mark.parametrize("dimensions", [64, 768, 8192])
def test_rotation_is_compact_preserves_dot_products_and_mixes_components(dimensions):
    rotations = random_rotations(dimensions, 4, seed=2)
    basis_vectors = np.eye(40, dimensions)
    rotated = rotations[0].turn(basis_vectors)
    assert np.allclose(rotated @ rotated.T, np.eye(40))
    assert np.allclose(rotations[0].turn_back(rotated), basis_vectors)
    assert (
        rotations[0].orders.nbytes + rotations[0].signs.nbytes
        < 6 * basis_vectors[0].nbytes
    )
    # Under a uniformly random rotation, each code scales the residual norm by sqrt(1 - 2 / pi).
    mean_residual = Codes.of(basis_vectors, rotations).residuals.mean()
    assert mean_residual == pytest.approx((1 - 2 / math.pi) ** 2, rel=0.1)


def test_handles_single_high_dimensional_vector(spark):
    rng = random.Random(8)
    rows = [(n, n % 2, [rng.randint(0, 9) for _ in range(8)]) for n in range(60)]
    rows.append((60, 0, [rng.randint(0, 9) for _ in range(30_000)]))
    actual = mine_hard_negatives(
        create_small_df(spark, rows, VECTORS_SCHEMA), col("vec_id") % 20 == 0
    )
    assert (
        unordered(actual)
        == brute_force_hard_negatives(rows, rows[::20], MiningRules())
        != []
    )
