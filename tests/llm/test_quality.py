"""Tests for the quality classifier: text statistics, compiled rules and held-out accuracy."""

from __future__ import annotations

import math
import operator
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector

from loanscape.llm import quality
from loanscape.llm.quality import fit_rule_ensemble, fit_lasso_logistic, score_quality
from loanscape.llm.queries import fit_quality_model, quality_scores
from loanscape.llm.text_statistics import TextStatistics, text_statistics
from loanscape.runtime import create_small_df
from tests.llm.support import (
    make_documents_df,
    plan_of,
    generate_prose,
    collect_records,
    sample,
)
from tests.support import get_sample_tables_dir

LABELS_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_text_statistics_match_hand_computed_values():
    actual = text_statistics("The the É1 #\n\nGo on.\nGo on.")
    assert actual == pytest.approx(
        (8, 19 / 8, 8 / 3, 15 / 19, 4 / 19, 1 / 19, 2 / 19, 1 / 19)
        + (2 / 8, 5 / 8, 2 / 8, 1 / 8, 2 / 3)
    )
    assert set(text_statistics(None)) == set(text_statistics(" ")) == {0}


def test_lasso_converges_and_drops_uninformative_rules():
    rng = np.random.default_rng(0)
    indicators = rng.random((4000, 30)) < 0.4
    labels = rng.logistic(size=4000) < 3 * indicators[:, 0] - 2 * indicators[:, 1]
    intercept, *weights = fit_lasso_logistic(indicators, labels, penalty=0.015)
    errors = 1 / (1 + np.exp(-intercept - indicators @ weights)) - labels
    gradient = errors @ indicators / 4000
    assert (
        np.flatnonzero(weights).tolist() == [0, 1]
        and np.abs(gradient[2:]).max() <= 0.015
    )
    assert [errors.mean(), *gradient[:2]] == pytest.approx([0, -0.015, 0.015], abs=1e-4)


def test_parsed_rules_match_tree_nodes(spark):
    points = np.random.default_rng(2).normal(size=(600, 3)) * [1, 1e-9, 1e9]
    labels = (points[:, 0] * points[:, 1] > 0) ^ (points[:, 2] > 1e9)
    df = create_small_df(
        spark, zip(points.tolist(), labels * 1.0), "x array<double>, label double"
    )
    df = df.withColumn("features", array_to_vector("x"))
    tree = DecisionTreeClassifier(maxDepth=4, leafCol="leaf").fit(df)
    leaves = np.array(
        [row["leaf"] for row in collect_records(tree.transform(df).select("leaf"))]
    )

    columns = dict(zip(TextStatistics._fields, points.T))
    rule_masks = {
        tuple(
            np.all(
                [
                    (columns[name] > threshold) == (op == ">")
                    for name, op, threshold in rule
                ],
                0,
            )
        )
        for rule in quality._parse_tree_paths(tree)
    }
    assert len(rule_masks) == tree.numNodes - 1
    assert {tuple(leaves == leaf) for leaf in leaves} < rule_masks
    assert all(
        mask == tuple(np.isin(leaves, leaves[list(mask)])) for mask in rule_masks
    )


def test_held_out_accuracy_on_sample_data(spark):
    scores = {
        row["doc_id"]: row
        for row in collect_records(
            quality_scores(spark, get_sample_tables_dir("sf0.01"))
        )
    }
    assert len(scores) == len(sample("documents", "sf0.01"))
    for doc_id, row in scores.items():
        assert row["held_out"] == is_held_out(doc_id) and row["predicted"] == (
            row["score"] >= 0.5
        )
    held_out = [
        label for label in sample("labels", "sf0.01") if is_held_out(label["doc_id"])
    ]
    for label in (0, 1):
        predictions = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.85 * len(predictions)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = [{"doc_id": n, "quality": int(not is_held_out(n))} for n in range(30)]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs = make_documents_df(
        spark,
        [(n, "#" if is_held_out(n) else generate_prose(n, 20)) for n in range(30)],
    )
    model = fit_quality_model(docs, str(tmp_path))
    assert not model.weights and model.intercept > 0


def test_compiled_rules_match_reference_scores_on_edge_cases(spark):
    # The uppercase texts are deliberately corrupted to simulate spam.
    rows = [
        (n, generate_prose(n, 40) if n % 2 else generate_prose(n, 40).upper())
        for n in range(120)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, "no id"),
        (202, generate_prose(1, 100_000)),
        rows[0],
    ]
    labels = [(n, n % 2) for n in range(120)] + [
        (0, 0),
        (1, None),
        (3, 7),
        (999, 1),
        (None, 1),
    ]
    docs = make_documents_df(spark, rows, "statistics", "label", "features", "score")
    model = fit_rule_ensemble(
        docs, create_small_df(spark, labels, LABELS_SCHEMA), max_rows=80
    )
    assert 0 < len(model.weights) < 30

    def compute_expected_score(text: str | None) -> float:
        stats = text_statistics(text)._asdict()
        comparators = {"<=": operator.le, ">": operator.gt}
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                comparators[op](stats[name], threshold) for name, op, threshold in rule
            )
        )
        return 1 / (1 + math.exp(-log_odds)) if text else 0

    scored_df = score_quality(docs, model)
    actual = collect_records(scored_df)
    assert [row["score"] for row in actual] == pytest.approx(
        [compute_expected_score(t) for _, t in rows]
    )
    assert [row["score"] >= 0.5 for row in actual[:120]] == [False, True] * 60
    assert scored_df.columns == docs.columns and actual[0]["statistics"] == "extra"
    assert plan_of(scored_df.filter("score > 0.5")).count("ArrowEvalPython") == 1


def test_empty_training_set_gives_neutral_scores(spark):
    docs = make_documents_df(spark, [(1, "text")])
    model = fit_rule_ensemble(docs.limit(0), create_small_df(spark, [], LABELS_SCHEMA))
    assert collect_records(score_quality(docs, model))[0]["score"] == 0.5
    assert score_quality(docs.limit(0), model).count() == 0
