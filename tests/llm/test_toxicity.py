"""Tests for weak supervision: labeling functions, label model, classifier and held-out accuracy.

All abusive texts in this module are synthetic test data.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from loanscape.llm import queries, toxicity
from loanscape.llm.label_model import UNLABELLED, fit_label_model, sigmoid
from loanscape.llm.toxicity import fit_toxicity, score_toxicity, fit_soft_label_logistic
from loanscape.llm.toxicity_voters import (
    PASSAGE_WORDS,
    TextBatch,
    build_default_labeling_functions,
)
from loanscape.runtime import create_small_df
from tests.llm.support import (
    make_documents_df,
    plan_of,
    generate_prose,
    collect_records,
    sample,
)
from tests.support import get_sample_tables_dir, tuples, unordered

LABELS_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "text, voting",
    [
        ("A classic assessment of Scunthorpe. Thanks!", {"courtesy"}),
        ("You're such an «IDIOT».", {"insults", "personal_attack"}),
        ("Shut up or I will hurt you!!!", {"dismissal", "threat", "ranting"}),
        ("WHAT THE HECK ARE THESE f**king things", {"shouting", "masked_profanity"}),
        ("Idiotic trash", {"insults", "contempt", "abuse_twice", "abuse_dense"}),
        (None, set()),
    ],
)
def test_labeling_functions_vote_only_on_matching_text(text, voting):
    batch = TextBatch(pa.array([text], pa.string()))
    assert {
        lf.name for lf in build_default_labeling_functions() if lf.votes(batch)[0]
    } == voting


def test_peak_returns_max_sliding_window_hits_per_text():
    rng = random.Random(2)
    vocabulary = ["bad", "wicked", "wicke", "ok"]
    rows = [rng.choices(vocabulary, [1, 1, 5, 90], k=n) for n in range(500)]
    hit_masks = [[word in ("bad", "wicked") for word in words] for words in rows]
    expected = [
        max(sum(mask[i : i + PASSAGE_WORDS]) for i in range(len(mask) + 1))
        for mask in hit_masks
    ]
    batch = TextBatch(pa.array(map(" ".join, rows)))
    assert batch.peak(frozenset({"bad", "wicke*"})).tolist() == expected


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    polarities = [1, 1, 1, 0, 1, 1, 1]
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.05, 0.5], [0.02, 0.05, 0.03, 0.4, 0.25]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack(
        [votes, votes[:, [4, 4]] ^ (rng.random((len(y_true), 2)) < 0.02)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        patterns, counts, polarities, np.full(len(counts), UNLABELLED)
    )
    accuracies = [
        np.mean(y_true[voted] == polarity)
        for voted, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    correlated_indices = np.flatnonzero(model.correlations)
    assert sorted(sorted([i, model.parents[i]]) for i in correlated_indices) == [
        [4, 5],
        [4, 6],
    ]
    assert model.correlations[correlated_indices] == pytest.approx(
        [0.95, 0.95], abs=0.02
    )
    correlated_votes, accurate_votes = np.array(
        [[0, 0, 0, 0, 1, 1, 1], [1, 1, 0, 0, 0, 0, 0]], bool
    )
    assert (
        model.posterior(correlated_votes[None])
        < 0.1
        < 0.9
        < model.posterior(accurate_votes[None])
    )


def test_classifier_converges_on_soft_labels():
    rng = np.random.default_rng(1)
    features = rng.random((500, 6)) * (rng.random((500, 6)) < [1, 1, 0.5, 0.2, 0.02, 0])
    targets = sigmoid(features @ [-3, 1, 2, 0, 4, 9])
    weights = fit_soft_label_logistic(
        (*np.nonzero(features), features[features > 0]), targets, 6, penalty=0.3
    )
    gradient = (sigmoid(features @ weights) - targets) @ features + 0.3 * weights
    assert gradient == pytest.approx(np.zeros(6), abs=1e-2)


def test_held_out_accuracy_on_sample_data(spark, monkeypatch):
    training_ids = []

    def spy_fit_toxicity(docs, labels):
        training_ids.extend(doc_id for doc_id, _ in tuples(labels))
        return fit_toxicity(docs, labels)

    monkeypatch.setattr(queries, "fit_toxicity", spy_fit_toxicity)
    results = collect_records(
        queries.toxicity_scores(spark, get_sample_tables_dir("sf0.1"))
    )
    scores = {row["doc_id"]: row for row in results}
    assert len(scores) == len(sample("documents", "sf0.1"))
    assert training_ids and not any(map(is_held_out, training_ids))
    for doc_id, row in scores.items():
        assert row["held_out"] == is_held_out(doc_id) and row["predicted"] == (
            row["score"] >= 0.5
        )
    held_out = [
        label for label in sample("labels", "sf0.1") if is_held_out(label["doc_id"])
    ]
    for toxic, min_recall in ((0, 0.98), (1, 0.85)):
        predictions = [
            scores[row["doc_id"]]["predicted"]
            for row in held_out
            if row["toxic"] == toxic
        ]
        assert predictions.count(toxic) >= min_recall * len(predictions)


def test_learns_out_of_lexicon_term_without_labels_and_scores_edge_cases(spark):
    toxic_text = "Stupid zorgling, pathetic zorgling, worthless loser."
    rows = [
        (n, f"{generate_prose(n, 60)} {toxic_text * (n % 5 == 0)}") for n in range(200)
    ]
    rows += [
        (200, None),
        (201, ""),
        (None, toxic_text),
        rows[1],
        (202, generate_prose(7, 50_000)),
    ]
    docs = make_documents_df(spark, rows, "label", "score", "pattern", "draw")
    model = fit_toxicity(docs, max_rows=150)
    assert model.weights[model.features.terms.index("zorgling")] > 0

    scored_df = score_toxicity(docs, model)
    scores = [row["score"] for row in collect_records(scored_df)]
    assert [score >= 0.5 for score in scores] == [
        toxic_text in (text or "") for _, text in rows
    ]
    assert scores[200] == scores[201] == sigmoid(model.weights[-1])
    assert (
        model.scores(TextBatch(pa.array([f"{rows[-1][1]} {toxic_text}"])))[0]
        > 2 * scores[-1]
    )
    assert scored_df.columns == docs.columns and "Exchange" not in plan_of(scored_df)


def test_learns_rare_toxic_class_from_small_deduplicated_sample(spark, monkeypatch):
    toxic_text = "Stupid, pathetic, worthless loser."
    samples = []
    original_fit = toxicity._fit_classifier

    def spy_fit_classifier(sample_df, *args):
        samples.append(sorted(row["text"] for row in collect_records(sample_df)))
        return original_fit(sample_df, *args)

    monkeypatch.setattr(toxicity, "_fit_classifier", spy_fit_classifier)
    rows = [
        (n, f"{generate_prose(n, 40)} {toxic_text * (n % 400 == 0)}")
        for n in range(4000)
    ]
    rows += [(n, rows[1][1]) for n in range(4000, 6000)]
    docs = make_documents_df(spark, rows, "text_hash")
    model = fit_toxicity(docs, max_rows=60)
    flagged_df = score_toxicity(docs, model).filter("score >= 0.5").select("doc_id")
    assert unordered(flagged_df) == [(n,) for n in range(0, 4000, 400)]

    fit_toxicity(docs.repartition(5), max_rows=60)
    first_sample, second_sample = samples
    assert (
        first_sample == second_sample
        and len(set(first_sample)) == len(first_sample) <= 60
    )
    assert sum(toxic_text in text for text in first_sample) == 10


def test_handles_invalid_labels_and_empty_input(spark):
    docs = make_documents_df(spark, [(1, "some text"), (2, "more text")])
    labels = create_small_df(
        spark, [(1, 0), (1, 1), (2, 7), (2, None), (None, 1), (3, 1)], LABELS_SCHEMA
    )
    model = fit_toxicity(docs, labels)
    assert all(
        row["score"] < 0.5 for row in collect_records(score_toxicity(docs, model))
    )
    model = fit_toxicity(docs.limit(0), labels)
    assert [row["score"] for row in collect_records(score_toxicity(docs, model))] == [
        0.5,
        0.5,
    ]
    assert score_toxicity(docs.limit(0), model).count() == 0
