"""An interpretable rule-based quality classifier over text statistics.

Based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008): each decision path
in a forest of shallow trees is a conjunctive rule, and L1-regularised logistic regression selects
the useful ones. The model compiles to one column expression, so scoring is a plain projection.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, lit, xxhash64

from loanscape.llm.columns import unique_column_name
from loanscape.llm.text_statistics import TextStatistics, compute_text_statistics
from loanscape.runtime import Scratch

_SPLIT_LINE = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_MOST_SWEEPS, _SWEEPS_OF_RULES_IN_USE = 50, 20


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def sql(self, statistics_col: str = "statistics") -> str:
        """Return the probability as a SQL expression over a struct column of text statistics."""
        terms = [
            f"if({_rule_to_sql(r, statistics_col)}, {w!r}D, 0D)"
            for r, w in self.weights.items()
        ]
        log_odds = "\n  + ".join([f"{self.intercept!r}D", *terms])
        return f"if({statistics_col}.n_words = 0, 0D, 1 / (1 + exp(-({log_odds}))))"


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    n_trees: int = 24,
    max_conditions: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble that predicts ``labels`` (``doc_id``, ``label`` 0 or 1) from ``text`` alone.

    Training uses the ``max_rows`` labelled documents with the smallest id hashes. A higher
    ``penalty`` selects fewer rules. Labels that are non-binary, null or have no matching document
    are ignored, and both labels and documents are deduplicated. If fewer than two classes remain,
    the ensemble has no rules and predicts the smoothed positive rate.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.table(_sample_training_data(docs, labels, max_rows, scratch))
        n_positive, n_negative = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        rules = (
            _generate_candidate_rules(sample, n_trees, max_conditions, seed)
            if n_positive and n_negative
            else []
        )
        if not rules:
            return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
        table = sample.select("label", "statistics.*").toArrow()

    def evaluate_rule(rule: Rule) -> np.ndarray:
        masks = [
            (table[name].to_numpy() > threshold) == (op == ">")
            for name, op, threshold in rule
        ]
        return np.all(masks, axis=0)

    indicators = np.column_stack([evaluate_rule(rule) for rule in rules])
    intercept, *weights = fit_lasso_logistic(
        indicators, table["label"].to_numpy() == 1, penalty
    )
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def score_quality(
    docs: DataFrame, ensemble: RuleEnsemble, output: str = "score"
) -> DataFrame:
    """Add or replace column ``output`` with the probability that the full ``text`` is good quality.

    Null, empty and blank texts score 0 regardless of the rules. All rows and other columns are
    preserved, and empty input produces empty output.
    """
    statistics_col = unique_column_name(docs.withColumn(output, lit(0)), "statistics")
    with_statistics = docs.withColumn(statistics_col, compute_text_statistics("text"))
    return with_statistics.withColumn(output, expr(ensemble.sql(statistics_col))).drop(
        statistics_col
    )


def fit_lasso_logistic(
    indicators: np.ndarray, labels: np.ndarray, penalty: float
) -> list[float]:
    """Fit a lasso logistic regression and return the intercept and one weight per boolean column.

    Minimises the mean log loss plus ``penalty`` times the L1 norm of the weights, using coordinate
    descent with Newton steps. The indicator matrix has few distinct rows, so solving locally is
    fast, whereas a distributed solver would run a Spark job for each of a hundred iterations.
    """
    packed = np.packbits(np.column_stack([indicators, labels]), axis=1)
    _, unique_indices, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    labels, sample_weights = labels[unique_indices], counts / counts.sum()
    rows_by_column = [
        np.arange(len(unique_indices)),
        *map(np.flatnonzero, indicators[unique_indices].T),
    ]
    weights = np.zeros(len(rows_by_column))
    log_odds = np.zeros(len(unique_indices))

    def update_weight(column: int) -> float:
        rows = rows_by_column[column]
        probs = 1 / (1 + np.exp(-log_odds[rows]))
        curvature = sample_weights[rows] @ (probs * (1 - probs)) + 1e-12
        target_weight = (
            weights[column] - sample_weights[rows] @ (probs - labels[rows]) / curvature
        )
        if column:
            target_weight = math.copysign(
                max(abs(target_weight) - penalty / curvature, 0), target_weight
            )
        step = min(max(target_weight - weights[column], -1), 1)
        weights[column] += step
        log_odds[rows] += step
        return abs(step)

    for _ in range(_MOST_SWEEPS):
        if max(map(update_weight, range(len(rows_by_column)))) < 1e-3:
            break
        for column in np.tile(np.flatnonzero(weights), _SWEEPS_OF_RULES_IN_USE):
            update_weight(column)
    return weights.round(6).tolist()


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, scratch: Scratch
) -> DataFrame:
    """Sample up to ``max_rows`` rows in a deterministic order so that training is reproducible."""
    docs = docs.select("doc_id", "text")
    valid_labels = labels.selectExpr("doc_id", "double(label) AS label").filter(
        "label IN (0, 1)"
    )
    valid_labels = scratch.table(
        valid_labels.distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Hashes are uniformly distributed, so only about 2 * max_rows labels need to be sorted.
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = valid_labels.filter(
        hash_fraction * valid_labels.count() <= 2 * max_rows + 100
    )
    sampled_labels = candidates.orderBy(hash_fraction, "label").limit(max_rows)
    return (
        docs.join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", compute_text_statistics("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
        .orderBy("doc_id", "label")
        .limit(max_rows)
    )


def _generate_candidate_rules(
    sample: DataFrame, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    )
    features = array(*(f"statistics.{name}" for name in TextStatistics._fields))
    trees = forest.fit(
        sample.select("label", array_to_vector(features).alias("features"))
    ).trees
    return sorted({rule for tree in trees for rule in _parse_tree_paths(tree)})


def _parse_tree_paths(tree: DecisionTreeClassificationModel) -> Iterator[Rule]:
    """Yield the conditions on the path to each node, parsed from the tree's debug string."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _SPLIT_LINE.findall(
        tree.toDebugString
    ):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        statistic = TextStatistics._fields[int(feature)]
        path[len(indent)] = Condition(statistic, comparison, float(threshold))
        # For the same statistic and comparison, the deeper split has the tighter bound.
        tightest_bounds = {
            (split.statistic, split.comparison): split for split in path.values()
        }
        yield tuple(sorted(tightest_bounds.values()))


def _rule_to_sql(rule: Rule, statistics_col: str) -> str:
    return " AND ".join(
        f"{statistics_col}.{name} {op} {threshold!r}D" for name, op, threshold in rule
    )
