"""Generative label model that combines noisy labelling functions into probabilistic labels.

Based on Ratner et al., "Data programming" (2016). Each labelling function (LF) either votes or
abstains. Its vote rate depends on the latent label and, for correlated LFs, on one parent LF. The
dependencies form the forest that maximizes conditional mutual information (Chow and Liu, 1968), so
redundant LFs carry little more weight than a single one. Rates and forest are fitted jointly by EM.

Fitting needs only the count of each vote pattern, which takes one aggregation over any corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

_ROUNDS, _ROUNDS_PER_FOREST = 100, 20
# An edge must explain this fraction of an LF's entropy. Weaker edges would absorb the label signal.
_MIN_EXPLAINED = 0.15
# Pseudo-count and vote rates of the prior: an LF is assumed to vote far more often when correct.
_PRIOR_TEXTS = 4.0
_RATE_IF_RIGHT = 0.5
_RATE_IF_WRONG = 0.02


@dataclass(frozen=True)
class LabelModel:
    """Fitted model: the ``prior`` of label 1 and each LF's vote ``rates`` by label and parent vote.

    An LF with no parent has its own index in ``parents``. ``accuracies`` holds the estimated
    fraction of each LF's votes that are correct. ``correlations`` holds each LF's residual
    correlation with its parent after conditioning on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean vote matrix."""
        parent_votes = _get_parent_votes(votes, self.parents).astype(int)
        rates = self.rates[:, parent_votes, np.arange(len(self.parents))]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, polarities: Sequence[int], labels: np.ndarray
) -> LabelModel:
    """Fit the model to the patterns in ``votes``, weighted by ``counts``.

    ``polarities`` gives the label each LF votes for. Known ``labels`` override the posterior during
    fitting; they may all be ``UNLABELLED``.
    """
    polarities = np.asarray(polarities)
    posterior = sigmoid(2.0 * (votes @ (2 * polarities - 1)) - 4)
    for iteration in range(_ROUNDS):
        posterior = np.where(labels == UNLABELLED, posterior, labels)
        weights = np.stack([1 - posterior, posterior]) * counts
        if iteration % _ROUNDS_PER_FOREST == 0:
            parents = _learn_dependency_forest(votes, weights)
        model = _estimate_parameters(votes, weights, parents, polarities)
        posterior = model.posterior(votes)
    return model


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents != np.arange(len(parents)))


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, parents: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    parent_votes = _get_parent_votes(votes, parents)
    trials = np.stack(
        [weights @ mask for mask in (~parent_votes, parent_votes)], axis=1
    )
    vote_counts = np.stack(
        [weights @ (mask & votes) for mask in (~parent_votes, parent_votes)], axis=1
    )
    prior_rates = np.where(polarities == [[[0]], [[1]]], _RATE_IF_RIGHT, _RATE_IF_WRONG)
    rates = (vote_counts + _PRIOR_TEXTS * prior_rates) / (trials + _PRIOR_TEXTS)

    n_texts = weights.sum(axis=1, keepdims=True)
    n_votes = vote_counts.sum(axis=1)
    accuracies = (np.choose(polarities, n_votes) + 1) / (n_votes.sum(axis=0) + 2)
    marginal_rates = n_votes / np.maximum(n_texts, 1e-9)
    covariances = (vote_counts[:, 1] - marginal_rates * trials[:, 1]).sum(axis=0)
    std_devs = np.sqrt(np.maximum((n_votes * (1 - marginal_rates)).sum(axis=0), 1e-9))
    prior = float(n_texts[1, 0] + 1) / float(n_texts.sum() + 2)
    return LabelModel(
        prior, parents, rates, accuracies, covariances / std_devs / std_devs[parents]
    )


def _learn_dependency_forest(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Build a maximum spanning tree, keeping strong edges that exceed the complexity penalty."""
    n_lfs = votes.shape[1]
    mutual_info = np.zeros((n_lfs, n_lfs))
    for label_weights in weights:
        for left in (votes, ~votes):
            for right in (votes, ~votes):
                observed = (left.T * label_weights) @ right
                expected = np.outer(label_weights @ left, label_weights @ right) / max(
                    label_weights.sum(), 1e-9
                )
                mutual_info += observed * np.log((observed + 1e-9) / (expected + 1e-9))

    parents = np.arange(n_lfs)
    visited = np.arange(n_lfs) == 0
    while not visited.all():
        edge_weights = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        visited[child] = True
        entropy = min(mutual_info[parent, parent], mutual_info[child, child])
        if mutual_info[parent, child] > max(
            _MIN_EXPLAINED * entropy, np.log(weights.sum() + 2)
        ):
            parents[child] = parent
    return parents
