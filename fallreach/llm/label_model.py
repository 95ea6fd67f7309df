"""A generative model that turns noisy labelling function votes into probabilistic labels (Ratner et al., 2016).

Each labelling function (LF) votes at its own rate, conditional on the document's latent class. LFs that
are correlated given the class are joined in a forest (Chow and Liu, 1968), where an LF's rate also depends
on its parent's vote, so that near-duplicate LFs are not counted as independent evidence.
Expectation-maximisation learns the rates and the forest from the frequency of each vote pattern.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from fallreach.llm.lasso import sigmoid

_PSEUDO_COUNT = 0.05

# The fit has converged when an iteration gains fewer nats per document than this.
_CONVERGENCE_TOLERANCE = 1e-9


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return smoothed pairwise contingency tables, indexed by [LF i, LF j, vote of i, vote of j]."""
    both = votes.T @ (votes * weights[:, None])
    first_only = np.diag(both)[:, None] - both
    second_only = np.diag(both) - both
    cells = np.array(
        [
            [weights.sum() - first_only - second_only - both, second_only],
            [first_only, both],
        ]
    )
    return np.maximum(cells.transpose(2, 3, 0, 1), 0) + _PSEUDO_COUNT


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest over positive gains. A root is its own parent."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. For classes 0 and 1, `counts` holds expected `_pair_counts` and `sizes` document counts."""

    counts: np.ndarray
    sizes: np.ndarray
    parents: np.ndarray
    opinions: np.ndarray

    @classmethod
    def _estimate(
        cls,
        votes: np.ndarray,
        weights: np.ndarray,
        polarities: np.ndarray,
        penalties: np.ndarray,
    ) -> Self:
        counts = np.array(
            [_pair_counts(votes, class_weights) for class_weights in weights]
        )
        independent_counts = (
            counts.sum(3, keepdims=True)
            * counts.sum(4, keepdims=True)
            / counts.sum((3, 4), keepdims=True)
        )
        gains = (counts * np.log(counts / independent_counts)).sum((0, 3, 4))
        return cls(
            counts,
            weights.sum(axis=1) + _PSEUDO_COUNT,
            _maximum_spanning_forest(gains - penalties),
            polarities,
        )

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        doc_counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> Self:
        """Fit the model to rows of `votes` weighted by `doc_counts`. `labels` is NaN for unlabelled rows.

        `polarities` is true for the LFs that vote for class 1. EM is initialised by majority vote, and each
        dependency is penalised for its two parameters under the Bayesian information criterion. A spurious
        dependency can reinforce itself through the latent classes, so the fit is also retried without each one.
        """
        unlabelled = np.isnan(labels)
        total = doc_counts.sum() + 2

        def run_em(probs: np.ndarray, penalties: np.ndarray) -> tuple[float, Self]:
            prev_score = -math.inf
            while True:
                probs = np.where(unlabelled, probs, labels)
                model = cls._estimate(
                    votes,
                    doc_counts * np.array([1 - probs, probs]),
                    polarities,
                    penalties,
                )
                log_p0, log_p1 = model._log_likelihoods(votes)
                log_likelihood = np.where(
                    unlabelled,
                    np.logaddexp(log_p0, log_p1),
                    np.where(labels == 1, log_p1, log_p0),
                )
                score = (
                    doc_counts @ log_likelihood
                    - len(model.dependencies()) * math.log(total)
                ) / total
                if score < prev_score + _CONVERGENCE_TOLERANCE:
                    return score, model
                probs = sigmoid(log_p1 - log_p0)
                prev_score = score

        penalties = np.full((len(polarities), len(polarities)), math.log(total))
        score, model = run_em(votes @ np.where(polarities, 1, -1) > 0, penalties)
        for pair in model.dependencies():
            trial_penalties = penalties.copy()
            trial_penalties[pair] = trial_penalties[pair[::-1]] = math.inf
            if (trial_fit := run_em(model.posterior(votes), trial_penalties))[
                0
            ] > score:
                (score, model), penalties = trial_fit, trial_penalties
        return model

    def _log_likelihoods(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes with class 0 and with class 1."""
        log_probs = np.log(self.sizes / self.sizes.sum())[:, None] + np.zeros(
            len(votes)
        )
        votes = votes.astype(np.int8)
        for lf, parent in enumerate(self.parents):
            table = self.counts[:, lf, parent]
            if parent == lf:
                table = table.sum(2, keepdims=True).repeat(2, 2)
            log_probs += np.log(table / table.sum(1, keepdims=True))[
                :, votes[:, lf], votes[:, parent]
            ]
        return log_probs

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_p0, log_p1 = self._log_likelihoods(votes)
        return sigmoid(log_p1 - log_p0)

    def accuracies(self) -> np.ndarray:
        """Return each LF's estimated accuracy when it does not abstain."""
        class0_counts, class1_counts = np.diagonal(
            self.counts[..., 1, 1], axis1=1, axis2=2
        )
        return np.where(self.opinions, class1_counts, class0_counts) / (
            class0_counts + class1_counts
        )

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations of LF votes, conditional on the class."""
        counts = self.counts
        scatter = counts[..., 1, 1] - counts[..., 1, :].sum(-1) * counts[..., 1].sum(
            -1
        ) / counts.sum((3, 4))
        scale = np.sqrt(np.maximum(np.diag(scatter.sum(0)), _PSEUDO_COUNT))
        return scatter.sum(0) / np.outer(scale, scale)

    def dependencies(self) -> list[tuple[int, int]]:
        """Return the (parent, child) LF pairs whose dependency is modelled."""
        return [
            (int(parent), lf) for lf, parent in enumerate(self.parents) if parent != lf
        ]
