"""Weak supervision from noisy votes: a Dawid-Skene label model and a classifier trained on its soft labels."""

from dataclasses import dataclass

import numpy as np

from rainfare.llm.arrays import offsets_to_parent_indices

# Priors: the positive class share, the firing rates of supporting and opposing labelers on (negative, positive)
# examples, and the prior strength as a pseudo-count.
_PRIOR_SHARE = 0.3
_PRIOR_SUPPORTING = (0.02, 0.3)
_PRIOR_OPPOSING = (0.3, 0.01)
_PRIOR_CASES = 10

# Cap an opposing labeler's firing rate on positive examples to prevent label switching.
_MAX_FALSE_OPPOSITION = 0.02

_MAX_ROUNDS, _TOLERANCE = 500, 1e-7
_STEPS, _STEP_SIZE, _RIDGE = 300, 0.5, 0.01


@dataclass(frozen=True)
class LabelModel:
    """The positive class ``share`` and per-labeler firing ``rates`` on negatives (row 0) and positives (row 1)."""

    supports: np.ndarray
    share: float
    rates: np.ndarray

    @classmethod
    def fit(
        cls, supports: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit by expectation-maximisation over distinct rows of ``votes``, weighted by ``counts``."""
        prior = np.where(supports[:, None], _PRIOR_SUPPORTING, _PRIOR_OPPOSING).T
        model = cls(supports, _PRIOR_SHARE, prior)
        for _ in range(_MAX_ROUNDS):
            posterior = model.probabilities(votes)
            expected_counts = counts * np.array([1 - posterior, posterior])
            totals = expected_counts.sum(axis=1, keepdims=True) / [
                [1],
                [model.coverage],
            ]
            rates = (expected_counts @ votes + _PRIOR_CASES * prior) / (
                totals + _PRIOR_CASES
            )
            rates[1] = np.where(
                supports,
                rates.max(axis=0),
                np.minimum(rates.min(axis=0), _MAX_FALSE_OPPOSITION),
            )
            share = (expected_counts[1].sum() + _PRIOR_CASES * _PRIOR_SHARE) / (
                counts.sum() + _PRIOR_CASES
            )
            model, delta = (
                cls(supports, share, rates),
                np.abs(rates - model.rates).max(),
            )
            if delta < _TOLERANCE:
                break
        return model

    @property
    def coverage(self) -> float:
        """Probability that a positive gets a supporting vote. Corrects the rates for uncounted positives with none."""
        return 1 - (1 - self.rates[1, self.supports]).prod()

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return each example's posterior probability of being positive, or zero if it has no supporting vote."""
        likelihoods = np.where(votes[:, None, :], self.rates, 1 - self.rates).prod(
            axis=2
        )
        likelihoods *= [1 - self.share, self.share / self.coverage]
        return (
            likelihoods[:, 1]
            / likelihoods.sum(axis=1)
            * (votes & self.supports).any(axis=1)
        )


def fit_logistic(
    feature_ids: np.ndarray, offsets: np.ndarray, labels: np.ndarray, dim: int
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights with AdaGrad on lists of feature IDs and soft labels in [0, 1]."""
    row_indices = offsets_to_parent_indices(offsets)
    weights = np.zeros(dim)
    squared_grad_sum = np.full(dim, 1e-3)
    for _ in range(_STEPS):
        errors = (
            1
            / (1 + np.exp(-np.bincount(row_indices, weights[feature_ids], len(labels))))
            - labels
        )
        gradient = np.bincount(feature_ids, errors[row_indices], dim) + _RIDGE * weights
        squared_grad_sum += gradient**2
        weights -= _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
    return weights
