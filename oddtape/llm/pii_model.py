"""Train a span classifier from labeler votes, without manually labelled data.

Both stages use candidate counts grouped by feature values, so the feature cardinalities bound the
input size. Expectation-maximisation estimates each labeler's accuracy (Dawid and Skene, 1979),
which yields a soft label for every vote pattern. A logistic classifier is trained on those labels.
It also uses features that no labeler does, so it can classify spans on which they all abstain.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from oddtape.llm.logistic import fit_logistic, sigmoid
from oddtape.llm.pii_labelers import LABELERS

# Number of values per feature. Votes are encoded as 0 (negative), 1 (abstain) or 2 (positive).
FEATURE_CARDINALITIES = dict.fromkeys(LABELERS, 3) | {
    "length_band": 8,
    "digit_band": 4,
    "lead": 5,
}
_NO_VOTE = 1
_HIDDEN_SHARE = 0.25

# Prior on labeler accuracy, as pseudo-counts: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_MAX_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class KindModel:
    """Labeler reliabilities and the logit contribution of each feature value for one PII kind."""

    reliabilities: Mapping[str, float]
    logits: Mapping[str, Sequence[float]]


def fit_kind_model(feature_counts: Sequence[Mapping[str, int]]) -> KindModel:
    """Fit a model to rows of feature values and `count`. With no rows, votes have equal weight."""
    features = np.array(
        [[row[name] for name in FEATURE_CARDINALITIES] for row in feature_counts], int
    )
    features = features.reshape(-1, len(FEATURE_CARDINALITIES))
    counts = np.array([row["count"] for row in feature_counts], float)
    votes = features[:, : len(LABELERS)] - _NO_VOTE
    reliabilities, soft_labels = estimate_reliabilities(votes, counts)

    # Use the weighted vote as the prior, so unseen patterns fall back to it.
    prior = [np.zeros(size) for size in FEATURE_CARDINALITIES.values()]
    prior[: len(LABELERS)] = np.outer(_logit(reliabilities), [-1, 0, 1])
    # The votes fully determine the labels, so add a copy of each row with its votes masked.
    masked_features = np.where(
        np.arange(len(FEATURE_CARDINALITIES)) < len(LABELERS), _NO_VOTE, features
    )
    columns = np.vstack([features, masked_features]).T
    one_hot = np.hstack(
        [
            np.eye(size)[column]
            for size, column in zip(FEATURE_CARDINALITIES.values(), columns)
        ]
    )
    sample_weights = np.concatenate([counts, _HIDDEN_SHARE * counts])
    coefficients = fit_logistic(
        one_hot, np.tile(soft_labels, 2), sample_weights, np.concatenate(prior)
    )
    feature_logits = np.split(
        coefficients, np.cumsum(list(FEATURE_CARDINALITIES.values()))
    )
    return KindModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        {
            name: logits.tolist()
            for name, logits in zip(FEATURE_CARDINALITIES, feature_logits)
        },
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's probability of being PII.

    `votes` has one row per pattern, with values 1, 0 (abstain) or -1; `counts` holds the pattern
    frequencies. Accuracies are clamped to at least 0.5 to make the two classes identifiable.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    class_prior = 0.5
    for _ in range(_MAX_STEPS):
        pii_probs = sigmoid(_logit(class_prior) + votes @ _logit(reliabilities))
        expected_correct = counts * pii_probs @ (votes > 0) + counts * (
            1 - pii_probs
        ) @ (votes < 0)
        updated = np.maximum(
            (expected_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.5,
        )
        class_prior = (counts @ pii_probs + _PRIOR_VOTES / 2) / (
            counts.sum() + _PRIOR_VOTES
        )
        max_delta = np.abs(updated - reliabilities).max()
        reliabilities = updated
        if max_delta < _CONVERGENCE_TOLERANCE:
            break
    return reliabilities, pii_probs


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
