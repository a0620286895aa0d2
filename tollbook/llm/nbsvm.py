"""A support vector machine with naive Bayes features (Wang and Manning, 2012).

Each example is an array of feature indices. A feature's value is its log-count ratio between the
two classes, and the resulting vector is L2-normalized.
"""

from collections.abc import Sequence

import numpy as np

from tollbook.llm.arrays import parent_row_indices
from tollbook.llm.labelled import sigmoid

SMOOTHING = 2.0
COST = 4.0
# Stop training once the relative duality gap, which bounds suboptimality, is at most this value.
DUALITY_GAP_TOLERANCE = 0.02
CALIBRATION_FOLDS = 3


def log_count_ratios(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Compute the log ratio of each feature's frequency in class 1 to its frequency in class 0.

    Smoothing is proportional to class size, so unseen features get 0.
    """
    counts = np.zeros((2, n_features), np.float32)
    for features, label in zip(examples, labels, strict=True):
        counts[label, features] += 1
    class_priors = (np.bincount(labels, minlength=2) + 1) / (len(labels) + 2)
    negative, positive = np.log(counts / class_priors[:, None] + SMOOTHING)
    return (positive - negative).astype(np.float32)


def fit_linear_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float = COST,
    gap: float = DUALITY_GAP_TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss SVM on sparse (features, values) vectors; return weights and bias.

    Uses dual coordinate descent (Hsieh et al., 2008): each step solves for one example's
    multiplier in closed form, clipped to ``[0, cost]``. The bias is the weight of a constant
    feature with value 1.
    """
    weights, bias, multipliers = np.zeros(n_features), 0.0, np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    while True:
        margins = signs * [
            weights[features] @ values + bias for features, values in vectors
        ]
        penalty = (weights @ weights + bias**2) / 2
        primal = penalty + cost * np.maximum(1 - margins, 0).sum()
        if primal - (multipliers.sum() - penalty) <= gap * primal:
            return weights, bias
        active_set = np.flatnonzero(
            np.where(margins < 1, multipliers < cost, multipliers > 0)
        )
        for i in rng.permutation(np.resize(active_set, len(vectors))).tolist():
            features, values = vectors[i]
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            new_multiplier = min(
                max(multipliers[i] - gradient / hessian_diag[i], 0), cost
            )
            if delta := (new_multiplier - multipliers[i]) * signs[i]:
                weights[features] += delta * values
                bias, multipliers[i] = bias + delta, new_multiplier


def fit_nbsvm(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> dict:
    """Fit a calibrated NBSVM and return its parameters as kwargs for ``decision_values``.

    Platt scaling on out-of-fold margins calibrates the decision values to the log-odds of class 1.
    """
    folds = np.arange(len(labels)) % CALIBRATION_FOLDS
    margins = np.zeros(len(labels))
    for fold in np.unique(folds):
        train_idx, held_out_idx = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        model = _fit_uncalibrated(
            [examples[i] for i in train_idx], labels[train_idx], n_features
        )
        for i in held_out_idx:
            margins[i] = decision_values(examples[i], [len(examples[i])], **model)[0]
    slope, intercept = _platt_scale(margins, labels)
    model = _fit_uncalibrated(examples, labels, n_features)
    return model | {
        "weights": model["weights"] * slope,
        "bias": model["bias"] * slope + intercept,
    }


def decision_values(
    features: np.ndarray,
    counts: np.ndarray,
    ratios: np.ndarray,
    weights: np.ndarray,
    bias: float,
) -> np.ndarray:
    """Compute decision values from flattened ``features`` and per-example feature ``counts``."""
    example_idx = parent_row_indices(counts)
    values = ratios[features]
    dot_products = np.bincount(example_idx, values * weights[features], len(counts))
    norms = np.sqrt(np.bincount(example_idx, values * values, len(counts)))
    return dot_products / np.where(norms > 0, norms, 1) + bias


def _fit_uncalibrated(
    examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> dict:
    ratios = log_count_ratios(examples, labels, n_features)
    vectors = [(features, _l2_normalize(ratios[features])) for features in examples]
    weights, bias = fit_linear_svm(vectors, 2.0 * labels - 1, n_features)
    return {"ratios": ratios, "weights": weights.astype(np.float32), "bias": bias}


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.sqrt(values @ values) or 1)


def _platt_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of smoothed labels on margins using damped Newton steps."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack((margins, np.ones(len(margins))))
    prior = np.array([1.0, 0.0])
    params, ridge = prior.copy(), 0.01

    def loss(candidate: np.ndarray) -> float:
        logits = candidate @ inputs
        deviation = candidate - prior
        return (np.logaddexp(0, logits) - targets * logits).sum() + ridge * (
            deviation @ deviation
        ) / 2

    while True:
        probs = sigmoid(params @ inputs)
        gradient = inputs @ (probs - targets) + ridge * (params - prior)
        hessian = (inputs * probs * (1 - probs)) @ inputs.T + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-4:
            return float(params[0]), float(params[1])
