"""Multinomial logistic regression on binary features, for corpora of millions of rows.

The loss, the L2 penalty on standardized coefficients and the stopping criteria match MLlib's, as does the optimum.
Each pass is one Spark aggregation over stored blocks. Fewer passes are needed because the steps are preconditioned
using each feature's label distribution, which balances common and rare labels.
"""

from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np

from topicmill.kernels import objective
from topicmill.operators.training_set import TrainingSet

_CORRECTIONS = 10
_LOSS_HISTORY = 20
_HALVINGS = 20
_SUFFICIENT_DECREASE = 1e-4
_LEAST_CURVATURE = 1e-8

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _lbfgs_direction(
    gradient: np.ndarray, scales: np.ndarray, corrections: deque
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff, curvature in reversed(corrections):
        alphas.append(np.vdot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    direction *= scales
    if corrections:
        _, grad_diff, curvature = corrections[-1]
        direction *= curvature / np.vdot(grad_diff, scales * grad_diff)
    for (step, grad_diff, curvature), alpha in zip(corrections, reversed(alphas)):
        direction += (alpha - np.vdot(grad_diff, direction) / curvature) * step
    return direction


def _minimize(
    loss_fn: Loss,
    params: np.ndarray,
    scales: np.ndarray,
    tolerance: float,
    max_iter: int,
) -> np.ndarray:
    (loss, gradient), corrections = loss_fn(params), deque(maxlen=_CORRECTIONS)
    losses = [loss]
    for _ in range(max_iter):
        stalled = (
            len(losses) > _LOSS_HISTORY
            and losses[-_LOSS_HISTORY] - loss <= tolerance * losses[0]
        )
        if stalled or np.linalg.norm(gradient) <= max(tolerance * loss, 1e-8):
            break
        step = _lbfgs_direction(gradient, scales, corrections)
        if not corrections:
            step /= max(1, np.linalg.norm(step))
        for _ in range(_HALVINGS):
            new_loss, new_gradient = loss_fn(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * np.vdot(gradient, step):
                break
            step /= 2
        else:
            break
        if (curvature := np.vdot(step, grad_diff := new_gradient - gradient)) > 0:
            corrections.append((step, grad_diff, curvature))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        losses.append(loss)
    return params


def fit(
    dataset: TrainingSet,
    num_features: int,
    class_weights: np.ndarray,
    penalty: float,
    tolerance: float,
    max_iter: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the per-label coefficients and intercepts.

    Each training example's ``inputs`` must list distinct features. Constant features (present in all examples
    or in none) get coefficients of 0.
    """
    num_classes = len(dataset.labels)
    counts = dataset.train_total(
        partial(objective.presence_counts, num_features, num_classes),
        (num_features + 1) * num_classes,
    )
    doc_freq = counts.reshape(-1, num_classes)[:-1]
    class_counts = counts[-num_classes:]
    active_features = np.flatnonzero(
        (doc_freq.sum(axis=1) > 0) & (doc_freq.sum(axis=1) < dataset.train_rows)
    )
    weighted_counts = doc_freq[active_features] * class_weights
    weight_sum = class_counts @ class_weights
    means = weighted_counts.sum(axis=1) / weight_sum
    stds = np.sqrt(
        means
        * (1 - means)
        * weight_sum
        / (weight_sum - class_counts @ class_weights**2 / weight_sum)
    )[:, None]
    # All constant features map to a single row of zero coefficients.
    feature_to_row = np.full(num_features, len(active_features), np.int32)
    feature_to_row[active_features] = np.arange(len(active_features))

    def unstandardize(params: np.ndarray) -> np.ndarray:
        coefficients = params[:-1] / stds
        return np.vstack(
            [coefficients, np.zeros(num_classes), params[-1] - means @ coefficients]
        )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        aggregator = partial(
            objective.presence_gradient,
            unstandardize(params),
            feature_to_row,
            class_weights,
        )
        averages = (
            dataset.train_total(
                aggregator, (len(active_features) + 2) * num_classes + 1
            )
            / weight_sum
        )
        raw_gradient = averages[:-1].reshape(-1, num_classes)
        gradient = (
            raw_gradient[:-2] - np.outer(means, raw_gradient[-1])
        ) / stds + penalty * params[:-1]
        return averages[-1] + penalty / 2 * np.vdot(
            params[:-1], params[:-1]
        ), np.vstack([gradient, raw_gradient[-1]])

    initial_params = np.vstack(
        [np.zeros_like(weighted_counts), np.log1p(class_counts * class_weights)]
    )
    priors = (class_counts * class_weights + 1) / (weight_sum + num_classes)
    label_probs = (weighted_counts + priors) / (
        weighted_counts.sum(axis=1, keepdims=True) + 1
    )
    curvature = (
        np.vstack([penalty + label_probs * (1 - label_probs), priors * (1 - priors)])
        + _LEAST_CURVATURE
    )
    solution = unstandardize(
        _minimize(
            compute_loss_and_gradient,
            initial_params,
            1 / curvature,
            tolerance,
            max_iter,
        )
    )
    solution -= solution.mean(axis=1, keepdims=True)
    return solution[feature_to_row].T, solution[-1]
