"""Losses, gradients and statistics that a task computes per block of examples. All are additive across blocks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicmill.kernels.arrays import (
    affine,
    joint_affine,
    list_sizes,
    list_values,
    sizes_to_offsets,
    order_by_key,
    weighted_segment_sums,
)
from topicmill.kernels.attention import Tensors, encode

HEAD, EMBEDDING = "head", "embedding"


class Examples(NamedTuple):
    """Label ids (negative for labels unknown to the model) and flattened inputs with their offsets.

    Inputs are feature vectors, or embedding row indices if the weights include an encoder.
    """

    targets: np.ndarray
    inputs: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch) -> "Examples":
        """Build from a record batch with ``label_id`` and ``inputs`` columns."""
        return cls(
            block["label_id"].to_numpy(),
            list_values(block["inputs"]),
            sizes_to_offsets(list_sizes(block["inputs"])),
        )

    def between(self, start: int, end: int) -> "Examples":
        """Return the examples in ``[start, end)`` without copying their inputs."""
        offsets = self.bounds[start : end + 1]
        return self._make(
            (
                self.targets[start:end],
                self.inputs[offsets[0] : offsets[-1]],
                offsets - offsets[0],
            )
        )


class Gradient(NamedTuple):
    """Class weights, weighted losses and loss gradients, each summed over a set of examples.

    The embedding gradient is sparse: it covers only the ``rows`` of the tokens in those examples.
    """

    weight: float = 0.0
    loss: float = 0.0
    tensors: Tensors | None = None
    rows: np.ndarray | None = None

    def plus(self, other: "Gradient") -> "Gradient":
        """Return the sum of both gradients, aligning embedding rows by token."""
        tensors = {
            name: grad + other.tensors[name]
            for name, grad in self.tensors.items()
            if name != EMBEDDING
        }
        rows = None
        if self.rows is not None:
            rows, inverse = np.unique(
                np.append(self.rows, other.rows), return_inverse=True
            )
            tensors[EMBEDDING] = np.zeros((len(rows), self.tensors[EMBEDDING].shape[1]))
            tensors[EMBEDDING][inverse[: len(self.rows)]] = self.tensors[EMBEDDING]
            tensors[EMBEDDING][inverse[len(self.rows) :]] += other.tensors[EMBEDDING]
        return self._make(
            (self.weight + other.weight, self.loss + other.loss, tensors, rows)
        )

    @property
    def mean_loss(self) -> float | None:
        """The weighted mean loss, or ``None`` if there are no examples."""
        return self.loss / self.weight if self.weight else None

    def mean(self, weights: Tensors) -> Tensors:
        """Return the dense mean gradient of each weight tensor, or zeros if there are no examples."""
        if not self.weight:
            return {name: np.zeros_like(tensor) for name, tensor in weights.items()}
        means = {name: total / self.weight for name, total in self.tensors.items()}
        if self.rows is not None:
            sparse_grad, means[EMBEDDING] = means[EMBEDDING], np.zeros_like(
                weights[EMBEDDING]
            )
            means[EMBEDDING][self.rows] = sparse_grad
        return means


def logits(head: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute one row of logits per feature vector. The head's last column holds the biases."""
    return affine(features, head[:, :-1], head[:, -1])


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def to_feature_matrix(examples: Examples, width: int) -> np.ndarray:
    """Reshape the inputs to one feature vector per row. Raise ``ValueError`` if any length differs from ``width``."""
    if (np.diff(examples.bounds) != width).any():
        raise ValueError(f"features must hold {width} numbers each")
    return examples.inputs.astype(np.float64, copy=False).reshape(
        len(examples.targets), width
    )


def _features(weights: Tensors, examples: Examples, affine_fn: Callable = affine):
    if EMBEDDING in weights:
        return encode(weights, examples.inputs, np.diff(examples.bounds), affine_fn)
    return to_feature_matrix(examples, weights[HEAD].shape[1] - 1), None


def _cross_entropy_with_gradient(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's cross-entropy and its gradient with respect to the scores."""
    target_index = np.arange(len(targets)), targets
    shifted = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted)
    exp_sums = exp_scores.sum(axis=1)
    score_grad = exp_scores / exp_sums[:, None]
    score_grad[target_index] -= 1
    return np.log(exp_sums) - shifted[target_index], score_grad


def gradient_sums(
    weights: Tensors, class_weights: np.ndarray, examples: Examples
) -> Gradient:
    """Compute the class-weighted loss and gradient sums for an optimizer step."""
    features, encoder_backward = _features(weights, examples, joint_affine)
    scores = joint_affine(features, weights[HEAD][:, :-1], weights[HEAD][:, -1])
    losses, score_grad = _cross_entropy_with_gradient(scores, examples.targets)
    sample_weights = class_weights[examples.targets]
    score_grad *= sample_weights[:, None]
    tensors, rows = (
        encoder_backward(score_grad @ weights[HEAD][:, :-1])
        if encoder_backward
        else ({}, None)
    )
    tensors[HEAD] = np.column_stack([score_grad.T @ features, score_grad.sum(axis=0)])
    return Gradient(
        float(sample_weights.sum()), float(sample_weights @ losses), tensors, rows
    )


def loss_sums(
    weights: Tensors, examples: Examples, scales: Sequence[float] = (1.0,)
) -> np.ndarray:
    """Return the total cross-entropy with the logits multiplied by each of ``scales``."""
    scores = logits(weights[HEAD], _features(weights, examples)[0])
    return np.array(
        [
            _cross_entropy_with_gradient(scale * scores, examples.targets)[0].sum()
            for scale in scales
        ]
    )


def hit_count(weights: Tensors, examples: Examples) -> np.ndarray:
    """Count the correctly classified examples."""
    predicted = logits(weights[HEAD], _features(weights, examples)[0]).argmax(axis=1)
    return (predicted == examples.targets).sum(keepdims=True, dtype=np.float64)


def feature_moments(weights: Tensors, examples: Examples) -> np.ndarray:
    """Return the per-label feature sums followed by the Gram matrix, flattened. Both include a bias feature of 1."""
    features = _features(weights, examples)[0]
    augmented = np.column_stack([features, np.ones(len(features))])
    label_sums = np.zeros_like(weights[HEAD])
    np.add.at(label_sums, examples.targets, augmented)
    return np.vstack([label_sums, augmented.T @ augmented]).ravel()


def presence_counts(features: int, classes: int, examples: Examples) -> np.ndarray:
    """Count examples per (feature, label) pair, followed by the totals per label. Inputs are feature indices."""
    flat_indices = examples.inputs.astype(np.int64) * classes + np.repeat(
        examples.targets, np.diff(examples.bounds)
    )
    return np.bincount(
        np.append(flat_indices, features * classes + examples.targets),
        minlength=(features + 1) * classes,
    )


def presence_gradient(
    coefficients: np.ndarray,
    row_of: np.ndarray,
    class_weights: np.ndarray,
    examples: Examples,
) -> np.ndarray:
    """Return the flattened gradient of the total weighted loss, followed by that loss. Inputs are feature indices.

    ``coefficients`` has one column per label, and ``row_of`` maps features to its rows. The last row holds the biases.
    """
    rows = row_of[examples.inputs]
    sizes = np.diff(examples.bounds)
    ones = np.ones(len(examples.inputs))
    scores = weighted_segment_sums(coefficients, rows, sizes, ones) + coefficients[-1]
    (losses, score_grad), sample_weights = (
        _cross_entropy_with_gradient(scores, examples.targets),
        class_weights[examples.targets],
    )
    score_grad *= sample_weights[:, None]
    order, counts = order_by_key(rows, len(coefficients))
    gradient = weighted_segment_sums(
        score_grad, np.repeat(np.arange(len(sizes)), sizes)[order], counts, ones
    )
    gradient[-1] = score_grad.sum(axis=0)
    return np.append(gradient, sample_weights @ losses)
