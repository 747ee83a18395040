"""Multi-step Adam training whose cost scales with the tokens per batch rather than the vocabulary size.

Adam's momentum keeps updating an embedding row after its last gradient. That drift has a closed form, so rows are
updated lazily: all pending steps are applied at once when a row is next needed. The result matches updating every
row at every step, up to rounding.
"""

from dataclasses import replace
from typing import NamedTuple

import numpy as np
from numpy.polynomial.polynomial import polyval

from topicmill.kernels.objective import (
    EMBEDDING,
    HEAD,
    Examples,
    Gradient,
    gradient_sums,
    to_feature_matrix,
)
from topicmill.model import BETA1, BETA2, EPSILON, Model, step_size

STATE = ("weights", "m", "v")

_PREPARED_VALUES = 1 << 17

# The j-th zero-gradient step moves a weight by the step size times BETA1^j m / (sqrt(v) / g + EPSILON), where
# g = BETA2^(-j/2). With d = sqrt(v) + EPSILON, that is m / d times a power series in -EPSILON / d, whose coefficients
# are row j of this table. Later steps and higher powers are negligible in double precision.
_IDLE_STEPS = np.arange(1, 401)[:, None]
_GROWTH = BETA2 ** (-_IDLE_STEPS / 2)
_SERIES = BETA1**_IDLE_STEPS * _GROWTH * (_GROWTH - 1) ** np.arange(10)


def get_tensor_state(model: Model, name: str) -> np.ndarray:
    """Concatenate a weight tensor and its two Adam moments along the last axis."""
    return np.concatenate([getattr(model, attr)[name] for attr in STATE], axis=-1)


def _with_embedding(model: Model, state: np.ndarray) -> Model:
    tensors = map(np.ascontiguousarray, np.hsplit(state, len(STATE)))
    return replace(
        model,
        **{
            attr: getattr(model, attr) | {EMBEDDING: tensor}
            for attr, tensor in zip(STATE, tensors)
        }
    )


def _apply_zero_grad_steps(
    state: np.ndarray, series: np.ndarray, steps: np.ndarray | int
) -> np.ndarray:
    """Advance the embedding state by ``steps`` zero-gradient steps, given their summed series coefficients."""
    weights, m, v = np.hsplit(state, len(STATE))
    denom = np.sqrt(v) + EPSILON
    drift = polyval(-EPSILON / denom, series, tensor=False) * m / denom
    return np.hstack([weights - drift, m * BETA1**steps, v * BETA2**steps])


def embedding_after_zero_grad_steps(
    model: Model, rate: float, steps: int
) -> np.ndarray:
    """Return the embedding state (see ``get_tensor_state``) after ``steps`` zero-gradient steps."""
    series = _SERIES[:steps]
    step_sizes = step_size(rate, model.updates + 1 + np.arange(len(series)))
    return _apply_zero_grad_steps(
        get_tensor_state(model, EMBEDDING), step_sizes @ series, steps
    )


class ModelUpdate(NamedTuple):
    """A trained ``model`` with only the embedding ``rows`` that received a gradient (``None`` if head-only)."""

    model: Model
    rows: np.ndarray | None

    def applied_to(self, start: Model, rate: float) -> Model:
        """Reconstruct the full model from the initial model and the learning rate used for training."""
        if self.rows is None:
            return self.model
        state = embedding_after_zero_grad_steps(
            start, rate, self.model.updates - start.updates
        )
        state[self.rows] = get_tensor_state(self.model, EMBEDDING)
        return _with_embedding(self.model, state)


class Learner:
    """Trains a task-local model copy for up to ``steps`` steps at a fixed learning rate. The original is unchanged."""

    def __init__(
        self, model: Model, rate: float, class_weights: np.ndarray, steps: int
    ):
        self._model = model
        self._rate = rate
        self._class_weights = class_weights
        self._embedding = (
            get_tensor_state(model, EMBEDDING) if EMBEDDING in model.weights else None
        )
        self._steps_taken = 0
        self._last_touched = np.zeros(len(model.weights.get(EMBEDDING, ())), np.int64)
        self._series_since = np.zeros((steps + 1, _SERIES.shape[1]))

    def gradient(self, batch: Examples) -> Gradient:
        """Compute a batch's loss and gradient sums with the current weights."""
        if self._embedding is None:
            return gradient_sums(self._model.weights, self._class_weights, batch)
        rows, inverse = np.unique(batch.inputs, return_inverse=True)
        sums = gradient_sums(
            self._narrowed(rows).weights,
            self._class_weights,
            batch._replace(inputs=inverse),
        )
        return sums._replace(rows=rows[sums.rows])

    def update(self, sums: Gradient) -> None:
        """Apply one Adam step using the mean of ``sums``, a single ``gradient`` result or the sum of several."""
        current_model = (
            self._model if self._embedding is None else self._narrowed(sums.rows)
        )
        self._model = current_model.updated(
            sums._replace(rows=None).mean(current_model.weights), self._rate
        )
        if self._embedding is not None:
            recent_series = self._series_since[self._steps_taken :: -1][: len(_SERIES)]
            recent_series += (
                step_size(self._rate, self._model.updates)
                * _SERIES[: len(recent_series)]
            )
            self._steps_taken += 1
            self._embedding[sums.rows] = get_tensor_state(self._model, EMBEDDING)
            self._last_touched[sums.rows] = self._steps_taken

    def changes(self) -> ModelUpdate:
        """Return the model trained so far, omitting embedding rows that never received a gradient."""
        if self._embedding is None:
            return ModelUpdate(self._model, None)
        rows = np.flatnonzero(self._last_touched)
        return ModelUpdate(self._narrowed(rows), rows)

    def _narrowed(self, rows: np.ndarray) -> Model:
        """Return the current model restricted to the given embedding rows, with their pending steps applied."""
        last_step = self._last_touched[rows]
        series = self._series_since[last_step].T[..., None]
        pending_steps = self._steps_taken - last_step[:, None]
        return _with_embedding(
            self._model,
            _apply_zero_grad_steps(self._embedding[rows], series, pending_steps),
        )


def train_head(
    model: Model,
    rate: float,
    class_weights: np.ndarray,
    examples: Examples,
    batch_size: int,
) -> tuple[Model, list[float]]:
    """Train the head with one Adam step per batch, and return the model and each batch's pre-update mean loss.

    All batches must be full. Call overhead dominates for small batches, so values that do not depend on the weights
    are precomputed for many batches at once, and the rest runs in place. The moments are stored divided by
    ``1 - BETA1`` and ``1 - BETA2`` respectively.
    """
    head, num_classes = model.head.copy(), len(model.labels)
    moment_scales = np.array([1 - BETA1, 1 - BETA2])[:, None, None]
    moments = np.stack([model.m[HEAD], model.v[HEAD]]) / moment_scales
    decay = np.full(moments.shape, [[[BETA1]], [[BETA2]]])
    increments = np.empty_like(moments)
    delta = np.empty_like(head)
    (m, v), (grad, grad_sq), epsilon = (
        moments,
        increments,
        np.array(EPSILON / np.sqrt(1 - BETA2)),
    )
    score_grad = np.empty((num_classes, batch_size))
    ones = np.ones(num_classes)
    losses = []

    chunk_size = batch_size * max(1, _PREPARED_VALUES // (batch_size * sum(head.shape)))
    for start in range(0, len(examples.targets), chunk_size):
        chunk = examples.between(start, start + chunk_size)
        targets = chunk.targets.reshape(-1, batch_size)
        features = to_feature_matrix(chunk, model.width)
        inputs = np.column_stack([features, np.ones(len(features))]).reshape(
            *targets.shape, -1
        )
        sample_weights = class_weights[targets] / class_weights[targets].sum(
            axis=1, keepdims=True
        )
        one_hot = (targets[:, None] == np.arange(num_classes)[:, None]).astype(
            np.float64
        )
        scores = np.empty_like(one_hot)
        exp_sums = np.empty(targets.shape)
        step_sizes = step_size(
            rate, model.updates + len(losses) + 1 + np.arange(len(targets))
        )
        step_sizes *= (1 - BETA1) / np.sqrt(1 - BETA2)
        steps = zip(
            inputs.swapaxes(1, 2),
            inputs * sample_weights[..., None],
            one_hot,
            scores,
            exp_sums,
            step_sizes,
        )
        for (
            batch,
            weighted_batch,
            batch_one_hot,
            batch_scores,
            batch_exp_sums,
            batch_step_size,
        ) in steps:
            np.dot(head, batch, batch_scores)
            batch_scores -= np.maximum.reduce(batch_scores)
            np.exp(batch_scores, score_grad)
            score_grad /= np.dot(ones, score_grad, batch_exp_sums)
            score_grad -= batch_one_hot
            np.square(np.dot(score_grad, weighted_batch, grad), grad_sq)
            moments *= decay
            moments += increments
            np.add(np.sqrt(v, delta), epsilon, delta)
            np.multiply(np.divide(m, delta, delta), batch_step_size, delta)
            head -= delta
        target_scores = np.take_along_axis(scores, targets[:, None], axis=1)[:, 0]
        losses += (
            ((np.log(exp_sums) - target_scores) * sample_weights).sum(axis=1).tolist()
        )

    state = {
        attr: {HEAD: tensor}
        for attr, tensor in zip(STATE, (head, *(moments * moment_scales)))
    }
    step = None if model.step is None else model.step + len(losses)
    return (
        replace(model, **state, updates=model.updates + len(losses), step=step),
        losses,
    )
