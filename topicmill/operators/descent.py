"""Synchronous data-parallel gradient descent.

Each large batch is one Spark aggregation: tasks sum the gradient over their partitions and return only the sums.
These contain only the embedding rows in use and are never larger than the model, regardless of data size.
Small batches do not justify a job each, so a single job runs thousands of them; see ``lockstep`` and ``averaging``.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicmill.kernels import objective
from topicmill.kernels.attention import Tensors
from topicmill.kernels.objective import Examples, Gradient, gradient_sums
from topicmill.model import Model
from topicmill.operators.averaging import update_replicas
from topicmill.operators.lockstep import TrainingSegment, update_synchronously
from topicmill.operators.scoring import filter_known_labels
from topicmill.operators.tasks import add_up
from topicmill.operators.training_set import Aggregator, TrainingSet, portions_of

LEARNING_RATE = 0.00002
EPOCHS = 10

# Limit on the model states returned by one job; a job ends early to stay within it.
MAX_STATE_BYTES = 64 << 20

_START_SCALES = 2 ** -np.arange(0, 4.5, 0.5)


@dataclass(frozen=True)
class UpdateRule:
    """Update hyperparameters: the learning rate and whether to apply class weights."""

    rate: float = LEARNING_RATE
    class_weighted: bool = False


def _multi_model_aggregator(metric_fn: Callable, models: Sequence[Model]) -> Aggregator:
    all_weights = [model.weights for model in models]
    return lambda examples: np.concatenate(
        [metric_fn(weights, examples) for weights in all_weights]
    )


def _weight_bytes(models: Sequence[Model]) -> int:
    return sum(tensor.nbytes for model in models for tensor in model.weights.values())


def _sum_gradients(
    rows: DataFrame,
    to_examples: Callable[[pa.RecordBatch], Iterator[Examples]],
    models: Sequence[Model],
    class_weights: Sequence[np.ndarray],
    num_partitions: int | None = None,
) -> list[Gradient]:
    """Sum each model's gradient over all examples in ``rows`` in a single pass."""
    grad_fns = [
        partial(gradient_sums, model.weights, cw)
        for model, cw in zip(models, class_weights, strict=True)
    ]

    def compute_gradients(batch: pa.RecordBatch) -> list[tuple]:
        return reduce(
            merge,
            (
                [tuple(grad_fn(examples)) for grad_fn in grad_fns]
                for examples in to_examples(batch)
            ),
        )

    def merge(left: list[tuple], right: list[tuple]) -> list[tuple]:
        return [tuple(Gradient(*a).plus(Gradient(*b))) for a, b in zip(left, right)]

    totals = add_up(
        rows, compute_gradients, merge, _weight_bytes(models), num_partitions
    )
    return (
        [Gradient(*total) for total in totals] if totals else [Gradient()] * len(models)
    )


def total_gradient(
    examples_df: DataFrame, model: Model, inputs: str = "inputs"
) -> Gradient:
    """Sum the gradient over all examples whose label is known to the model, in a single pass."""
    known_df = (
        filter_known_labels(examples_df, model.labels)
        .select("label_id", inputs)
        .toDF("label_id", "inputs")
    )
    (total,) = _sum_gradients(
        known_df,
        lambda batch: [Examples.of(batch)],
        [model],
        [np.ones(len(model.labels))],
    )
    return total


def head_gradient(examples_df: DataFrame, model: Model) -> Tensors:
    """Return the mean gradient over all examples with ``features`` and a label known to the model."""
    return total_gradient(examples_df, model, "features").mean(model.weights)


def update(
    data: TrainingSet,
    batch_nos: range,
    models: Sequence[Model],
    rules: Sequence[UpdateRule],
    kept: Collection[int] = (),
) -> TrainingSegment:
    """Apply each model's update rule once per batch, for a range of batches from one part, in a single job.

    The result holds model snapshots after the ``kept`` batches and the last batch; with replicas, only the last.
    """
    class_weights = [
        data.class_weights if rule.class_weighted else np.ones(len(data.labels))
        for rule in rules
    ]
    rates = [rule.rate for rule in rules]
    last_batch = batch_nos[-1]
    if data.replicas:
        return update_replicas(data, batch_nos, models, rates, class_weights)
    if data.batches_per_part > 1:
        return update_synchronously(
            data, batch_nos, models, rates, class_weights, {*kept, last_batch}
        )
    blocks_df, num_tasks = data.blocks(last_batch)
    totals = _sum_gradients(blocks_df, portions_of, models, class_weights, num_tasks)
    updated = [
        model.updated(total.mean(model.weights), rate)
        for model, total, rate in zip(models, totals, rates)
    ]
    return TrainingSegment(
        {last_batch: [total.mean_loss for total in totals]}, {last_batch: updated}
    )


def train_epoch(
    data: TrainingSet,
    models: Sequence[Model],
    rules: Sequence[UpdateRule],
    first_batch: int = 0,
    should_snapshot: Callable[[int], bool] = lambda batch_no: False,
) -> Iterator[TrainingSegment]:
    """Train from ``first_batch`` on, yielding one segment per job with the snapshots ``should_snapshot`` selects.

    Job boundaries do not depend on ``first_batch``, so a resumed epoch has the same ones as the interrupted epoch.
    Replicas are averaged at every snapshot, so the snapshot alone is enough to resume training.
    """
    states_per_job = (
        1
        if data.replicas
        else max(1, MAX_STATE_BYTES // max(3 * _weight_bytes(models), 1))
    )
    for start in range(0, data.batches, data.batches_per_part):
        part_batches = range(start, min(start + data.batches_per_part, data.batches))
        to_snapshot = list(filter(should_snapshot, part_batches))
        for last in sorted(
            {*to_snapshot[states_per_job - 1 :: states_per_job], part_batches[-1]}
        ):
            if last >= first_batch:
                yield (
                    segment := update(
                        data,
                        range(max(start, first_batch), last + 1),
                        models,
                        rules,
                        to_snapshot,
                    )
                )
                models = segment.states[last]
                first_batch = last + 1


def compute_test_accuracies(
    data: TrainingSet, models: Sequence[Model]
) -> list[float | None]:
    """Return each model's accuracy in percent on the full test batches; ``None`` without a full batch or labels."""
    if not data.test_rows or not data.labels or not models:
        return [None] * len(models)
    correct_counts = data.test_total(
        _multi_model_aggregator(objective.hit_count, models), len(models)
    )
    return (correct_counts / data.test_rows * 100).tolist()


def compute_train_losses(
    data: TrainingSet, models: Sequence[Model]
) -> list[float | None]:
    """Return each model's unweighted mean cross-entropy over all training examples; ``None`` if there are none."""
    if not data.train_rows:
        return [None] * len(models)
    return (
        data.train_total(
            _multi_model_aggregator(objective.loss_sums, models), len(models)
        )
        / data.train_rows
    ).tolist()


def sweep_hyperparameters(
    data: TrainingSet, start: Model, rules: Sequence[UpdateRule], epochs: int = EPOCHS
) -> list[Model]:
    """Train one model per rule from the same initial model, sharing each pass over the data."""
    models = [start] * len(rules)
    for _ in range(epochs):
        for segment in train_epoch(data, models, rules):
            (models,) = segment.states.values()
    return models


def _fit_lda_head(label_moments: np.ndarray, gram_matrix: np.ndarray) -> np.ndarray:
    """Fit a linear discriminant analysis (LDA) head from the output of ``objective.feature_moments``.

    Means, covariance and priors are all smoothed with pseudo-counts, so the fit stays stable
    for labels with few or no rows.
    """
    sums = label_moments[:, :-1]
    counts = label_moments[:, -1:]
    feature_gram = gram_matrix[:-1, :-1]
    n_rows, width = counts.sum(), len(feature_gram)
    global_mean = sums.sum(axis=0) / n_rows
    scatter = feature_gram - sums.T @ (sums / np.maximum(counts, 1))
    covariance = (scatter + (np.trace(feature_gram) / n_rows or 1) * np.eye(width)) / (
        n_rows + width
    )
    centered_means = (sums + global_mean) / (counts + 1) - global_mean
    coefs = np.linalg.solve(covariance, centered_means.T).T
    biases = np.log((counts[:, 0] + 0.1) / n_rows) - (
        coefs * (global_mean + centered_means / 2)
    ).sum(axis=1)
    return np.column_stack([coefs, biases])


def init_model_from_lda(
    data: TrainingSet, width: int, encoder_weights: Tensors | None = None
) -> Model:
    """Return an untrained model whose head is initialized by LDA on the training examples.

    The first pass computes the per-label means and their shared covariance. The resulting head tends to be
    overconfident, so a second pass picks the scale with the lowest loss. This starts near the optimum
    and saves most of the updates that zero initialization needs. ``encoder_weights`` become part
    of the model and are trained with it.
    """
    weights = Model.zeros(data.labels, width).weights | (encoder_weights or {})
    if data.train_rows:
        n_classes = len(data.labels)
        moments = data.train_total(
            partial(objective.feature_moments, weights),
            (n_classes + width + 1) * (width + 1),
        )
        weights[objective.HEAD] = _fit_lda_head(
            *np.split(moments.reshape(-1, width + 1), [n_classes])
        )
        losses = data.train_total(
            partial(objective.loss_sums, weights, scales=_START_SCALES),
            len(_START_SCALES),
        )
        weights[objective.HEAD] *= _START_SCALES[losses.argmin()]
    return Model.untrained(data.labels, weights)
