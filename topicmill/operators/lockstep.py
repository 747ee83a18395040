"""Synchronous data-parallel training that runs many update steps in one Spark job.

The models are sent to the workers once. Each worker holds a shard of every batch in a segment, computes its local
gradient, and applies the sum of all workers' gradients to its replica, so replicas stay in sync and only gradients
are exchanged. Multiple workers run as a barrier stage and communicate through ``allGather``; a single one skips this.
Workers update and return only the embedding rows of the tokens that occur in the segment; see ``learner``.
The job has no side effects, so Spark can safely retry it when a task fails or an executor is lost.
"""

import pickle
from base64 import b64decode, b64encode
from collections.abc import Collection, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, TaskContext

from topicmill.kernels.objective import Gradient
from topicmill.learner import ModelUpdate, Learner, train_head
from topicmill.model import Model
from topicmill.operators.training_set import TrainingSet, iter_batches

# Minimum number of batches per part at which preparing them in bulk is worthwhile.
MIN_PREPARED_BATCHES = 32


class TrainingSegment(NamedTuple):
    """Each model's pre-update loss and selected post-update ``states`` for consecutive batches, by batch number."""

    losses: dict[int, list[float | None]]
    states: dict[int, list[Model]]


def _all_reduce(local_gradients: list[Gradient]) -> list[Gradient]:
    """Sum gradients across workers. Every worker adds them in the same order, so results are bitwise identical."""
    message = b64encode(
        pickle.dumps([tuple(gradient) for gradient in local_gradients])
    ).decode()
    gathered = [
        pickle.loads(b64decode(payload))
        for payload in BarrierTaskContext.get().allGather(message)
    ]
    return [
        reduce(Gradient.plus, map(Gradient._make, worker_gradients))
        for worker_gradients in zip(*gathered)
    ]


def update_synchronously(
    data: TrainingSet,
    batch_nos: range,
    models: Sequence[Model],
    learning_rates: Sequence[float],
    class_weights: Sequence[np.ndarray],
    checkpoint_batches: Collection[int],
) -> TrainingSegment:
    """Update each model once per batch within one part; return the losses and states after ``checkpoint_batches``."""
    (shards, num_workers), boundaries = data.shares(batch_nos), data.edges(batch_nos)
    batch_size = data.batch_size
    heads_only = not any(model.encoder_weights for model in models)

    def train_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        learners = [
            Learner(*args, len(batch_nos))
            for args in zip(models, learning_rates, class_weights, strict=True)
        ]
        losses = {}
        states = {}
        is_leader = TaskContext.get().partitionId() == 0
        for batch_no, shard in zip(batch_nos, iter_batches(record_batches, boundaries)):
            local_gradients = [learner.gradient(shard) for learner in learners]
            global_gradients = (
                local_gradients if num_workers == 1 else _all_reduce(local_gradients)
            )
            for learner, gradient in zip(learners, global_gradients):
                learner.update(gradient)
            losses[batch_no] = [gradient.mean_loss for gradient in global_gradients]
            if is_leader and batch_no in checkpoint_batches:
                states[batch_no] = [
                    (vars(model), rows)
                    for model, rows in map(Learner.changes, learners)
                ]
        if is_leader:
            yield pa.record_batch({"result": [pickle.dumps((losses, states))]})

    def train_partition_heads(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        end_batches = sorted(
            batch_no for batch_no in checkpoint_batches if batch_no in batch_nos
        )
        chunk_boundaries = boundaries[
            [0, *(batch_nos.index(end_batch) + 1 for end_batch in end_batches)]
        ]
        heads, losses, states = models, [], {}
        for end_batch, chunk in zip(
            end_batches, iter_batches(record_batches, chunk_boundaries)
        ):
            heads, chunk_losses = zip(
                *(
                    train_head(*args, chunk, batch_size)
                    for args in zip(heads, learning_rates, class_weights)
                )
            )
            losses += map(list, zip(*chunk_losses))
            states[end_batch] = [(vars(head), None) for head in heads]
        yield pa.record_batch(
            {"result": [pickle.dumps((dict(zip(batch_nos, losses)), states))]}
        )

    def restore_model(
        update: tuple[dict, np.ndarray | None],
        initial_model: Model,
        learning_rate: float,
    ) -> Model:
        fields, rows = update
        return ModelUpdate(Model(**fields), rows).applied_to(
            initial_model, learning_rate
        )

    use_fast_path = (
        num_workers == 1
        and heads_only
        and data.batches_per_part >= MIN_PREPARED_BATCHES
    )
    results = shards.mapInArrow(
        train_partition_heads if use_fast_path else train_partition,
        "result binary",
        barrier=num_workers > 1,
    )
    # Spark does not retry a failed barrier result stage, but it does retry one that feeds a shuffle.
    (result,) = (results.repartition(1) if num_workers > 1 else results).toArrow()[
        "result"
    ]
    losses, states = pickle.loads(result.as_buffer())
    return TrainingSegment(
        losses,
        {
            batch_no: list(map(restore_model, updates, models, learning_rates))
            for batch_no, updates in states.items()
        },
    )
