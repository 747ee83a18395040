"""Small batches on many machines: replicas update their own copy of a model, and the copies are averaged (Stich, 2019).

Each step gives every replica a batch of its own. Between two averagings the replicas exchange nothing, so they are
ordinary tasks: a lost one is repeated alone. Where there are more replicas than cores, a task trains several in turn
and adds up their weights and optimizer moments, and the tasks' sums are added in a tree. The result depends on the
number of replicas but, up to rounding, not on the cluster or on how rows are stored.

A replica trains and returns only the embedding rows of its own tokens. Its other rows would just run out their
momentum, which is the same in every replica and is therefore worked out once.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa

from topicmill.kernels.objective import EMBEDDING, Examples, Gradient
from topicmill.learner import (
    STATE,
    Learner,
    embedding_after_zero_grad_steps,
    get_tensor_state,
)
from topicmill.model import Model
from topicmill.operators.lockstep import TrainingSegment
from topicmill.operators.tasks import add_up
from topicmill.operators.training_set import TrainingSet, iter_batches


def train_replica(
    model: Model, rate: float, class_weights: np.ndarray, batches: Sequence[Examples]
) -> Gradient:
    """One replica's work, in the form of a gradient so that it adds up like one.

    That is each step's sums of class weights and losses, and the ``state_of`` each tensor after the last step.
    An embedding row ends in a 1, to count the replicas that had it.
    """
    learner = Learner(model, rate, class_weights, len(batches))
    totals = []
    for batch in batches:
        learner.update(sums := learner.gradient(batch))
        totals.append((sums.weight, sums.loss))
    trained, rows = learner.changes()
    states = {name: get_tensor_state(trained, name) for name in trained.weights}
    if rows is not None:
        states[EMBEDDING] = np.column_stack([states[EMBEDDING], np.ones(len(rows))])
    return Gradient(*np.transpose(totals), states, rows)


def _average_replicas(
    model: Model, total: Gradient, rate: float, replicas: int
) -> Model:
    sums, steps = dict(total.tensors), len(total.loss)
    if total.rows is not None:
        (trained, holders), idle = np.hsplit(
            sums[EMBEDDING], [-1]
        ), embedding_after_zero_grad_steps(model, rate, steps)
        sums[EMBEDDING] = replicas * idle
        sums[EMBEDDING][total.rows] = trained + (replicas - holders) * idle[total.rows]
    means = {
        name: np.split(sums[name] / replicas, len(STATE), axis=-1)
        for name in model.weights
    }
    state = {
        part: {name: own[place].copy() for name, own in means.items()}
        for place, part in enumerate(STATE)
    }
    step = None if model.step is None else model.step + steps
    return replace(model, **state, updates=model.updates + steps, step=step)


def update_replicas(
    data: TrainingSet,
    batch_nos: range,
    models: Sequence[Model],
    rates: Sequence[float],
    class_weights: Sequence[np.ndarray],
) -> TrainingSegment:
    """Let every replica update each model once for each of some batches of one part; return their averages.

    A step's loss is the mean over the examples of all replicas, each measured by its own replica's copy.
    """
    (shares, tasks), edges, replicas = (
        data.shares(batch_nos),
        data.edges(batch_nos),
        data.replicas,
    )

    def train(packed: Iterator[pa.RecordBatch]) -> list[tuple]:
        batches = list(iter_batches(packed, edges))
        return [
            tuple(train_replica(*own, batches))
            for own in zip(models, rates, class_weights, strict=True)
        ]

    def work(packed: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (batch[at : at + 1] for batch in packed for at in range(len(batch)))
        trained = (
            train(own)
            for _, own in groupby(blocks, lambda block: block["worker"][0].as_py())
        )
        yield pa.record_batch({"copies": [pickle.dumps(reduce(add, trained))]})

    def add(these: list[tuple], those: list[tuple]) -> list[tuple]:
        return [
            tuple(Gradient(*one).plus(Gradient(*other)))
            for one, other in zip(these, those)
        ]

    def unpack(results: pa.RecordBatch) -> list[tuple]:
        return reduce(
            add, (pickle.loads(copies.as_buffer()) for copies in results["copies"])
        )

    state_bytes = len(STATE) * sum(
        tensor.nbytes for model in models for tensor in model.weights.values()
    )
    copies = shares.mapInArrow(work, "copies binary")
    totals = [
        Gradient(*total) for total in add_up(copies, unpack, add, state_bytes, tasks)
    ]
    losses = np.transpose([total.loss / total.weight for total in totals]).tolist()
    averages = [_average_replicas(*own, replicas) for own in zip(models, totals, rates)]
    return TrainingSegment(dict(zip(batch_nos, losses)), {batch_nos[-1]: averages})
