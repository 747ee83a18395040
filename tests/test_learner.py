"""Tests comparing sparse embedding updates with dense Adam updates of every row at every step."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from topicmill.kernels.objective import (
    EMBEDDING,
    HEAD,
    Examples,
    Gradient,
    gradient_sums,
)
from topicmill.learner import STATE, Learner, get_tensor_state
from topicmill.model import Model
from topicmill.operators import descent
from topicmill.operators.ranking import order_by_id
from topicmill.operators.training_set import TrainingSet, assign_split_positions
from topicmill.queries.inputs import load_tuned_classifier
from topicmill.sources.tables import read_table

LEARNING_RATE = 0.001


def assert_same_state(actual: Model, expected: Model, **tolerance: float) -> None:
    assert (actual.updates, actual.step, list(actual.weights)) == (
        expected.updates,
        expected.step,
        list(expected.weights),
    )
    for field in STATE:
        for name, tensor in getattr(expected, field).items():
            np.testing.assert_allclose(
                getattr(actual, field)[name],
                tensor,
                **tolerance,
                err_msg=f"{field} of {name}",
            )


def test_step_updates_only_embedding_rows_in_batch(encoder, monkeypatch):
    row_counts, original_updated = [], Model.updated
    monkeypatch.setattr(
        Model,
        "updated",
        lambda *args: row_counts.append(len(args[1][EMBEDDING]))
        or original_updated(*args),
    )
    large_embedding = {EMBEDDING: np.random.default_rng(0).normal(size=(100_000, 32))}
    learner = Learner(
        Model.zeros("ab", 32).extended(encoder.weights | large_embedding),
        LEARNING_RATE,
        np.ones(2),
        steps=2,
    )
    for inputs in ([4, 99_999, 7, 7, 2], [4, 0, 2]):
        learner.update(
            learner.gradient(
                Examples.of(pa.record_batch({"label_id": [0], "inputs": [inputs]}))
            )
        )
    trained, updated_rows = learner.changes()
    assert (
        row_counts == [4, 3]
        and updated_rows.tolist() == [0, 2, 4, 7, 99_999]
        and len(trained.weights[EMBEDDING]) == 5
    )


def test_resumed_fine_tuning_in_small_batches_matches_dense_updates(spark, awkward_dir):
    encoder, initial_model = load_tuned_classifier(spark, awkward_dir)
    corpus_df = (
        read_table(spark, awkward_dir, "headlines")
        .dropna()
        .selectExpr("*", "'train' AS split")
    )
    examples_df = encoder.inputs(
        assign_split_positions(corpus_df, order_by_id("row_no"), initial_model.labels)
    )
    with TrainingSet(examples_df, None, initial_model.labels, batch_size=4) as dataset:
        losses, states = descent.update(
            dataset,
            range(dataset.batches),
            [initial_model],
            [descent.UpdateRule(LEARNING_RATE)],
            kept=[2],
        )
        rows = dataset.examples().orderBy("row_no").collect()
    expected, rows = initial_model, [
        {"label_id": initial_model.labels.index(row.label), "inputs": row.inputs}
        for row in rows
    ]
    for batch_no in range(dataset.batches):
        batch = Examples.of(
            pa.RecordBatch.from_pylist(rows[4 * batch_no : 4 * batch_no + 4])
        )
        sums = gradient_sums(
            expected.weights, np.ones(len(initial_model.labels)), batch
        )
        expected = expected.updated(sums.mean(expected.weights), LEARNING_RATE)
        assert losses[batch_no] == [pytest.approx(sums.mean_loss, rel=1e-9)]
        for actual in states.get(batch_no, ()):
            assert_same_state(actual, expected, atol=1e-12)
    assert len(states) == 2
