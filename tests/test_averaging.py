"""Tests for model averaging across replicas, checked against a single-process run of the same schedule."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.frames import frame
from tests.test_lockstep import (
    LABELS,
    generate_examples,
    train_serial_reference,
    make_training_set,
)
from topicmill import learner
from topicmill.kernels import objective
from topicmill.ml.classification import HeadTrainer
from topicmill.model import Model
from topicmill.operators import averaging, descent, tasks
from topicmill.operators.ranking import order_by_id
from topicmill.operators.training_set import TrainingSet, assign_split_positions
from topicmill.plans.training_run import TrainSettings
from topicmill.sources.tables import read_table

SETTINGS = TrainSettings(
    epochs=2, rate=0.003, evaluate_every=4, replicas=6, average_every=3
)


def make_replicated_training_set(
    spark, train: list, held_out: list, settings: TrainSettings
) -> TrainingSet:
    return make_training_set(
        spark,
        train,
        held_out,
        replicas=settings.replicas,
        average_every=settings.average_every,
    )


def train_reference(
    train: list, held_out: list, settings: TrainSettings
) -> tuple[brute_force.Head, list[tuple]]:
    replicas = brute_force.HeadReplicas(brute_force.Head(LABELS), settings.replicas)
    log = []
    epoch_batches = list(enumerate(replicas.batches(train), 1))
    for step, (batch_no, batch) in enumerate(epoch_batches * settings.epochs):
        loss = replicas.update(batch, settings.rate)
        if batch_no % settings.average_every == 0 or batch_no == len(epoch_batches):
            replicas.average()
        should_evaluate = (step and step % settings.evaluate_every == 0) or step == len(
            epoch_batches
        ) * settings.epochs - 1
        log.append(
            (
                step,
                loss,
                replicas.average().accuracy(held_out) if should_evaluate else None,
            )
        )
    return replicas.average(), log


def test_single_replica_matches_serial_training(spark):
    train = generate_examples(5 * 16, 3)
    settings = replace(SETTINGS, replicas=1, epochs=1)
    with make_replicated_training_set(spark, train, [], settings) as data:
        (model,) = descent.sweep_hyperparameters(
            data, Model.zeros(LABELS, 32), [descent.UpdateRule(settings.rate)], epochs=1
        )
    np.testing.assert_allclose(
        model.head, train_serial_reference(train, [], settings)[0].weights, atol=1e-12
    )


def test_only_failed_replica_is_retried_with_all_its_models(
    spark, tmp_path, monkeypatch
):
    calls = []
    original_gradient_sums = objective.gradient_sums

    def fail_once(*args):
        task_context = TaskContext.get()
        (
            tmp_path / f"{task_context.partitionId()}.{task_context.attemptNumber()}"
        ).touch()
        calls.append(None)
        if (len(calls), task_context.partitionId(), task_context.attemptNumber()) == (
            3,
            1,
            0,
        ):
            raise OSError("an executor loss, made up for the test")
        return original_gradient_sums(*args)

    monkeypatch.setattr(learner, "gradient_sums", fail_once)
    train = generate_examples(3 * 2 * 16, 4)
    rules = [descent.UpdateRule(0.01), descent.UpdateRule(0.1, True)]
    with make_training_set(spark, train, replicas=2) as data:
        models = descent.sweep_hyperparameters(
            data, Model.zeros(LABELS, 32), rules, epochs=1
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["0.0", "1.0", "1.1"]
    label_counts = Counter(label for label, _ in train)
    class_weights = {
        label: min(label_counts.values()) / count
        for label, count in label_counts.items()
    }
    for model, rule in zip(models, rules, strict=True):
        replicas = brute_force.HeadReplicas(brute_force.Head(LABELS), 2)
        for batch in replicas.batches(train):
            replicas.update(
                batch, rule.rate, class_weights if rule.class_weighted else None
            )
        np.testing.assert_allclose(model.head, replicas.average().weights, atol=1e-12)


def test_all_encoder_weights_and_moments_are_averaged(spark, awkward_dir, encoder):
    corpus_df = (
        read_table(spark, awkward_dir, "headlines")
        .dropna()
        .selectExpr("*", "'train' AS split")
    )
    with TrainingSet(
        encoder.inputs(assign_split_positions(corpus_df, order_by_id("row_no"))),
        None,
        batch_size=4,
        replicas=2,
    ) as data:
        initial_model = Model.zeros(data.labels, 32).extended(encoder.weights)
        rules = [descent.UpdateRule(0.01)]
        # Train on other batches first so that embedding rows no replica touches have nonzero momentum.
        (warm_model,) = descent.update(
            data, range(4, 7), [initial_model], rules
        ).states[6]
        (actual,) = descent.update(data, range(1, 4), [warm_model], rules).states[3]
        rows = data.examples().orderBy("row_no").collect()
    examples = [
        {"label_id": data.labels.index(row.label), "inputs": row.inputs} for row in rows
    ]
    replicas = [warm_model, warm_model]
    for offset in (8, 9, 16, 17, 24, 25):
        replica, batch = replicas[offset % 2], pa.RecordBatch.from_pylist(
            examples[offset : offset + 8 : 2]
        )
        grad_sums = objective.gradient_sums(
            replica.weights, np.ones(len(replica.labels)), objective.Examples.of(batch)
        )
        replicas[offset % 2] = replica.updated(grad_sums.mean(replica.weights), 0.01)
    assert not np.array_equal(actual.weights["embedding"], encoder.weights["embedding"])
    for attr in ("weights", "m", "v"):
        for name, tensor in getattr(actual, attr).items():
            np.testing.assert_allclose(
                tensor,
                np.mean([getattr(replica, attr)[name] for replica in replicas], 0),
                atol=1e-12,
            )


def test_replica_returns_only_embedding_rows_for_its_tokens(encoder):
    large_embedding = {"embedding": np.random.default_rng(0).normal(size=(100_000, 32))}
    model = Model.zeros(LABELS, 32).extended(encoder.weights | large_embedding)
    batches = [
        pa.record_batch({"label_id": [0], "inputs": [inputs]})
        for inputs in ([4, 99_999, 7, 2], [4, 7, 0, 2])
    ]
    result = averaging.train_replica(
        model, 0.01, np.ones(3), list(map(objective.Examples.of, batches))
    )
    assert result.rows.tolist() == [0, 2, 4, 7, 99_999] and result.tensors[
        "embedding"
    ].shape == (5, 3 * 32 + 1)


def test_estimator_trains_with_replicas(spark):
    train = generate_examples(3 * 2 * 16, 5)
    rows = [(row_no, *row) for row_no, row in enumerate(train)]
    train_df = frame(spark, "row_no bigint, label string, features array<double>", rows)
    model = HeadTrainer(
        shuffle=False, epochs=1, rate=0.003, replicas=2, averageEvery=2
    ).fit(train_df)
    head, _ = train_reference(
        train, [], replace(SETTINGS, epochs=1, replicas=2, average_every=2)
    )
    expected = [(row_no, *head.predict(features)[:2]) for row_no, _, features in rows]
    assert_rows_equal(
        model.transform(train_df).select("row_no", "predicted", "prob"), expected
    )


@pytest.mark.parametrize(
    "options",
    [{"replicas": 0}, {"average_every": 0}, {"workers": 2}, {"batches_per_epoch": 2}],
)
def test_rejects_invalid_replica_settings(spark, options):
    with pytest.raises(ValueError, match="replicas"):
        make_training_set(spark, [], **{"replicas": 2} | options)


def test_replicas_are_pre_aggregated_within_each_task(spark, monkeypatch):
    def add_up_spy(partial_sums, *args):
        partial_sum_counts.append(partial_sums.count())
        return tasks.add_up(partial_sums, *args)

    partial_sum_counts = []
    train = generate_examples(2 * 21 * 16, 6)
    settings = replace(SETTINGS, replicas=21, epochs=1)
    monkeypatch.setattr(averaging, "add_up", add_up_spy)
    with make_replicated_training_set(spark, train, [], settings) as data:
        (model,) = descent.sweep_hyperparameters(
            data, Model.zeros(LABELS, 32), [descent.UpdateRule(settings.rate)], epochs=1
        )
    assert partial_sum_counts == [spark.sparkContext.defaultParallelism]
    np.testing.assert_allclose(
        model.head, train_reference(train, [], settings)[0].weights, atol=1e-12
    )
