"""Tests for running many training steps in one Spark job and for the sparse gradients that tasks exchange."""

import pickle
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.frames import frame
from topicmill import learner
from topicmill.kernels import objective
from topicmill.model import Model
from topicmill.operators import descent, tasks, training_set
from topicmill.operators.ranking import order_by_id
from topicmill.operators.training_set import TrainingSet
from topicmill.plans.training_run import TrainSettings, run_training
from topicmill.sources.tables import read_table

LABELS = ["a", "b", "c"]
ORDER = order_by_id("example_id")


def generate_examples(count: int, seed: int) -> list[tuple[str, np.ndarray]]:
    rng = np.random.default_rng(seed)
    return [
        (LABELS[label_id], rng.normal(0.2 * label_id, 1, 32))
        for label_id in rng.integers(3, size=count)
    ]


def make_training_set(
    spark, train: list, held_out: list = (), **options
) -> TrainingSet:
    splits = [("train", *row) for row in train] + [("test", *row) for row in held_out]
    rows = [(7 * i, *row) for i, row in enumerate(splits)]
    examples = frame(
        spark,
        "example_id bigint, split string, label string, inputs array<double>",
        rows,
    )
    return TrainingSet(examples, ORDER, LABELS, **options)


def train_serial_reference(
    train: list, held_out: list, settings: TrainSettings
) -> tuple[brute_force.Head, list[tuple]]:
    head, log = brute_force.Head(LABELS), []
    batches = [
        train[start : start + 16] for start in range(0, len(train) - 15, 16)
    ] * settings.epochs
    for step, batch in enumerate(batches):
        loss = head.loss(batch)
        head.update(batch, settings.rate)
        is_eval_step = (step and step % settings.evaluate_every == 0) or step == len(
            batches
        ) - 1
        log.append((step, loss, head.accuracy(held_out) if is_eval_step else None))
    return head, log


def test_652_training_steps_run_in_few_jobs_and_match_serial_training(spark, tmp_path):
    train = generate_examples(652 * 16 + 5, 1)
    held_out = generate_examples(100, 2)
    settings = TrainSettings(epochs=1)
    with make_training_set(spark, train, held_out) as dataset:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", tmp_path.name)
        result = run_training(dataset, Model.zeros(LABELS, 32), settings, str(tmp_path))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        2
        <= len(spark.sparkContext.statusTracker().getJobIdsForGroup(tmp_path.name))
        <= 6
    )
    head, log = train_serial_reference(train, held_out, settings)
    assert_rows_equal(result.log.select("step", "loss", "accuracy"), log)
    np.testing.assert_allclose(result.final.head, head.weights, atol=1e-12)
    assert result.final.updates == 652


@pytest.mark.parametrize("workers", [None, 3])
def test_job_is_retried_when_worker_fails_between_updates(
    spark, tmp_path, monkeypatch, workers
):
    batch_sizes = []
    gradient_sums = objective.gradient_sums

    def fail_once(weights, class_weights, examples):
        batch_sizes.append(len(examples.targets))
        if (
            len(batch_sizes) == 2
            and TaskContext.get().partitionId() == 0
            and not (tmp_path / "failed").exists()
        ):
            (tmp_path / "failed").write_text(str(batch_sizes[0]))
            raise OSError("an executor loss, made up for the test")
        return gradient_sums(weights, class_weights, examples)

    monkeypatch.setattr(learner, "gradient_sums", fail_once)
    train = generate_examples(3 * 16, 5)
    settings = TrainSettings(epochs=1, rate=0.01)
    with make_training_set(spark, train, workers=workers) as dataset:
        result = descent.update(
            dataset,
            range(3),
            [Model.zeros(LABELS, 32)],
            [descent.UpdateRule(settings.rate)],
        )
    head, log = train_serial_reference(train, [], settings)
    assert (tmp_path / "failed").read_text() == ("6" if workers else "16")
    assert [loss for (loss,) in result.losses.values()] == pytest.approx(
        [loss for _, loss, _ in log]
    )
    np.testing.assert_allclose(result.states[2][0].head, head.weights, atol=1e-12)


def test_sparse_gradient_contains_only_referenced_embedding_rows(encoder):
    rng = np.random.default_rng(0)
    weights = encoder.weights | {
        "embedding": rng.normal(size=(100_000, 32)),
        "head": rng.normal(size=(2, 33)),
    }

    def compute_grad(*inputs: list[int]) -> objective.Gradient:
        batch = pa.record_batch({"label_id": [0] * len(inputs), "inputs": inputs})
        return objective.gradient_sums(
            weights, np.ones(2), objective.Examples.of(batch)
        )

    left = compute_grad([4, 99_999, 7, 7, 2])
    right = compute_grad([4, 7, 0, 2])
    combined = compute_grad([4, 99_999, 7, 7, 2], [4, 7, 0, 2])
    assert (
        sorted(left.rows) == [2, 4, 7, 99_999]
        and len(pickle.dumps(tuple(left))) < weights["embedding"].nbytes / 100
    )
    assert left.plus(right).rows.tolist() == [0, 2, 4, 7, 99_999]
    for name, expected in combined.mean(weights).items():
        np.testing.assert_allclose(
            left.plus(right).mean(weights)[name], expected, atol=1e-12
        )


def test_full_finetuning_matches_across_single_task_barrier_stage_and_tree_aggregation(
    spark, awkward_dir, encoder, monkeypatch
):
    monkeypatch.setattr(tasks, "MAX_FAN_IN", 2)
    corpus = (
        read_table(spark, awkward_dir, "headlines")
        .dropna()
        .selectExpr("*", "'train' AS split")
    )
    examples = encoder.inputs(
        training_set.assign_split_positions(corpus, order_by_id("row_no")).repartition(
            4
        )
    )
    models = []
    for options, n_tasks in (({}, 1), ({"workers": 2}, 1), ({"rows_per_task": 10}, 4)):
        with TrainingSet(examples, None, batches_per_epoch=2, **options) as dataset:
            initial_model = Model.zeros(dataset.labels, 32).extended(encoder.weights)
            # Increase the second moments so Adam does not amplify rounding errors in near-zero gradients.
            stabilized_model = replace(
                initial_model,
                v={name: tensor + 1e-6 for name, tensor in initial_model.v.items()},
            )
            models += descent.sweep_hyperparameters(
                dataset, stabilized_model, [descent.UpdateRule(0.01)], epochs=1
            )
            assert dataset.blocks(0)[1] == n_tasks
    assert not np.array_equal(
        models[0].weights["embedding"], encoder.weights["embedding"]
    )
    for model in models[1:]:
        for name, tensor in model.weights.items():
            np.testing.assert_allclose(tensor, models[0].weights[name], atol=1e-12)


def test_weighted_head_training_avoids_per_batch_calls_and_matches_stepwise_updates(
    spark, monkeypatch
):
    train = generate_examples(300 * 16, 6)
    rules = [descent.UpdateRule(0.01), descent.UpdateRule(0.002, True)]
    monkeypatch.setattr(training_set, "MAX_ROWS_PER_WORKER", 40 * 16)
    monkeypatch.setattr(learner, "gradient_sums", None)
    with make_training_set(spark, train, width=32) as dataset:
        result = descent.update(
            dataset, range(2, 300), [Model.zeros(LABELS, 32)] * 2, rules, kept={0, 9}
        )
    assert dataset.batches_per_part == 300 and sorted(result.states) == [9, 299]
    for rule_idx, (rule, class_weights) in enumerate(
        zip(rules, (np.ones(3), dataset.class_weights))
    ):
        model = Model.zeros(LABELS, 32)
        for batch_no in range(2, 300):
            batch_labels, inputs = zip(*train[16 * batch_no : 16 * batch_no + 16])
            batch = objective.Examples(
                np.searchsorted(LABELS, batch_labels),
                np.ravel(inputs),
                32 * np.arange(17),
            )
            gradient = objective.gradient_sums(model.weights, class_weights, batch)
            model = model.updated(gradient.mean(model.weights), rule.rate)
            assert result.losses[batch_no][rule_idx] == pytest.approx(
                gradient.mean_loss, abs=1e-12
            )
        actual = result.states[299][rule_idx]
        assert (actual.step, actual.updates) == (model.step, model.updates)
        np.testing.assert_allclose(
            learner.get_tensor_state(actual, "head"),
            learner.get_tensor_state(model, "head"),
            atol=1e-12,
        )


def test_blocks_are_concatenated_in_chunks_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(training_set, "_MEASURED_ROWS", 500)
    examples = pa.record_batch(
        {"label_id": np.arange(30_100), "inputs": [[0.5] * 32] * 30_100}
    )
    blocks = [
        training_set._serialize_batch(examples[start : start + 700])
        for start in range(0, len(examples), 700)
    ]
    block_batch = pa.record_batch({"block": blocks})
    targets = []
    baseline_bytes = pa.total_allocated_bytes()
    for chunk in training_set.portions_of(block_batch):
        assert (
            len(chunk.targets) <= 500
            and pa.total_allocated_bytes() - baseline_bytes < block_batch.nbytes / 10
        )
        targets += chunk.targets.tolist()
    assert targets == list(range(30_100))
