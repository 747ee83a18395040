"""Resumable training loop with periodic evaluation and a checkpoint whenever accuracy improves.

Multiple runs can share a model folder, which has this layout:

    checkpoints/<run id>/<model>_Accuracy_<percent>_step_<step>.pt   one checkpoint per improvement
    final/<run id>/<model>_step_<step>.pt                            each run's final state
    log/                                                             loss and accuracy by run and step
"""

import hashlib
import posixpath
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from topicmill.functions.naming import format_checkpoint_name
from topicmill.model import Model
from topicmill.operators import descent
from topicmill.operators.batching import BATCH_SIZE
from topicmill.operators.history import LOSS_WINDOW
from topicmill.operators.training_set import AVERAGE_EVERY, TrainingSet
from topicmill.plans.reporting import log_metrics
from topicmill.sources.checkpoints import Checkpoint, CheckpointFolder
from topicmill.sources.training_log import TrainingLog


@dataclass(frozen=True)
class TrainSettings:
    """Hyperparameters, evaluation schedule and parallelism settings for a training run.

    Updates are sequential, so small batches underutilize a cluster. The defaults suit small batches; for a large
    corpus, set ``batches_per_epoch``, which overrides ``batch_size``, and adjust the learning rate to match.
    ``evaluate_every`` is the evaluation interval in steps; ``None`` disables periodic evaluation. Within an epoch,
    the mean loss of every ``loss_window`` batches is logged as ``window_loss``.

    By default, consecutive small batches run in a single task, and each large batch runs as its own Spark job.
    ``workers`` sets the number of barrier tasks that split each batch and keep the model in memory between updates.
    Each synchronization takes Spark a second, so this only helps if shipping the model with a job takes longer.
    Barrier stages do not support dynamic allocation.

    ``replicas`` sets the number of tasks that each train their own copy of the model on ``batch_size`` rows per step.
    The copies are averaged at least every ``average_every`` steps, before each evaluation and at the end of an epoch.
    """

    model_name: str = "topics"
    batch_size: int = BATCH_SIZE
    batches_per_epoch: int | None = None
    epochs: int = descent.EPOCHS
    rate: float = descent.LEARNING_RATE
    class_weighted: bool = False
    evaluate_every: int | None = 100
    evaluate_at_end: bool = True
    evaluate_each_epoch: bool = False
    loss_window: int = LOSS_WINDOW
    workers: int | None = None
    replicas: int | None = None
    average_every: int = AVERAGE_EVERY

    def evaluates(self, step: int, is_epoch_end: bool, is_run_end: bool) -> bool:
        """Return whether the model should be evaluated after ``step``."""
        is_periodic_step = (
            bool(self.evaluate_every) and step > 0 and step % self.evaluate_every == 0
        )
        return (
            is_periodic_step
            or (self.evaluate_each_epoch and is_epoch_end)
            or (self.evaluate_at_end and is_run_end)
        )


@dataclass(frozen=True)
class RunResult:
    """A run's most accurate saved model, final model and log. If nothing was evaluated, ``best`` is the final model."""

    best: Model
    final: Model
    log: DataFrame


def _run_id(dataset: TrainingSet, initial_model: Model, settings: TrainSettings) -> int:
    """Hash the examples, settings and initial model into a run id that is stable across restarts."""
    run_key = (
        dataset.fingerprint,
        settings,
        initial_model.encoder,
        initial_model.labels,
        initial_model.step,
        initial_model.updates,
        list(initial_model.weights),
    )
    digest = hashlib.sha256(repr(run_key).encode())
    # Skip an untrained model's tensors: they are determined by the examples and encoder, but only up to rounding.
    for tensors in (
        (initial_model.weights, initial_model.m, initial_model.v)
        if initial_model.updates
        else ()
    ):
        for tensor in tensors.values():
            digest.update(tensor.tobytes())
    return int.from_bytes(digest.digest()[:7])


class _JobProgress(NamedTuple):
    """Results of one Spark job: the loss per step, the model and accuracy per evaluated step, and the latest model."""

    losses: dict[int, float | None]
    evaluations: dict[int, tuple[Model, float | None]]
    model: Model


def _run_remaining_steps(
    dataset: TrainingSet, model: Model, settings: TrainSettings, steps: range
) -> Iterator[_JobProgress]:
    """Run the steps the model has not completed yet. Each job's model snapshots are evaluated in a single pass."""
    rule = descent.UpdateRule(settings.rate, settings.class_weighted)
    for epoch_start in steps[:: dataset.batches or 1]:

        def should_evaluate(batch_no: int, epoch_start: int = epoch_start) -> bool:
            return settings.evaluates(
                epoch_start + batch_no,
                batch_no == dataset.batches - 1,
                epoch_start + batch_no == steps[-1],
            )

        for losses, snapshots in descent.train_epoch(
            dataset, [model], [rule], model.step + 1 - epoch_start, should_evaluate
        ):
            eval_models = [
                snapshot
                for batch_no, (snapshot,) in snapshots.items()
                if should_evaluate(batch_no)
            ]
            accuracies = descent.compute_test_accuracies(dataset, eval_models)
            (model,) = snapshots[max(snapshots)]
            yield _JobProgress(
                {epoch_start + batch_no: loss for batch_no, (loss,) in losses.items()},
                {
                    snapshot.step: (snapshot, accuracy)
                    for snapshot, accuracy in zip(eval_models, accuracies)
                },
                model,
            )


def run_training(
    dataset: TrainingSet, initial_model: Model, settings: TrainSettings, folder: str
) -> RunResult:
    """Train from ``initial_model``, or resume from this run's latest checkpoint if it was interrupted.

    A previously trained ``initial_model`` is evaluated first as a baseline, and best-model checkpoints
    are saved only when they exceed its accuracy.
    """
    run_id = _run_id(dataset, initial_model.require_step(), settings)
    checkpoints = CheckpointFolder(
        dataset.spark, posixpath.join(folder, "checkpoints", str(run_id))
    )
    final_checkpoints = CheckpointFolder(
        dataset.spark, posixpath.join(folder, "final", str(run_id))
    )
    log = TrainingLog(dataset.spark, posixpath.join(folder, "log"), run_id)
    last_step = initial_model.step + settings.epochs * dataset.batches
    final_name = f"{settings.model_name}_step_{last_step}.pt"

    best_model, best_accuracy = initial_model, None
    recent_losses = deque(maxlen=settings.loss_window)
    if latest_checkpoint := checkpoints.latest_of_run(run_id):
        best_model = latest_checkpoint.model
        best_accuracy = latest_checkpoint.accuracy
        recent_losses.extend(log.losses_up_to(best_model.step, settings.loss_window))
        log_metrics("continuing", checkpoint=latest_checkpoint.name)
    elif initial_model.step >= 0:
        (best_accuracy,) = descent.compute_test_accuracies(dataset, [initial_model])
        log.add(initial_model.step, evaluated=True, accuracy=best_accuracy)
        log_metrics("starting point", step=initial_model.step, accuracy=best_accuracy)
    model = (
        final_checkpoints.load(final_name).model
        if final_checkpoints.names()
        else best_model
    )

    best_name = None
    for losses, evaluations, latest_model in _run_remaining_steps(
        dataset, model, settings, range(initial_model.step + 1, last_step + 1)
    ):
        for step, loss in losses.items():
            epoch, batch_no = divmod(step - initial_model.step - 1, dataset.batches)
            metrics = {"epoch": epoch, "batch_no": batch_no, "loss": loss}
            recent_losses.append(loss)
            if loss is not None and (batch_no + 1) % settings.loss_window == 0:
                metrics["window_loss"] = fmean(recent_losses)
                log_metrics("training", **metrics)

            eval_model, accuracy = evaluations.get(step, (None, None))
            improved = accuracy is not None and (
                best_accuracy is None or accuracy > best_accuracy
            )
            # Log before checkpointing, so the log is complete up to any checkpoint a restart may resume from.
            log.add(step, step in evaluations, improved, accuracy=accuracy, **metrics)
            if eval_model:
                log_metrics(
                    "evaluation", step=step, accuracy=accuracy, improved=improved
                )
            if improved:
                best_name = format_checkpoint_name(settings.model_name, accuracy, step)
                best_accuracy = accuracy
                if not checkpoints.save(
                    Checkpoint(best_name, eval_model, accuracy, run_id)
                ):
                    raise FileExistsError(
                        f"another process runs the same training in {checkpoints.path}"
                    )
        model = latest_model
        # Always flush after a multi-update job: on resume, it may start past its last evaluation.
        if evaluations or dataset.batches_per_part > 1:
            log.flush(model.step)

    log.flush(last_step)
    final_checkpoints.save(Checkpoint(final_name, model, run_id=run_id))
    log_metrics(
        "trained",
        run_id=run_id,
        best_accuracy=best_accuracy,
        final_model=final_checkpoints.path_of(final_name),
    )
    if best_name:
        best_model = checkpoints.load(best_name).model
    return RunResult(model if best_accuracy is None else best_model, model, log.read())
