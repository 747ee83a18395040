"""Model evaluation metrics, computed from predictions with the true ``label``, ``predicted`` and ``prob``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.vectors import argmax
from topicmill.model import Model
from topicmill.operators.batching import BATCH_SIZE, assign_batches
from topicmill.operators.labels import build_dictionary, count_labels
from topicmill.operators.ranking import SortOrder
from topicmill.operators.scoring import (
    head_logits,
    filter_known_labels,
    label_name,
    with_loss,
)
from topicmill.operators.summaries import join_summary
from topicmill.storage import materialize

PROBABILITY_DECIMALS = 4
_ACCURACY_SQL = "try_divide(hits, n_rows) * 100 AS accuracy"


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``hits``, ``misses`` and percent ``accuracy`` (null if empty), per group or overall."""
    counts = F.expr("count(*) AS n_rows"), F.expr("count_if(predicted = label) AS hits")
    return (
        predictions.groupBy(*group_cols)
        .agg(*counts)
        .selectExpr("*", "n_rows - hits AS misses", _ACCURACY_SQL)
    )


def compare_checkpoints(examples: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Compute each checkpoint's accuracy in one pass and flag the ``best``, breaking ties by lowest id."""
    scored = examples.withColumns(
        {f"logits{i}": head_logits(model) for i, model in enumerate(models.values())}
    )
    results = [
        F.struct(
            F.lit(checkpoint_id).cast("bigint").alias("checkpoint_id"),
            F.lit(model.step).cast("bigint").alias("step"),
            F.expr("count(*) AS n_rows"),
            F.count_if(
                label_name(model.labels, argmax(F.col(f"logits{i}"))) == F.col("label")
            ).alias("hits"),
        )
        for i, (checkpoint_id, model) in enumerate(models.items())
    ]
    best_id = "array_min(transform(results, result -> struct(-result.hits, result.checkpoint_id AS id))).id AS winner"
    return (
        scored.agg(F.array(results).alias("results"))
        .selectExpr("inline(results)", best_id)
        .selectExpr(
            "* EXCEPT (winner)", _ACCURACY_SQL, "checkpoint_id = winner AS best"
        )
    )


def bad_cases(predictions: DataFrame) -> DataFrame:
    """Return misclassified rows, with ``label`` renamed to ``target`` and the predicted label's ``prob`` rounded."""
    misclassified = predictions.filter("predicted != label").withColumnRenamed(
        "label", "target"
    )
    return misclassified.withColumn("prob", F.round("prob", PROBABILITY_DECIMALS))


def top_confident_errors(
    misclassified: DataFrame, tie_break_col: str, per_target: int
) -> DataFrame:
    """Return each target's top ``per_target`` errors by ``prob``, with their 1-based rank as ``place``.

    Spark applies the per-target limit within each task before the shuffle.
    """
    window = Window.partitionBy("target").orderBy(F.desc("prob"), tie_break_col)
    return misclassified.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= per_target
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute the row count, share of the target and mean probability for each ``target`` and ``predicted`` pair."""
    return (
        predictions.groupBy(F.expr("label AS target"), "predicted")
        .agg(F.expr("count(*) AS n_rows"), F.expr("avg(prob) AS mean_prob"))
        .selectExpr(
            "* EXCEPT (mean_prob)",
            "n_rows / sum(n_rows) OVER (PARTITION BY target) AS share",
            "mean_prob",
        )
    )


def per_label_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute precision, recall and F1 for every target or predicted label, per group or overall."""
    pair_counts = predictions.groupBy(*group_cols, "label", "predicted").agg(
        F.expr("count(*) AS n")
    )
    unpivot_sql = (
        "stack(2, label, n, 0L, if(label = predicted, n, 0L), predicted, 0L, n, 0L)"
    )
    return (
        pair_counts.selectExpr(
            *group_cols, f"{unpivot_sql} AS (label, n_target, n_predicted, hits)"
        )
        .groupBy(*group_cols, "label")
        .agg(*(F.sum(name).alias(name) for name in ("n_target", "n_predicted", "hits")))
        .selectExpr(
            "*",
            "try_divide(hits, n_predicted) AS precision",
            "try_divide(hits, n_target) AS recall",
            "2 * hits / (n_target + n_predicted) AS f1",
        )
    )


def calibration(predictions: DataFrame, *group_cols: str, bands: int = 10) -> DataFrame:
    """Measure the calibration of ``prob`` over ``bands`` equal-width bins, per group or overall.

    Each bin starts at its ``min_prob``, the last includes 1, and empty bins are omitted. Alongside ``n_rows``,
    ``mean_prob`` and ``accuracy``, each bin reports the result of using ``min_prob`` as a confidence threshold:
    the ``accepted_share`` of the rows and their ``accepted_accuracy``. Accuracies are percentages.
    """
    if bands < 1:
        raise ValueError("the number of bands must be positive")
    window = Window.partitionBy(*group_cols)
    cumulative = {
        name: F.sum(name).over(window.orderBy(F.desc("min_prob")))
        for name in ("n_rows", "hits")
    }
    return (
        predictions.groupBy(
            *group_cols,
            F.expr(
                f"least(floor(prob * {bands:d}), {bands - 1}) / {bands} AS min_prob"
            ),
        )
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n_rows",
                    "count_if(predicted = label) AS hits",
                    "avg(prob) AS mean_prob",
                ),
            )
        )
        .selectExpr("*", _ACCURACY_SQL)
        .withColumn(
            "accepted_share", cumulative["n_rows"] / F.sum("n_rows").over(window)
        )
        .withColumn(
            "accepted_accuracy", cumulative["hits"] / cumulative["n_rows"] * 100
        )
        .drop("hits")
    )


def compare_with_assigned_labels(predictions: DataFrame) -> DataFrame:
    """Count, per label, how often the model and the ``assigned_label`` are correct, and how often only one is."""
    matches = predictions.selectExpr(
        "label", "assigned_label <=> label AS assigned", "predicted = label AS model"
    )
    return matches.groupBy("label").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(assigned) AS assigned_hits"),
        F.expr("count_if(model) AS model_hits"),
        F.expr("count_if(model AND NOT assigned) AS repaired"),
        F.expr("count_if(assigned AND NOT model) AS broken"),
    )


def batch_losses(
    examples: DataFrame,
    model: Model,
    group_cols: Sequence[str],
    order: SortOrder,
    batch_size: int = BATCH_SIZE,
    class_weighted: bool = False,
) -> DataFrame:
    """Compute ``weight_sum`` and mean cross-entropy ``loss`` for each full batch of examples with a known label.

    With ``class_weighted``, class weights are computed from those examples; otherwise every weight is 1.
    """
    # Ordering takes several passes, so materialize the losses to avoid reading and shuffling the features.
    losses = materialize(with_loss(filter_known_labels(examples, model.labels), model))
    batched = assign_batches(losses, group_cols, order, batch_size).filter(
        "batch_no IS NOT NULL"
    )
    if class_weighted:
        batched = join_summary(batched, build_dictionary(count_labels(losses)), "label")
    else:
        batched = batched.withColumn("weight", F.lit(1.0))
    return batched.groupBy(*group_cols, "batch_no").agg(
        F.expr("sum(weight) AS weight_sum"),
        F.expr("sum(weight * loss) / sum(weight) AS loss"),
    )
