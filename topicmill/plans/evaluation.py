"""Evaluate a saved model on labelled texts."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.model import Model
from topicmill.operators import labels, metrics, sampling
from topicmill.operators.batching import BATCH_SIZE, in_full_batches
from topicmill.operators.encoder import AnyEncoder
from topicmill.operators.scoring import classify
from topicmill.plans.preparation import (
    SplitSettings,
    filter_eligible_rows,
    split_rows_and_keys,
)
from topicmill.plans.reporting import observe_counts, save_report
from topicmill.sources import csv_files
from topicmill.storage import materialize


def write_bad_cases(
    predictions: DataFrame, output: str, batch_size: int | None = None
) -> DataFrame:
    """Write an accuracy report, save misclassified rows as CSV to ``bad_cases``, and return the saved rows."""
    results = predictions.select("predicted", "label", "text", "prob")
    observed_df, observation = observe_counts(
        results, rows="true", hits="predicted = label"
    )
    bad_cases_df = csv_files.write_bad_cases(
        metrics.bad_cases(observed_df), posixpath.join(output, "bad_cases")
    )
    n_rows = observation.get["rows"]
    n_correct = observation.get["hits"]
    report = {
        "scored_rows": n_rows,
        "bad_cases": n_rows - n_correct,
        "accuracy": n_correct / n_rows * 100 if n_rows else None,
    }
    if batch_size:
        report["batches"] = n_rows // batch_size
    save_report(predictions.sparkSession, output, **report)
    return bad_cases_df


def evaluate_checkpoint(
    corpus: DataFrame,
    ids: Sequence[str],
    encoder: AnyEncoder,
    model: Model,
    output: str,
    splitting: SplitSettings = SplitSettings(),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Score the full batches of the held-out test split and write the misclassified rows.

    Returns the ids, ``label``, ``split`` and ``scored`` for every row in either split; scored rows also have
    ``predicted``, ``prob`` and ``hit``. Texts are scanned once for filtering and once for scoring.
    """
    encoder = encoder.for_model(model)
    split_df, keys_df = split_rows_and_keys(
        filter_eligible_rows(corpus, splitting), ids, splitting
    )
    is_test = F.col("split") == "test"
    is_scored = is_test & in_full_batches(
        keys_df.filter(is_test), splitting.batch_order(ids), batch_size
    )
    predictions = classify(split_df.filter(is_scored), encoder, model).select(
        *keys_df.columns, "text", "predicted", "prob"
    )
    scored_df = materialize(predictions)
    write_bad_cases(scored_df, output, batch_size)
    result_cols = (
        F.lit(True).alias("scored"),
        "predicted",
        "prob",
        F.expr("predicted = label AS hit"),
    )
    unscored_df = keys_df.filter(~is_scored).withColumn("scored", F.lit(False))
    return scored_df.select(*keys_df.columns, *result_cols).unionByName(
        unscored_df, allowMissingColumns=True
    )


def estimate_accuracy(
    corpus: DataFrame,
    ids: Sequence[str],
    encoder: AnyEncoder,
    model: Model,
    downsample_factor: int = 10,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Estimate per-label accuracy from a stratified random sample. Only the sampled texts are encoded."""
    sample_df = sampling.stratified_sample(
        labels.filter_valid_rows(corpus), ids, downsample_factor, seed
    )
    accuracy_df = metrics.accuracy(
        classify(sample_df, encoder, model), "label", "class_size"
    )
    return accuracy_df.selectExpr(
        "label", "class_size AS n_rows", "n_rows AS n_sampled", "hits", "accuracy"
    )
