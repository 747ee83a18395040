"""Queries that train heads on stored features and classifiers on the corpus."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from topicmill.kernels.objective import EMBEDDING, HEAD
from topicmill.model import build_head_table
from topicmill.operators import descent, labels
from topicmill.plans import training
from topicmill.plans import workbooks_to_model as end_to_end
from topicmill.plans.cross_validation import cross_validate
from topicmill.plans.preparation import SplitSettings
from topicmill.plans.training_run import RunResult, TrainSettings
from topicmill.queries.inputs import (
    EXAMPLE_ORDER,
    HEADLINE_IDS,
    STATE_WIDTH,
    load_classifier,
    load_latest_head,
    load_tuned_classifier,
    load_stored_examples,
    load_valid_headlines,
)
from topicmill.queries.labels import NEIGHBOURING_LABELS
from topicmill.queries.scoring import IS_NEWEST_SQL, NEWEST_SCORES_SQL
from topicmill.sources.pretrained import load_encoder, load_tokenizer
from topicmill.sources.tables import read_table
from topicmill.storage import new_work_path

# Batch size is a fraction of the dataset, so the number of updates is independent of dataset size.
FROM_ZERO = TrainSettings(
    batches_per_epoch=4, rate=0.05, evaluate_every=None, evaluate_at_end=False
)
IN_LOCKSTEP = replace(FROM_ZERO, epochs=1, workers=4)
RESUMED = TrainSettings(batches_per_epoch=10, evaluate_at_end=False)
RESUMED_FINE_TUNING = TrainSettings(batches_per_epoch=12, evaluate_at_end=False)

# Eleven batches fill a loss window in every epoch and extend the run past its evaluation at step 100.
FROZEN_ENCODER = TrainSettings(batches_per_epoch=11, rate=0.003)
FINE_TUNING = TrainSettings(batches_per_epoch=11, rate=0.001, evaluate_every=20)

# Replicas use a fixed batch size of 16. The replica count scales with the data, which bounds the number of steps.
REPLICATED_HEAD = TrainSettings(
    epochs=2, rate=0.02, evaluate_every=None, evaluate_at_end=False
)
REPLICATED_FINE_TUNING = TrainSettings(
    epochs=2, rate=0.001, evaluate_every=None, evaluate_each_epoch=True
)
MIN_REPLICAS, ROWS_PER_REPLICA = 4, 12_500

CANDIDATE_RATES = ("0.00002", "0.002", "0.05")
ROWS_PER_RARE_ROW = 200

_OUTCOME = ("label", "split", "predicted", "prob")


def gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-batch training gradient and the latest head's moments and weights after applying it once."""
    model = load_latest_head(spark, data_dir)
    gradient = descent.head_gradient(
        load_stored_examples(spark, data_dir).filter("split = 'train'"), model
    )
    updated = model.updated(gradient, descent.LEARNING_RATE)
    return build_head_table(
        spark,
        updated.labels,
        gradient=gradient[HEAD],
        m=updated.m[HEAD],
        v=updated.v[HEAD],
        weight=updated.head,
    )


GRADIENT_STEP_SQL = f"""
WITH errors AS (
    SELECT features || [1] AS inputs, target_id, unnest(range(len(probs))) AS k, unnest(probs) AS p
    FROM ({NEWEST_SCORES_SQL}) WHERE split = 'train' AND target_id IS NOT NULL
),
means AS (
    SELECT k, pos, avg(error * x) AS g
    FROM (SELECT k, p - (k = target_id)::INT AS error, unnest(range(33)) AS pos, unnest(inputs) AS x FROM errors)
    GROUP BY ALL
),
old AS (
    SELECT k, labels[k + 1] AS label, optimizer.updates + 1 AS t, unnest(range(33)) AS pos,
           unnest(weight[k + 1] || [bias[k + 1]])::DOUBLE AS old_weight,
           unnest(optimizer.m[k + 1])::DOUBLE AS old_m, unnest(optimizer.v[k + 1])::DOUBLE AS old_v
    FROM (SELECT *, unnest(range(len(labels))) AS k FROM head_checkpoints WHERE {IS_NEWEST_SQL})
)
SELECT label, pos::INT AS pos, coalesce(g, 0) AS gradient,
       0.9 * old_m + 0.1 * gradient AS m, 0.999 * old_v + 0.001 * gradient * gradient AS v,
       old_weight - 2e-5 * sqrt(1 - pow(0.999, t)) / (1 - pow(0.9, t)) * m / (sqrt(v) + 1e-8) AS weight
FROM old LEFT JOIN means USING (k, pos)
"""


def _train_from_scratch(
    spark: SparkSession, data_dir: str, settings: TrainSettings
) -> RunResult:
    examples = load_stored_examples(spark, data_dir)
    return training.train_head(
        examples, EXAMPLE_ORDER, STATE_WIDTH, new_work_path(spark, "model"), settings
    )


def fit_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a head from scratch on the stored features for ten epochs of four batches and return its weights."""
    model = _train_from_scratch(spark, data_dir, FROM_ZERO).final
    return build_head_table(spark, model.labels, weight=model.head)


def fit_with_barrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights after one epoch of ``fit_minibatch``, splitting each batch across four barrier tasks."""
    model = _train_from_scratch(spark, data_dir, IN_LOCKSTEP).final
    return build_head_table(spark, model.labels, weight=model.head)


def _with_replicas(settings: TrainSettings, rows: DataFrame) -> TrainSettings:
    return replace(
        settings, replicas=max(MIN_REPLICAS, rows.count() // ROWS_PER_REPLICA)
    )


def fit_with_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of a head trained from scratch with batch size 16, averaging replicas every 100 steps."""
    settings = _with_replicas(
        REPLICATED_HEAD, read_table(spark, data_dir, "hidden_states")
    )
    model = _train_from_scratch(spark, data_dir, settings).final
    return build_head_table(spark, model.labels, weight=model.head)


def fit_keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ``fit_minibatch`` every five steps and report whether the accuracy triggered a checkpoint."""
    log = _train_from_scratch(spark, data_dir, replace(FROM_ZERO, evaluate_every=5)).log
    return log.filter("evaluated").select("step", "epoch", "loss", "accuracy", "saved")


def learning_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss and accuracy of ``fit_minibatch`` at three learning rates, with and without class weights."""
    trials = list(product(CANDIDATE_RATES, (False, True)))
    rules = [descent.UpdateRule(float(rate), weighted) for rate, weighted in trials]
    results = training.compare_update_rules(
        load_stored_examples(spark, data_dir),
        EXAMPLE_ORDER,
        STATE_WIDTH,
        rules,
        FROM_ZERO,
    )
    columns = {
        "rate": pa.string(),
        "weighted": pa.bool_(),
        "train_loss": pa.float64(),
        "accuracy": pa.float64(),
    }
    return spark.createDataFrame(
        pa.table([*zip(*trials), *zip(*results)], schema=pa.schema(columns))
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and evaluate the latest head, train it for 100 more updates, and return loss and accuracy per step."""
    examples = load_stored_examples(spark, data_dir)
    initial_model = load_latest_head(spark, data_dir)
    result = training.resume_head(
        examples, EXAMPLE_ORDER, initial_model, new_work_path(spark, "model"), RESUMED
    )
    return result.log.select("step", "loss", "accuracy")


def train_on_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest head's weights and weight deltas after ten more updates on the reviewed headlines."""
    encoder, initial_model = load_classifier(spark, data_dir)
    new_reviews = read_table(spark, data_dir, "review_rows")
    model = training.train_on_reviews(
        new_reviews, encoder, initial_model, new_work_path(spark, "model")
    ).final
    return build_head_table(
        spark, model.labels, weight=model.head, delta=model.head - initial_model.head
    )


def _train_on_headlines(
    spark: SparkSession, data_dir: str, settings: TrainSettings, **options
) -> DataFrame:
    corpus = read_table(spark, data_dir, "headlines").drop("gid")
    encoder = load_encoder(spark, data_dir)
    result = training.train_classifier(
        corpus,
        HEADLINE_IDS,
        encoder,
        new_work_path(spark, "model"),
        settings,
        **options,
    )
    return result.predictions.select("row_no", *_OUTCOME)


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a head on the frozen encoder and return each headline's split and prediction."""
    return _train_on_headlines(spark, data_dir, FROZEN_ENCODER)


def finetune_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune all encoder weights jointly with a head and return each headline's split and prediction."""
    return _train_on_headlines(spark, data_dir, FINE_TUNING, fine_tune=True)


def finetune_with_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``finetune_encoder`` for two epochs with batch size 16, averaging replicas every 100 steps."""
    settings = _with_replicas(
        REPLICATED_FINE_TUNING, read_table(spark, data_dir, "headlines")
    )
    return _train_on_headlines(spark, data_dir, settings, fine_tune=True)


def resume_finetuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and evaluate the latest fine-tuned model, then resume training all weights.

    Returns loss and accuracy per step. Corpus order is preserved, and every fifth headline per label is held out.
    """
    corpus, (encoder, initial_model) = read_table(
        spark, data_dir, "headlines"
    ), load_tuned_classifier(spark, data_dir)
    model_dir = new_work_path(spark, "model")
    split_settings = SplitSettings(in_order=True)
    result = training.train_classifier(
        corpus.drop("gid"),
        HEADLINE_IDS,
        encoder,
        model_dir,
        RESUMED_FINE_TUNING,
        split_settings,
        start=initial_model,
    )
    return result.run.log.select("step", "loss", "accuracy")


def embedding_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the norm of the mean gradient of the fine-tuned embedding for each token in the corpus."""
    encoder, model = load_tuned_classifier(spark, data_dir)
    gradient_sum = descent.total_gradient(
        encoder.inputs(load_valid_headlines(spark, data_dir)), model
    )
    rows = [] if gradient_sum.rows is None else gradient_sum.rows
    norms = np.linalg.norm(gradient_sum.mean(model.weights)[EMBEDDING][rows], axis=1)
    return spark.createDataFrame(
        pa.table({"token_id": encoder.token_ids[rows], "gradient_norm": norms})
    )


def train_two_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binary classifier predictions for two similar labels, capping both classes at the minority class size."""
    filtered_headlines = labels.filter_by_labels(
        load_valid_headlines(spark, data_dir), NEIGHBOURING_LABELS
    )
    counts = dict(labels.count_labels(filtered_headlines).collect())
    split_settings = SplitSettings(
        NEIGHBOURING_LABELS,
        class_cap=min(counts.get(label, 0) for label in NEIGHBOURING_LABELS),
    )
    settings = replace(FROZEN_ENCODER, model_name="neighbours")
    return _train_on_headlines(spark, data_dir, settings, splitting=split_settings)


def workbooks_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train directly from the raw workbooks and return each valid sheet row's split and prediction."""
    workbooks = read_table(spark, data_dir, "review_workbooks")
    encoder = load_encoder(spark, data_dir)
    predictions = end_to_end.train_from_workbooks(
        workbooks, encoder, new_work_path(spark, "from-workbooks"), FROZEN_ENCODER
    )
    return predictions.select("workbook_id", "sheet_row", *_OUTCOME)


def cross_validate_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's out-of-fold prediction and true-label probability from five-fold cross-validation."""
    corpus = read_table(spark, data_dir, "headlines")
    encoder = load_encoder(spark, data_dir)
    return cross_validate(
        corpus, HEADLINE_IDS, encoder, new_work_path(spark, "folds"), settings=FROM_ZERO
    ).drop("text")


def _fit_on_tokens(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    corpus = read_table(spark, data_dir, "headlines").drop("gid")
    tokenizer = load_tokenizer(spark, data_dir)
    return training.fit_token_classifier(
        corpus, HEADLINE_IDS, tokenizer, new_work_path(spark, "model"), **options
    )


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on token features only and return each headline's split and prediction."""
    return _fit_on_tokens(spark, data_dir).select("row_no", *_OUTCOME)


def fit_weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``fit_classifier`` with class weights, keeping only labels that cover at least 1 in 200 headlines."""
    split_settings = SplitSettings(
        min_label_count=math.ceil(
            load_valid_headlines(spark, data_dir).count() / ROWS_PER_RARE_ROW
        )
    )
    predictions = _fit_on_tokens(
        spark, data_dir, splitting=split_settings, class_weighted=True
    )
    return predictions.select("row_no", "label", "weight", "split", "predicted", "prob")
