"""Training jobs for precomputed features, text corpora and new reviews."""

import posixpath
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.framing import MAX_LENGTH
from topicmill.ml.features import LeadingTokens
from topicmill.ml.token_classifier import FitSettings, TokenClassifier
from topicmill.model import MAX_LABELS, Model
from topicmill.operators import descent, labels, reviews, scoring
from topicmill.operators.encoder import AnyEncoder, Encoder
from topicmill.operators.ranking import SortOrder, order_by_id
from topicmill.operators.summaries import collect_bounded
from topicmill.operators.tokenizer import Tokenizer
from topicmill.operators.training_set import (
    ENCODER_ROWS_PER_TASK,
    HEAD_ROWS_PER_TASK,
    TrainingSet,
    assign_split_positions,
)
from topicmill.plans.curation import quarantine_malformed
from topicmill.plans.preparation import SplitSettings, filter_eligible_rows, split_rows
from topicmill.plans.reporting import log_metrics
from topicmill.plans.training_run import RunResult, TrainSettings, run_training
from topicmill.session import run_concurrently
from topicmill.sources import corpus_files
from topicmill.sources.checkpoints import validate_encoder_fingerprint
from topicmill.storage import materialize, write_table


class TrainedClassifier(NamedTuple):
    """A training run's result, plus the train and test rows with ``split`` and the best saved model's predictions."""

    run: RunResult
    predictions: DataFrame


def build_training_set(
    examples: DataFrame,
    order: SortOrder | None,
    known_labels: Sequence[str] | None,
    settings: TrainSettings,
    rows_per_task: int = HEAD_ROWS_PER_TASK,
    width: int | None = None,
    even_shares: bool = False,
) -> TrainingSet:
    """Batch and partition examples with a ``features`` or ``inputs`` column according to ``settings``."""
    return TrainingSet(
        examples.withColumnRenamed("features", "inputs"),
        order,
        known_labels,
        settings.batch_size,
        settings.batches_per_epoch,
        rows_per_task=rows_per_task,
        workers=settings.workers,
        replicas=settings.replicas,
        average_every=settings.average_every,
        width=width,
        even_shares=even_shares,
    )


def train_head(
    examples: DataFrame,
    order: SortOrder,
    width: int,
    folder: str,
    settings: TrainSettings,
) -> RunResult:
    """Train a zero-initialized linear head on examples with ``split``, ``label`` and ``features`` of size ``width``."""
    with build_training_set(materialize(examples), order, None, settings) as dataset:
        return run_training(
            dataset, Model.zeros(dataset.labels, width), settings, folder
        )


def resume_head(
    examples: DataFrame,
    order: SortOrder,
    start: Model,
    folder: str,
    settings: TrainSettings,
) -> RunResult:
    """Resume training a saved head, keeping its labels, optimizer state and step count."""
    start.require_step()
    with build_training_set(
        materialize(examples), order, start.labels, settings
    ) as dataset:
        return run_training(dataset, start, settings, folder)


def compare_update_rules(
    examples: DataFrame,
    order: SortOrder,
    width: int,
    rules: Sequence[descent.UpdateRule],
    settings: TrainSettings,
) -> list[tuple[float | None, float | None]]:
    """Train a zero-initialized head with each update rule and return its final train loss and test accuracy."""
    with build_training_set(materialize(examples), order, None, settings) as dataset:
        models = descent.sweep_hyperparameters(
            dataset, Model.zeros(dataset.labels, width), rules, settings.epochs
        )
        return list(
            zip(
                descent.compute_train_losses(dataset, models),
                descent.compute_test_accuracies(dataset, models),
            )
        )


def train_classifier(
    corpus: DataFrame,
    ids: Sequence[str],
    encoder: AnyEncoder,
    folder: str,
    settings: TrainSettings = TrainSettings(),
    splitting: SplitSettings = SplitSettings(),
    fine_tune: bool = False,
    start: Model | None = None,
) -> TrainedClassifier:
    """Train a classifier on a corpus.

    With a frozen encoder, each text is encoded once and only the head is trained. With
    ``fine_tune``, each text is tokenized once and all weights are trained. Pass ``start`` to resume
    from a saved model. Rows missing a label or text are written to ``set_aside`` in the model folder.
    """
    if start is not None:
        encoder = encoder.for_model(start.require_step())
        fine_tune = fine_tune or bool(start.encoder_weights)
    if fine_tune and not isinstance(encoder, Encoder):
        raise ValueError("only an encoder whose weights are tables can be fine-tuned")
    known_labels = splitting.labels if start is None else start.labels

    def split_and_order_texts() -> DataFrame:
        split_df = split_rows(
            filter_eligible_rows(corpus, splitting, folder), ids, splitting, folder
        )
        return materialize(
            assign_split_positions(split_df, splitting.batch_order(ids), known_labels)
        )

    invalid_rows_path = posixpath.join(folder, "set_aside")
    texts_df, _ = run_concurrently(
        corpus.sparkSession,
        split_and_order_texts,
        lambda: write_table(labels.find_invalid_rows(corpus), invalid_rows_path),
    )
    examples = encoder.inputs(texts_df) if fine_tune else encoder.embed(texts_df)
    encoder_weights, rows_per_task = (
        (encoder.weights, ENCODER_ROWS_PER_TASK)
        if fine_tune
        else ({}, HEAD_ROWS_PER_TASK)
    )
    # Getting a user-supplied model's width requires running it, and the labels have not been validated yet.
    width = encoder.width if isinstance(encoder, Encoder) and not fine_tune else None
    with build_training_set(
        examples,
        None,
        known_labels,
        settings,
        rows_per_task,
        width,
        even_shares=fine_tune,
    ) as dataset:
        initial_model = (
            descent.init_model_from_lda(dataset, encoder.width, encoder_weights)
            if start is None
            else start.extended(encoder_weights)
        )
        run = run_training(
            dataset,
            replace(initial_model, encoder=encoder.fingerprint),
            settings,
            folder,
        )
    inputs_df = dataset.examples()
    features_df = (
        encoder.for_model(run.best).encode(inputs_df)
        if fine_tune
        else inputs_df.withColumnRenamed("inputs", "features")
    )
    return TrainedClassifier(run, scoring.predict(features_df, run.best))


def train_on_file(
    spark: SparkSession,
    path: str,
    encoder: AnyEncoder,
    folder: str,
    settings: TrainSettings = TrainSettings(),
    splitting: SplitSettings = SplitSettings(),
    columns: Sequence[str] | None = None,
) -> TrainedClassifier:
    """Train a zero-initialized head on one corpus CSV file of any size, indexing labels by descending frequency.

    Malformed records go to ``quarantine`` in the model folder, and those missing a label or text to ``set_aside``.
    An interrupted run is resumed. Raises ``ValueError`` if the folder contains a checkpoint for a different encoder,
    vocabulary or dictionary. See ``corpus_files.read_folder`` for ``columns``.
    """
    validate_encoder_fingerprint(
        spark, posixpath.join(folder, "checkpoints"), encoder.fingerprint
    )
    records = corpus_files.read_file(spark, path, columns)
    corpus = corpus_files.well_formed(records)

    def index_labels() -> list[str]:
        counts = collect_bounded(
            labels.count_labels(filter_eligible_rows(corpus, splitting)),
            "a model's labels",
            MAX_LABELS,
        )
        return counts.sort_by([("n_rows", "descending"), ("label", "ascending")])[
            "label"
        ].to_pylist()

    label_names, _ = run_concurrently(
        spark, index_labels, lambda: quarantine_malformed(records, folder)
    )
    # Random splits use the same ids as folder input so evaluation reproduces them. In-order splits need only one id.
    ids = corpus_files.RECORD_IDS[1:] if splitting.in_order else corpus_files.RECORD_IDS
    return train_classifier(
        corpus,
        ids,
        encoder,
        folder,
        settings,
        splitting,
        start=Model.zeros(label_names, encoder.width),
    )


def train_on_reviews(
    new_reviews: DataFrame,
    encoder: AnyEncoder,
    start: Model,
    folder: str,
    settings: TrainSettings = TrainSettings(),
) -> RunResult:
    """Continue training a saved head on reviewed titles, with one full-batch update per epoch.

    Reviews with a missing title or a label unknown to the model are written to ``set_aside`` in the model folder.
    """
    if start.encoder_weights:
        raise ValueError("only a head on a frozen encoder can be trained on reviews")
    encoder = encoder.for_model(start.require_step())
    corpus = reviews.to_corpus(reviews.resolve_labels(new_reviews), "review_id")
    is_unknown_label = F.isnull("label") | ~F.col("label").isin(list(start.labels))
    flagged_df = corpus.withColumn(
        "reason",
        F.when(F.isnull("text"), "no_text").when(is_unknown_label, "unknown_label"),
    )
    examples = encoder.embed(
        flagged_df.filter("reason IS NULL").selectExpr("*", "'train' AS split")
    )
    settings = replace(settings, batches_per_epoch=1)
    dataset, _ = run_concurrently(
        corpus.sparkSession,
        lambda: build_training_set(
            examples, order_by_id("review_id"), start.labels, settings
        ),
        lambda: write_table(
            flagged_df.filter("reason IS NOT NULL"), posixpath.join(folder, "set_aside")
        ),
    )
    with dataset:
        return run_training(
            dataset, replace(start, encoder=encoder.fingerprint), settings, folder
        )


def fit_token_classifier(
    corpus: DataFrame,
    ids: Sequence[str],
    tokenizer: Tokenizer,
    folder: str,
    splitting: SplitSettings = SplitSettings(),
    class_weighted: bool = False,
    max_length: int = MAX_LENGTH,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Fit and save a token-only classifier; return train and test rows with ``weight``, ``split`` and predictions."""
    eligible_df = filter_eligible_rows(corpus, splitting, folder)
    leading_tokens = LeadingTokens(tokenizer, maxLength=max_length)
    dictionary, examples = run_concurrently(
        corpus.sparkSession,
        lambda: labels.build_dictionary(labels.count_labels(eligible_df)),
        lambda: materialize(
            leading_tokens.transform(split_rows(eligible_df, ids, splitting, folder))
        ),
    )
    if dictionary.isEmpty():
        log_metrics("no usable rows, so no model", folder=folder)
        empty_df = examples.selectExpr(
            "* EXCEPT (tokens)", "string(NULL) AS predicted", "double(NULL) AS prob"
        )
        return labels.encode_labels(empty_df, dictionary)
    train_df = examples.filter("split = 'train'")
    classifier = TokenClassifier.fit(
        train_df, dictionary, leading_tokens, folder, class_weighted, settings
    )
    return labels.encode_labels(classifier.predict(examples), dictionary)
