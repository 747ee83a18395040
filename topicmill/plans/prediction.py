"""Batch feature extraction and inference for text tables. Predicted labels come only from the model."""

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.ml.classification import build_classifier_pipeline
from topicmill.ml.token_classifier import TokenClassifier
from topicmill.model import Model
from topicmill.operators.columns import with_derived_columns
from topicmill.operators.encoder import AnyEncoder
from topicmill.operators.scoring import best_label, classify, label_name
from topicmill.operators.tasks import repartition_if_needed
from topicmill.sources.keyed_table import KeyedTable
from topicmill.storage import materialize, write_table


def store_features(
    rows: DataFrame, text: str, encoder: AnyEncoder, output: str
) -> DataFrame:
    """Write and return the ``features`` table, replacing the text with its features. Null texts are dropped."""
    texts_df = repartition_if_needed(rows.dropna(subset=[text]))
    features = encoder.features(F.col(text))
    features_df = with_derived_columns(
        texts_df, features, lambda vector: {"features": vector}, in_place_of=text
    )
    return write_table(features_df, posixpath.join(output, "features"))


def store_predictions(
    rows: DataFrame, text: str, encoder: AnyEncoder, model: Model, output: str
) -> DataFrame:
    """Write and return the ``predictions`` table, replacing the text with its prediction. Null texts are dropped.

    Adds ``predicted``, ``prob`` and ``probs``, overwriting any earlier results. All other columns are preserved.
    """

    def build_prediction_columns(result: Column) -> dict[str, Column]:
        return {
            "predicted": label_name(model.labels, result.predicted_id),
            "prob": result.prob,
            "probs": result.probs,
        }

    top_prediction = best_label(
        model, encoder.for_model(model).features(F.col(text)), all_probs=True
    )
    predictions = with_derived_columns(
        repartition_if_needed(rows.dropna(subset=[text])),
        top_prediction,
        build_prediction_columns,
        in_place_of=text,
    )
    return write_table(predictions, posixpath.join(output, "predictions"))


def store_token_predictions(
    rows: DataFrame, text: str, classifier: TokenClassifier, output: str
) -> DataFrame:
    """Like ``store_predictions``, but needs no encoder and outputs only the top label's probability."""
    return write_table(
        classifier.classify(rows, text), posixpath.join(output, "predictions")
    )


def export_pipeline(
    encoder: AnyEncoder, model: Model, path: str, text: str = "text"
) -> PipelineModel:
    """Save the model, encoder and tokenizer as an MLlib pipeline at a new path, and return the reloaded pipeline."""
    build_classifier_pipeline(encoder, model, text).save(path)
    return PipelineModel.load(path)


def prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the current prediction and the previous checkpoint's label for each ``row_no``."""
    schema = "row_no bigint, checkpoint_id bigint, predicted string, prob double, previous string, changed boolean"
    return KeyedTable(spark, path, schema, ["row_no"])


def rescore(
    corpus: DataFrame,
    table: KeyedTable,
    encoder: AnyEncoder,
    model: Model,
    checkpoint_id: int,
) -> None:
    """Score the rows not yet scored by this checkpoint and upsert them into the prediction table.

    For rows scored for the first time, ``previous`` defaults to the new prediction. If the checkpoint has not
    scored any rows yet, the anti join is skipped to avoid shuffling the texts, and only the results are joined.
    """
    existing_df = table.read()
    stale_df = corpus.select("row_no", "text")
    up_to_date_df = existing_df.filter(f"checkpoint_id = {checkpoint_id:d}")
    if not up_to_date_df.isEmpty():
        stale_df = materialize(
            stale_df.dropna().join(up_to_date_df, "row_no", "left_anti")
        )
        if stale_df.isEmpty():
            return
    scored_df = classify(stale_df, encoder, model).select("row_no", "predicted", "prob")
    table.upsert(
        scored_df.join(
            existing_df.selectExpr("row_no", "predicted AS previous"), "row_no", "left"
        ).selectExpr(
            "row_no",
            f"{checkpoint_id}L AS checkpoint_id",
            "predicted",
            "prob",
            "coalesce(previous, predicted) AS previous",
            "(previous != predicted) IS TRUE AS changed",
        )
    )
