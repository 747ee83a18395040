"""Queries for computing features and predictions from raw text or stored encoder output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions import vectors
from topicmill.operators import scoring
from topicmill.plans import prediction
from topicmill.queries.inputs import (
    load_classifier,
    load_latest_head,
    load_tuned_classifier,
    load_stored_examples,
)
from topicmill.sources.checkpoints import read_heads
from topicmill.sources.pretrained import load_encoder
from topicmill.sources.tables import read_table
from topicmill.storage import new_work_path


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store a feature vector for each headline with non-null text."""
    texts = read_table(spark, data_dir, "headlines").select("row_no", "text")
    return prediction.store_features(
        texts, "text", load_encoder(spark, data_dir), new_work_path(spark, "features")
    )


def batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score headlines with non-null text using the latest model and store the predictions."""
    texts = read_table(spark, data_dir, "headlines").select("row_no", "text")
    encoder, model = load_classifier(spark, data_dir)
    return prediction.store_predictions(
        texts, "text", encoder, model, new_work_path(spark, "predictions")
    )


def predict_with_finetuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score headlines with non-null text using the fine-tuned encoder and head, and store the predictions."""
    texts = read_table(spark, data_dir, "headlines").select("row_no", "text")
    encoder, model = load_tuned_classifier(spark, data_dir)
    return prediction.store_predictions(
        texts, "text", encoder, model, new_work_path(spark, "predictions")
    )


def pipeline_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce ``batch_predict`` using an MLlib pipeline that is saved with its tokenizer and reloaded."""
    pipeline = prediction.export_pipeline(
        *load_classifier(spark, data_dir), new_work_path(spark, "pipeline")
    )
    texts = read_table(spark, data_dir, "headlines").filter("text IS NOT NULL")
    return pipeline.transform(texts).select("row_no", "predicted", "prob", "probs")


def rescore_with_new_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a prediction table using the oldest head, then rescore with the latest to show what changed."""
    corpus = read_table(spark, data_dir, "headlines")
    encoder = load_encoder(spark, data_dir)
    heads = read_heads(read_table(spark, data_dir, "head_checkpoints"))
    table = prediction.prediction_table(spark, new_work_path(spark, "predictions"))
    for checkpoint_id in (min(heads), max(heads)):
        prediction.rescore(
            corpus, table, encoder, heads[checkpoint_id].model, checkpoint_id
        )
    return table.read()


def cls_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored example's hidden state at the first (CLS) position as its feature vector."""
    return load_stored_examples(spark, data_dir)


CLS_POOLING_SQL = """
SELECT example_id, split, label, states[1]::DOUBLE[] AS features FROM hidden_states
WHERE len(states[1]) = 32 AND len(list_filter(states[1], lambda x: isfinite(x))) = 32
"""

# Scores every stored example with every head checkpoint (cross join).
ALL_SCORES_SQL = f"""
SELECT *, list_transform(odds, lambda x: x / total) AS probs, 1 / total AS prob,
       list_position(logits, top) - 1 AS predicted_id, labels[list_position(logits, top)] AS predicted,
       CASE WHEN label IS NOT NULL THEN list_position(labels, label) - 1 END AS target_id
FROM (
    SELECT *, list_transform(logits, lambda z: exp(z - top)) AS odds, list_sum(odds) AS total
    FROM (
        SELECT examples.*, checkpoint_id, labels,
               list_transform(weight, lambda w, k: list_dot_product(w::DOUBLE[], features) + bias[k]) AS logits,
               list_max(logits) AS top
        FROM ({CLS_POOLING_SQL}) AS examples, head_checkpoints
    )
)
"""
IS_NEWEST_SQL = "checkpoint_id = (SELECT max(checkpoint_id) FROM head_checkpoints)"
NEWEST_SCORES_SQL = f"{ALL_SCORES_SQL} WHERE {IS_NEWEST_SQL}"


def linear_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest head's logits for each stored example."""
    logits = scoring.head_logits(load_latest_head(spark, data_dir))
    return load_stored_examples(spark, data_dir).select(
        "example_id", logits.alias("logits")
    )


LINEAR_LOGITS_SQL = f"SELECT example_id, logits FROM ({NEWEST_SCORES_SQL})"


def softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored example's class probabilities as an array, in the latest head's label order."""
    return linear_logits(spark, data_dir).select(
        "example_id", vectors.softmax(F.col("logits")).alias("probs")
    )


SOFTMAX_SQL = f"SELECT example_id, probs FROM ({NEWEST_SCORES_SQL})"


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest head's class probabilities, one row per stored example and label."""
    model = load_latest_head(spark, data_dir)
    return scoring.class_probabilities(
        load_stored_examples(spark, data_dir), model, "example_id"
    )


CLASS_PROBABILITIES_SQL = f"""
SELECT example_id, unnest(range(len(labels)))::INT AS label_id, unnest(labels) AS label, unnest(probs) AS prob
FROM ({NEWEST_SCORES_SQL})
"""


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored example's predicted and target labels, by both id and name."""
    model = load_latest_head(spark, data_dir)
    predictions = scoring.predict(load_stored_examples(spark, data_dir), model)
    return scoring.with_label_id(predictions, model.labels, "target_id").selectExpr(
        "example_id",
        "predicted_id",
        "predicted",
        "prob",
        "target_id",
        "label AS target",
    )


ARGMAX_CLASS_SQL = f"""
SELECT example_id, predicted_id, predicted, prob, target_id, label AS target FROM ({NEWEST_SCORES_SQL})
"""
