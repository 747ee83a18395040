"""A classifier that needs no encoder: MLlib's multinomial logistic regression on binary bag-of-words features.

Feature hashing lets every token contribute, regardless of vocabulary size. For large corpora,
``operators.token_regression`` fits the same model in fewer, cheaper passes.
"""

import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill import storage
from topicmill.functions.vectors import argmax
from topicmill.ml.features import LeadingTokens
from topicmill.model import MAX_LABELS
from topicmill.operators import token_regression
from topicmill.operators.columns import unique_column_name, with_derived_columns
from topicmill.operators.scoring import filter_known_labels, label_name
from topicmill.operators.summaries import collect_bounded
from topicmill.operators.training_set import TrainingSet
from topicmill.session import run_concurrently

# The optimizer keeps about twenty copies of the coefficients in a single JVM.
MAX_DEFAULT_COEFFICIENTS = 1 << 22

# Up to this row count, iterating in the JVM is faster than materializing blocks and sending them to Python.
MAX_MLLIB_ROWS = 200_000

_SETTINGS = "settings.json"
_MODEL_CLASS = "org.apache.spark.ml.classification.LogisticRegressionModel"


@dataclass(frozen=True)
class FitSettings:
    """The L2 penalty, stopping criteria and feature count for training.

    Training stops when the loss improves by less than ``tolerance``, or after ``max_iterations``.

    ``features`` is the number of hash buckets. It defaults to the smallest power of two above the vocabulary size,
    or a lower one if the total coefficient count across labels would exceed ``MAX_DEFAULT_COEFFICIENTS``.
    """

    penalty: float = 0.1
    tolerance: float = 1e-4
    max_iterations: int = 1_000
    features: int | None = None

    def buckets(self, n_tokens: int, n_labels: int) -> int:
        """Return the number of hash buckets for the given vocabulary size and label count."""
        max_bits = (MAX_DEFAULT_COEFFICIENTS // n_labels).bit_length() - 1
        return self.features or 1 << min(n_tokens.bit_length(), max_bits)


def _fit_in_blocks(
    estimator: LogisticRegression,
    hashed_df: DataFrame,
    labels: Sequence[str],
    weights: Sequence[float],
    buckets: int,
) -> LogisticRegressionModel:
    """Fit the same model as ``estimator`` in blocks, on examples with a ``label`` and binary ``features``."""
    feature_indices = F.unwrap_udt("features")["indices"].alias("inputs")
    examples_df = hashed_df.select(
        "label", feature_indices, F.expr("'train' AS split"), F.expr("0L AS position")
    )
    solver_params = estimator.getRegParam(), estimator.getTol(), estimator.getMaxIter()
    with TrainingSet(examples_df, None, labels, batches_per_epoch=1) as training_set:
        if training_set.train_rows < 2:
            return estimator.fit(hashed_df)
        coefficients, intercepts = token_regression.fit(
            training_set, buckets, np.array(weights), *solver_params
        )
    # PySpark has no constructor that builds a model from existing coefficients.
    # Column-major order keeps each feature's coefficients contiguous, which improves memory locality when scoring.
    model_args = (
        DenseMatrix(*coefficients.shape, coefficients.ravel("F")),
        DenseVector(intercepts),
        len(labels),
        True,
    )
    java_model = estimator._new_java_obj(_MODEL_CLASS, estimator.uid, *model_args)
    return estimator._copyValues(LogisticRegressionModel(java_model))


@dataclass(frozen=True, eq=False)
class TokenClassifier:
    """A fitted ``pipeline`` of ``LeadingTokens``, ``HashingTF`` and logistic regression, with its class labels."""

    pipeline: PipelineModel
    labels: Sequence[str]
    class_weights: Sequence[float]

    @property
    def regression(self) -> LogisticRegressionModel:
        """The logistic regression model, which is the pipeline's last stage."""
        return self.pipeline.stages[-1]

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        label_dictionary_df: DataFrame,
        tokenizer_stage: LeadingTokens,
        folder: str,
        class_weighted: bool = False,
        settings: FitSettings = FitSettings(),
    ) -> "TokenClassifier":
        """Fit on examples with a ``label`` and the output of ``tokenizer_stage``, using the label dictionary's classes.

        The model is saved to ``folder`` and reloaded from there, because the training summary of a freshly fitted
        binary model references the session, which cannot be serialized for tasks once it has used an ``Observation``.
        """
        label_dictionary, n_tokens = run_concurrently(
            examples_df.sparkSession,
            lambda: collect_bounded(label_dictionary_df, "a model's labels", MAX_LABELS)
            .sort_by("label_id")
            .to_pydict(),
            tokenizer_stage.tokenizer.vocabulary.count,
        )
        labels = label_dictionary["label"]
        tokens_col = tokenizer_stage.getOutputCol()
        if not labels:
            raise ValueError("there are no examples to fit a classifier to")
        class_weights = (
            label_dictionary["weight"] if class_weighted else [1.0] * len(labels)
        )
        labeled_df = filter_known_labels(
            examples_df.select("label", tokens_col), labels
        )
        weighted_df = labeled_df.withColumn(
            "weight", F.get(F.lit(class_weights), "label_id")
        )
        buckets = settings.buckets(n_tokens, len(labels))
        hashing_tf = HashingTF(
            inputCol=tokens_col, outputCol="features", numFeatures=buckets, binary=True
        )
        # Output only the probabilities: MLlib would score each row again for every additional output column.
        estimator = LogisticRegression(
            family="multinomial",
            labelCol="label_id",
            weightCol="weight",
            predictionCol="",
            rawPredictionCol="",
            regParam=settings.penalty,
            tol=settings.tolerance,
            maxIter=settings.max_iterations,
        )
        hashed_df = hashing_tf.transform(weighted_df)
        if sum(label_dictionary["n_rows"]) > MAX_MLLIB_ROWS:
            regression = _fit_in_blocks(
                estimator, hashed_df, labels, class_weights, buckets
            )
        else:
            regression = estimator.fit(hashed_df)
        cls(
            PipelineModel([tokenizer_stage, hashing_tf, regression]),
            labels,
            class_weights,
        ).save(folder)
        return cls.load(examples_df.sparkSession, folder)

    def predict(self, examples_df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
        """Replace the ``LeadingTokens`` output with ``predicted`` and ``prob``, overwriting them if they exist."""
        _, hashing_tf, regression = self.pipeline.stages
        features_col = unique_column_name(examples_df, "_features")
        probability_col = unique_column_name(examples_df, "_probability")
        hashed_df = hashing_tf.transform(
            examples_df,
            {hashing_tf.inputCol: tokens_col, hashing_tf.outputCol: features_col},
        )
        param_map = {
            regression.featuresCol: features_col,
            regression.probabilityCol: probability_col,
        }
        scored_df = regression.transform(hashed_df, param_map)

        def build_output_columns(probs: Column) -> dict[str, Column]:
            return {
                "predicted": label_name(self.labels, argmax(probs)),
                "prob": F.array_max(probs),
            }

        return with_derived_columns(
            scored_df.drop(tokens_col, features_col),
            vector_to_array(F.col(probability_col)),
            build_output_columns,
            probability_col,
        )

    def classify(self, rows: DataFrame, text: str = "text") -> DataFrame:
        """Drop rows with null text and replace the text column with the output columns of ``predict``."""
        tokenizer_stage = self.pipeline.stages[0]
        tokens_col = unique_column_name(rows, "_tokens")
        tokenized_df = tokenizer_stage.transform(
            rows.dropna(subset=[text]),
            {tokenizer_stage.inputCol: text, tokenizer_stage.outputCol: tokens_col},
        )
        return self.predict(tokenized_df.drop(text), tokens_col)

    def save(self, folder: str) -> None:
        """Save the ``pipeline``, its tokenizer, labels and class weights. Fails if ``folder`` already has a model."""
        spark = SparkSession.active()
        settings_path = posixpath.join(folder, _SETTINGS)
        if storage.exists(spark, settings_path):
            raise FileExistsError(f"{folder} holds a model already")
        with storage.claiming(
            spark, pipeline_path := posixpath.join(folder, "pipeline")
        ):
            self.pipeline.write().overwrite().save(pipeline_path)
        # Write the settings last so that a partially written model cannot be loaded.
        settings = {"labels": self.labels, "class_weights": self.class_weights}
        storage.create_file(
            spark, settings_path, json.dumps(settings, ensure_ascii=False).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TokenClassifier":
        """Load a model written by ``save``."""
        settings = json.loads(
            storage.read_file(spark, posixpath.join(folder, _SETTINGS))
        )
        return cls(PipelineModel.load(posixpath.join(folder, "pipeline")), **settings)
