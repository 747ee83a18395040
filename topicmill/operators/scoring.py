"""Model inference: logits, predictions and probabilities. No operator here shuffles, so all support streaming."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions import vectors
from topicmill.kernels import objective
from topicmill.kernels.arrays import from_matrix, to_matrix
from topicmill.model import Model
from topicmill.operators.columns import with_derived_columns
from topicmill.operators.encoder import AnyEncoder
from topicmill.operators.tasks import batch_udf, repartition_if_needed

_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_BEST_LABEL_FIELDS = {"predicted_id": pa.int32(), "prob": pa.float64()}


def _label_array(labels: Sequence[str]) -> Column:
    # Byte literals need no escaping, and a single expression takes one JVM call instead of several per label.
    literals = ", ".join(f"X'{label.encode().hex()}'" for label in labels)
    return F.expr(f"cast(array({literals}) AS array<string>)")


def with_label_id(
    rows: DataFrame, labels: Sequence[str], output_col: str = "label_id"
) -> DataFrame:
    """Add the 0-based index of each row's ``label`` in ``labels``, or null if the label is unknown."""
    label_lookup = pa.table(
        {
            "label": pa.array(labels, pa.string()),
            output_col: pa.array(range(len(labels)), pa.int32()),
        }
    )
    base_df = rows.drop(output_col)
    joined = base_df.join(
        F.broadcast(rows.sparkSession.createDataFrame(label_lookup)), "label", "left"
    )
    return joined.select(*base_df.columns, output_col)


def label_name(labels: Sequence[str], label_id: Column) -> Column:
    """Return the label at index ``label_id`` in ``labels``."""
    return F.get(_label_array(labels), label_id)


def head_logits(model: Model, features_col: str = "features") -> Column:
    """Compute one logit per model label. A feature dimension mismatch fails the job."""
    head, feature_dim = model.head, model.width

    def compute_logits(inputs: pa.Array) -> pa.Array:
        return from_matrix(
            objective.logits(head, to_matrix(inputs, feature_dim, "features"))
        )

    return batch_udf(compute_logits, _DOUBLE_LIST_TYPE, once=True)(features_col)


def best_label(model: Model, features: Column, all_probs: bool = False) -> Column:
    """Return a struct of the most probable label's ``predicted_id``, its ``prob`` and, optionally, all ``probs``.

    The softmax runs in the worker that computes the logits. This is cheaper than Spark's
    interpreted array functions, and for most callers only two numbers per row are sent back.
    """
    head, feature_dim = model.head, model.width
    result_type = pa.struct(
        _BEST_LABEL_FIELDS | {"probs": _DOUBLE_LIST_TYPE}
        if all_probs
        else _BEST_LABEL_FIELDS
    )

    def apply_head(inputs: pa.Array) -> pa.Array:
        logits = objective.logits(head, to_matrix(inputs, feature_dim, "features"))
        probs = objective.softmax(logits)
        fields = [
            logits.argmax(axis=1).astype("int32"),
            probs.max(axis=1),
            from_matrix(probs),
        ]
        return pa.StructArray.from_arrays(
            fields[: result_type.num_fields], type=result_type
        )

    return batch_udf(apply_head, result_type, once=True)(features)


def _prediction_columns(
    model: Model, all_probs: bool
) -> Callable[[Column], dict[str, Column]]:
    def unpack_prediction(prediction: Column) -> dict[str, Column]:
        fields = {
            name: prediction[name]
            for name in (
                [*_BEST_LABEL_FIELDS, "probs"] if all_probs else _BEST_LABEL_FIELDS
            )
        }
        return fields | {
            "predicted": label_name(model.labels, prediction["predicted_id"])
        }

    return unpack_prediction


def predict(examples: DataFrame, model: Model, all_probs: bool = False) -> DataFrame:
    """Replace ``features`` with ``predicted_id``, ``predicted``, its ``prob`` and, optionally, all ``probs``."""
    prediction = best_label(model, F.col("features"), all_probs)
    return with_derived_columns(
        examples,
        prediction,
        _prediction_columns(model, all_probs),
        in_place_of="features",
    )


def classify(
    rows: DataFrame,
    encoder: AnyEncoder,
    model: Model,
    text: str = "text",
    all_probs: bool = False,
) -> DataFrame:
    """Return rows with non-null text, adding or overwriting the ``predict`` columns and keeping all other columns."""
    prediction = best_label(
        model, encoder.for_model(model).features(F.col(text)), all_probs
    )
    return with_derived_columns(
        repartition_if_needed(rows.filter(F.isnotnull(text))),
        prediction,
        _prediction_columns(model, all_probs),
    )


def class_probabilities(
    examples: DataFrame, model: Model, *keep_cols: str
) -> DataFrame:
    """Return one row per example and model label, with ``keep_cols``, ``label_id``, ``label`` and ``prob``."""
    scored = predict(examples, model, all_probs=True)
    exploded = scored.select(
        *keep_cols, F.posexplode("probs").alias("label_id", "prob")
    )
    return exploded.select(
        *keep_cols,
        "label_id",
        label_name(model.labels, F.col("label_id")).alias("label"),
        "prob",
    )


def filter_known_labels(examples: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Keep the examples whose label is in ``labels`` and add their ``label_id``."""
    return with_label_id(examples, labels).filter("label_id IS NOT NULL")


def with_loss(examples: DataFrame, model: Model) -> DataFrame:
    """Replace ``features`` with the cross-entropy ``loss``. Expects the output of ``filter_known_labels``."""
    scored = examples.select(
        F.expr("* EXCEPT (features)"), head_logits(model).alias("logits")
    )
    return scored.withColumn(
        "loss", vectors.cross_entropy(F.col("logits"), F.col("label_id"))
    ).drop("logits")
