"""Streaming jobs that classify incoming lines of text.

Table sources provide ``line_id``, ``sent_at`` and ``text``; plain text files provide only ``text``.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicmill.functions.text import long_enough
from topicmill.model import Model
from topicmill.operators.encoder import AnyEncoder
from topicmill.operators.scoring import classify
from topicmill.sources.keyed_table import KeyedTable
from topicmill.streaming.core import (
    start_append,
    deduplicate_stream,
    start_upsert,
    read_file_stream,
)

# Sentinel line that ends a sender's session; excluded from classification.
EXIT_COMMAND = "exit"


def read_text_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the UTF-8 files that arrive in a folder, splitting only on line feeds."""
    return read_file_stream(spark, folder, "text string", "text", lineSep="\n")


def filter_scorable_lines(lines_df: DataFrame) -> DataFrame:
    """Keep the lines that meet the minimum length and are not the exit command."""
    return lines_df.filter(long_enough(F.col("text")) & (F.col("text") != EXIT_COMMAND))


def start_predictions(
    lines_df: DataFrame,
    encoder: AnyEncoder,
    model: Model,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a prediction for every scorable line, including duplicates. The query is stateless.

    Predictions are identified by ``line_id``, or by ``text`` if the input has no such column.
    """
    scored_df = classify(
        filter_scorable_lines(lines_df), encoder, model, all_probs=True
    )
    predictions_df = scored_df.select(
        "line_id" if "line_id" in lines_df.columns else "text",
        "predicted",
        "prob",
        "probs",
    )
    return start_append(
        predictions_df,
        posixpath.join(output_path, "predictions"),
        posixpath.join(output_path, "progress"),
        interval,
    )


def read_predictions(
    spark: SparkSession, output_path: str, id_column: str = "line_id"
) -> DataFrame:
    """Read the predictions committed by ``start_predictions``. ``id_column`` is either ``line_id`` or ``text``."""
    schema = "line_id bigint, text string, predicted string, prob double, probs array<double>"
    predictions_df = spark.read.schema(schema).parquet(
        posixpath.join(output_path, "predictions")
    )
    return predictions_df.select(id_column, "predicted", "prob", "probs")


def get_topic_count_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table maintained by ``start_topic_counts``."""
    schema = "hour_start timestamp, predicted string, n_lines bigint, mean_prob double"
    return KeyedTable(
        spark,
        posixpath.join(output_path, "counts"),
        schema,
        ["hour_start", "predicted"],
    )


def start_topic_counts(
    lines_df: DataFrame,
    encoder: AnyEncoder,
    model: Model,
    output_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count distinct lines per predicted topic and UTC hour of ``sent_at``. Duplicates are dropped before encoding."""
    counts_df = (
        classify(
            deduplicate_stream(filter_scorable_lines(lines_df), ["line_id"]),
            encoder,
            model,
        )
        .groupBy(F.window("sent_at", "1 hour").start.alias("hour_start"), "predicted")
        .agg(F.expr("count(*) AS n_lines"), F.expr("avg(prob) AS mean_prob"))
    )
    table = get_topic_count_table(lines_df.sparkSession, output_path)
    return start_upsert(
        counts_df, table, posixpath.join(output_path, "progress"), interval
    )
