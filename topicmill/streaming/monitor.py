"""Streaming job that monitors training runs from their logs."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicmill.operators.history import run_progress
from topicmill.sources.keyed_table import KeyedTable
from topicmill.streaming.core import deduplicate_stream, start_upsert


def get_run_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table maintained by ``start_monitor``."""
    schema = "run_id bigint, n_steps bigint, last_step bigint, mean_loss double, best_accuracy double, best_step bigint"
    return KeyedTable(spark, posixpath.join(output_path, "runs"), schema, ["run_id"])


def start_monitor(
    steps_df: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each run's progress, mean loss and best accuracy into a table. Duplicate steps are counted once."""
    deduplicated_df = deduplicate_stream(
        steps_df.select("run_id", "step", "loss", "accuracy"), ["run_id", "step"]
    )
    table = get_run_table(steps_df.sparkSession, output_path)
    return start_upsert(
        run_progress(deduplicated_df),
        table,
        posixpath.join(output_path, "progress"),
        interval,
    )
