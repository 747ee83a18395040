"""Streaming queries that each run until all available data in the source table is processed."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.queries.curation import LATEST_VERDICTS_SQL
from topicmill.queries.inputs import load_classifier, read_table_stream
from topicmill.storage import new_work_path
from topicmill.streaming import corpus, monitor, predictions
from topicmill.streaming.core import await_queries


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the label and class probabilities for each incoming line that is eligible for scoring."""
    lines = read_table_stream(spark, data_dir, "incoming_lines")
    output_path = new_work_path(spark, "predictions")
    await_queries(
        predictions.start_predictions(
            lines, *load_classifier(spark, data_dir), output_path
        )
    )
    return predictions.read_predictions(spark, output_path)


def stream_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming lines by hour and predicted topic."""
    lines = read_table_stream(spark, data_dir, "incoming_lines")
    output_path = new_work_path(spark, "topic-counts")
    await_queries(
        predictions.start_topic_counts(
            lines, *load_classifier(spark, data_dir), output_path
        )
    )
    return predictions.get_topic_count_table(spark, output_path).read()


def stream_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming reviews into a corpus table and return its contents."""
    output_path = new_work_path(spark, "verdicts")
    await_queries(
        *corpus.start_review_upsert(
            read_table_stream(spark, data_dir, "review_rows"), output_path
        )
    )
    return corpus.get_verdict_table(spark, output_path).read()


STREAM_REVIEW_UPSERT_SQL = LATEST_VERDICTS_SQL


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming workbook exactly once and return the resulting corpus."""
    output_path = new_work_path(spark, "ingest")
    await_queries(
        corpus.start_workbook_ingest(
            read_table_stream(spark, data_dir, "review_workbooks"), output_path
        )
    )
    return corpus.read_ingested_corpus(spark, output_path)


def stream_training_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each training run's progress, mean loss and best accuracy from the log stream."""
    output_path = new_work_path(spark, "monitor")
    await_queries(
        monitor.start_monitor(
            read_table_stream(spark, data_dir, "train_steps"), output_path
        )
    )
    return monitor.get_run_table(spark, output_path).read()


STREAM_TRAINING_MONITOR_SQL = """
SELECT run_id, count(*) AS n_steps, max(step) AS last_step, avg(loss) AS mean_loss,
       max(accuracy) FILTER (accuracy BETWEEN 0 AND 100) AS best_accuracy,
       first(step ORDER BY accuracy DESC, step) FILTER (accuracy BETWEEN 0 AND 100) AS best_step
FROM (SELECT DISTINCT * FROM train_steps) GROUP BY run_id
"""
