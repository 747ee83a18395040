"""Schemas and reader for the project's Parquet tables, each stored as ``<data_dir>/<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "headlines": "row_no bigint, gid bigint, label string, text string",
    "documents": "doc_id bigint, text string",
    "corpus_files": "file_id bigint, file_name string, content string",
    "review_rows": (
        "review_id bigint, gid bigint, ds string, title string, "
        "assigned_label string, flag string, corrected_label string"
    ),
    "review_workbooks": "workbook_id bigint, file_name string, saved_at timestamp, content binary",
    "incoming_lines": "line_id bigint, sent_at timestamp, text string",
    "hidden_states": "example_id bigint, split string, label string, states array<array<float>>",
    "train_runs": "run_id bigint, model_name string, train_from string, on_eval boolean, started_at timestamp",
    "train_steps": (
        "run_id bigint, step bigint, epoch int, batch_no bigint, loss double, accuracy double, logged_at timestamp"
    ),
    "vocabulary": "token_id bigint, token string, embedding array<float>",
    "segment_words": "word string, freq bigint",
    "encoder_weights": "layer string, weight array<array<float>>, bias array<float>",
    "head_checkpoints": (
        "checkpoint_id bigint, file_name string, labels array<string>, weight array<array<float>>, bias array<float>, "
        "optimizer struct<updates: bigint, m: array<array<float>>, v: array<array<float>>>"
    ),
    "tuned_checkpoints": (
        "checkpoint_id bigint, file_name string, labels array<string>, updates bigint, layers array<struct<"
        "layer: string, weight: array<array<float>>, bias: array<float>, weight_m: array<array<float>>, "
        "weight_v: array<array<float>>, bias_m: array<float>, bias_v: array<float>>>"
    ),
    "tuned_embeddings": "checkpoint_id bigint, token_id bigint, embedding array<float>, m array<float>, v array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )
