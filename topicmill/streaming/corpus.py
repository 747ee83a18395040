"""Streaming jobs that incrementally update a corpus from incoming verdicts and workbooks."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicmill.operators import reviews
from topicmill.sources import workbooks
from topicmill.sources.keyed_table import KeyedTable
from topicmill.streaming.core import (
    start_append,
    start_upsert,
    start_file_trigger,
    read_file_stream,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_INGESTED_SCHEMA = "workbook_id bigint, file_name string, sheet_row bigint, gid bigint, label string, text string, status string"


def get_verdict_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table maintained by ``start_review_upsert``."""
    schema = "gid bigint, review_id bigint, label string, text string, n_reviews bigint"
    return KeyedTable(
        spark,
        posixpath.join(output_path, "corpus"),
        schema,
        ["gid"],
        combine=reviews.combine_verdicts,
    )


def start_review_upsert(
    reviews_df: DataFrame, output_path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each article's latest complete review into a table, and append incomplete reviews to ``quarantine``.

    The stream is stateless: the table merges each micro-batch's verdicts with its existing rows.
    """
    table = get_verdict_table(reviews_df.sparkSession, output_path)
    checkpoint_root = posixpath.join(output_path, "progress")
    quarantine_path = posixpath.join(output_path, "quarantine")
    return [
        start_upsert(
            reviews.reviews_to_verdicts(reviews_df),
            table,
            posixpath.join(checkpoint_root, "corpus"),
            interval,
        ),
        start_append(
            reviews.incomplete(reviews_df),
            quarantine_path,
            posixpath.join(checkpoint_root, "quarantine"),
            interval,
        ),
    ]


def read_workbook_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the workbooks that arrive in a folder. Files must be fully written before they are moved there."""
    files_df = read_file_stream(
        spark, folder, _BINARY_FILE_SCHEMA, "binaryFile", **workbooks.FILE_OPTIONS
    )
    return workbooks.from_binary_files(files_df, folder)


def start_workbook_ingest(
    workbooks_df: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append the rows of every new workbook to a corpus.

    Data rows and rejected workbooks go to one table, partitioned by status, so each file is parsed
    once and both are committed together.
    """
    resolved_df = reviews.resolve_labels(workbooks.scan_reviews(workbooks_df))
    corpus_df = reviews.to_corpus(
        resolved_df, "workbook_id", "file_name", "status", "sheet_row"
    )
    ingested_path = posixpath.join(output_path, "ingested")
    checkpoint_path = posixpath.join(output_path, "progress")
    return start_append(
        corpus_df, ingested_path, checkpoint_path, interval, partition_by=["status"]
    )


def _get_empty_file_table(spark: SparkSession, output_path: str) -> KeyedTable:
    schema = "workbook_id bigint, file_name string, reason string"
    return KeyedTable(
        spark, posixpath.join(output_path, "empty_files"), schema, ["file_name"]
    )


def start_folder_ingest(
    spark: SparkSession, folder: str, output_path: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Run ``start_workbook_ingest`` on a folder, along with a second query that quarantines zero-byte files."""
    table = _get_empty_file_table(spark, output_path)

    def quarantine_empty_files() -> None:
        new_empty_df = workbooks.find_empty_workbooks(spark, folder).join(
            table.read(), "file_name", "left_anti"
        )
        if not new_empty_df.isEmpty():
            table.upsert(
                workbooks.get_rejected_workbooks(workbooks.scan_reviews(new_empty_df))
            )

    workbooks_df = read_workbook_stream(spark, folder)
    checkpoint_path = posixpath.join(output_path, "empty_files_progress")
    return [
        start_workbook_ingest(workbooks_df, output_path, interval),
        start_file_trigger(
            workbooks_df, quarantine_empty_files, checkpoint_path, interval
        ),
    ]


def _read_ingested(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(_INGESTED_SCHEMA).parquet(
        posixpath.join(output_path, "ingested")
    )


def read_ingested_corpus(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the corpus committed by ``start_workbook_ingest``."""
    return workbooks.get_sheet_rows(_read_ingested(spark, output_path))


def read_quarantined_workbooks(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the workbooks that failed ingestion, with the rejection reason."""
    return workbooks.get_rejected_workbooks(_read_ingested(spark, output_path)).union(
        _get_empty_file_table(spark, output_path).read()
    )
