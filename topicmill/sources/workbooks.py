"""Review workbook (.xlsx) source that reads files in parallel.

A batch or streaming DataFrame of workbooks has the columns ``workbook_id``, ``file_name`` and ``content`` (raw bytes).
"""

from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import parse_int64
from topicmill.kernels.xlsx import OK, read_sheet
from topicmill.operators.reviews import resolve_labels
from topicmill.operators.tasks import repartition_if_needed
from topicmill.storage import relative_name

# Sheet names and column-to-header mappings for the review and catalogue sheets.
REVIEW_SHEET = "分类数据汇总"
REVIEW_HEADERS = {
    "gid": "gid",
    "ds": "ds",
    "title": "新闻标题",
    "assigned_label": "分类",
    "flag": "是否异常",
    "corrected_label": "正确分类",
}
CATALOGUE_SHEET = "分类错误率占比"
CATALOGUE_HEADERS = {"label": "所有分类"}

FILE_OPTIONS = {"pathGlobFilter": "*.xlsx", "recursiveFileLookup": "true"}
_ROWS_PER_BATCH = 10_000


def from_binary_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Convert ``binaryFile`` rows to workbook rows, with ``file_name`` relative to the folder.

    A plain numeric name, such as ``17.xlsx``, gives the workbook ID directly; any other name is hashed.
    """
    numeric_id = F.regexp_extract(
        "file_name", r"\A(0|-?[1-9][0-9]*)\.xlsx\z", 1
    ).try_cast("bigint")
    named_df = files_df.select(
        relative_name(files_df.sparkSession, folder, F.col("path")).alias("file_name"),
        "content",
    )
    return named_df.select(
        F.coalesce(numeric_id, F.xxhash64("file_name")).alias("workbook_id"), "*"
    )


def _find_empty_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Find zero-byte files, which appear in Spark's file listing but produce no rows when scanned."""
    paths = pa.array(map(unquote, files_df.inputFiles()), pa.string())
    listing_df = files_df.sparkSession.createDataFrame(
        pa.table({"path": paths})
    ).withColumn("content", F.lit(b""))
    return from_binary_files(listing_df, folder).join(
        from_binary_files(files_df, folder), "file_name", "left_anti"
    )


def find_empty_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zero-byte workbooks under a folder."""
    return _find_empty_files(
        spark.read.load(folder, format="binaryFile", **FILE_OPTIONS), folder
    )


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all workbooks under a folder, including zero-byte files."""
    files_df = spark.read.load(folder, format="binaryFile", **FILE_OPTIONS)
    return from_binary_files(files_df, folder).unionByName(
        _find_empty_files(files_df, folder)
    )


def scan_sheet(
    workbooks_df: DataFrame, sheet_name: str, headers: dict[str, str]
) -> DataFrame:
    """Read one sheet of every workbook into the string columns given by the ``{column: header}`` mapping.

    Each workbook yields its non-empty data rows, numbered by ``sheet_row``, plus one status row
    with a null ``sheet_row``. That row's ``status`` indicates whether the workbook is valid, so
    a single pass returns both the data and the rejects, and a malformed file never fails the job.
    """
    header_names = list(headers.values())
    schema = pa.schema(
        {
            "workbook_id": pa.int64(),
            "file_name": pa.string(),
            "status": pa.string(),
            "sheet_row": pa.int64(),
        }
        | dict.fromkeys(headers, pa.string())
    )

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for workbook_id, file_name, content in zip(*batch.to_pydict().values()):
                status, rows = read_sheet(content, sheet_name, header_names)
                yield workbook_id, file_name, status, None, *[None] * len(header_names)
                yield from ((workbook_id, file_name, status, *row) for row in rows)

    def read_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    columns_ddl = ", ".join(f"`{column}` string" for column in headers)
    return repartition_if_needed(
        workbooks_df.select("workbook_id", "file_name", "content")
    ).mapInArrow(
        read_sheets,
        f"workbook_id bigint, file_name string, status string, sheet_row bigint, {columns_ddl}",
    )


def scan_reviews(workbooks_df: DataFrame, sheet_name: str = REVIEW_SHEET) -> DataFrame:
    """Run ``scan_sheet`` on the review sheet and parse ``gid`` as an integer (null if invalid)."""
    return scan_sheet(workbooks_df, sheet_name, REVIEW_HEADERS).withColumn(
        "gid", parse_int64(F.col("gid"))
    )


def scan_catalogues(
    workbooks_df: DataFrame, sheet_name: str = CATALOGUE_SHEET
) -> DataFrame:
    """Run ``scan_sheet`` on the catalogue sheet, which lists all labels."""
    return scan_sheet(workbooks_df, sheet_name, CATALOGUE_HEADERS)


def get_sheet_rows(scan_df: DataFrame) -> DataFrame:
    """Return the data rows of a scan, excluding the status rows."""
    return scan_df.filter("sheet_row IS NOT NULL").drop("file_name", "status")


def get_catalogue_labels(scan_df: DataFrame) -> DataFrame:
    """Explode the cells of a catalogue scan into one ``(workbook_id, label)`` row per line."""
    return scan_df.select(
        "workbook_id", F.explode(F.split("label", "\n")).alias("label")
    )


def get_rejected_workbooks(scan_df: DataFrame) -> DataFrame:
    """Return the workbooks rejected by a scan, with the ``reason``."""
    return scan_df.filter(F.col("status") != OK).selectExpr(
        "workbook_id", "file_name", "status AS reason"
    )


def validate_reviews(scan_df: DataFrame) -> DataFrame:
    """Return the status of each workbook in a review scan, with row and missing-value counts for the valid ones."""
    conditions = {
        "n_rows": "true",
        "no_gid": "gid IS NULL",
        "no_title": "title IS NULL",
        "no_label": "label IS NULL",
    }
    count_exprs = (
        F.expr(
            f"if(status = '{OK}', count_if(sheet_row IS NOT NULL AND {condition}), NULL) AS {name}"
        )
        for name, condition in conditions.items()
    )
    return resolve_labels(scan_df).groupBy("workbook_id", "status").agg(*count_exprs)
