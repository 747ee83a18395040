"""Readers and writers for text files where line numbers matter: vocabularies and label lists.

Vocabularies are read in input splits. A label list is a single sheet column and is read as a whole file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import SPECIAL_TOKENS
from topicmill.operators.summaries import join_summary
from topicmill.session import default_settings
from topicmill.storage import materialize, replacing

MAX_VOCABULARY_LINES = 5_000_000


def _numbered_lines() -> Column:
    """Explode a file's content into ``line_no`` and ``line``. A trailing newline does not add an empty line."""
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return F.posexplode(lines).alias("line_no", "line")


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    """Overwrite the directory with a single file containing one token per line, ordered by ``token_id``."""
    if vocabulary.count() > MAX_VOCABULARY_LINES:
        raise ValueError(
            f"a vocabulary file holds at most {MAX_VOCABULARY_LINES:,} tokens"
        )
    sorted_vocabulary = vocabulary.coalesce(1).sortWithinPartitions("token_id")
    with replacing(sorted_vocabulary.select("token"), path) as writer:
        writer.text(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file of any size as zero-based ``line_no`` and ``line`` columns.

    Lines are numbered within each input split, then offset by the line count of all preceding splits.
    Raises ``ValueError`` unless ``path`` resolves to exactly one file.
    """
    text_df = spark.read.text(path, lineSep="\n")
    if len(text_df.inputFiles()) != 1:
        raise ValueError(f"{path} must be, or hold, exactly one file")
    select_exprs = (
        "value AS line",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS counter",
    )
    lines = materialize(text_df.selectExpr(*select_exprs))
    split_stats = lines.groupBy("split").agg(
        F.count("*").alias("size"), F.min("counter").alias("first")
    )
    offsets = split_stats.selectExpr(
        "split", "sum(size) OVER (ORDER BY split) - size - first AS shift"
    )
    return join_summary(lines, offsets, "split").selectExpr(
        "counter + shift AS line_no", "line"
    )


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read each distinct ``token``, with its last line number as ``token_id`` and occurrence count as ``n_lines``.

    Raises ``ValueError`` if a special token is missing.
    """
    lines = read_numbered_lines(spark, path)
    found_tokens = (
        lines.filter(F.col("line").isin(*SPECIAL_TOKENS))
        .agg(F.collect_set("line"))
        .first()[0]
    )
    if missing_tokens := [
        token for token in SPECIAL_TOKENS if token not in found_tokens
    ]:
        raise ValueError(f"the vocabulary lacks the special tokens {missing_tokens}")
    return lines.groupBy(F.expr("line AS token")).agg(
        F.expr("max(line_no) AS token_id"), F.expr("count(*) AS n_lines")
    )


def write_label_lists(catalogue_scan: DataFrame, path: str) -> None:
    """Overwrite the directory with one label file per workbook, in sheet order, under ``workbook_id=<id>/``.

    The scan reads each workbook in a single task, so no shuffle is needed to get one file per workbook.
    """
    labels = catalogue_scan.filter("label IS NOT NULL").sortWithinPartitions(
        "workbook_id", "sheet_row"
    )
    with replacing(labels.select("workbook_id", "label"), path) as writer:
        writer.partitionBy("workbook_id").text(path)


def read_label_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_label_lists`` as ``workbook_id``, zero-based ``line_no`` and ``label`` columns."""
    # Cap listing parallelism: by default Spark would launch one task for each of these tiny directories.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    workbook_id = F.regexp_extract(
        "_metadata.file_path", r"=(-?[0-9]+)/[^/]+$", 1
    ).cast("bigint")
    lines = files.select(workbook_id.alias("workbook_id"), _numbered_lines())
    return lines.selectExpr(
        "workbook_id", "bigint(line_no) AS line_no", "line AS label"
    )
