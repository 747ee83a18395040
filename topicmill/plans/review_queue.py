"""Export model predictions for human review. Review results feed back into the corpus through ``curation``."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.model import Model
from topicmill.operators.encoder import AnyEncoder
from topicmill.operators.metrics import PROBABILITY_DECIMALS
from topicmill.operators.ranking import order_by_id, with_position
from topicmill.operators.scoring import classify
from topicmill.sources import workbooks
from topicmill.sources.workbook_sink import MAX_SHEET_ROWS, write_workbooks
from topicmill.storage import materialize
from topicmill.streaming.predictions import filter_scorable_lines

LINES_PER_WORKBOOK = 1_000

_UTC_DAY = "date_format(date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400))), 'yyyyMMdd')"


def send_to_review(
    lines: DataFrame,
    encoder: AnyEncoder,
    model: Model,
    output: str,
    lines_per_workbook: int = LINES_PER_WORKBOOK,
) -> DataFrame:
    """Classify the scorable lines and write them to ``workbooks`` as ``<ds>-<book_no>.xlsx``.

    Lines must have ``line_id``, ``sent_at`` and ``text``, and are deduplicated by ``line_id``. Each UTC day's lines
    are sorted by rounded probability (lowest confidence first), then by id, and split into workbooks numbered from 0.
    The sort is distributed across tasks, and each task holds at most the workbooks it writes.
    Returns the review sheet rows read back from storage, with their ``book_no``.
    """
    if not 0 < lines_per_workbook < MAX_SHEET_ROWS:
        raise ValueError(
            f"a workbook holds from 1 to {MAX_SHEET_ROWS - 1:,} lines, not {lines_per_workbook}"
        )
    deduplicated_df = filter_scorable_lines(
        lines.select("line_id", "sent_at", "text")
    ).dropDuplicates(["line_id"])
    labelled_df = classify(deduplicated_df, encoder, model).selectExpr(
        "line_id AS gid",
        f"{_UTC_DAY} AS ds",
        "text AS title",
        "predicted AS assigned_label",
        f"bigint(round(round(prob, {PROBABILITY_DECIMALS}) * 1e{PROBABILITY_DECIMALS})) AS certainty",
    )
    workbooks_df = (
        with_position(materialize(labelled_df), ["ds"], order_by_id("certainty", "gid"))
        .groupBy(
            F.expr(
                f"format_string('%s-%05d.xlsx', ds, position div {lines_per_workbook:d}) AS file_name"
            )
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, gid, ds, title, assigned_label))) AS rows"
            )
        )
    )
    write_workbooks(
        workbooks_df, model.labels, folder := posixpath.join(output, "workbooks")
    )
    scan_df = workbooks.scan_reviews(
        workbooks.read_workbooks(lines.sparkSession, folder)
    )
    book_no = F.regexp_extract("file_name", r"([0-9]+)\.xlsx\z", 1).cast("bigint")
    return workbooks.get_sheet_rows(scan_df.withColumn("book_no", book_no)).drop(
        "workbook_id"
    )
