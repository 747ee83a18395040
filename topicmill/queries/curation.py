"""Queries for ingesting raw files, resolving review labels and exporting corpora."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import reviews
from topicmill.plans import curation
from topicmill.plans.review_queue import send_to_review
from topicmill.queries.inputs import RESOLVED_REVIEWS_SQL, load_tuned_classifier
from topicmill.sources import corpus_files, csv_files, workbooks
from topicmill.sources.tables import read_table
from topicmill.storage import new_work_path


def _load_resolved_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.resolve_labels(read_table(spark, data_dir, "review_rows"))


def csv_corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the corpus CSV files into typed records, flagging malformed ones."""
    records = corpus_files.read_cells(read_table(spark, data_dir, "corpus_files"))
    curation.quarantine_malformed(records, new_work_path(spark, "scan"))
    return records.select("file_id", "status", "gid", "label", "text")


def xlsx_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review sheets of all valid workbooks into one typed DataFrame."""
    return workbooks.get_sheet_rows(
        workbooks.scan_reviews(read_table(spark, data_dir, "review_workbooks"))
    )


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid workbooks and count the incomplete rows in valid ones."""
    return workbooks.validate_reviews(
        workbooks.scan_reviews(read_table(spark, data_dir, "review_workbooks"))
    )


def curate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training corpus from the review workbooks, write it to CSV and read it back."""
    return curation.curate_workbooks(
        read_table(spark, data_dir, "review_workbooks"), new_work_path(spark, "curated")
    )


def export_label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each workbook's label catalogue to a text file and read it back."""
    return curation.export_label_lists(
        read_table(spark, data_dir, "review_workbooks"), new_work_path(spark, "labels")
    )


def label_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its resolved label, in the corpus schema."""
    return reviews.to_corpus(_load_resolved_reviews(spark, data_dir), "review_id")


LABEL_CORRECTION_SQL = (
    f"SELECT review_id, gid, label, title AS text FROM ({RESOLVED_REVIEWS_SQL})"
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five reviews as a preview of the table."""
    return (
        read_table(spark, data_dir, "review_rows")
        .orderBy("review_id")
        .limit(curation.PREVIEW_ROWS)
    )


PREVIEW_ROWS_SQL = "SELECT * FROM review_rows ORDER BY review_id LIMIT 5"


def reviewed_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews to CSV, with the resolved label replacing the date column, and read them back."""
    return csv_files.write_csv(
        _load_resolved_reviews(spark, data_dir), new_work_path(spark, "reviewed")
    )


REVIEWED_CSV_SINK_SQL = f"""
SELECT review_id, gid, nullif(title, '') AS title, nullif(assigned_label, '') AS assigned_label,
       nullif(flag, '') AS flag, nullif(corrected_label, '') AS corrected_label, nullif(label, '') AS label
FROM ({RESOLVED_REVIEWS_SQL})
"""


def corpus_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored corpus, as read back from an export in the ``gid,label,text`` format."""
    corpus = read_table(spark, data_dir, "headlines").select("gid", "label", "text")
    return csv_files.write_csv(corpus, new_work_path(spark, "corpus"))


CORPUS_CSV_SINK_SQL = (
    "SELECT gid, nullif(label, '') AS label, nullif(text, '') AS text FROM headlines"
)


def corpus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored corpus, CSV files and resolved reviews into one export and read it back."""
    sources = {
        "headlines": read_table(spark, data_dir, "headlines"),
        "files": corpus_files.well_formed(
            corpus_files.parse(read_table(spark, data_dir, "corpus_files"))
        ),
        "reviews": label_correction(spark, data_dir),
    }
    return curation.export_corpus(sources, new_work_path(spark, "corpus"))


def merge_reviews_into_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus into an article table, upsert the resolved reviews and return the result."""
    work_dir = new_work_path(spark, "articles")
    table = curation.article_table(spark, posixpath.join(work_dir, "corpus"))
    curation.store_articles(read_table(spark, data_dir, "headlines"), table)
    curation.merge_reviews(
        read_table(spark, data_dir, "review_rows"),
        table,
        posixpath.join(work_dir, "quarantine"),
    )
    return table.read()


LATEST_VERDICTS_SQL = f"""
SELECT gid, review_id, label, title AS text, count(*) OVER (PARTITION BY gid) AS n_reviews
FROM ({RESOLVED_REVIEWS_SQL})
WHERE gid IS NOT NULL AND title IS NOT NULL AND label IS NOT NULL
QUALIFY review_id = max(review_id) OVER (PARTITION BY gid)
"""

MERGE_REVIEWS_INTO_CORPUS_SQL = f"""
WITH verdicts AS ({LATEST_VERDICTS_SQL})
SELECT gid, label, text, review_id FROM verdicts
UNION ALL
SELECT gid, label, text, NULL FROM headlines
WHERE gid IS NOT NULL AND gid NOT IN (SELECT gid FROM verdicts)
QUALIFY row_no = max(row_no) OVER (PARTITION BY gid)
"""


def disputed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles with conflicting review labels, flagging those where the latest differs from the majority."""
    return reviews.find_label_conflicts(read_table(spark, data_dir, "review_rows"))


DISPUTED_ARTICLES_SQL = f"""
SELECT gid, count(*) AS n_reviews, count(DISTINCT label) AS n_labels,
       first(label ORDER BY review_id DESC) AS latest_label,
       first(label ORDER BY votes DESC, review_id DESC) AS majority_label,
       max(votes) AS majority_votes, latest_label <> majority_label AS overruled
FROM (
    SELECT *, count(*) OVER (PARTITION BY gid, label) AS votes FROM ({RESOLVED_REVIEWS_SQL})
    WHERE gid IS NOT NULL AND title IS NOT NULL AND label IS NOT NULL
)
GROUP BY gid HAVING n_labels > 1
"""


def review_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each assigned label's rejection rate and its share of all rejections."""
    return reviews.compute_error_rates(read_table(spark, data_dir, "review_rows"))


REVIEW_ERROR_RATES_SQL = """
SELECT *, flagged / n_rows AS error_rate, flagged / nullif(sum(flagged) OVER (), 0) AS error_share
FROM (
    SELECT assigned_label, count(*) AS n_rows,
           count(*) FILTER (flag IS DISTINCT FROM '否') AS flagged,
           count(*) FILTER (flag IS DISTINCT FROM '否' AND corrected_label IS NULL) AS unresolved
    FROM review_rows WHERE assigned_label IS NOT NULL GROUP BY assigned_label
)
"""


def label_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections by assigned and resolved label to identify commonly confused topics."""
    return reviews.count_label_transitions(read_table(spark, data_dir, "review_rows"))


LABEL_TRANSITIONS_SQL = f"""
SELECT assigned_label, label, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY assigned_label) AS share
FROM ({RESOLVED_REVIEWS_SQL}) WHERE assigned_label <> label GROUP BY assigned_label, label
"""


def label_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the labels in use with the workbook catalogues to find unlisted and unused labels."""
    catalogues = workbooks.get_catalogue_labels(
        workbooks.scan_catalogues(read_table(spark, data_dir, "review_workbooks"))
    )
    return reviews.audit_catalogues(
        catalogues,
        read_table(spark, data_dir, "review_rows"),
        read_table(spark, data_dir, "headlines"),
    )


def lines_to_review_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label incoming lines with the fine-tuned model, write daily review workbooks and read them back."""
    lines = read_table(spark, data_dir, "incoming_lines")
    sheets = send_to_review(
        lines, *load_tuned_classifier(spark, data_dir), new_work_path(spark, "review")
    )
    return sheets.select(
        "ds",
        "book_no",
        "sheet_row",
        "gid",
        "title",
        "assigned_label",
        "flag",
        "corrected_label",
    )
