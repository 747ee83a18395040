"""Check the raw-file queries against Python's csv module and an independent workbook reader."""

from collections import Counter

from tests.support import brute_force
from tests.support.compare import assert_rows_equal, table
from topicmill.queries import curation, streams


def test_csv_corpus_scan(spark, data_dir):
    assert_rows_equal(
        curation.csv_corpus_scan(spark, data_dir),
        brute_force.read_corpus_records(data_dir),
    )


def test_xlsx_sheet_scan(spark, data_dir):
    expected = [
        (workbook_id, row_number, brute_force.parse_int64(gid), *cells)
        for workbook_id, (_, rows) in brute_force.read_review_sheets(data_dir).items()
        for row_number, gid, *cells in rows
    ]
    assert_rows_equal(curation.xlsx_sheet_scan(spark, data_dir), expected)


def test_workbook_validation(spark, data_dir):
    corpus = brute_force.read_sheet_corpus(data_dir)
    expected = []
    for workbook_id, (status, _) in brute_force.read_review_sheets(data_dir).items():
        rows = [
            (gid, text, label)
            for id_, _, gid, label, text in corpus
            if id_ == workbook_id
        ]
        counts = [
            len(rows),
            *(sum(row[column] is None for row in rows) for column in range(3)),
        ]
        expected.append(
            (workbook_id, status, *(counts if status == "ok" else [None] * 4))
        )
    assert_rows_equal(curation.workbook_validation(spark, data_dir), expected)


def test_curate_workbooks(spark, data_dir):
    assert_rows_equal(
        curation.curate_workbooks(spark, data_dir),
        [row[2:] for row in brute_force.read_sheet_corpus(data_dir)],
    )


def test_stream_workbook_ingest(spark, data_dir):
    assert_rows_equal(
        streams.stream_workbook_ingest(spark, data_dir),
        brute_force.read_sheet_corpus(data_dir),
    )


def test_export_label_lists(spark, data_dir):
    catalogues = brute_force.read_catalogues(data_dir)
    expected = [
        (workbook_id, *line)
        for workbook_id, labels in catalogues.items()
        for line in enumerate(labels)
    ]
    assert_rows_equal(curation.export_label_lists(spark, data_dir), expected)


def test_label_catalog_audit(spark, data_dir):
    catalog_counts = Counter(
        label
        for labels in brute_force.read_catalogues(data_dir).values()
        for label in set(labels)
    )
    review_counts = Counter(
        row["assigned_label"] for row in table(data_dir, "review_rows")
    )
    headline_counts = Counter(row["label"] for row in table(data_dir, "headlines"))

    def get_status(label):
        return (
            "unlisted"
            if not catalog_counts[label]
            else "ok" if review_counts[label] + headline_counts[label] else "unused"
        )

    labels = {*catalog_counts, *review_counts, *headline_counts} - {None}
    expected = [
        (
            label,
            catalog_counts[label],
            review_counts[label],
            headline_counts[label],
            get_status(label),
        )
        for label in labels
    ]
    assert_rows_equal(curation.label_catalog_audit(spark, data_dir), expected)


def test_corpus_union(spark, data_dir):
    source_rows = [
        *(
            ("headlines", row["gid"], row["label"], row["text"])
            for row in table(data_dir, "headlines")
        ),
        *(
            ("files", *record[2:])
            for record in brute_force.read_corpus_records(data_dir)
        ),
        *(
            ("reviews", row["gid"], row["label"], row["title"])
            for row in brute_force.resolved_reviews(data_dir)
        ),
    ]
    assert_rows_equal(
        curation.corpus_union(spark, data_dir),
        [row for row in source_rows if row[2] and row[3]],
    )
