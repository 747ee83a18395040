import pytest

from tests.support.compare import assert_rows_equal
from tests.support.frames import make_corpus, frame
from topicmill.operators import labels, summaries
from topicmill.plans import preparation

CORPUS_SCHEMA = "gid bigint, label string, text string"


@pytest.mark.parametrize("max_local_labels", [100, 2])
def test_dictionary_is_independent_of_single_task_label_limit(
    spark, monkeypatch, max_local_labels
):
    monkeypatch.setattr(summaries, "MAX_SUMMARY_ROWS", max_local_labels)
    # The fullwidth tilde (U+FF5E) sorts before the emoji by code point, but after it in UTF-16 order.
    label_counts = {"b": 8, "B": 4, "～": 4, "😀": 4, "a": 2, "rare": 1}
    corpus_df = frame(
        spark,
        CORPUS_SCHEMA,
        [
            (None, label, "t")
            for label, count in label_counts.items()
            for _ in range(count)
        ],
    )
    dictionary_df = labels.build_dictionary(labels.count_labels(corpus_df), min_count=2)
    expected = [
        ("b", 0, 8, 0.25),
        ("B", 1, 4, 0.5),
        ("～", 2, 4, 0.5),
        ("😀", 3, 4, 0.5),
        ("a", 4, 2, 1.0),
    ]
    assert_rows_equal(dictionary_df, expected)
    expected_encoded = [
        (None, label, "t", label_id, weight)
        for label, label_id, count, weight in expected
        for _ in range(count)
    ]
    assert_rows_equal(labels.encode_labels(corpus_df, dictionary_df), expected_encoded)


def test_strict_validation_fails_only_on_null_label_or_text(spark):
    blank_df = frame(
        spark, CORPUS_SCHEMA, [(1, "", " "), (1, "a", ""), (None, "a", "t")]
    )
    assert_rows_equal(
        labels.validate(blank_df, strict=True), [(3, 1, 0, 0, 3, 1, 2, True)]
    )
    with pytest.raises(
        ValueError, match="1 corpus rows have no label and 2 have no text"
    ):
        labels.validate(
            frame(spark, CORPUS_SCHEMA, [(1, None, None), (2, "a", None)]), strict=True
        )


def test_collect_bounded_enforces_row_and_byte_limits(spark):
    assert summaries.collect_bounded(spark.range(10), "ids", max_rows=10).num_rows == 10
    for limits in ({"max_rows": 9}, {"max_rows": 10, "max_bytes": 40}):
        with pytest.raises(ValueError, match="ids must fit"):
            summaries.collect_bounded(spark.range(10), "ids", **limits)


def test_values_over_byte_limit_are_not_collected(spark, monkeypatch):
    df = spark.range(3).selectExpr(
        "array(struct(repeat('x', 50000) AS text, array(array(1.0D)) AS numbers)) AS all"
    )
    collected = []
    original_to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: collected.append(original_to_arrow(self)) or collected[-1],
    )
    assert (
        summaries.collect_if_small(df, 10, 150_000) is None
        and collected[0].nbytes < 1_000
    )
    assert summaries.collect_if_small(df, 10, 151_000).num_rows == 3


def test_reports_include_all_labels_at_high_cardinality(spark, tmp_path):
    corpus_df = make_corpus(spark, [9, *[1] * 1_500])
    assert preparation.drop_rare_labels(corpus_df, 2, str(tmp_path)).count() == 9
    preparation.capped_split(
        corpus_df, ["row_no"], preparation.SplitSettings(class_cap=5), str(tmp_path)
    )
    rare_labels = [str(label) for label in range(1, 1_501)]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "dropped_labels")),
        [(label, 1) for label in rare_labels],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "class_sizes")),
        [("0", 9, 5), *((label, 1, 1) for label in rare_labels)],
    )
