"""Test reports against hand-computed results on small tables, covering ties, nulls and division by zero."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import assert_rows_equal
from topicmill.queries import curation, evaluation, history, labels, splits
from topicmill.sources.tables import SCHEMAS


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(**rows_by_table: list[dict]) -> str:
        for name, rows in rows_by_table.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            rows_with_ids = [
                {schema.names[0]: row_id} | row for row_id, row in enumerate(rows)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows_with_ids[::-1], schema),
                tmp_path / f"{name}.parquet",
            )
        return str(tmp_path)

    return write_tables


def reviews(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("assigned_label", "flag", "corrected_label"), row)) for row in rows
    ]


def headlines(**class_sizes: int) -> list[dict]:
    invalid_rows = [{"label": "a"}, {"text": "t"}]
    return invalid_rows + [
        {"label": label, "text": "t"}
        for label, size in class_sizes.items()
        for _ in range(size)
    ]


def head(file_name: str, *label_order: str) -> dict:
    """Build a head checkpoint whose logits are the example's first feature for the first label and 0 for the second."""
    adam_state = {"updates": 1, "m": [[0] * 33] * 2, "v": [[0] * 33] * 2}
    weight = [[1] + [0] * 31, [0] * 32]
    return {
        "file_name": file_name,
        "labels": label_order,
        "weight": weight,
        "bias": [0, 0],
        "optimizer": adam_state,
    }


def examples(split: str, *rows: tuple[str | None, float]) -> list[dict]:
    return [
        {"split": split, "label": label, "states": [[first_feature] + [0] * 31]}
        for label, first_feature in rows
    ]


def test_review_error_rates(spark, tables):
    rows = reviews(
        ("a", "否", "b"),
        ("a", "是", "b"),
        ("a", "是", "b"),
        ("a", None, None),
        ("b", "否 ", None),
    )
    data_dir = tables(review_rows=rows + reviews(("c", "否", None), (None, "是", "a")))
    expected = [
        ("a", 4, 3, 1, 0.75, 0.75),
        ("b", 1, 1, 1, 1.0, 0.25),
        ("c", 1, 0, 0, 0.0, 0.0),
    ]
    assert_rows_equal(curation.review_error_rates(spark, data_dir), expected)


def test_error_share_is_null_without_rejections(spark, tables):
    data_dir = tables(review_rows=reviews(("a", "否", None)))
    assert_rows_equal(
        curation.review_error_rates(spark, data_dir), [("a", 1, 0, 0, 0.0, None)]
    )


def test_label_transitions(spark, tables):
    changed = reviews(*[("a", "是", "b")] * 3, ("a", None, "A"), ("b", "是", "b "))
    unchanged = reviews(
        ("a", "否", "c"), ("a", "是", "a"), ("a", "是", None), (None, "是", "a")
    )
    expected = [("a", "b", 3, 0.75), ("a", "A", 1, 0.25), ("b", "b ", 1, 1.0)]
    assert_rows_equal(
        curation.label_transitions(spark, tables(review_rows=changed + unchanged)),
        expected,
    )


def test_disputed_articles(spark, tables):
    # The last article's second review has a null label, so it does not conflict with the first review.
    review_labels = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "b"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (3, "a"),
        (3, None),
    ]
    rows = [
        {"gid": gid, "title": "t", "flag": "是", "corrected_label": label}
        for gid, label in review_labels
    ]
    expected = [(1, 3, 2, "b", "a", 2, True), (2, 2, 2, "a", "a", 1, False)]
    assert_rows_equal(
        curation.disputed_articles(spark, tables(review_rows=rows)), expected
    )


def test_label_threshold_report(spark, tables):
    expected = [
        (0, 120, 120, 4, []),
        (10, 120, 110, 2, ["B", "a"]),
        (100, 120, 100, 1, ["B", "a", "b"]),
    ]
    expected += [
        (min_count, 120, 0, 0, ["B", "a", "b", "c"]) for min_count in (1_000, 10_000)
    ]
    assert_rows_equal(
        labels.label_threshold_report(
            spark, tables(headlines=headlines(a=9, b=10, c=100, B=1))
        ),
        expected,
    )


def test_split_summary(spark, tables):
    # With a cap of 100, the test quota of 120 leaves no training rows for the first label.
    uncapped = [("train", 604, 3, 37, 592, 12), ("test", 150, 2, 9, 144, 6)]
    expected = [(cap, *row) for cap in ("none", "7000") for row in uncapped]
    expected += [("100", "train", 74, 2, 4, 64, 10), ("100", "test", 130, 2, 8, 128, 2)]
    assert_rows_equal(
        splits.split_summary(spark, tables(headlines=headlines(a=600, b=150, c=4))),
        expected,
    )


def test_label_quality_report(spark, tables):
    # A feature of 0 gives equal logits, and ties resolve to the first label.
    states = examples(
        "test", ("a", 1), ("a", 0), ("a", -1), ("c", 1), (None, 1)
    ) + examples("train", ("b", -1))
    expected = [
        ("test", "a", 3, 3, 2, 2 / 3, 2 / 3, 2 / 3),
        ("test", "b", 0, 1, 0, 0.0, None, 0.0),
        ("test", "c", 1, 0, 0, None, 0.0, 0.0),
        ("train", "b", 1, 1, 1, 1.0, 1.0, 1.0),
    ]
    data_dir = tables(
        hidden_states=states, head_checkpoints=[head("m_step_1.pt", "a", "b")]
    )
    assert_rows_equal(evaluation.label_quality_report(spark, data_dir), expected)


def test_confidence_bands(spark, tables):
    # A feature of 0 gives a probability of exactly 0.5; a feature of 100 or -100 gives exactly 1.
    states = examples(
        "test", ("a", 100), ("b", -100), ("c", 100), ("b", 0), (None, 0)
    ) + examples("train", ("a", 0))
    expected = [
        ("test", 0.9, 3, 1.0, 200 / 3, 0.75, 200 / 3),
        ("test", 0.5, 1, 0.5, 0.0, 1.0, 50.0),
        ("train", 0.5, 1, 0.5, 100.0, 1.0, 100.0),
    ]
    data_dir = tables(
        hidden_states=states, head_checkpoints=[head("m_step_1.pt", "a", "b")]
    )
    assert_rows_equal(evaluation.confidence_bands(spark, data_dir), expected)


def test_confident_bad_cases(spark, tables):
    # Features 1 and 1.0001 both give a rounded probability of 0.7311, so the smaller id ranks first.
    states = examples(
        "test", ("a", 5), (None, 5), ("c", 1), ("c", 1.0001), ("c", 2), *[("b", 0)] * 21
    )
    expected = [
        ("c", 1, 4, "a", 0.8808),
        ("c", 2, 2, "a", 0.7311),
        ("c", 3, 3, "a", 0.7311),
    ]
    expected += [("b", rank, 4 + rank, "a", 0.5) for rank in range(1, 21)]
    data_dir = tables(
        hidden_states=states, head_checkpoints=[head("m_step_1.pt", "a", "b")]
    )
    assert_rows_equal(evaluation.confident_bad_cases(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("unknown_rows", "expected"),
    [
        (
            3,
            [
                (0, 100, 16, 6, 37.5, False),
                (1, None, 16, 7, 43.75, True),
                (2, 7, 16, 7, 43.75, False),
            ],
        ),
        (
            0,
            [
                (0, 100, 0, 0, None, True),
                (1, None, 0, 0, None, False),
                (2, 7, 0, 0, None, False),
            ],
        ),
    ],
)
def test_periodic_evaluation(spark, tables, unknown_rows, expected):
    # The last two rows would make the first head the best, but they are dropped as an incomplete batch.
    rows = [
        (None, 1),
        *[("a", 1)] * 7,
        *[("b", 1)] * 6,
        *[("c", 1)] * unknown_rows,
        *[("b", 1)] * 2,
    ]
    heads = [
        head("m_Accuracy_99_0_step_100.pt", "b", "a"),
        head("no step.pt", "a", "b"),
        head("m_7.pt", "a", "b"),
    ]
    data_dir = tables(
        hidden_states=examples("train", ("a", 1)) + examples("test", *rows),
        head_checkpoints=heads,
    )
    assert_rows_equal(evaluation.periodic_evaluation(spark, data_dir), expected)


def test_weighted_cross_entropy(spark, tables):
    # Including incomplete batches, the two labels have 20 and 5 rows, so their class weights are 0.25 and 1.
    train = examples("train", ("c", 1), (None, 1), *[("a", 0)] * 12, *[("b", 1)] * 5)
    states = train + examples("test", *[("a", 0)] * 8)
    data_dir = tables(
        hidden_states=states, head_checkpoints=[head("m_step_1.pt", "a", "b")]
    )
    loss = (3 * math.log(2) + 4 * math.log(1 + math.e)) / 7
    assert_rows_equal(
        evaluation.weighted_cross_entropy(spark, data_dir), [("train", 0, 7.0, loss)]
    )


def test_best_run_per_model(spark, tables):
    runs = [{"model_name": name} for name in ("m", "m", "m", "M")]
    metrics = [
        (0, 100, 50.0),
        *[(0, 200, 87.5)] * 2,
        (0, 300, 87.5),
        (1, 100, 87.5),
        (3, 1, None),
        (9, 1, 99.0),
    ]
    steps = [dict(zip(("run_id", "step", "accuracy"), row)) for row in metrics]
    expected = [
        ("m", 3, 3, 0, 200, 87.5, "m_Accuracy_87_5_step_200.pt"),
        ("M", 1, 0, None, None, None, None),
    ]
    assert_rows_equal(
        history.best_run_per_model(spark, tables(train_runs=runs, train_steps=steps)),
        expected,
    )
