"""Tests for classifier evaluation and hyperparameter tuning with MLlib."""

import pytest
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel

from tests.support import brute_force
from tests.support.frames import frame
from tests.test_lockstep import LABELS, generate_examples
from topicmill.ml.classification import HeadTrainer
from topicmill.ml.evaluation import TopicEvaluator

LABEL_PREDICTION_PAIRS = [
    ("a", "a"),
    ("a", "a"),
    ("a", "b"),
    ("a", None),
    ("b", "b"),
    ("c", "stray"),
    (None, "a"),
]


@pytest.mark.parametrize(
    ("metric", "expected"),
    [("accuracy", 3 / 6), ("meanRecall", 1.5 / 3), ("meanF1", 4 / 9)],
)
def test_metrics_match_hand_computed_values(spark, metric, expected):
    df = frame(
        spark,
        "topic string, guess string, label string",
        [(*row, "theirs") for row in LABEL_PREDICTION_PAIRS],
    )
    evaluator = TopicEvaluator(
        labelCol="topic", predictionCol="guess", metricName=metric
    )
    assert evaluator.evaluate(df) == pytest.approx(expected)


def test_mean_recall_penalizes_missed_minority_class(spark):
    df = frame(spark, "label string, predicted string", [("a", "a")] * 9 + [("b", "a")])
    assert (
        TopicEvaluator().evaluate(df),
        TopicEvaluator(metricName="meanRecall").evaluate(df),
    ) == (0.9, 0.5)


def test_evaluator_rejects_unknown_metric_and_unlabelled_data(spark):
    df = frame(spark, "label string, predicted string", [(None, "a")])
    with pytest.raises(ValueError, match="no rows with a label"):
        TopicEvaluator().evaluate(df)
    with pytest.raises(ValueError, match="metric must be"):
        TopicEvaluator(metricName="area").evaluate(df)


def test_cross_validator_metrics_match_serial_training_after_save_and_load(
    spark, tmp_path
):
    examples = generate_examples(4 * 16, 1)
    learning_rates = (0.001, 0.3)

    def compute_fold_accuracy(rate: float, fold: int) -> float:
        head = brute_force.Head(LABELS)
        train = examples[1 - fold :: 2]
        for batch in (train[:16], train[16:]):
            head.update(batch, rate)
        return head.accuracy(examples[fold::2]) / 100

    rows = [(row_no, row_no % 2, *row) for row_no, row in enumerate(examples)]
    df = frame(
        spark, "row_no bigint, fold int, label string, features array<double>", rows
    )
    trainer = HeadTrainer(shuffle=False, epochs=1)
    grid = [{trainer.rate: rate} for rate in learning_rates]
    cv = CrossValidator(
        estimator=trainer,
        estimatorParamMaps=grid,
        evaluator=TopicEvaluator(),
        numFolds=2,
    )
    cv.setFoldCol("fold").fit(df).save(str(tmp_path / "tuned"))
    cv_model = CrossValidatorModel.load(str(tmp_path / "tuned"))
    expected = [
        (compute_fold_accuracy(rate, 0) + compute_fold_accuracy(rate, 1)) / 2
        for rate in learning_rates
    ]
    assert cv_model.avgMetrics == pytest.approx(expected)
    assert cv_model.transform(df).filter("predicted IS NOT NULL").count() == len(rows)
