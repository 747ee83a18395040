"""Queries for the accuracy, loss and misclassifications of saved models."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import metrics, reviews, scoring
from topicmill.operators.batching import BATCH_SIZE, in_full_batches
from topicmill.plans import evaluation
from topicmill.queries.history import STEP_OF_PATH_SQL
from topicmill.queries.inputs import (
    EXAMPLE_ORDER,
    HEADLINE_IDS,
    STATE_WIDTH,
    load_classifier,
    load_latest_head,
    load_stored_examples,
    load_valid_headlines,
)
from topicmill.queries.scoring import ALL_SCORES_SQL, IS_NEWEST_SQL, NEWEST_SCORES_SQL
from topicmill.sources.checkpoints import read_heads
from topicmill.sources.tables import read_table
from topicmill.storage import new_work_path

BAD_CASES_PER_LABEL = 20


def _load_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stored_examples(spark, data_dir).filter("label IS NOT NULL")


def _predict_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.predict(
        _load_labelled_examples(spark, data_dir), load_latest_head(spark, data_dir)
    )


def _load_full_test_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    test_examples = _load_labelled_examples(spark, data_dir).filter("split = 'test'")
    return test_examples.filter(in_full_batches(test_examples, EXAMPLE_ORDER))


def periodic_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each head checkpoint's accuracy on the same full test batches and flag the best one."""
    heads = read_heads(read_table(spark, data_dir, "head_checkpoints"))
    models = {
        checkpoint_id: head.model.require_width(STATE_WIDTH)
        for checkpoint_id, head in heads.items()
    }
    return metrics.compare_checkpoints(_load_full_test_batches(spark, data_dir), models)


PERIODIC_EVALUATION_SQL = f"""
WITH evaluated AS (
    SELECT checkpoint_id, label, predicted FROM ({ALL_SCORES_SQL}) WHERE split = 'test' AND label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY checkpoint_id ORDER BY example_id)
            <= count(*) OVER (PARTITION BY checkpoint_id) // 16 * 16
)
SELECT *, 100 * hits / nullif(n_rows, 0) AS accuracy, row_number() OVER (ORDER BY hits DESC, checkpoint_id) = 1 AS best
FROM (
    SELECT checkpoint_id, {STEP_OF_PATH_SQL.format("file_name")} AS step,
           count(label) AS n_rows, count(*) FILTER (predicted = label) AS hits
    FROM head_checkpoints LEFT JOIN evaluated USING (checkpoint_id) GROUP BY ALL
)
"""


def held_out_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest head's accuracy on the full test batches."""
    predictions = scoring.predict(
        _load_full_test_batches(spark, data_dir), load_latest_head(spark, data_dir)
    )
    return metrics.accuracy(predictions).selectExpr(
        f"n_rows div {BATCH_SIZE} AS batches", "*"
    )


HELD_OUT_ACCURACY_SQL = f"""
SELECT n_rows // 16 AS batches, n_rows, hits, n_rows - hits AS misses, accuracy
FROM ({PERIODIC_EVALUATION_SQL}) WHERE {IS_NEWEST_SQL}
"""


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest head's accuracy on all labelled examples per split; a gap indicates overfitting."""
    return metrics.accuracy(_predict_labelled_examples(spark, data_dir), "split")


ACCURACY_BY_SPLIT_SQL = f"""
SELECT split, count(*) AS n_rows, count(*) FILTER (predicted = label) AS hits, n_rows - hits AS misses,
       100 * hits / n_rows AS accuracy
FROM ({NEWEST_SCORES_SQL}) WHERE label IS NOT NULL GROUP BY split
"""


def label_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest head's precision, recall and F1 by split and label."""
    return metrics.per_label_metrics(
        _predict_labelled_examples(spark, data_dir), "split"
    )


LABEL_QUALITY_REPORT_SQL = f"""
WITH scored AS (SELECT * FROM ({NEWEST_SCORES_SQL}) WHERE label IS NOT NULL),
targets AS (SELECT split, label, count(*) AS t, count(*) FILTER (predicted = label) AS h FROM scored GROUP BY ALL),
guesses AS (SELECT split, predicted AS label, count(*) AS p FROM scored GROUP BY ALL)
SELECT split, label, coalesce(t, 0) AS n_target, coalesce(p, 0) AS n_predicted, coalesce(h, 0) AS hits,
       hits / p AS "precision", hits / t AS recall, 2 * hits / (n_target + n_predicted) AS f1
FROM targets FULL JOIN guesses USING (split, label)
"""


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest head's accuracy by split and 0.1-wide probability bin, to set a manual review threshold."""
    return metrics.calibration(_predict_labelled_examples(spark, data_dir), "split")


CONFIDENCE_BANDS_SQL = f"""
SELECT split, min_prob, n_rows, mean_prob, 100 * hits / n_rows AS accuracy,
       sum(n_rows) OVER surer / sum(n_rows) OVER (PARTITION BY split) AS accepted_share,
       100 * sum(hits) OVER surer / sum(n_rows) OVER surer AS accepted_accuracy
FROM (
    SELECT split, least(floor(prob * 10), 9) / 10 AS min_prob, count(*) AS n_rows, avg(prob) AS mean_prob,
           count(*) FILTER (predicted = label) AS hits
    FROM ({NEWEST_SCORES_SQL}) WHERE label IS NOT NULL GROUP BY ALL
)
WINDOW surer AS (PARTITION BY split ORDER BY min_prob DESC)
"""


def confident_bad_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most confident misclassifications per label to prioritize for manual review."""
    misclassified = metrics.bad_cases(_predict_labelled_examples(spark, data_dir))
    ranked = metrics.top_confident_errors(
        misclassified, "example_id", BAD_CASES_PER_LABEL
    )
    return ranked.select("target", "place", "example_id", "predicted", "prob")


CONFIDENT_BAD_CASES_SQL = f"""
SELECT target, row_number() OVER (PARTITION BY target ORDER BY prob DESC, example_id)::INT AS place,
       example_id, predicted, prob
FROM (SELECT label AS target, example_id, predicted, round(prob, 4) AS prob FROM ({NEWEST_SCORES_SQL}))
WHERE predicted <> target QUALIFY place <= 20
"""


def _compute_batch_losses(
    spark: SparkSession, data_dir: str, class_weighted: bool
) -> DataFrame:
    examples = load_stored_examples(spark, data_dir)
    model = load_latest_head(spark, data_dir)
    return metrics.batch_losses(
        examples, model, ["split"], EXAMPLE_ORDER, class_weighted=class_weighted
    )


_EXAMPLE_LOSSES_SQL = f"""
SELECT split, ln(total) + top - logits[target_id + 1] AS example_loss, count(*) OVER (PARTITION BY label) AS class_size,
       (row_number() OVER (PARTITION BY split ORDER BY example_id) - 1) // 16 AS batch_no
FROM ({NEWEST_SCORES_SQL}) WHERE target_id IS NOT NULL
"""


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest head's mean cross-entropy loss for each full batch of each split."""
    return _compute_batch_losses(spark, data_dir, class_weighted=False).drop(
        "weight_sum"
    )


CROSS_ENTROPY_SQL = f"""
SELECT split, batch_no, avg(example_loss) AS loss FROM ({_EXAMPLE_LOSSES_SQL}) GROUP BY ALL HAVING count(*) = 16
"""


def weighted_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss for each full batch, using class weights to offset class imbalance."""
    return _compute_batch_losses(spark, data_dir, class_weighted=True)


WEIGHTED_CROSS_ENTROPY_SQL = f"""
SELECT split, batch_no, sum(weight) AS weight_sum, sum(weight * example_loss) / sum(weight) AS loss
FROM (SELECT *, min(class_size) OVER () / class_size AS weight FROM ({_EXAMPLE_LOSSES_SQL}))
GROUP BY ALL HAVING count(*) = 16
"""


def _classify_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.classify(
        load_valid_headlines(spark, data_dir), *load_classifier(spark, data_dir)
    )


def bad_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all misclassified headlines to a CSV report and read it back."""
    return evaluation.write_bad_cases(
        _classify_headlines(spark, data_dir), new_work_path(spark, "evaluation")
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's confusion matrix over the entire corpus."""
    return metrics.confusion_matrix(_classify_headlines(spark, data_dir))


def model_against_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model and the originally assigned labels against the resolved review labels."""
    resolved = reviews.resolve_labels(
        read_table(spark, data_dir, "review_rows")
    ).filter("label IS NOT NULL")
    return metrics.compare_with_assigned_labels(
        scoring.classify(resolved, *load_classifier(spark, data_dir), text="title")
    )


def evaluate_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's per-row results on the corpus test split and write misclassifications to CSV."""
    corpus = read_table(spark, data_dir, "headlines").drop("gid")
    output_path = new_work_path(spark, "evaluation")
    encoder, model = load_classifier(spark, data_dir)
    return evaluation.evaluate_checkpoint(
        corpus, HEADLINE_IDS, encoder, model, output_path
    )


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest model's accuracy per label from a 10% random sample of the corpus."""
    corpus = read_table(spark, data_dir, "headlines")
    return evaluation.estimate_accuracy(
        corpus, HEADLINE_IDS, *load_classifier(spark, data_dir)
    )
