"""Resolve manual reviews of assigned labels and report on label quality.

A review has ``gid``, ``title``, ``assigned_label``, ``flag`` and ``corrected_label``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.labels import count_labels
from topicmill.operators.summaries import settle

# The flag answers "is the assigned label wrong?". Only an exact match on this word ("no") confirms the label.
CONFIRMING_FLAG = "否"

_IS_REJECTED = f"flag IS DISTINCT FROM '{CONFIRMING_FLAG}'"
_IS_COMPLETE = "gid IS NOT NULL AND title IS NOT NULL AND label IS NOT NULL"


def resolve_labels(reviews: DataFrame) -> DataFrame:
    """Add the final ``label`` and drop the sampling date ``ds``.

    Use the assigned label if the flag confirms it. Otherwise use the corrected
    label, even if null, so that a rejected label never re-enters the corpus.
    """
    return reviews.drop("ds").selectExpr(
        "*", f"if({_IS_REJECTED}, corrected_label, assigned_label) AS label"
    )


def to_corpus(resolved: DataFrame, *id_cols: str) -> DataFrame:
    """Project resolved reviews onto the corpus schema: ``id_cols``, ``gid``, ``label`` and ``text``."""
    return resolved.select(*id_cols, "gid", "label", F.expr("title AS text"))


def reviews_to_verdicts(reviews: DataFrame) -> DataFrame:
    """Convert each complete review to a verdict: ``gid``, ``review_id``, ``label``, ``text`` and ``n_reviews``."""
    complete = resolve_labels(reviews).filter(_IS_COMPLETE)
    return complete.selectExpr(
        "gid", "review_id", "label", "title AS text", "1L AS n_reviews"
    )


def combine_verdicts(verdicts: DataFrame) -> DataFrame:
    """Deduplicate verdicts by article, keeping the highest ``review_id`` and summing ``n_reviews``.

    Results can be combined again in any order, and hot keys are partially aggregated before the shuffle.
    """
    latest = F.expr("max(struct(review_id, label, text)) AS latest")
    total = F.expr("sum(n_reviews) AS n_reviews")
    return (
        verdicts.groupBy("gid")
        .agg(latest, total)
        .select("gid", "latest.*", "n_reviews")
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each article's latest complete review by ``review_id``, with ``n_reviews`` counting the complete ones."""
    return combine_verdicts(reviews_to_verdicts(reviews))


def find_label_conflicts(reviews: DataFrame) -> DataFrame:
    """Return articles whose complete reviews disagree, with the ``latest_label`` and the ``majority_label``.

    Tied votes go to the most recently reviewed label. ``overruled`` is true when
    the latest review, which the corpus uses, disagrees with the majority.
    """
    vote_aggs = F.expr("count(*) AS votes"), F.expr("max(review_id) AS last_id")
    return (
        reviews_to_verdicts(reviews)
        .groupBy("gid", "label")
        .agg(*vote_aggs)
        .groupBy("gid")
        .agg(
            F.expr("sum(votes) AS n_reviews"),
            F.expr("count(*) AS n_labels"),
            F.expr("max_by(label, last_id) AS latest_label"),
            F.expr("max_by(label, struct(votes, last_id)) AS majority_label"),
            F.expr("max(votes) AS majority_votes"),
        )
        .filter("n_labels > 1")
        .selectExpr("*", "latest_label != majority_label AS overruled")
    )


def incomplete(reviews: DataFrame) -> DataFrame:
    """Return the reviews that ``get_latest_verdicts`` ignores, with the first ``reason`` that applies."""
    reason = "CASE WHEN gid IS NULL THEN 'no_gid' WHEN title IS NULL THEN 'no_title' ELSE 'no_label' END"
    return (
        resolve_labels(reviews)
        .filter(f"NOT ({_IS_COMPLETE})")
        .selectExpr("*", f"{reason} AS reason")
    )


def compute_error_rates(reviews: DataFrame) -> DataFrame:
    """Compute each assigned label's rejection rate and its share of all rejections."""
    label_counts = settle(
        reviews.filter("assigned_label IS NOT NULL")
        .groupBy("assigned_label")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({_IS_REJECTED}) AS flagged"),
            F.expr(
                f"count_if({_IS_REJECTED} AND corrected_label IS NULL) AS unresolved"
            ),
        )
    )
    error_share = F.try_divide("flagged", label_counts.agg(F.sum("flagged")).scalar())
    return label_counts.select(
        "*", F.expr("flagged / n_rows AS error_rate"), error_share.alias("error_share")
    )


def count_label_transitions(reviews: DataFrame) -> DataFrame:
    """Count corrections by assigned and final label, with each pair's share of the assigned label's corrections."""
    return (
        resolve_labels(reviews)
        .filter("assigned_label != label")
        .groupBy("assigned_label", "label")
        .agg(F.expr("count(*) AS n_rows"))
        .selectExpr(
            "*", "n_rows / sum(n_rows) OVER (PARTITION BY assigned_label) AS share"
        )
    )


def audit_catalogues(
    catalogues: DataFrame, reviews: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Count the workbooks that list each label and the rows that use it, and mark it 'unlisted', 'unused' or 'ok'."""
    usage_counts = {
        "workbooks": count_labels(catalogues.select("workbook_id", "label").distinct()),
        "assigned_rows": count_labels(reviews, "assigned_label"),
        "corpus_rows": count_labels(corpus),
    }
    workbook_counts, assigned_counts, corpus_counts = (
        counts.withColumnRenamed("n_rows", name)
        for name, counts in usage_counts.items()
    )
    status = "CASE WHEN workbooks = 0 THEN 'unlisted' WHEN assigned_rows + corpus_rows = 0 THEN 'unused' ELSE 'ok' END"
    return (
        workbook_counts.unionByName(assigned_counts, allowMissingColumns=True)
        .unionByName(corpus_counts, allowMissingColumns=True)
        .groupBy("label")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in usage_counts))
        .selectExpr("*", f"{status} AS status")
    )
