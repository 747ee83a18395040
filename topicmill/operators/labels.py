"""Corpus label operations: validation, counts, ids, class weights and filters.

Labels are compared exactly, without trimming or case folding.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.operators import summaries
from topicmill.operators.ranking import with_sorted_position

IS_USABLE = "label IS NOT NULL AND text IS NOT NULL"


def filter_valid_rows(corpus: DataFrame) -> DataFrame:
    """Return the rows where both label and text are non-null."""
    return corpus.filter(IS_USABLE)


def find_invalid_rows(corpus: DataFrame) -> DataFrame:
    """Return the rows with a null label or text, adding a ``reason`` column."""
    return corpus.filter(f"NOT ({IS_USABLE})").selectExpr(
        "*", "if(label IS NULL, 'no_label', 'no_text') AS reason"
    )


def validate(corpus: DataFrame, strict: bool = False) -> DataFrame:
    """Return a single-row report that counts nulls and duplicate article ids.

    In ``strict`` mode, evaluate it eagerly and raise ``ValueError`` if any row has a null label or text.
    """
    article_stats_df = corpus.groupBy("gid").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(label IS NULL) AS no_label"),
        F.expr("count_if(text IS NULL) AS no_text"),
        F.expr(f"count_if({IS_USABLE}) AS usable_rows"),
    )
    report_df = article_stats_df.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_rows) FILTER (WHERE gid IS NULL), 0) AS no_gid",
        "coalesce(sum(no_label), 0) AS no_label",
        "coalesce(sum(no_text), 0) AS no_text",
        "coalesce(sum(usable_rows), 0) AS usable_rows",
        "count_if(gid IS NOT NULL AND n_rows > 1) AS repeated_gids",
        "coalesce(sum(n_rows) FILTER (WHERE gid IS NOT NULL AND n_rows > 1), 0) AS repeated_rows",
    ).selectExpr("*", "usable_rows = n_rows AS valid")
    if strict:
        report_df = summaries.settle(report_df)
        metrics = report_df.first()
        if not metrics.valid:
            raise ValueError(
                f"{metrics.no_label} corpus rows have no label and {metrics.no_text} have no text"
            )
    return report_df


def count_labels(rows: DataFrame, column: str = "label") -> DataFrame:
    """Count the rows per non-null value of ``column``, returning ``label`` and ``n_rows``."""
    labelled_df = rows.select(F.col(column).alias("label")).filter("label IS NOT NULL")
    return labelled_df.groupBy("label").agg(F.expr("count(*) AS n_rows"))


def find_rare_labels(counts_df: DataFrame, min_count: int) -> DataFrame:
    """Return the label counts that are strictly below ``min_count``."""
    return counts_df.filter(F.col("n_rows") < min_count)


def build_dictionary(counts_df: DataFrame, min_count: int = 0) -> DataFrame:
    """Return ``label``, ``label_id``, ``n_rows`` and ``weight`` for the labels with at least ``min_count`` rows.

    Ids are assigned from 0 by descending count, with ties in code point order. A label's weight is the
    smallest retained label's count divided by its own count.
    """
    frequent_df = counts_df.filter(F.col("n_rows") >= min_count)
    sort_cols = F.desc("n_rows"), F.asc("label")
    # Rank a bounded number of labels in a single task. If the limit is exceeded, discard that result
    # and fall back to a distributed sort of all labels.
    dictionary_df = summaries.to_local_if_small(
        frequent_df.limit(summaries.MAX_SUMMARY_ROWS + 1).select(
            "label",
            (F.row_number().over(Window.orderBy(*sort_cols)) - 1).alias("label_id"),
            "n_rows",
            F.expr("min(n_rows) OVER () / n_rows AS weight"),
        )
    )
    if dictionary_df is not None:
        return dictionary_df
    ranked_df = with_sorted_position(frequent_df, *sort_cols)
    weight = ranked_df.agg(F.min("n_rows")).scalar() / F.col("n_rows")
    return ranked_df.select(
        "label", F.expr("int(position) AS label_id"), "n_rows", weight.alias("weight")
    )


def encode_labels(corpus: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Add ``label_id`` and ``weight``, dropping the rows whose label is not in the dictionary."""
    return summaries.join_summary(corpus, dictionary_df, "label").select(
        *corpus.columns, "label_id", "weight"
    )


def filter_by_labels(corpus: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the rows that have one of the given labels."""
    return corpus.filter(F.col("label").isin(list(labels)))


def threshold_report(counts_df: DataFrame, min_counts: Sequence[int]) -> DataFrame:
    """Report the retained row and label counts and the dropped labels for each threshold in ``min_counts``."""
    structs_sql = ", ".join(f"""struct(
            {min_count:d}L AS min_count,
            coalesce(sum(n_rows), 0) AS rows_before,
            coalesce(sum(n_rows) FILTER (WHERE n_rows >= {min_count}), 0) AS rows_after,
            count_if(n_rows >= {min_count}) AS labels_kept,
            sort_array(collect_list(label) FILTER (WHERE n_rows < {min_count})) AS dropped_labels
        )""" for min_count in min_counts)
    return counts_df.selectExpr(f"array({structs_sql}) AS outcomes").selectExpr(
        "inline(outcomes)"
    )
