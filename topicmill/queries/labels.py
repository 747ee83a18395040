"""Queries for profiling and filtering the corpus by label."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import labels
from topicmill.operators.sampling import with_split_sizes
from topicmill.plans.preparation import drop_rare_labels
from topicmill.queries.inputs import USABLE_HEADLINES_SQL, load_valid_headlines
from topicmill.sources.tables import read_table
from topicmill.storage import new_work_path

MIN_LABEL_COUNT = 10
CANDIDATE_MIN_COUNTS = (0, 10, 100, 1_000, 10_000)

# Two closely related topics that are easily confused.
NEIGHBOURING_LABELS = ("街坊", "邻里")

_USABLE_COUNTS_SQL = (
    f"SELECT label, count(*) AS n_rows FROM ({USABLE_HEADLINES_SQL}) GROUP BY label"
)
_DICTIONARY_SQL = f"""
SELECT label, (row_number() OVER (ORDER BY n_rows DESC, label) - 1)::INT AS label_id, n_rows,
       min(n_rows) OVER () / n_rows AS weight
FROM ({_USABLE_COUNTS_SQL})
"""


def corpus_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of text and label completeness, with counts of missing and duplicate ids."""
    return labels.validate(read_table(spark, data_dir, "headlines"))


CORPUS_VALIDATION_SQL = """
SELECT count(*) AS n_rows, count(*) - count(gid) AS no_gid, count(*) - count(label) AS no_label,
       count(*) - count(text) AS no_text, count(label || text) AS usable_rows,
       count(DISTINCT gid) FILTER (copies > 1) AS repeated_gids, count(gid) FILTER (copies > 1) AS repeated_rows,
       count(label || text) = count(*) AS valid
FROM (SELECT *, count(*) OVER (PARTITION BY gid) AS copies FROM headlines)
"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label in the raw corpus, including rows with null text."""
    return labels.count_labels(read_table(spark, data_dir, "headlines"))


LABEL_COUNTS_SQL = "SELECT label, count(*) AS n_rows FROM headlines WHERE label IS NOT NULL GROUP BY label"


def rare_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that ``rare_label_filter`` drops, with their valid row counts."""
    return labels.find_rare_labels(
        labels.count_labels(load_valid_headlines(spark, data_dir)), MIN_LABEL_COUNT
    )


RARE_LABELS_SQL = f"{_USABLE_COUNTS_SQL} HAVING count(*) < 10"


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's id, row count, class weight and train/test split sizes."""
    dictionary = labels.build_dictionary(
        labels.count_labels(load_valid_headlines(spark, data_dir))
    )
    return with_split_sizes(dictionary)


LABEL_DICTIONARY_SQL = f"SELECT *, n_rows - n_rows // 5 AS n_train, n_rows // 5 AS n_test FROM ({_DICTIONARY_SQL})"


def rare_label_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep headlines whose label has at least ten rows, adding the label id and class weight."""
    corpus = read_table(spark, data_dir, "headlines").drop("gid")
    return drop_rare_labels(corpus, MIN_LABEL_COUNT, new_work_path(spark, "labels"))


RARE_LABEL_FILTER_SQL = f"""
SELECT row_no, label, text, label_id, weight
FROM ({USABLE_HEADLINES_SQL}) JOIN ({_DICTIONARY_SQL} WHERE n_rows >= 10) USING (label)
"""


def label_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter headlines to the two allowed labels and reassign their label ids."""
    filtered = labels.filter_by_labels(
        read_table(spark, data_dir, "headlines"), NEIGHBOURING_LABELS
    )
    return drop_rare_labels(filtered).drop("weight")


LABEL_ALLOW_LIST_SQL = f"""
SELECT row_no, gid, label, text, label_id
FROM ({USABLE_HEADLINES_SQL}) JOIN ({_DICTIONARY_SQL} WHERE label IN ('街坊', '邻里')) USING (label)
"""


def label_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and labels retained at each candidate minimum label count, to help choose a threshold."""
    return labels.threshold_report(
        labels.count_labels(load_valid_headlines(spark, data_dir)), CANDIDATE_MIN_COUNTS
    )


LABEL_THRESHOLD_REPORT_SQL = f"""
WITH counts AS ({_USABLE_COUNTS_SQL})
SELECT min_count,
       (SELECT coalesce(sum(n_rows), 0)::BIGINT FROM counts) AS rows_before,
       (SELECT coalesce(sum(n_rows), 0)::BIGINT FROM counts WHERE n_rows >= min_count) AS rows_after,
       (SELECT count(*) FROM counts WHERE n_rows >= min_count) AS labels_kept,
       coalesce((SELECT list(label ORDER BY label) FROM counts WHERE n_rows < min_count), []) AS dropped_labels
FROM (SELECT unnest([0, 10, 100, 1000, 10000])::BIGINT AS min_count)
"""
