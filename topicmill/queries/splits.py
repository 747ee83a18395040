"""Queries for class balancing, train/test splitting, shuffling and batching."""

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import batching, labels, sampling
from topicmill.plans import preparation
from topicmill.plans.preparation import SplitSettings
from topicmill.queries.inputs import (
    EXAMPLE_ORDER,
    HEADLINE_IDS,
    USABLE_HEADLINES_SQL,
    load_valid_headlines,
)
from topicmill.sources import corpus_files
from topicmill.sources.tables import read_table
from topicmill.storage import new_work_path

CLASS_CAP = 7_000
CANDIDATE_CAPS = (None, 100, CLASS_CAP)
ROWS_PER_CAPPED_ROW = 25


def class_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first 7,000 headlines per label in input order, with their rank within the label."""
    capped = sampling.cap_classes(
        load_valid_headlines(spark, data_dir), HEADLINE_IDS, CLASS_CAP
    )
    return capped.select("row_no", "label", "text", "class_rank")


CLASS_CAP_SQL = f"""
SELECT row_no, label, text, row_number() OVER (PARTITION BY label ORDER BY row_no) AS class_rank
FROM ({USABLE_HEADLINES_SQL}) QUALIFY class_rank <= 7000
"""


def holdout_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all headlines at random, assigning exactly 20% to the test set without stratification."""
    headlines = read_table(spark, data_dir, "headlines").select("row_no", "label")
    return sampling.holdout(
        headlines,
        HEADLINE_IDS,
        test_rows=int(headlines.count() * sampling.TEST_FRACTION),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a stratified train/test split, holding out exactly 20% of each label."""
    corpus = read_table(spark, data_dir, "headlines")
    output_path = new_work_path(spark, "split")
    return preparation.store_split(
        corpus, HEADLINE_IDS, output_path, SplitSettings()
    ).select("row_no", "label", "split")


def capped_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each label at 1/25 of the corpus, then split; test quotas are based on the uncapped class sizes."""
    headlines = load_valid_headlines(spark, data_dir).select("row_no", "label")
    settings = SplitSettings(class_cap=headlines.count() // ROWS_PER_CAPPED_ROW)
    return preparation.capped_split(
        headlines, HEADLINE_IDS, settings, new_work_path(spark, "split")
    ).drop("class_size")


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split roughly 80/20 by hash, so assignments stay stable as headlines are added or removed."""
    return sampling.hash_split(
        load_valid_headlines(spark, data_dir).select("row_no", "label"), HEADLINE_IDS
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, labels and full batches per split for each candidate class cap."""
    return sampling.summarize_splits(
        labels.count_labels(load_valid_headlines(spark, data_dir)), CANDIDATE_CAPS
    )


SPLIT_SUMMARY_SQL = f"""
WITH counts AS (SELECT count(*) AS n FROM ({USABLE_HEADLINES_SQL}) GROUP BY label UNION ALL SELECT 0),
capped AS (
    SELECT n, unnest(['none', '100', '7000']) AS cap, unnest([n, least(n, 100), least(n, 7000)]) AS k FROM counts
),
sized AS (
    SELECT cap, unnest(['test', 'train']) AS split, unnest([least(k, n // 5), k - least(k, n // 5)]) AS size FROM capped
)
SELECT cap, split, sum(size)::BIGINT AS n_rows, count(*) FILTER (size > 0) AS n_labels,
       n_rows // 16 AS batches, 16 * batches AS rows_used, n_rows - rows_used AS rows_dropped
FROM sized GROUP BY cap, split
"""


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored example a reproducible random position within its split."""
    return sampling.shuffle(
        read_table(spark, data_dir, "hidden_states").drop("states"), ["example_id"]
    )


def fixed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each split's labelled examples into batches of exactly 16, dropping the remainder."""
    labelled = read_table(spark, data_dir, "hidden_states").filter("label IS NOT NULL")
    batched = batching.assign_batches(labelled, ["split"], EXAMPLE_ORDER)
    batches = batching.group_into_batches(batched, ["split"], ["example_id", "label"])
    return batches.selectExpr(
        "split",
        "batch_no",
        "members.example_id AS example_ids",
        "members.label AS labels",
    )


FIXED_BATCHES_SQL = """
SELECT split, batch_no, list(example_id ORDER BY example_id) AS example_ids, list(label ORDER BY example_id) AS labels
FROM (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY example_id) - 1) // 16 AS batch_no
    FROM hidden_states WHERE label IS NOT NULL
)
GROUP BY split, batch_no HAVING count(*) = 16
"""


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shuffled train and test batches with label ids and class weights from the corpus CSV files."""
    records = corpus_files.read_cells(read_table(spark, data_dir, "corpus_files"))
    batches = preparation.prepare_training_set(
        records, new_work_path(spark, "prepared")
    )
    return batches.select(
        "file_id",
        "gid",
        "label",
        "text",
        "label_id",
        "weight",
        "split",
        "batch_no",
        "pos",
    )
