"""Check the physical plan properties that queries need to scale to large inputs."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support.compare import get_physical_plan
from topicmill.operators import labels as label_operators
from topicmill.plans import prediction
from topicmill.plans.evaluation import evaluate_checkpoint
from topicmill.queries import (
    curation,
    evaluation,
    history,
    labels,
    scoring,
    splits,
    tokens,
)
from topicmill.queries.inputs import load_classifier
from topicmill.sources.keyed_table import KeyedTable
from topicmill.sources.tables import read_table


@pytest.mark.parametrize(
    "query",
    [
        curation.xlsx_sheet_scan,
        labels.rare_label_filter,
        splits.approx_stratified_split,
        tokens.tokenize_uncased,
        tokens.frame_and_pad,
        scoring.class_probabilities,
    ],
)
def test_rows_are_not_shuffled(spark, awkward_dir, query):
    assert not re.search(
        r"(?<!Broadcast)Exchange", get_physical_plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        tokens.frame_and_pad,
        tokens.token_frequencies,
        tokens.fallback_words,
        scoring.class_probabilities,
        evaluation.confusion_counts,
        evaluation.confident_bad_cases,
        evaluation.periodic_evaluation,
    ],
)
def test_python_udfs_run_in_single_arrow_eval_node(spark, awkward_dir, query):
    assert re.findall(
        r"\w+EvalPython", get_physical_plan(query(spark, awkward_dir))
    ) == ["ArrowEvalPython"]


@pytest.mark.parametrize(
    "query",
    [
        splits.class_cap,
        splits.seeded_shuffle,
        splits.fixed_batches,
        history.best_checkpoints,
    ],
)
def test_ordering_avoids_single_partition_and_cartesian_product(
    spark, awkward_dir, query
):
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian",
        get_physical_plan(query(spark, awkward_dir)),
    )


def test_top_k_per_label_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(evaluation.confident_bad_cases(spark, awkward_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    assert "states:array" in get_physical_plan(scoring.cls_pooling(spark, awkward_dir))
    assert "states:array" not in get_physical_plan(
        splits.fixed_batches(spark, awkward_dir)
    )
    assert re.search(
        r"PushedFilters: .*In\(label",
        get_physical_plan(labels.label_allow_list(spark, awkward_dir)),
    )


def test_evaluate_checkpoint_scans_texts_twice(spark, awkward_dir, tmp_path):
    def track_rows_read(values: pa.Array) -> pa.Array:
        rows_read.add(len(values))
        return values

    rows_read = spark.sparkContext.accumulator(0)
    corpus_df = read_table(spark, awkward_dir, "headlines")
    instrumented_df = corpus_df.withColumn(
        "text", F.arrow_udf(track_rows_read, "string").asNondeterministic()("text")
    )
    evaluate_checkpoint(
        instrumented_df, ["row_no"], *load_classifier(spark, awkward_dir), str(tmp_path)
    ).collect()
    assert rows_read.value == 2 * corpus_df.count()


def test_prepare_training_set_counts_labels_once(spark, awkward_dir, monkeypatch):
    calls = []
    original_count_labels = label_operators.count_labels
    monkeypatch.setattr(
        label_operators,
        "count_labels",
        lambda df: calls.append(df) or original_count_labels(df),
    )
    splits.prepare_training_set(spark, awkward_dir)
    assert len(calls) == 1


def test_full_rescore_joins_only_after_scoring(
    spark, awkward_dir, tmp_path, monkeypatch
):
    corpus_df = read_table(spark, awkward_dir, "headlines")
    classifier = load_classifier(spark, awkward_dir)
    table = prediction.prediction_table(spark, str(tmp_path))
    plans = []
    prediction.rescore(corpus_df, table, *classifier, checkpoint_id=1)
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda _, df: plans.append(get_physical_plan(df))
    )
    prediction.rescore(corpus_df, table, *classifier, checkpoint_id=2)
    assert re.findall("Join|ArrowEvalPython", plans[0]) == ["Join", "ArrowEvalPython"]
