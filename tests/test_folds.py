"""Tests that training all folds' heads in shared passes matches using a separate training set per fold."""

import pytest

from tests.support.compare import assert_rows_equal
from topicmill.operators.training_set import TrainingSet
from topicmill.plans import cross_validation
from topicmill.plans.training_run import TrainSettings
from topicmill.sources.tables import read_table


@pytest.mark.parametrize("n_rows", [6, 10_000])
def test_shared_dataset_matches_per_fold_training_sets(
    spark, awkward_dir, encoder, tmp_path, monkeypatch, n_rows
):
    headlines_df = (
        read_table(spark, awkward_dir, "headlines").orderBy("row_no").limit(n_rows)
    )
    corpus_df = headlines_df.selectExpr(
        "row_no % 3 AS part", "row_no AS place", "label", "text"
    )
    settings = TrainSettings(
        batches_per_epoch=3, epochs=2, rate=0.05, class_weighted=True
    )

    def run_cross_validation(folder: str):
        return cross_validation.cross_validate(
            corpus_df, ["part", "place"], encoder, str(tmp_path / folder), 3, settings
        )

    with monkeypatch.context() as patch:
        patch.setattr(TrainingSet, "__init__", None)
        shared_predictions_df = run_cross_validation("shared")
    monkeypatch.setattr(cross_validation, "MAX_FOLDERS", 0)
    assert_rows_equal(
        shared_predictions_df,
        list(map(tuple, run_cross_validation("separate").collect())),
    )
