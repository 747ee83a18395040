"""K-fold cross-validation: score each row with a head that was not trained on it, to find likely label errors."""

import posixpath
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.model import Model
from topicmill.operators import descent, labels, metrics, sampling, scoring
from topicmill.operators.encoder import AnyEncoder
from topicmill.operators.folds import FoldSet
from topicmill.operators.ranking import order_by_id, with_position
from topicmill.operators.training_set import MAX_FOLDERS
from topicmill.plans.reporting import save_report
from topicmill.plans.training import build_training_set
from topicmill.plans.training_run import TrainSettings
from topicmill.session import run_concurrently
from topicmill.sources import csv_files
from topicmill.storage import materialize, create_scratch_folder, write_table

FOLDS = 5


def _with_positions(rows: DataFrame, ids: Sequence[str], folds: int) -> DataFrame:
    """Add ``positions``, a map from every other fold to the row's position in that fold's training set."""
    exploded_df = rows.select(
        *ids, F.expr(f"explode(array_remove(sequence(0, {folds - 1}), fold)) AS other")
    )
    ranked_df = with_position(exploded_df, ["other"], order_by_id(*ids))
    positions = F.expr(
        "map_from_entries(collect_list(struct(other, position))) AS positions"
    )
    return rows.join(ranked_df.groupBy(*ids).agg(positions), list(ids))


def _train_excluding_fold(
    examples: DataFrame, fold: int, width: int, settings: TrainSettings
) -> Model:
    other_folds_df = examples.filter(f"fold != {fold}")
    train_df = other_folds_df.selectExpr(
        "'train' AS split", "label", "features", f"positions[{fold}] AS position"
    )
    with build_training_set(train_df, None, None, settings) as dataset:
        update_rule = descent.UpdateRule(settings.rate, settings.class_weighted)
        (model,) = descent.sweep_hyperparameters(
            dataset, Model.zeros(dataset.labels, width), [update_rule], settings.epochs
        )
    return model


def _train_fold_heads(
    folds_df: DataFrame,
    ids: Sequence[str],
    encoder: AnyEncoder,
    folds: int,
    settings: TrainSettings,
) -> list[tuple[DataFrame, Model]]:
    """Return each fold's held-out rows with their ``features``, paired with the head trained on the other folds.

    With a few large batches, all heads share each pass over the data. Otherwise each needs its own training set.
    """
    if (
        0 < (settings.batches_per_epoch or 0) <= MAX_FOLDERS
        and settings.workers is settings.replicas is None
    ):
        dataset = FoldSet(
            folds_df,
            order_by_id(*ids),
            folds,
            settings.batches_per_epoch,
            encoder.embed,
        )
        heads = dataset.train(
            encoder.width,
            descent.UpdateRule(settings.rate, settings.class_weighted),
            settings.epochs,
        )
        return [(dataset.examples(fold), head) for fold, head in enumerate(heads)]
    spark = folds_df.sparkSession
    encoded_df = encoder.embed(materialize(_with_positions(folds_df, ids, folds)))
    examples = write_table(
        encoded_df, posixpath.join(create_scratch_folder(spark), "examples"), "fold"
    ).select(encoded_df.columns)
    train_jobs = (
        partial(_train_excluding_fold, examples, fold, encoder.width, settings)
        for fold in range(folds)
    )
    return [
        (examples.filter(f"fold = {fold}"), head)
        for fold, head in enumerate(run_concurrently(spark, *train_jobs))
    ]


def _score_held_out(held_out_df: DataFrame, model: Model) -> DataFrame:
    passthrough_cols = held_out_df.drop("features", "positions").columns
    if not model.labels:
        return held_out_df.select(passthrough_cols).selectExpr(
            "*", "string(NULL)", "double(NULL)", "double(NULL)"
        )
    scored_df = scoring.with_label_id(
        scoring.predict(held_out_df, model, all_probs=True), model.labels
    )
    return scored_df.select(
        *passthrough_cols, "predicted", "prob", F.zeroifnull(F.get("probs", "label_id"))
    )


def cross_validate(
    corpus: DataFrame,
    ids: Sequence[str],
    encoder: AnyEncoder,
    output: str,
    folds: int = FOLDS,
    settings: TrainSettings = TrainSettings(),
) -> DataFrame:
    """For each fold, train a head from scratch on the other folds, ordered by ``ids``, and score the held-out rows.

    Writes and returns the ``predictions`` table: the id columns, ``label``, ``text``, ``fold``, ``predicted``, its
    ``prob``, and ``label_prob``, the probability of the row's own label (0 if unknown to the head). The last three
    are null if the other folds are empty. Also writes ``bad_cases`` as CSV, rows with a missing label or text as
    ``set_aside``, and an accuracy report. Each text is encoded once, and the heads are trained concurrently.
    """
    spark = corpus.sparkSession
    valid_df = labels.filter_valid_rows(corpus).select(*ids, "label", "text")
    folds_df, _ = run_concurrently(
        spark,
        lambda: materialize(sampling.assign_folds(valid_df, ids, folds)),
        lambda: write_table(
            labels.find_invalid_rows(corpus), posixpath.join(output, "set_aside")
        ),
    )
    scored_df = reduce(
        DataFrame.union,
        (
            _score_held_out(*fold_result)
            for fold_result in _train_fold_heads(
                folds_df, ids, encoder, folds, settings
            )
        ),
    )
    renamed_df = scored_df.toDF(*folds_df.columns, "predicted", "prob", "label_prob")
    predictions_df = write_table(renamed_df, posixpath.join(output, "predictions"))

    fold_metrics, _ = run_concurrently(
        spark,
        metrics.accuracy(
            predictions_df.filter("predicted IS NOT NULL"), "fold"
        ).collect,
        lambda: csv_files.write_bad_cases(
            metrics.bad_cases(predictions_df), posixpath.join(output, "bad_cases")
        ),
    )
    num_rows = sum(row.n_rows for row in fold_metrics)
    num_correct = sum(row.hits for row in fold_metrics)
    summary = {
        "scored_rows": num_rows,
        "bad_cases": num_rows - num_correct,
        "accuracy": num_correct / num_rows * 100 if num_rows else None,
    }
    save_report(
        spark, output, **summary, folds=[row.asDict() for row in sorted(fold_metrics)]
    )
    return predictions_df
