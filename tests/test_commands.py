"""End-to-end tests for the CLI commands, using input and output directories."""

import csv
import json
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest

from tests.support import brute_force
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    table,
)
from tests.support.frames import make_corpus, frame
from topicmill import cli
from topicmill.ml.token_classifier import FitSettings, TokenClassifier
from topicmill.plans import prediction, training, workbooks_to_model
from topicmill.plans.cross_validation import cross_validate
from topicmill.plans.reporting import observe_counts
from topicmill.plans.review_queue import send_to_review
from topicmill.queries.curation import MERGE_REVIEWS_INTO_CORPUS_SQL
from topicmill.queries.inputs import load_latest_head
from topicmill.queries.labels import LABEL_COUNTS_SQL
from topicmill.sources.checkpoints import Checkpoint, CheckpointFolder, load_checkpoint
from topicmill.sources.tables import read_table
from topicmill.sources.workbooks import read_workbooks
from topicmill.streaming import monitor

SHORT_RUN_ARGS = ("--batches-per-epoch", 2, "--epochs", 2, "--rate", 0.003)


@pytest.fixture
def run(spark):
    return lambda *args: cli.main(list(map(str, args)))


@pytest.fixture(scope="module")
def raw_files(awkward_dir, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("raw")
    for file in table(awkward_dir, "review_workbooks"):
        (folder / f"{file['workbook_id']}.xlsx").write_bytes(file["content"])
    for file in table(awkward_dir, "corpus_files"):
        (folder / f"{file['file_id']}.csv").write_bytes(file["content"].encode())
    return folder


def read_csv_rows(folder: Path, header: str) -> list[list[str]]:
    rows = []
    for file in folder.glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            header_row, *data_rows = csv.reader(csv_file)
        assert header_row == header.split(",")
        rows += data_rows
    return rows


def read_report(folder: Path) -> dict:
    return json.loads((folder / "_report.json").read_bytes())


def test_curate_overwrites_outputs_on_rerun(
    spark, run, awkward_dir, raw_files, tmp_path
):
    for _ in range(2):
        run("curate", raw_files, tmp_path)
        run("export-labels", raw_files, tmp_path)
    sheet_rows = sorted(brute_force.read_sheet_corpus(awkward_dir))
    expected = [
        ["" if value is None else str(value) for value in row[2:]] for row in sheet_rows
    ]
    assert sorted(read_csv_rows(tmp_path / "corpus", "gid,label,text")) == sorted(
        expected
    )
    assert len(
        read_csv_rows(
            tmp_path / "reviewed", "gid,title,assigned_label,flag,corrected_label,label"
        )
    ) == len(expected)
    reasons = {
        row.reason for row in spark.read.parquet(str(tmp_path / "rejected")).collect()
    }
    assert reasons == {"unreadable", "no_sheet", "missing_column"}
    report = read_report(tmp_path)
    assert report["rows"] == len(expected)
    assigned_counts = Counter(
        row[4]
        for _, rows in brute_force.read_review_sheets(awkward_dir).values()
        for row in rows
        if row[4]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "assigned_labels")), assigned_counts.items()
    )
    preview_keys = [
        (row["workbook_id"], row["sheet_row"]) for row in report["first_rows"]
    ]
    assert preview_keys == [row[:2] for row in sheet_rows[:5]]
    label_lists = [
        file.read_text("utf-8") for file in tmp_path.glob("label_lists/*/*.txt")
    ]
    assert sorted(label_lists) == ["街坊\n", *["街坊\n 园艺 \n街坊\n无人用\n"] * 2]


def test_prepare_accounts_for_every_record(
    spark, run, awkward_dir, raw_files, tmp_path
):
    options = (
        "--min-label-count",
        20,
        "--class-cap",
        50,
        "--test-share",
        0.25,
        "--batch-size",
        8,
    )
    run("prepare", raw_files, tmp_path, *options)
    records = brute_force.read_corpus_records(awkward_dir)
    counts = Counter(label for *_, label, text in records if label and text)
    filtered_counts = {label: n for label, n in counts.items() if n >= 20}
    n_rows = sum(min(n, 50) for n in filtered_counts.values())
    n_test_rows = sum(n // 4 for n in filtered_counts.values())
    assert read_report(tmp_path) == {
        "before_filtering": {"rows": counts.total(), "labels": len(counts)},
        "after_filtering": {
            "rows": sum(filtered_counts.values()),
            "labels": len(filtered_counts),
        },
        "rows": n_rows,
        "train_batches": (n_rows - n_test_rows) // 8,
        "test_batches": n_test_rows // 8,
    }
    n_quarantined = sum(
        spark.read.parquet(str(folder)).count()
        for folder in (tmp_path / "quarantine").iterdir()
    )
    assert n_quarantined == len(records) - counts.total()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "dictionary")).select("label", "n_rows"),
        filtered_counts.items(),
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "label_counts")), counts.items()
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "dropped_labels")),
        counts.items() - filtered_counts.items(),
    )


def test_train_then_fine_tune_then_test_and_predict(
    spark, run, awkward_dir, raw_files, tmp_path, encoder
):
    options = ("--encoder", awkward_dir)
    run("train", raw_files, tmp_path / "frozen", *options, *SHORT_RUN_ARGS)
    (frozen_path,) = tmp_path.glob("frozen/checkpoints/*/*.pt")
    assert not spark.read.parquet(
        str(tmp_path / "frozen" / "quarantine" / "malformed")
    ).isEmpty()
    run(
        "train",
        raw_files,
        tmp_path / "tuned",
        *options,
        *SHORT_RUN_ARGS,
        "--fine-tune",
        "--train-from",
        frozen_path,
    )
    (tuned_path,) = tmp_path.glob("tuned/final/*/topics_step_7.pt")
    weights = load_checkpoint(spark, str(tuned_path)).model.encoder_weights
    assert [
        name
        for name, tensor in encoder.weights.items()
        if (tensor == weights[name]).all()
    ] == ["key.bias"]

    # Evaluating a checkpoint reproduces the train/test split, so accuracy matches the training log.
    accuracy_by_step = {
        row.step: row.accuracy
        for row in spark.read.parquet(str(tmp_path / "tuned" / "log")).collect()
    }
    for checkpoint, step in ((frozen_path, 3), (tuned_path, 7)):
        run("test", raw_files, checkpoint, tmp_path / "test", *options)
        report = read_report(tmp_path / "test")
        assert (
            report["accuracy"] == accuracy_by_step[step]
            and report["scored_rows"] == 16 * report["batches"]
        )
        assert (
            len(read_csv_rows(tmp_path / "test" / "bad_cases", "预测,标注,标题,概率"))
            == report["bad_cases"]
        )

    run(
        "predict",
        f"{awkward_dir}/review_rows.parquet",
        tuned_path,
        tmp_path / "scored",
        *options,
        "--text-column",
        "title",
    )
    ids_with_title = [
        (row["review_id"],)
        for row in table(awkward_dir, "review_rows")
        if row["title"] is not None
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "scored" / "predictions")).select(
            "review_id"
        ),
        ids_with_title,
    )

    with pytest.raises(ValueError, match="lowercase False.*lowercase True"):
        run(
            "predict",
            f"{awkward_dir}/headlines.parquet",
            tuned_path,
            tmp_path / "scored",
            *options,
            "--lowercase",
        )

    run("stream-runs", tmp_path / "tuned" / "log", tmp_path / "monitor")
    runs_df = monitor.get_run_table(spark, str(tmp_path / "monitor")).read()
    assert_rows_equal(
        runs_df.select("last_step", "best_accuracy"),
        [(7, max(accuracy_by_step[3], accuracy_by_step[7]))],
    )


def test_train_rejects_checkpoint_name_without_step_before_reading_corpus(
    spark, run, awkward_dir, tmp_path
):
    CheckpointFolder(spark, str(tmp_path)).save(
        Checkpoint("best.pt", load_latest_head(spark, awkward_dir))
    )
    with pytest.raises(ValueError, match="no step"):
        run(
            "train",
            tmp_path / "missing",
            tmp_path,
            "--encoder",
            awkward_dir,
            "--train-from",
            tmp_path / "best.pt",
        )


def test_tokenize_with_saved_tokenizer(spark, run, awkward_dir, tmp_path):
    run(
        "save-tokenizer",
        awkward_dir,
        tmp_path / "saved",
        "--lowercase",
        "--add",
        "&quot;",
        "&amp;",
    )
    run("tokenize", f"{awkward_dir}/headlines.parquet", tmp_path / "saved", tmp_path)
    token_lists = [
        row.tokens for row in spark.read.parquet(str(tmp_path / "tokens")).collect()
    ]
    assert ["&quot;", "&amp;"] in token_lists and ["n", "a"] in token_lists


def test_token_classifier_trains_until_tolerance_is_met(
    run, awkward_dir, tmp_path, monkeypatch
):
    def spy_save(classifier, folder):
        loss_histories.append(classifier.regression.summary.objectiveHistory)
        original_save(classifier, folder)

    loss_histories = []
    original_save = TokenClassifier.save
    monkeypatch.setattr(TokenClassifier, "save", spy_save)
    for name, options in {"default": (), "loose": ("--tolerance", 0.1)}.items():
        run(
            "train-on-tokens",
            f"{awkward_dir}/headlines.parquet",
            tmp_path / name,
            "--encoder",
            awkward_dir,
            *options,
        )
    default_losses, loose_losses = loss_histories
    assert (
        max(len(loose_losses), 6) < len(default_losses) < FitSettings.max_iterations
        and default_losses[-1] < loose_losses[-1]
    )


def test_train_on_reviews_advances_step_by_ten(spark, run, awkward_dir, tmp_path):
    reviews_path = f"{awkward_dir}/review_rows.parquet"
    heads_path = f"{awkward_dir}/head_checkpoints.parquet"
    run(
        "train-on-reviews", reviews_path, heads_path, tmp_path, "--encoder", awkward_dir
    )
    assert [file.name for file in tmp_path.rglob("*.pt")] == ["topics_step_160.pt"]
    excluded_rows = spark.read.parquet(str(tmp_path / "set_aside")).collect()
    assert {row.reason for row in excluded_rows} == {"no_text", "unknown_label"}


def test_restart_reruns_only_incomplete_stage(
    run, awkward_dir, raw_files, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    command = (
        "train-on-workbooks",
        raw_files,
        tmp_path,
        "--encoder",
        awkward_dir,
        *SHORT_RUN_ARGS,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workbooks_to_model, "write_bad_cases", raise_interrupted)
        run(*command)
    parquet_files = set(tmp_path.rglob("*.parquet"))
    run(*command)
    assert set(tmp_path.rglob("*.parquet")) == parquet_files
    folders = {file.parent.name for file in parquet_files}
    assert folders == {
        "corpus",
        "rejected",
        "dictionary",
        "set_aside",
        "log",
        "predictions",
    }
    assert read_report(tmp_path)["accuracy"] > 50


def test_reloaded_token_classifier_gives_identical_predictions(
    spark, run, awkward_dir, tmp_path, encoder
):
    corpus_df = read_table(spark, awkward_dir, "headlines")
    scored_df = training.fit_token_classifier(
        corpus_df, ["row_no"], encoder.tokenizer, str(tmp_path), class_weighted=True
    )
    reloaded = TokenClassifier.load(spark, str(tmp_path))
    rows = collect_rows(scored_df)
    run("predict-on-tokens", f"{awkward_dir}/headlines.parquet", tmp_path, tmp_path)
    stored_df = spark.read.parquet(str(tmp_path / "predictions"))
    predictions_df = stored_df.filter("label IS NOT NULL").select(
        "row_no", "predicted", "prob"
    )
    assert_rows_equal(
        predictions_df,
        [(row["row_no"], row["predicted"], row["prob"]) for row in rows],
        tolerance=0,
    )
    assert dict(zip(reloaded.labels, reloaded.class_weights)) == {
        row["label"]: row["weight"] for row in rows
    }
    with pytest.raises(FileExistsError):
        reloaded.save(str(tmp_path))


def test_token_classifier_predicts_majority_class_without_tokens(
    spark, tmp_path, encoder
):
    blank_df = make_corpus(spark, [3, 9]).selectExpr("row_no", "label", "' ' AS text")
    scored_df = training.fit_token_classifier(
        blank_df, ["row_no"], encoder.tokenizer, str(tmp_path)
    )
    assert_rows_equal(scored_df.select("predicted"), [("1",)] * 12)


def test_token_classifier_scores_after_observation_in_same_session(
    spark, tmp_path, encoder
):
    observed_df, observation = observe_counts(spark.range(3), rows="true")
    assert len(observed_df.collect()) == observation.get["rows"]
    scored_df = training.fit_token_classifier(
        make_corpus(spark, [3, 9]), ["row_no"], encoder.tokenizer, str(tmp_path)
    )
    assert_rows_equal(scored_df.select("predicted"), [("1",)] * 12)


def test_rescore_skips_rows_already_scored_by_checkpoint(
    spark, run, awkward_dir, tmp_path, monkeypatch
):
    def spy_classify(*args):
        scored_df = original_classify(*args)
        scored_row_nos.extend(row.row_no for row in scored_df.collect())
        return scored_df

    scored_row_nos = []
    original_classify = prediction.classify
    monkeypatch.setattr(prediction, "classify", spy_classify)
    options = (
        f"{awkward_dir}/head_checkpoints.parquet",
        tmp_path,
        "--encoder",
        awkward_dir,
        "--checkpoint-id",
        8,
    )
    for part_file in ("part-0.parquet", "", ""):
        run("rescore", f"{awkward_dir}/headlines.parquet/{part_file}", *options)
    expected = [row["row_no"] for row in brute_force.headlines_with_text(awkward_dir)]
    stored_df = prediction.prediction_table(spark, str(tmp_path)).read()
    assert_rows_equal(
        stored_df.select("row_no", "checkpoint_id"),
        [(row_no, 8) for row_no in expected],
    )
    assert sorted(scored_row_nos) == expected


def test_cross_validation_reports_fold_accuracy_and_overwrites_outputs(
    spark, run, awkward_dir, tmp_path, encoder
):
    single_fold_df = cross_validate(
        make_corpus(spark, [1, 1]), ["row_no"], encoder, str(tmp_path), folds=2
    )
    assert_rows_equal(
        single_fold_df.drop("text"),
        [(0, "0", 0, None, None, None), (1, "1", 0, None, None, None)],
    )

    options = ("--encoder", awkward_dir, "--folds", 2, *SHORT_RUN_ARGS)
    run("cross-validate", f"{awkward_dir}/headlines.parquet", tmp_path, *options)
    rows = collect_rows(spark.read.parquet(str(tmp_path / "predictions")))
    report = read_report(tmp_path)
    correct_by_fold = [
        [row["predicted"] == row["label"] for row in rows if row["fold"] == fold]
        for fold in (0, 1)
    ]
    assert [fold["accuracy"] for fold in report["folds"]] == pytest.approx(
        [100 * fmean(correct) for correct in correct_by_fold]
    )
    assert report["accuracy"] == pytest.approx(
        100 * fmean(correct_by_fold[0] + correct_by_fold[1])
    )
    assert len(read_csv_rows(tmp_path / "bad_cases", "预测,标注,标题,概率")) == (
        correct_by_fold[0] + correct_by_fold[1]
    ).count(False)
    assert spark.read.parquet(str(tmp_path / "set_aside")).count() == len(
        table(awkward_dir, "headlines")
    ) - len(rows)


def test_query_writes_result(spark, run, awkward_dir, tmp_path):
    run("query", "labels.label_counts", awkward_dir, tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "label_counts")),
        LABEL_COUNTS_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("command", "result"),
    [
        ("embed {tables}/headlines.parquet {out} --encoder {tables}", "features"),
        ("tokenize-spaced {tables}/documents.parquet {tables} {out}", "tokens"),
        (
            "export-pipeline {tables} {out}/model --encoder {tables}",
            "model/stages/2_*/data",
        ),
        (
            "train-head {tables}/hidden_states.parquet {out} --width 32 --epochs 1 --batch-size 99",
            "checkpoints/*",
        ),
        (
            "train-head {tables}/hidden_states.parquet {out} --width 32 --epochs 1 --replicas 2",
            "checkpoints/*",
        ),
        (
            "train-on-tokens {tables}/headlines.parquet {out} --encoder {tables} --labels DIY 园艺",
            "pipeline/*/2_*/data",
        ),
        (
            "stream-predict {tables}/incoming_lines.parquet {heads} {out} --encoder {tables}",
            "predictions",
        ),
        (
            "stream-topics {tables}/incoming_lines.parquet {heads} {out} --encoder {tables}",
            "counts/*",
        ),
        ("stream-reviews {tables}/review_rows.parquet {out}", "corpus/*"),
        ("stream-workbooks {raw} {out}", "ingested"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_writes_result(
    spark, run, awkward_dir, raw_files, tmp_path, command, result
):
    paths = {
        "tables": awkward_dir,
        "heads": f"{awkward_dir}/head_checkpoints.parquet",
        "raw": raw_files,
    }
    run(*(arg.format(out=tmp_path, **paths) for arg in command.split()))
    assert not spark.read.parquet(f"{tmp_path}/{result}").isEmpty()
