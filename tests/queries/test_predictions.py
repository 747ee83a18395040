"""Test the raw-text scoring queries against a reference encoder that processes one text at a time."""

from collections import Counter, defaultdict
from statistics import fmean

from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows, table
from topicmill.queries import curation, evaluation, scoring, splits, streams


def reference_line_predictions(data_dir):
    classify = brute_force.load_classifier(data_dir)
    lines = table(data_dir, "incoming_lines")
    valid_lines = [
        line
        for line in lines
        if line["text"] not in (None, "exit") and len(line["text"].strip()) >= 3
    ]
    return [(line, classify(line["text"])) for line in valid_lines]


def reference_headline_predictions(data_dir):
    classify = brute_force.load_classifier(data_dir)
    return [
        (row, *classify(row["text"])[:2])
        for row in brute_force.usable_headlines(data_dir)
    ]


def test_encode_features(spark, data_dir):
    model = brute_force.text_model(data_dir)
    rows = brute_force.headlines_with_text(data_dir)
    expected = [(row["row_no"], model.features(row["text"]).tolist()) for row in rows]
    assert_rows_equal(scoring.encode_features(spark, data_dir), expected)


def test_batch_predict(spark, data_dir):
    classify = brute_force.load_classifier(data_dir)
    rows = brute_force.headlines_with_text(data_dir)
    assert_rows_equal(
        scoring.batch_predict(spark, data_dir),
        [(row["row_no"], *classify(row["text"])) for row in rows],
    )


def test_predict_with_finetuned_model(spark, data_dir):
    classify = brute_force.load_tuned_classifier(data_dir)
    rows = brute_force.headlines_with_text(data_dir)
    expected = [(row["row_no"], *classify(row["text"])) for row in rows]
    assert_rows_equal(scoring.predict_with_finetuned_model(spark, data_dir), expected)


def test_rescore_with_new_checkpoint(spark, data_dir):
    classify_old = brute_force.load_classifier(data_dir, 0)
    classify_new = brute_force.load_classifier(data_dir)
    latest_id = table(data_dir, "head_checkpoints")[-1]["checkpoint_id"]
    expected = []
    for row in brute_force.headlines_with_text(data_dir):
        (previous, *_), (predicted, prob, _) = classify_old(row["text"]), classify_new(
            row["text"]
        )
        expected.append(
            (row["row_no"], latest_id, predicted, prob, previous, predicted != previous)
        )
    assert_rows_equal(scoring.rescore_with_new_checkpoint(spark, data_dir), expected)


def test_bad_cases(spark, data_dir):
    expected = [
        (predicted or None, row["label"] or None, row["text"] or None, round(prob, 4))
        for row, predicted, prob in reference_headline_predictions(data_dir)
        if predicted != row["label"]
    ]
    assert_rows_equal(evaluation.bad_cases(spark, data_dir), expected)


def test_confusion_counts(spark, data_dir):
    probs_by_pair = defaultdict(list)
    label_counts = Counter()
    for row, predicted, prob in reference_headline_predictions(data_dir):
        probs_by_pair[row["label"], predicted].append(prob)
        label_counts[row["label"]] += 1
    expected = [
        (*pair, len(probs), len(probs) / label_counts[pair[0]], fmean(probs))
        for pair, probs in probs_by_pair.items()
    ]
    assert_rows_equal(evaluation.confusion_counts(spark, data_dir), expected)


def test_model_against_reviews(spark, data_dir):
    classify = brute_force.load_classifier(data_dir)
    outcomes = defaultdict(list)
    for row in brute_force.resolved_reviews(data_dir):
        if row["title"] is not None and row["label"] is not None:
            assigned_ok = row["assigned_label"] == row["label"]
            model_ok = classify(row["title"])[0] == row["label"]
            outcomes[row["label"]].append(
                (
                    1,
                    assigned_ok,
                    model_ok,
                    model_ok > assigned_ok,
                    assigned_ok > model_ok,
                )
            )
    expected = [(label, *map(sum, zip(*rows))) for label, rows in outcomes.items()]
    assert_rows_equal(evaluation.model_against_reviews(spark, data_dir), expected)


def test_evaluate_checkpoint(spark, data_dir):
    split_by_row = {
        row["row_no"]: row["split"]
        for row in collect_rows(splits.stratified_split(spark, data_dir))
    }
    result = evaluation.evaluate_checkpoint(spark, data_dir)
    scored = {row["row_no"] for row in collect_rows(result) if row["scored"]}
    assert [split_by_row[row_no] for row_no in scored] == ["test"] * (
        Counter(split_by_row.values())["test"] // 16 * 16
    )
    expected = [
        (row["row_no"], row["label"], split_by_row[row["row_no"]])
        + (
            (True, predicted, prob, predicted == row["label"])
            if row["row_no"] in scored
            else (False, None, None, None)
        )
        for row, predicted, prob in reference_headline_predictions(data_dir)
    ]
    assert_rows_equal(result, expected)


def test_sampled_accuracy(spark, data_dir):
    outcomes_by_label = defaultdict(list)
    for row, predicted, _ in reference_headline_predictions(data_dir):
        outcomes_by_label[row["label"]].append(predicted == row["label"])
    rows = collect_rows(evaluation.sampled_accuracy(spark, data_dir))
    assert sorted(row["label"] for row in rows) == sorted(outcomes_by_label)
    for row in rows:
        outcomes = outcomes_by_label[row["label"]]
        assert (row["n_rows"], row["n_sampled"]) == (
            len(outcomes),
            (len(outcomes) + 9) // 10,
        )
        assert (
            row["hits"] <= sum(outcomes)
            and row["accuracy"] == row["hits"] / row["n_sampled"] * 100
        )
        assert (
            abs(row["accuracy"] - 100 * fmean(outcomes))
            <= 250 / row["n_sampled"] ** 0.5
        )


def test_stream_predict(spark, data_dir):
    expected = [
        (line["line_id"], *prediction)
        for line, prediction in reference_line_predictions(data_dir)
    ]
    assert_rows_equal(streams.stream_predict(spark, data_dir), expected)


def test_stream_topic_counts(spark, data_dir):
    groups = defaultdict(dict)
    for line, (predicted, prob, _) in reference_line_predictions(data_dir):
        groups[line["sent_at"].replace(minute=0, second=0, microsecond=0), predicted][
            line["line_id"]
        ] = prob
    expected = [
        (*group_key, len(probs), fmean(probs.values()))
        for group_key, probs in groups.items()
    ]
    assert_rows_equal(streams.stream_topic_counts(spark, data_dir), expected)


def test_pipeline_predict(spark, data_dir):
    expected = scoring.batch_predict(spark, data_dir).collect()
    assert_rows_equal(scoring.pipeline_predict(spark, data_dir), expected, tolerance=0)


def test_lines_to_review_workbooks(spark, data_dir):
    classify = brute_force.load_tuned_classifier(data_dir)
    lines_by_day = defaultdict(set)
    expected = []
    for line, _ in reference_line_predictions(data_dir):
        label, prob, _ = classify(line["text"])
        lines_by_day[f"{line['sent_at']:%Y%m%d}"].add(
            (round(prob, 4), line["line_id"], line["text"], label)
        )
    for day, lines in lines_by_day.items():
        expected += [
            (day, i // 1000, i % 1000 + 2, *line[1:], None, None)
            for i, line in enumerate(sorted(lines))
        ]
    assert_rows_equal(curation.lines_to_review_workbooks(spark, data_dir), expected)
