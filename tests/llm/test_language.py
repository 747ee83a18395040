import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    table,
)
from tests.support.frames import frame
from topicmill.llm import language, queries

LABELLED_SCHEMA = "doc_id bigint, lang string, text string"
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ka lo zy wr th", "cc": "жа ло ми не су"}


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 600, "bb": 30, "cc": 5}
    rows = [
        (seed, lang, generate_text(seed, 40, SYLLABLES[lang]))
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [
        (1, None, "unlabelled"),
        (None, "dd", None),
        (2, "ee", "123"),
        *[(3, "aa", "kalo mine")] * 300,
    ]
    return language.LanguageModel.fit(
        with_conflicting_columns(frame(spark, LABELLED_SCHEMA, rows), "place", "count"),
        150,
        60,
    )


def grams(text: str) -> set[str]:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return {
        normalized[i : i + size]
        for size in range(1, 5)
        for i in range(len(normalized) - size + 1)
    }


@pytest.mark.parametrize("stretch", [5, 1_000])
def test_kernel_counts_shared_ngrams(monkeypatch, stretch):
    monkeypatch.setattr(language, "_STRETCH", stretch)
    texts = ["Banana, band!", "bandana 12 É", "", "é", "ab ab ab"]
    expected = [
        [
            len(grams(a) & grams(b)) / math.sqrt(len(grams(a)) * len(grams(b)))
            for b in texts[:2]
        ]
        for a in texts
    ]
    np.testing.assert_allclose(
        language.string_kernel(pa.array(texts), pa.array(texts[:2])),
        expected,
        rtol=1e-6,
    )


def test_scores_match_dense_kernel_ridge_when_all_examples_are_landmarks(
    spark, monkeypatch
):
    captured = []
    original_examples = language._examples
    monkeypatch.setattr(
        language,
        "_examples",
        lambda *args: captured.append(original_examples(*args)) or captured[0],
    )
    word_counts = {"aa": [9, 30, 6_000], "bb": [12, 40], "cc": [25]}
    rows = [
        (count, lang, generate_text(count, count, SYLLABLES[lang]))
        for lang in word_counts
        for count in word_counts[lang]
    ]
    model = language.LanguageModel.fit(frame(spark, LABELLED_SCHEMA, rows), ridge=0.1)

    examples = captured[0].toArrow()
    train_texts = examples["text"].combine_chunks()
    targets = np.equal.outer(examples["lang"], [*word_counts])
    texts = [
        generate_text(seed, 10, SYLLABLES[lang])
        for seed, lang in enumerate([*word_counts] * 3)
    ]
    dual_coef = np.linalg.solve(
        language.string_kernel(train_texts, train_texts)
        + 0.1 * np.eye(len(train_texts)),
        targets,
    )
    outputs = language.string_kernel(pa.array(texts), train_texts) @ dual_coef
    expected = [
        (i, [*word_counts][output.argmax()], output.max())
        for i, output in enumerate(outputs)
    ]
    predictions = language.identify_languages(
        documents(spark, enumerate(texts)), model
    ).drop("text")
    assert_rows_equal(predictions, expected, tolerance=1e-3)


def test_model_supports_300_languages(spark):
    def make_text(lang_index: int, seed: int) -> str:
        return generate_text(
            seed, 20, " ".join(chr(0x4E00 + 3 * lang_index + i) for i in range(3))
        )

    model = language.LanguageModel.fit(
        frame(
            spark, LABELLED_SCHEMA, [(i, str(i), make_text(i, 1)) for i in range(300)]
        )
    )
    predictions = language.identify_languages(
        documents(spark, [(i, make_text(i, 2)) for i in range(300)]), model
    )
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred"), [(i, str(i)) for i in range(300)]
    )


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    docs = {doc["doc_id"]: doc for doc in table(corpus_dir, "documents")}
    rows = collect_rows(queries.language_predictions(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == list(docs)
    for row in rows:
        assert (
            row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
            and 0 <= row["score"] <= 1
        )
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, docs[row["doc_id"]]["text"] or ""))
        )
    held_out = [
        (row["lang_pred"], docs[row["doc_id"]]["lang"])
        for row in rows
        if row["held_out"]
    ]
    assert (
        np.mean([prediction == label for prediction, label in held_out if label])
        >= 0.98
    )


def test_identifies_rare_languages_in_short_and_untruncated_long_texts(spark, model):
    cases = [
        (lang, generate_text(1_000 + num_words, num_words, SYLLABLES[lang]))
        for lang in SYLLABLES
        for num_words in (6, 200)
    ]
    cases.append(("cc", "kalo " * 40_000 + generate_text(1, 300, SYLLABLES["cc"])))
    docs = frame(spark, "wanted string, text string", cases)
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        row["lang_pred"] == row["wanted"]
        for row in collect_rows(language.identify_languages(docs, model))
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (1, None), (None, ""), (3, "12 ... 🚲")]),
        "score",
        "result",
    )
    predictions = language.identify_languages(docs, model).select(
        "lang_pred", "score", "result"
    )
    assert_rows_equal(predictions, [("und", 0.0, "theirs")] * 4)


def test_unknown_scripts_are_rejected_in_one_scan(spark, model):
    known_row = (1, generate_text(5_000, 30, SYLLABLES["bb"]))
    docs = with_conflicting_columns(
        documents(
            spark,
            [known_row, known_row, (2, generate_text(1, 30, "漢 字 文 本")), (3, None)],
        ),
        "verdict",
    )
    filtered = language.keep_identified(docs, model)
    assert get_physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered)
    assert_rows_equal(filtered, [(*known_row, "theirs", "theirs")] * 2)


def test_language_ties_are_broken_alphabetically(spark):
    docs = frame(spark, LABELLED_SCHEMA, [(1, "yy", "same"), (2, "xx", "same")])
    predictions = language.identify_languages(docs, language.LanguageModel.fit(docs))
    assert_rows_equal(
        predictions.select("lang_pred", "score"), [("xx", 0.5)] * 2, tolerance=0.01
    )


def test_learns_language_from_one_heavily_duplicated_row(spark):
    docs = spark.range(50_000).selectExpr(
        "1L AS doc_id", "'xx' AS lang", "'same words' AS text"
    )
    prediction = language.identify_languages(
        docs.limit(1), language.LanguageModel.fit(docs, sample_size=1)
    ).first()
    assert prediction.lang_pred == "xx" and prediction.score > 0.9


def test_model_without_labels_predicts_undetermined_but_keeps_texts_with_letters(spark):
    docs = frame(spark, LABELLED_SCHEMA, [(1, None, "words"), (2, None, "...")])
    empty_model = language.LanguageModel.fit(docs)
    assert_rows_equal(
        language.identify_languages(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(language.keep_identified(docs, empty_model), [(1, None, "words")])


def test_empty_input_returns_no_rows(spark, empty_corpus_dir):
    assert collect_rows(queries.language_predictions(spark, empty_corpus_dir)) == []
