"""Tests comparing logistic regression for large corpora with MLlib's fit on the same examples."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from tests.support.frames import frame
from topicmill.ml import token_classifier
from topicmill.ml.features import LeadingTokens
from topicmill.ml.token_classifier import FitSettings, TokenClassifier
from topicmill.operators import labels


def assert_fits_like_mllib(
    spark, encoder, tmp_path, monkeypatch, class_weighted: bool
) -> None:
    rng = np.random.default_rng(0)
    label_ids = rng.choice(3, 400, p=[0.75, 0.2, 0.05]).tolist()
    rows = [
        (
            str(label_id),
            ["all", *map(str, rng.integers(20, size=rng.integers(6)) + 5 * label_id)],
        )
        for label_id in label_ids
    ]
    examples = frame(spark, "label string, tokens array<string>", rows)
    label_dictionary = labels.build_dictionary(labels.count_labels(examples))
    token_stage = LeadingTokens(encoder.tokenizer)

    def fit(name: str) -> TokenClassifier:
        settings = FitSettings(tolerance=1e-6, features=64)
        return TokenClassifier.fit(
            examples,
            label_dictionary,
            token_stage,
            str(tmp_path / name),
            class_weighted,
            settings,
        )

    expected_model = fit("small")
    monkeypatch.setattr(token_classifier, "MAX_MLLIB_ROWS", 100)
    monkeypatch.setattr(LogisticRegression, "fit", None)
    actual_model = fit("large")
    for attr in ("coefficientMatrix", "interceptVector"):
        actual, expected = (
            getattr(model.regression, attr).toArray()
            for model in (actual_model, expected_model)
        )
        np.testing.assert_allclose(actual, expected, atol=1e-4)
    actual, expected = (
        model.predict(examples).toArrow().to_pydict()
        for model in (actual_model, expected_model)
    )
    assert actual == expected | {"prob": pytest.approx(expected["prob"], abs=1e-4)}


def test_large_corpus_model_matches_mllib_without_calling_mllib_fit(
    spark, encoder, tmp_path, monkeypatch
):
    assert_fits_like_mllib(spark, encoder, tmp_path, monkeypatch, class_weighted=False)


def test_class_weighted_large_corpus_model_matches_mllib(
    spark, encoder, tmp_path, monkeypatch
):
    assert_fits_like_mllib(spark, encoder, tmp_path, monkeypatch, class_weighted=True)


def test_large_corpus_model_saves_coefficients_in_column_major_order(
    spark, encoder, tmp_path, monkeypatch
):
    rows = [(label, ["all", label, str(i % 4)]) for i, label in enumerate("aabbbc" * 5)]
    examples = frame(spark, "label string, tokens array<string>", rows)
    label_dictionary = labels.build_dictionary(labels.count_labels(examples))
    token_stage = LeadingTokens(encoder.tokenizer)
    monkeypatch.setattr(token_classifier, "MAX_MLLIB_ROWS", 10)
    model = TokenClassifier.fit(
        examples,
        label_dictionary,
        token_stage,
        str(tmp_path),
        True,
        FitSettings(features=64),
    )
    assert not model.regression.coefficientMatrix.isTransposed
    assert model.predict(examples).filter("predicted = label").count() == len(rows)
