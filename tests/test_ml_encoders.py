"""Tests for ML pipelines that use a user-supplied ONNX encoder or the tokenizer for whitespace-delimited text."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.frames import frame
from tests.support.onnx_files import encoder_to_onnx
from topicmill import cli
from topicmill.functions.text import SPECIAL_TOKENS
from topicmill.ml.classification import (
    HeadTrainer,
    build_classifier_pipeline,
    build_encoder_stages,
)
from topicmill.ml.features import SpacedWordTokenizer
from topicmill.model import Model
from topicmill.operators.encoder import Encoder, SuppliedEncoder
from topicmill.sources import pretrained
from topicmill.sources.checkpoints import Checkpoint, CheckpointFolder

TOKENS = [*SPECIAL_TOKENS, "今天", "好", "goal", "vote", "a"]


@pytest.fixture
def weights(encoder, tmp_path) -> dict:
    """Write a small encoder to ``onnx`` (with external data) and its vocabulary to ``tokens``; return its weights."""
    encoder_weights = encoder.weights | {
        "embedding": np.random.default_rng(0).normal(size=(len(TOKENS), 32))
    }
    graph = encoder_to_onnx(encoder_weights, 45, folder=tmp_path / "onnx")
    (tmp_path / "onnx" / "model.onnx").write_bytes(graph)
    (tmp_path / "tokens").mkdir()
    (tmp_path / "tokens" / "vocab.txt").write_text("\n".join(TOKENS), encoding="utf-8")
    return encoder_weights


def test_exported_pipeline_bundles_onnx_model(spark, weights, tmp_path):
    head = Model.untrained(
        "xyz", {"head": np.random.default_rng(1).normal(0, 0.3, (3, 33))}
    )
    CheckpointFolder(spark, str(tmp_path)).save(Checkpoint("head.pt", head))
    checkpoint, export_dir, vocab_dir, onnx_dir = (
        str(tmp_path / name) for name in ("head.pt", "saved", "tokens", "onnx")
    )
    cli.main(
        [
            "export-pipeline",
            checkpoint,
            export_dir,
            "--encoder",
            vocab_dir,
            "--onnx",
            onnx_dir,
        ]
    )
    (tmp_path / "onnx" / "model.onnx").write_bytes(b"")

    texts = frame(spark, "text string", zip([None, "", "今天好", "a [SEP] b" * 30]))
    reference_encoder = Encoder(
        pretrained.load_tokenizer(spark, vocab_dir),
        np.arange(len(TOKENS)),
        weights,
        "the same",
    )
    expected = (
        build_classifier_pipeline(reference_encoder, head)
        .transform(texts)
        .drop("features")
        .collect()
    )
    assert_rows_equal(
        PipelineModel.load(export_dir).transform(texts).drop("features"),
        expected,
        tolerance=1e-3,
    )


def test_rejects_encoder_with_modified_or_missing_onnx_files(spark, weights, tmp_path):
    tokenizer = pretrained.load_tokenizer(spark, str(tmp_path / "tokens"))
    _, stage = build_encoder_stages(
        pretrained.load_onnx_encoder(spark, str(tmp_path / "onnx"), tokenizer)
    )
    encoder_to_onnx(
        weights | {"embedding": -weights["embedding"]}, 45, folder=tmp_path / "onnx"
    )
    with pytest.raises(ValueError, match="have changed"):
        stage.save(str(tmp_path / "saved"))
    with pytest.raises(ValueError, match="ONNX files"):
        build_encoder_stages(SuppliedEncoder(tokenizer, lambda: None, "a function"))


def test_trains_head_with_spaced_tokenizer_and_onnx_encoder(spark, weights, tmp_path):
    tokenizer = pretrained.load_tokenizer(spark, str(tmp_path / "tokens"))
    _, encoder_stage = build_encoder_stages(
        pretrained.load_onnx_encoder(spark, str(tmp_path / "onnx"), tokenizer)
    )
    rows = [
        (row_no, *row)
        for row_no, row in enumerate([("sport", "a goal"), ("politics", "a vote")] * 16)
    ]
    corpus = frame(
        spark, "row_no bigint, label string, text string", [*rows, (-1, "sport", None)]
    )
    stages = [
        SpacedWordTokenizer(tokenizer.vocabulary),
        encoder_stage,
        HeadTrainer(batchesPerEpoch=1, epochs=5, rate=0.01),
    ]
    predictions_df = (
        Pipeline(stages=stages)
        .fit(corpus)
        .transform(corpus)
        .select("row_no", "predicted", "text")
    )
    assert_rows_equal(predictions_df, [*rows, (-1, None, None)])


@pytest.mark.parametrize("output", ["ids", "title"])
def test_saved_spaced_tokenizer_avoids_python_udfs_and_preserves_other_columns(
    spark, tmp_path, output
):
    vocabulary = frame(spark, "token_id int, token string", enumerate(TOKENS))
    SpacedWordTokenizer(vocabulary, inputCol="title", outputCol=output).save(
        str(tmp_path / "stage")
    )
    passthrough_columns = dict.fromkeys(
        ["words", "token_ids", "text", "own", "odd.name"], F.lit("theirs")
    )
    input_df = frame(
        spark, "title string", zip([None, "", "goal好 ab[SEP]"])
    ).withColumns(passthrough_columns)
    result_df = SpacedWordTokenizer.load(str(tmp_path / "stage")).transform(input_df)
    expected = [(ids, *["theirs"] * 5) for ids in (None, [], [7, 6, 1, 9, 1, 3])]
    assert_rows_equal(
        result_df.select(output, *(f"`{name}`" for name in passthrough_columns)),
        expected,
    )
    assert set(result_df.columns) == {
        *input_df.columns,
        output,
    } and "Python" not in get_physical_plan(result_df)
