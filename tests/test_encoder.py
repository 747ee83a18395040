import shutil
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.frames import frame
from tests.support.onnx_files import encoder_to_onnx
from topicmill.functions.text import SPECIAL_TOKENS
from topicmill.kernels import objective
from topicmill.model import Model
from topicmill.operators.encoder import Encoder, SuppliedEncoder
from topicmill.operators.scoring import classify
from topicmill.operators.tokenizer import Tokenizer
from topicmill.plans.prediction import store_predictions
from topicmill.queries.inputs import load_latest_head
from topicmill.sources import pretrained
from topicmill.sources.tables import read_table


def test_all_gradients_match_finite_differences(encoder):
    rng = np.random.default_rng(0)
    weights = {objective.HEAD: rng.normal(size=(3, 33)), **encoder.weights}
    inputs = [
        [4, *rng.integers(len(encoder.token_ids), size=size), 2]
        for size in [0, 1, 5, 5, 43, *[20] * 300]
    ]
    batch = pa.record_batch(
        {"label_id": rng.integers(3, size=len(inputs)), "inputs": inputs}
    )

    def compute_sums(overrides):
        return objective.gradient_sums(
            weights | overrides, np.array([1.0, 0.2, 0.5]), objective.Examples.of(batch)
        )

    baseline = compute_sums({})
    for name, tensor in weights.items():
        gradient = baseline.weight * baseline.mean(weights)[name].ravel()
        perturbation = 1e-7 * rng.normal(size=tensor.shape)
        central_diff = (
            compute_sums({name: tensor + perturbation}).loss
            - compute_sums({name: tensor - perturbation}).loss
        ) / 2
        assert gradient @ perturbation.ravel() == pytest.approx(
            central_diff, rel=1e-5, abs=1e-12
        ), name


def test_features_are_identical_regardless_of_partitioning(spark, awkward_dir, encoder):
    texts_df = read_table(spark, awkward_dir, "headlines").select("text")
    assert_rows_equal(
        encoder.embed(texts_df.repartition(13)),
        encoder.embed(texts_df.coalesce(1)).collect(),
        tolerance=0,
    )


def test_null_text_has_null_features(spark, encoder):
    assert (
        encoder.embed(frame(spark, "text string", [(None,)])).first().features is None
    )


@pytest.mark.parametrize(
    ("weight", "complaint"),
    [
        ("if(layer = 'query', slice(weight, 1, 31), weight)", "query.weight has shape"),
        (
            "if(layer = 'position', slice(weight, 1, 44), weight)",
            "position.weight has shape",
        ),
        (
            "if(layer = 'up', array(weight[0], slice(weight[1], 1, 3)), weight)",
            "up.weight has no regular shape",
        ),
        (
            "if(layer = 'norm1', array(array_repeat(float(NULL), 32)), weight)",
            "norm1.weight holds values",
        ),
    ],
)
def test_invalid_layer_weights_are_rejected(spark, awkward_dir, weight, complaint):
    table_names = ("vocabulary", "segment_words", "encoder_weights")
    vocabulary_df, words_df, layers_df = (
        read_table(spark, awkward_dir, name) for name in table_names
    )
    with pytest.raises(ValueError, match=complaint):
        Encoder.load(
            vocabulary_df,
            words_df,
            layers_df.selectExpr("layer", f"{weight} AS weight", "bias"),
        )


def test_missing_layer_is_rejected(encoder):
    with pytest.raises(ValueError, match="down.bias has shape None"):
        replace(
            encoder,
            weights={
                name: tensor
                for name, tensor in encoder.weights.items()
                if "down" not in name
            },
        )


def test_head_with_mismatched_width_is_rejected(encoder):
    with pytest.raises(ValueError, match="does not fit 32 features"):
        encoder.for_model(Model.zeros(["a", "b"], width=31))


def test_supplied_encoder_uses_padded_inputs_and_first_token_pooling(
    spark, awkward_dir, encoder
):
    def load_model():
        def reverse_cumsum(ids, mask):
            return np.stack([ids % 1000, mask], axis=2)[:, ::-1].cumsum(axis=1)[:, ::-1]

        return reverse_cumsum

    supplied_encoder = SuppliedEncoder(
        encoder.tokenizer, load_model, "totals", max_length=9, batch_size=7
    )
    texts_df = read_table(spark, awkward_dir, "headlines").select("text").dropna()
    padded_inputs = [
        (text, *brute_force.text_model(awkward_dir).framed(text, 9))
        for (text,) in texts_df.collect()
    ]
    assert_rows_equal(
        supplied_encoder.embed(texts_df),
        [
            (text, [sum(i % 1000 for i in ids), sum(mask)])
            for text, ids, mask in padded_inputs
        ],
    )
    assert supplied_encoder.width == 2


@pytest.mark.parametrize(
    ("width", "token_types", "external"),
    [(32, False, False), (10, True, False), (6, True, True)],
)
def test_onnx_model_of_any_width_loads_with_inline_or_external_weights(
    spark, encoder, tmp_path, width, token_types, external
):
    rng = np.random.default_rng(0)
    tokens = [*SPECIAL_TOKENS, "今天", "好", "a"]
    shapes = {
        name: [width if size == 32 else size for size in tensor.shape]
        for name, tensor in encoder.weights.items()
    }
    weights = {
        name: rng.normal(0, 0.3, shape)
        for name, shape in (shapes | {"embedding": (8, width)}).items()
    }
    type_embeddings = rng.normal(size=(2, width)) if token_types else None
    (tmp_path / "vocab.txt").write_text("\n".join(tokens), encoding="utf-8")
    (tmp_path / "model.onnx").write_bytes(
        encoder_to_onnx(weights, 45, type_embeddings, tmp_path if external else None)
    )

    tokenizer = pretrained.load_tokenizer(spark, str(tmp_path))
    onnx_encoder = pretrained.load_onnx_encoder(
        spark, str(tmp_path if external else tmp_path / "model.onnx"), tokenizer
    )
    weights["embedding"] += type_embeddings[0] if token_types else 0
    texts_df = frame(spark, "text string", zip(["", "今天好", "a [SEP] b" * 30]))
    expected = (
        Encoder(tokenizer, np.arange(8), weights, "the same as tables")
        .embed(texts_df)
        .collect()
    )
    actual = [row.features for row in onnx_encoder.embed(texts_df).collect()]
    np.testing.assert_allclose(actual, [row.features for row in expected], atol=1e-4)
    assert onnx_encoder.width == width


def test_onnx_fingerprint_depends_on_model_content_and_dictionary(
    spark, encoder, tmp_path
):
    def get_fingerprint(folder: str, tokenizer: Tokenizer = encoder.tokenizer) -> str:
        return pretrained.load_onnx_encoder(
            spark, str(tmp_path / folder), tokenizer
        ).fingerprint

    for name, sign in (("one", 1), ("same_sizes", -1)):
        weights = encoder.weights | {"up.weight": sign * encoder.weights["up.weight"]}
        graph = encoder_to_onnx(weights, 45, folder=tmp_path / name)
        (tmp_path / name / "model.onnx").write_bytes(graph)
    shutil.copytree(tmp_path / "one" / "weights", tmp_path / "copy" / "weights")
    (tmp_path / "copy" / "renamed.onnx").write_bytes(graph)
    empty_dict_tokenizer = Tokenizer(
        encoder.tokenizer.vocabulary, encoder.tokenizer.segment_words.limit(0)
    )
    assert get_fingerprint("one") == get_fingerprint("copy")
    assert (
        len(
            {
                get_fingerprint("one"),
                get_fingerprint("same_sizes"),
                get_fingerprint("one", empty_dict_tokenizer),
            }
        )
        == 3
    )
    with pytest.raises(ValueError, match="exactly one .onnx file"):
        get_fingerprint("")


@pytest.mark.parametrize("text", ["text", "prob"])
def test_scoring_overwrites_prediction_columns_and_preserves_others(
    spark, awkward_dir, encoder, tmp_path, text
):
    passthrough_cols = [
        "features",
        "inputs",
        "token_ids",
        "predicted_id",
        "_working",
        "odd.name",
    ]
    existing_cols = dict.fromkeys(
        [*passthrough_cols, "predicted", "prob", "probs"], F.lit("theirs")
    )
    input_df = spark.range(1).withColumns(existing_cols | {text: F.lit("街道")})
    model = load_latest_head(spark, awkward_dir)
    predicted, prob, probs = brute_force.load_classifier(awkward_dir)("街道")
    expected_prediction = {
        "predicted": predicted,
        "prob": pytest.approx(prob),
        "probs": pytest.approx(probs),
    }
    stored_df = store_predictions(input_df, text, encoder, model, str(tmp_path))
    assert len(stored_df.columns) == 10
    assert (
        stored_df.first().asDict()
        == {"id": 0} | dict.fromkeys(passthrough_cols, "theirs") | expected_prediction
    )
    assert_rows_equal(
        classify(input_df, encoder, model, text).select("features", "prob"),
        [("theirs", prob)],
    )
