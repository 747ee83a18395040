"""Tests for chaining, configuring, saving and loading the MLlib pipeline stages."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

import topicmill
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.frames import frame
from topicmill.ml.classification import (
    HeadTrainer,
    TopicHead,
    build_classifier_pipeline,
    build_encoder_stages,
)
from topicmill.ml.features import LeadingTokens, TextEncoder, WordTokenizer
from topicmill.ml.token_classifier import FitSettings, TokenClassifier
from topicmill.operators import labels
from topicmill.queries import scoring
from topicmill.queries.inputs import load_latest_head, load_tuned_classifier
from topicmill.sources.tables import read_table

FRESH_SESSION_SCRIPT = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

model, texts, output = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
PipelineModel.load(model).transform(spark.read.parquet(texts)).write.parquet(output)
"""


def test_saved_pipeline_matches_scoring_query_in_fresh_session(
    spark, awkward_dir, tmp_path
):
    build_classifier_pipeline(*load_tuned_classifier(spark, awkward_dir)).save(
        str(tmp_path / "model")
    )
    paths = tmp_path / "model", f"{awkward_dir}/headlines.parquet", tmp_path / "scored"
    repo_root = Path(topicmill.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", FRESH_SESSION_SCRIPT, *paths],
        cwd=repo_root,
        check=True,
        timeout=300,
    )
    scored_df = spark.read.parquet(str(tmp_path / "scored")).select(
        "row_no", "predicted", "prob", "probs"
    )
    expected = scoring.predict_with_finetuned_model(spark, awkward_dir).collect()
    assert_rows_equal(scored_df.dropna(thresh=2), expected, tolerance=0)


def test_prediction_plan_has_one_python_eval_and_no_shuffle(
    spark, awkward_dir, encoder
):
    pipeline = build_classifier_pipeline(
        encoder, load_latest_head(spark, awkward_dir), text="title"
    )
    plan = get_physical_plan(
        pipeline.transform(read_table(spark, awkward_dir, "review_rows")).select(
            "predicted", "probs"
        )
    )
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan


def test_stage_params_are_applied_and_persisted(spark, awkward_dir, encoder, tmp_path):
    stages = [
        WordTokenizer(
            encoder.tokenizer.with_added_tokens(["<b>"]),
            inputCol="title",
            lowercase=True,
        ),
        LeadingTokens(encoder.tokenizer, inputCol="title").setParams(
            outputCol="leading", maxLength=3
        ),
        WordTokenizer(encoder.tokenizer, inputCol="title", outputCol="ids", asIds=True),
        TextEncoder(encoder.network, inputCol="ids", outputCol="vector", maxLength=3),
        TopicHead(
            load_latest_head(spark, awkward_dir),
            featuresCol="vector",
            predictionCol="topic",
            probabilityCol="",
        ),
    ]
    PipelineModel(stages).save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    df = frame(spark, "title string", [("街道DIY<B>",)])
    assert [stage.uid for stage in loaded.stages] == [stage.uid for stage in stages]
    topic, prob, _ = brute_force.load_classifier(awkward_dir)("街道")
    expected = ["街道", "diy", "<b>"], ["[CLS]", "街道"], topic, prob
    assert_rows_equal(loaded.transform(df).drop("title", "ids", "vector"), [expected])

    tokenizer = loaded.stages[0]
    assert tokenizer.transform(df, {tokenizer.lowercase: False}).first().tokens[
        -3:
    ] == ["<", "B", ">"]
    with pytest.raises(ValueError, match="position.weight has shape"):
        loaded.transform(df, {loaded.stages[3].maxLength: 65})


def test_pipeline_head_training_matches_serial_training(
    spark, awkward_dir, encoder, tmp_path
):
    HeadTrainer(shuffle=False, epochs=2, predictionCol="topic").save(
        str(tmp_path / "trainer")
    )
    trainer = HeadTrainer.load(str(tmp_path / "trainer"))
    corpus = read_table(spark, awkward_dir, "headlines")
    pipeline_model = Pipeline(stages=[*build_encoder_stages(encoder), trainer]).fit(
        corpus, {trainer.rate: 0.01}
    )

    text_model = brute_force.text_model(awkward_dir)
    train = [
        (row["label"], text_model.features(row["text"]))
        for row in brute_force.usable_headlines(awkward_dir)
    ]
    head = brute_force.Head(
        brute_force.sort_labels_by_count_desc(Counter(label for label, _ in train))
    )
    for start in [*range(0, len(train) - 15, 16)] * 2:
        head.update(train[start : start + 16], 0.01)
    np.testing.assert_allclose(
        pipeline_model.stages[-1].model.head, head.weights, atol=1e-7
    )
    scored_df = pipeline_model.transform(frame(spark, "text string", [("花园",)]))
    assert scored_df.first().topic == head.predict(text_model.features("花园"))[0]


def test_token_classifier_uses_all_300_000_distinct_tokens(spark, encoder, tmp_path):
    tokens_expr = "transform(sequence(0, 999), at -> string(1000 * id + at)) AS tokens"
    examples = spark.range(300).selectExpr("string(id % 2) AS label", tokens_expr)
    settings = FitSettings(features=1 << 19)
    label_dictionary = labels.build_dictionary(labels.count_labels(examples))
    token_stage = LeadingTokens(encoder.tokenizer)
    model = TokenClassifier.fit(
        examples, label_dictionary, token_stage, str(tmp_path), settings=settings
    )

    single_token_df = examples.select("label", F.explode("tokens")).selectExpr(
        "label", "array(col) AS tokens"
    )
    baseline_prob = (
        model.predict(
            single_token_df.limit(1).withColumn("tokens", F.slice("tokens", 1, 0))
        )
        .first()
        .prob
    )
    metrics = (
        F.count("*"),
        F.count_if(F.col("prob") != baseline_prob),
        F.expr("avg(int(predicted = label))"),
    )
    n_tokens, n_used_tokens, accuracy = (
        model.predict(single_token_df).agg(*metrics).first()
    )
    assert n_tokens == n_used_tokens == 300_000 and accuracy > 0.8

    name_collision_df = spark.sql(
        "SELECT '街道' AS text, 1 AS tokens, 2 AS features, 3 AS probability, 4 AS prob"
    )
    assert model.classify(name_collision_df).first()[:4] == (
        1,
        2,
        3,
        pytest.approx(0.5, abs=0.4),
    )


def test_default_feature_count_scales_with_vocabulary_size_and_is_capped():
    assert list(map(FitSettings().buckets, (9_000, 300_000, 10**6), (28, 2, 28))) == [
        2**14,
        2**19,
        2**17,
    ]
