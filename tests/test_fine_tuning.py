"""Tests for loading, resuming and scoring fully fine-tuned models without the pretrained weights."""

import shutil
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest

from tests.support.compare import assert_rows_equal
from topicmill.model import Model
from topicmill.operators import descent, training_set
from topicmill.operators.encoder import Encoder
from topicmill.operators.scoring import classify
from topicmill.operators.tokenizer import Tokenizer
from topicmill.plans import training
from topicmill.plans.preparation import SplitSettings
from topicmill.plans.training import train_classifier
from topicmill.plans.training_run import TrainSettings
from topicmill.sources.checkpoints import load_model, get_latest_tuned_model
from topicmill.sources.pretrained import load_encoder_for
from topicmill.sources.tables import read_table

PREDICTION_COLUMNS = ("row_no", "predicted", "prob")


def test_reloaded_model_matches_in_memory_scoring_and_training(
    spark, awkward_dir, encoder, tmp_path
):
    corpus_df = read_table(spark, awkward_dir, "headlines")

    def fine_tune(folder: str, epochs: int, base_encoder: Encoder, **options):
        settings = TrainSettings(batches_per_epoch=2, epochs=epochs, rate=0.003)
        return train_classifier(
            corpus_df,
            ["row_no"],
            base_encoder,
            str(tmp_path / folder),
            settings,
            **options,
        )

    uninterrupted = fine_tune("straight", 2, encoder, fine_tune=True)
    first_epoch = fine_tune("first", 1, encoder, fine_tune=True)
    for name in ("vocabulary.parquet", "segment_words.parquet"):
        shutil.copytree(f"{awkward_dir}/{name}", tmp_path / "tokenizer" / name)
    (checkpoint_path,) = tmp_path.glob("first/checkpoints/*/*.pt")
    model = load_model(spark, str(checkpoint_path))
    tuned_encoder = load_encoder_for(spark, str(tmp_path / "tokenizer"), model)

    predictions_df = classify(
        corpus_df.filter("label IS NOT NULL"), tuned_encoder, model
    )
    assert_rows_equal(
        predictions_df.select(*PREDICTION_COLUMNS),
        first_epoch.predictions.select(*PREDICTION_COLUMNS).collect(),
        tolerance=0,
    )
    resumed = fine_tune("resumed", 1, tuned_encoder, start=model)
    np.testing.assert_equal(vars(resumed.run.final), vars(uninterrupted.run.final))

    modified_vocabulary_df = tuned_encoder.tokenizer.vocabulary.selectExpr(
        "replace(token, '街', '巷') AS token", "token_id"
    )
    with pytest.raises(ValueError, match="was trained on the encoder"):
        Encoder.of_tuned(
            Tokenizer(modified_vocabulary_df, tuned_encoder.tokenizer.segment_words),
            model,
        )


def test_mismatched_or_missing_dictionary_is_rejected(
    spark, awkward_dir, encoder, tmp_path
):
    def make_encoder_dir(name: str, words_df) -> str:
        for table in ("vocabulary.parquet", "encoder_weights.parquet"):
            shutil.copytree(f"{awkward_dir}/{table}", tmp_path / name / table)
        if words_df:
            words_df.write.parquet(str(tmp_path / name / "segment_words.parquet"))
        return str(tmp_path / name)

    words_df = encoder.tokenizer.segment_words
    model_without_fingerprint = load_model(spark, awkward_dir)
    matching_dir = make_encoder_dir("same", words_df.repartition(2))
    no_dict_dir = make_encoder_dir("missing", None)
    mismatched_dir = make_encoder_dir(
        "other", words_df.selectExpr("word", "freq + int(word = '街道') AS freq")
    )
    tuned, head = (
        replace(model, encoder=encoder.fingerprint)
        for model in (model_without_fingerprint, Model.zeros(["a"], 32))
    )
    for model in (tuned, head):
        assert (
            load_encoder_for(spark, matching_dir, model).fingerprint
            == encoder.fingerprint
        )
    for folder, model in (
        (mismatched_dir, tuned),
        (mismatched_dir, head),
        (no_dict_dir, tuned),
        (no_dict_dir, model_without_fingerprint),
    ):
        with pytest.raises(ValueError, match="dictionary"):
            load_encoder_for(spark, folder, model)


def replace_layer_field_sql(layer: str, field: str, value: str) -> str:
    fields = ("layer", "weight", "bias", "weight_m", "weight_v", "bias_m", "bias_v")
    fields_sql = ", ".join(
        f"{value if name == field else f'one.{name}'} AS {name}" for name in fields
    )
    return f"transform(layers, one -> if(one.layer = '{layer}', struct({fields_sql}), one))"


@pytest.mark.parametrize(
    ("layers", "token_id", "complaint"),
    [
        ("filter(layers, one -> one.layer != 'head')", "token_id", "must have a head"),
        (
            "filter(layers, one -> one.layer != 'key')",
            "token_id",
            "key.bias has shape None",
        ),
        ("layers || slice(layers, 1, 1)", "token_id", "no layer twice"),
        (
            f"array_union(layers, {replace_layer_field_sql('up', 'layer', repr('extra'))})",
            "token_id",
            "extra.bias has shape",
        ),
        (
            replace_layer_field_sql("query", "weight_v", "slice(one.weight_v, 1, 5)"),
            "token_id",
            "moments do not fit",
        ),
        (
            replace_layer_field_sql("norm1", "bias_m", "NULL"),
            "token_id",
            "norm1.bias_m .* missing",
        ),
        ("layers", "if(token_id = 0, -1, token_id)", "one embedding for each token"),
    ],
)
def test_invalid_checkpoint_is_rejected(
    spark, awkward_dir, encoder, layers, token_id, complaint
):
    checkpoints_df = read_table(spark, awkward_dir, "tuned_checkpoints")
    embeddings_df = read_table(spark, awkward_dir, "tuned_embeddings")
    with pytest.raises(ValueError, match=complaint):
        model = get_latest_tuned_model(
            checkpoints_df.selectExpr("* EXCEPT (layers)", f"{layers} AS layers"),
            embeddings_df.selectExpr("* EXCEPT (token_id)", f"{token_id} AS token_id"),
            encoder.tokenizer.vocabulary,
        )
        Encoder.of_tuned(encoder.tokenizer, model)


def test_large_batch_is_partitioned_evenly_across_cores(
    spark, encoder, tmp_path, monkeypatch
):
    def get_partition_sizes(dataset, part: int) -> list[int]:
        block_table = (
            dataset.blocks(part)[0]
            .selectExpr("spark_partition_id() AS task", "block")
            .toArrow()
        )
        partitions = (
            block_table.filter(pc.field("task") == partition_id)
            for partition_id in sorted({*block_table["task"].to_pylist()})
        )
        return [len(training_set.examples_in(blocks)) for blocks in partitions]

    def spy_update(dataset, batch_nos, *args):
        partition_sizes.append(
            (
                get_partition_sizes(dataset, batch_nos[0]),
                get_partition_sizes(dataset, training_set.TEST),
            )
        )
        return original_update(dataset, batch_nos, *args)

    def fine_tune(folder: str):
        train_settings = TrainSettings(batches_per_epoch=2, epochs=1)
        split_settings = SplitSettings(in_order=True)
        return train_classifier(
            corpus_df,
            ["id"],
            encoder,
            str(tmp_path / folder),
            train_settings,
            split_settings,
            fine_tune=True,
        )

    corpus_df = spark.range(400).selectExpr(
        "id", "string(id % 2) AS label", "repeat('街', id % 7) AS text"
    )
    partition_sizes = []
    original_update = descent.update
    single_task_result = fine_tune("one")
    monkeypatch.setattr(training, "ENCODER_ROWS_PER_TASK", 10)
    monkeypatch.setattr(descent, "update", spy_update)
    parallel_result = fine_tune("many")
    assert partition_sizes == [([40] * 4, [20] * 4)] * 2
    metric_cols = "step", "loss", "accuracy"
    assert_rows_equal(
        parallel_result.run.log.select(*metric_cols),
        single_task_result.run.log.select(*metric_cols).collect(),
    )
