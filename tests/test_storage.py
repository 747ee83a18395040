"""Tests for shared storage, model checkpoints and keyed tables."""

import shutil
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.frames import frame
from topicmill import storage
from topicmill.model import Model
from topicmill.sources.checkpoints import (
    Checkpoint,
    CheckpointFolder,
    get_latest_head,
    read_heads,
)
from topicmill.sources.keyed_table import KeyedTable
from topicmill.sources.tables import read_table

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_and_clean_up_removes_only_its_own_intermediate_tables(spark):
    def compute():
        intermediate_dfs.append(storage.materialize(existing_df.filter("id < 3")))
        return intermediate_dfs[0].filter("id > 0")

    existing_df = storage.materialize(spark.range(5))
    intermediate_dfs = []
    assert (
        storage.materialize_and_clean_up(compute).count() == 2
        and existing_df.count() == 5
    )
    assert not any(
        storage.exists(spark, file) for file in intermediate_dfs[0].inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(mock_spark)


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    for n_rows in (5, 3):
        assert (
            storage.write_table(spark.range(n_rows), str(tmp_path / "table")).count()
            == n_rows
        )
    with pytest.raises(FileExistsError):
        storage.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "table").exists()


def test_table_from_another_spark_job_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "corpus")
    spark.range(5).write.parquet(path)
    for _ in range(2):
        with pytest.raises(FileExistsError):
            storage.write_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 5


def test_partial_output_from_failed_or_killed_write_is_overwritten(spark, tmp_path):
    failed_dir = tmp_path / "failed"
    killed_dir = tmp_path / "killed"
    with pytest.raises(InterruptedError), storage.claiming(spark, str(failed_dir)):
        (failed_dir / "half").mkdir(parents=True)
        raise InterruptedError
    (killed_dir / "_temporary" / "0").mkdir(parents=True)
    assert [
        storage.write_table(spark.range(3), str(path)).count()
        for path in (failed_dir, killed_dir)
    ] == [3, 3]


def test_checkpoint_round_trips_and_is_never_overwritten(spark, tmp_path, encoder):
    initial_model = Model.zeros(["a", ""], 32).extended(encoder.weights)
    model = initial_model.updated(
        {name: np.ones_like(tensor) for name, tensor in initial_model.weights.items()},
        rate=0.1,
    )
    folder = CheckpointFolder(spark, str(tmp_path))
    name = "_模型 a/b: 100% [x]*.pt"
    assert folder.save(Checkpoint(name, model, accuracy=12.5, run_id=7))
    assert not folder.save(Checkpoint(name, initial_model))
    assert folder.names() == [name]
    loaded = folder.load(name)
    assert (loaded.name, loaded.accuracy, loaded.run_id) == (name, 12.5, 7)
    np.testing.assert_equal(vars(loaded.model), vars(model))


def test_save_heads_writes_nothing_on_failure_and_never_overwrites(
    spark, awkward_dir, tmp_path
):
    heads_df = read_table(spark, awkward_dir, "head_checkpoints")
    folder = CheckpointFolder(spark, str(tmp_path / "new"))
    first_model_by_name = {
        checkpoint.name: checkpoint.model
        for checkpoint in reversed(read_heads(heads_df).values())
    }
    with pytest.raises(PySparkException, match="made up for the test"):
        folder.save_heads(
            heads_df.withColumn(
                "labels", F.expr("array(string(raise_error('made up for the test')))")
            )
        )
    assert folder.names() == [] and folder.heads().isEmpty()
    folder.save_heads(heads_df)
    folder.save_heads(heads_df.withColumn("labels", F.reverse("labels")))
    assert sorted(folder.names()) == sorted(first_model_by_name)
    for name, model in first_model_by_name.items():
        np.testing.assert_equal(vars(folder.load(name).model), vars(model))


def test_interrupted_save_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_mid_write(_, path, content):
        Path(path).write_bytes(content[: len(content) // 2])
        raise OSError("a full disk, made up for the test")

    folder = CheckpointFolder(spark, str(tmp_path))
    checkpoint = Checkpoint("m.pt", Model.zeros(["a"], 1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "replace_file", fail_mid_write)
        folder.save(checkpoint)
    assert folder.names() == [] and folder.heads().isEmpty()
    assert folder.save(checkpoint)
    assert_rows_equal(
        folder.heads(), [("m.pt", 0, pos, "a", 0.0, 0.0, 0.0, 0) for pos in (0, 1)]
    )


def test_rejects_stored_checkpoint_with_shape_mismatch(spark, tmp_path):
    CheckpointFolder(spark, str(tmp_path / "good")).save(
        Checkpoint("m.pt", Model.zeros(["a", "b"], 3))
    )
    missing_label_df = spark.read.parquet(str(tmp_path / "good")).selectExpr(
        "* EXCEPT (labels)", "array('a') AS labels"
    )
    missing_label_df.write.parquet(str(tmp_path / "bad"))
    folder = CheckpointFolder(spark, str(tmp_path / "bad"))
    with pytest.raises(ValueError, match="does not fit 1 labels"):
        folder.load(*folder.names())
    with pytest.raises(PySparkException, match="shapes of m.pt do not fit"):
        folder.heads().collect()


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("labels", "labels || array('one more')"),
        ("labels", "transform(labels, label -> 'same')"),
        ("bias", "slice(bias, 1, 1)"),
        ("weight", "transform(weight, row -> slice(row, 1, 31))"),
    ],
)
def test_rejects_head_with_shape_mismatch_or_duplicate_labels(
    spark, awkward_dir, column, value
):
    heads_df = read_table(spark, awkward_dir, "head_checkpoints")
    with pytest.raises(ValueError, match="fit|distinct"):
        get_latest_head(
            heads_df.selectExpr(f"* EXCEPT ({column})", f"{value} AS {column}")
        )


def test_read_heads_parses_step_from_checkpoint_name(spark, awkward_dir):
    heads = read_heads(read_table(spark, awkward_dir, "head_checkpoints"))
    assert {key: checkpoint.model.step for key, checkpoint in heads.items()} == {
        -3: 7,
        2: None,
        5: None,
        2**40: 150,
    }


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["key"])


@pytest.mark.parametrize("starting_rows", [0, 5_000])
def test_upserts_keep_latest_row_per_key_in_one_snapshot(spark, table, starting_rows):
    expected = {key: f"first {key}" for key in range(starting_rows)}
    assert not table.exists() and table.read().isEmpty()
    if expected:
        table.replace(frame(spark, KEY_VALUE_SCHEMA, expected.items()))
    for version in range(7):
        changes = {
            -version: f"added {version}",
            version // 2: None if version == 4 else f"changed {version}",
        }
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, changes.items()))
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


@pytest.fixture
def tally(spark, tmp_path) -> KeyedTable:
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    return KeyedTable(
        spark, str(tmp_path / "tally"), "key bigint, total bigint", ["key"], sum_by_key
    )


@pytest.mark.parametrize("starting_rows", [1, 5_000])
def test_aggregating_upserts_are_idempotent_on_replay(spark, tally, starting_rows):
    expected = Counter(range(starting_rows))
    tally.upsert(frame(spark, tally.schema, expected.items()), version=0)
    for version in range(1, 6):
        keys = [0, 0, version // 2, -version]
        for _ in range(2):
            tally.upsert(
                frame(spark, tally.schema, [(key, 1) for key in keys]), version
            )
        expected.update(keys)
        assert_rows_equal(tally.read(), expected.items())


def test_version_committed_by_two_writers_is_applied_once(spark, tally):
    tally.upsert(frame(spark, tally.schema, [(key, 1) for key in range(5_000)]))
    tally.upsert(frame(spark, tally.schema, [(7, 10)]))
    (version_dir,) = Path(tally.path).glob("*1-*")
    shutil.copytree(version_dir, f"{version_dir}0")
    assert_rows_equal(tally.read().filter("key = 7"), [(7, 11)])


def test_upsert_skips_already_committed_version(spark, table):
    for value in ("first", "replayed"):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, value)]), version=4)
    assert_rows_equal(table.read(), [(1, "first")])


def test_uncommitted_write_leaves_table_unchanged(spark, table):
    table.replace(frame(spark, KEY_VALUE_SCHEMA, [(1, "old"), (2, "old")]))
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, "cut short"), (3, "cut short")]))
    assert_rows_equal(table.read(), [(1, "cut short"), (2, "old"), (3, "cut short")])
    (success_marker,) = Path(table.path).glob("*1-*/_SUCCESS")
    success_marker.unlink()
    assert_rows_equal(table.read(), [(1, "old"), (2, "old")])
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, "new")]))
    assert_rows_equal(table.read(), [(1, "new"), (2, "old")])
