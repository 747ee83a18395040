import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from tests.support.frames import evaluate
from topicmill.operators import tasks


def test_sum_vectors_with_tree_aggregation_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_FAN_IN", 2)
    df = spark.range(0, 1_000, numPartitions=11).filter("id >= 200")
    total = tasks.sum_vectors(
        df,
        lambda batch: np.array([batch.num_rows, pc.sum(batch["id"]).as_py()], float),
        2,
    )
    assert total.tolist() == [800, sum(range(200, 1_000))]


def test_sum_vectors_returns_zeros_for_empty_input(spark):
    assert tasks.sum_vectors(spark.range(0), lambda batch: np.ones(2), 2).tolist() == [
        0,
        0,
    ]


def test_retried_task_is_not_double_counted(spark):
    def count_on_second_attempt(batch):
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("an executor loss, made up for the test")
        return np.array([batch.num_rows], float)

    assert tasks.sum_vectors(
        spark.range(0, 90, numPartitions=3), count_on_second_attempt, 1
    ).tolist() == [90]


def test_batch_udf_preserves_nulls_and_slices_large_batches(spark, monkeypatch):
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 64)

    def double_if_sliced(values):
        return pc.multiply(values, 2 if len(values) <= 8 else 0)

    values = [None if number % 7 == 0 else number for number in range(200)]
    doubled = evaluate(
        spark, tasks.batch_udf(double_if_sliced, pa.int64()), "bigint", values
    )
    assert doubled == [value and 2 * value for value in values]


def test_repartitions_only_when_input_has_too_few_files(spark, tmp_path):
    df = spark.range(40_000).selectExpr("md5(string(id)) AS text")
    for n_files, should_repartition in ((1, True), (4, False)):
        path = str(tmp_path / f"{n_files} files, 100%")
        df.repartition(n_files).write.parquet(path)
        parquet_df = spark.read.parquet(path)
        assert (
            tasks.repartition_if_needed(parquet_df) is not parquet_df
        ) == should_repartition
