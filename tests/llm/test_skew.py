import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from topicmill.llm.skew import KeyLoad, salted_join
from topicmill.session import forced_settings

ROWS, PARTITIONS = 12_000, 24
NO_AUTO_OPTIMIZATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": str(PARTITIONS),
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows have key 4 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 4 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(ROWS).selectExpr(key_expr, "id", "'theirs' AS salt")


@pytest.fixture
def lookup(spark):
    return spark.range(0, ROWS, 2).selectExpr("id AS key", "-id AS salt_")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    lookup = lookup.union(lookup.filter("key < 10"))
    salted_df = salted_join(rows, lookup, "key", "id", how)
    unsalted_df = rows.join(lookup, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_rows_equal(salted_df, map(tuple, unsalted_df.collect()))


def test_hot_key_is_spread_across_partitions(spark, rows, lookup):
    def get_max_partition_size(joined_df):
        partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
        return max(
            size for _, size in partition_ids_df.groupBy("task").count().collect()
        )

    with forced_settings(spark, NO_AUTO_OPTIMIZATION_CONF):
        assert get_max_partition_size(rows.join(lookup, "key", "left")) >= ROWS / 3
        assert (
            get_max_partition_size(salted_join(rows, lookup, "key", "id", "left"))
            < ROWS / 8
        )


def test_uniform_keys_and_empty_input_need_no_salting(rows, lookup):
    assert KeyLoad.of(rows, "id").salts == {}
    assert collect_rows(salted_join(rows.limit(0), lookup, "key", "id")) == []


def test_rejects_full_join_and_mismatched_key_types(rows, lookup):
    key_load = KeyLoad.of(rows, "key")
    with pytest.raises(ValueError):
        key_load.join(rows, lookup, "key", "id", "full")
    with pytest.raises(TypeError):
        key_load.join(
            rows, lookup.withColumn("key", F.col("key").cast("int")), "key", "id"
        )
