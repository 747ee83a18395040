import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.frames import frame
from tests.support.odd_tables import EDGE_CASE_IDS
from topicmill.operators import batching, ranking, summaries
from topicmill.session import default_settings

_random = random.Random(1)
IDS = [
    *EDGE_CASE_IDS,
    *range(65_000, 65_500, 3),
    *(_random.getrandbits(bits) + 2**20 for bits in range(30, 62)),
]
ROWS = [(_random.choice("aab"), row_id) for row_id in IDS] + [("c", 5)]


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(summaries, "MAX_SUMMARY_ROWS", 1)


@pytest.fixture
def rows(spark):
    return frame(spark, "name string, id bigint", ROWS)


def positions() -> list[tuple]:
    groups = defaultdict(list)
    for name, row_id in sorted(ROWS):
        groups[name].append(row_id)
    return [
        (name, row_id, pos, len(ids))
        for name, ids in groups.items()
        for pos, row_id in enumerate(ids)
    ]


def test_positions_follow_id_order_across_bigint_range(rows):
    assert_rows_equal(
        ranking.with_position(rows, ["name"], ranking.order_by_id("id")), positions()
    )


def test_limit_returns_top_rows_with_full_group_sizes(rows, either_join):
    limited_df = ranking.with_position(
        rows, ["name"], ranking.order_by_id("id"), limit=40
    )
    assert_rows_equal(limited_df, [row for row in positions() if row[2] < 40])


def test_positions_follow_composite_sort_key(spark):
    pairs = sorted(
        {(first, second) for first in EDGE_CASE_IDS for second in EDGE_CASE_IDS[1:]}
    )
    ranked_df = ranking.with_position(
        frame(spark, "a bigint, b bigint", pairs[::-1]),
        [],
        ranking.order_by_id("a", "b"),
    )
    assert_rows_equal(
        ranked_df, [(*pair, pos, len(pairs)) for pos, pair in enumerate(pairs)]
    )


@pytest.mark.parametrize("quota", [0, 37, 10_000])
def test_flag_top_n_flags_exact_quota_per_group(rows, either_join, quota):
    flagged_df = ranking.flag_top_n(
        rows, ["name"], ranking.order_by_id("id"), F.lit(quota)
    )
    assert_rows_equal(
        flagged_df,
        [(name, row_id, pos < quota, size) for name, row_id, pos, size in positions()],
    )


def test_flag_top_n_matches_positions_in_random_order(rows):
    order = ranking.random_order(["id"], seed=3, purpose="test")
    expected_df = ranking.with_position(rows, [], order).selectExpr(
        "name", "id", "position < 50", "group_size"
    )
    assert_rows_equal(
        ranking.flag_top_n(rows, [], order, F.lit(50)), expected_df.collect()
    )


@pytest.mark.parametrize("batch_size", [1, 16, 10_000])
@pytest.mark.parametrize(
    "order", [ranking.order_by_id("id"), ranking.random_order(["id"], 1, "test")]
)
def test_full_batch_filter_matches_batch_assignment(rows, order, batch_size):
    batched_df = batching.assign_batches(rows, [], order, batch_size).filter(
        "batch_no IS NOT NULL"
    )
    filtered_df = rows.filter(batching.in_full_batches(rows, order, batch_size))
    assert_rows_equal(filtered_df, batched_df.select(rows.columns).collect())


@pytest.mark.parametrize(
    ("fold", "function"),
    [("sum", sum), ("max", lambda values: max(values, default=None))],
)
def test_running_aggregate_spans_buckets(spark, fold, function):
    records = [
        (name, row_id, random.Random(row_id).randrange(1_000)) for name, row_id in ROWS
    ]
    expected = [
        (*row, function(v for name, i, v in records if name == row[0] and i < row[1]))
        for row in records
    ]
    df = frame(spark, "name string, id bigint, value bigint", records)
    assert_rows_equal(
        ranking.with_preceding_aggregate(
            df, ["name"], ranking.order_by_id("id"), fold, "value"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "order", [ranking.order_by_id("id"), ranking.random_order(["id"], 1, "test")]
)
def test_skewed_group_is_ranked_across_multiple_partitions(spark, order):
    df = spark.range(1_500_000).selectExpr("id", "string(id div 10000000) AS name")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ranking.with_position(df, ["name"], order)
        partition_stats = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("position"))
            .collect()
        )
    assert max(stats[1] for stats in partition_stats) < 750_000
    assert sum(stats[2] for stats in partition_stats) == sum(range(1_500_000))


def test_flag_top_n_does_not_shuffle_rows(spark):
    df = spark.range(1_000).selectExpr("id", "string(id % 3) AS name")
    plan = get_physical_plan(
        ranking.flag_top_n(
            df, ["name"], ranking.random_order(["id"], 1, "test"), F.lit(10)
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
