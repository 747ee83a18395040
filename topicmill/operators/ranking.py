"""Exact row positions and running aggregates within groups of any size.

A window partitioned by label sends all of a label's rows to one task, and labels are few and skewed.
This module instead buckets each group by the leading bits of the sort key. A row's position is
its offset within its bucket plus the sizes of all preceding buckets. Those sizes are summed
recursively, so no window spans more than one bucket. No sampling is involved, and the result
does not depend on the physical layout of the input.

Group columns must not be null, and sort keys must be unique within a group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.summaries import join_summary, settle
from topicmill.storage import materialize

AggregateOp = Literal["sum", "max"]

_BUCKETS_PER_PARTITION = 8

# SQL that combines the aggregate of the preceding buckets with the running aggregate of the current bucket.
_COMBINE_SQL = {"sum": "coalesce({}, 0) + coalesce({}, 0)", "max": "greatest({}, {})"}


@dataclass(frozen=True)
class SortOrder:
    """An ascending sort order over integer keys, given as SQL expressions."""

    keys: tuple[str, ...]
    uniform: bool = False

    @property
    def key(self) -> str:
        """The composite sort key as a SQL struct expression."""
        return f"struct({', '.join(f'bigint({key}) AS key{i}' for i, key in enumerate(self.keys))})"

    def digits(self, num_partitions: int) -> list[str]:
        """Return the bucket key expressions, from coarsest to finest.

        Hashes are uniformly distributed, so one level with a few buckets per shuffle partition is enough.
        Ids may be skewed, but at most 2^14 unique ids share their upper 50 bits, and at
        most 2^25 such buckets share the upper 25.
        """
        if self.uniform:
            bits = (_BUCKETS_PER_PARTITION * num_partitions - 1).bit_length()
            return [f"shiftright({self.keys[0]}, {64 - bits})"]
        # With nullable bucket keys, each join would add its own null filter and prevent scan reuse.
        return [
            f"shiftright(coalesce({key}, 0L), {shift})"
            for key in self.keys
            for shift in (39, 14, 0)
        ][:-1]


def order_by_id(*id_cols: str) -> SortOrder:
    """Return an ascending sort order over one or more integer columns."""
    return SortOrder(tuple(f"`{name}`" for name in id_cols))


def random_order(id_cols: Sequence[str], seed: int, purpose: str) -> SortOrder:
    """Return a pseudorandom order determined by the ids and seed; each ``purpose`` gives an independent order."""
    columns = order_by_id(*id_cols).keys
    return SortOrder(
        (f"xxhash64('{purpose}', {seed:d}L, {', '.join(columns)})", *columns),
        uniform=True,
    )


def _over_clause(
    partition_cols: Sequence[str], sort_keys: Sequence[str] = (), frame: str = ""
) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(f'`{name}`' for name in partition_cols)}"
        if partition_cols
        else ""
    )
    order_by = f"ORDER BY {', '.join(sort_keys)}" if sort_keys else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def _with_bucket_keys(df: DataFrame, order: SortOrder) -> tuple[DataFrame, list[str]]:
    bucket_exprs = order.digits(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucket_cols = [f"_digit{level}" for level in range(len(bucket_exprs))]
    return (
        df.selectExpr(
            "*", *(f"{expr} AS {name}" for expr, name in zip(bucket_exprs, bucket_cols))
        ),
        bucket_cols,
    )


def _with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_cols: list[str],
    sort_keys: Sequence[str],
    agg_op: AggregateOp,
) -> DataFrame:
    """Aggregate ``_value`` over the group's preceding rows as ``_before``, and over the whole group as ``_all``."""
    partition_cols = [*group_cols, *bucket_cols]
    within_sql = f"{agg_op}(_value) {_over_clause(partition_cols, sort_keys, 'ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    if not bucket_cols:
        before_sql = _COMBINE_SQL[agg_op].format("NULL", within_sql)
        return df.selectExpr(
            "*",
            f"{before_sql} AS _before",
            f"{agg_op}(_value) {_over_clause(group_cols)} AS _all",
        )
    totals = _bucket_totals(df, group_cols, bucket_cols, agg_op).drop("_value")
    joined = df.selectExpr("*", f"{within_sql} AS _within").join(
        totals.hint("merge"), partition_cols
    )
    return joined.withColumn(
        "_before", F.expr(_COMBINE_SQL[agg_op].format("_before", "_within"))
    ).drop("_within")


def _bucket_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_cols: list[str],
    agg_op: AggregateOp = "sum",
    value: str = "_value",
) -> DataFrame:
    """Return each bucket's aggregate (``_value``) and those of prior buckets (``_before``) and its group (``_all``)."""
    totals = df.groupBy(*group_cols, *bucket_cols).agg(
        F.expr(f"{agg_op}({value}) AS _value")
    )
    return _with_running_aggregate(
        totals, group_cols, bucket_cols[:-1], bucket_cols[-1:], agg_op
    )


def _bucket_sizes(
    df: DataFrame, group_cols: Sequence[str], bucket_cols: list[str]
) -> DataFrame:
    return _bucket_totals(df, group_cols, bucket_cols, value="1").withColumnRenamed(
        "_all", "group_size"
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, limit: int | None = None
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    With a ``limit``, only the first ``limit`` rows of each group are returned, and the
    later buckets are dropped before the shuffle. ``group_size`` still counts all rows.
    """
    bucketed, bucket_cols = _with_bucket_keys(df, order)
    partition_cols = [*group_cols, *bucket_cols]
    sizes = _bucket_sizes(bucketed, group_cols, bucket_cols).drop("_value")
    offset = F.expr(f"row_number() {_over_clause(partition_cols, order.keys)} - 1")
    if limit is None:
        # A sort-merge join reuses the window's partitioning and sort order.
        joined = bucketed.withColumn("_place", offset).join(
            sizes.hint("merge"), partition_cols
        )
    else:
        candidates = join_summary(
            bucketed, sizes.filter(f"_before < {limit:d}"), partition_cols
        )
        joined = candidates.withColumn("_place", offset).filter(
            f"_before + _place < {limit}"
        )
    return joined.select(
        *df.columns, F.expr("_before + _place AS position"), "group_size"
    )


def find_cutoffs(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, quota: Column
) -> DataFrame:
    """Return one row per group with the cutoff for its first ``quota`` rows, for use with ``apply_cutoffs``.

    ``quota`` may refer to the group columns and to ``group_size``. Only the bucket that contains
    the cutoff key is sorted.
    """
    bucketed, bucket_cols = _with_bucket_keys(df, order)
    partition_cols = [*group_cols, *bucket_cols]
    cutoff_buckets = (
        _bucket_sizes(bucketed, group_cols, bucket_cols)
        .withColumn("_quota", quota)
        .selectExpr("*", "greatest(1, least(_quota, group_size)) - _before AS _place")
        .filter("_place BETWEEN 1 AND _value")
    )
    cutoffs = (
        join_summary(bucketed, cutoff_buckets, partition_cols)
        .selectExpr(
            "*",
            f"row_number() {_over_clause(partition_cols, order.keys)} = _place AS _is_last",
        )
        .filter("_is_last")
        .select(
            *group_cols,
            F.expr(
                f"struct({order.key} AS last_key, _quota AS quota, group_size) AS _cut"
            ),
        )
    )
    return settle(cutoffs)


def find_stride_boundaries(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, stride: Column
) -> DataFrame:
    """Return the group, ``position`` and ``key`` of rows whose position is a multiple of their group's ``stride``.

    Only the buckets that contain such a row are sorted. A group with a stride of 0 yields no rows.
    """
    bucketed, bucket_cols = _with_bucket_keys(df, order)
    partition_cols = [*group_cols, *bucket_cols]
    sizes = _bucket_sizes(bucketed, group_cols, bucket_cols).withColumn(
        "_stride", F.nullif(stride, F.lit(0))
    )
    return (
        join_summary(
            bucketed, sizes.filter("pmod(-_before, _stride) < _value"), partition_cols
        )
        .selectExpr(
            "*",
            f"_before + row_number() {_over_clause(partition_cols, order.keys)} - 1 AS position",
        )
        .filter("position % _stride = 0")
        .select(*group_cols, "position", F.expr(f"{order.key} AS key"))
    )


def apply_cutoffs(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, cutoffs: DataFrame
) -> DataFrame:
    """Add ``leading``, true for the rows up to their group's cutoff, and the ``group_size``, without a shuffle."""
    joined = (
        join_summary(df, cutoffs, list(group_cols))
        if group_cols
        else df.withColumn("_cut", cutoffs.scalar())
    )
    leading_sql = f"_cut.quota > 0 AND {order.key} <= _cut.last_key AS leading"
    return joined.selectExpr("* EXCEPT (_cut)", leading_sql, "_cut.group_size")


def flag_top_n(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, quota: Column
) -> DataFrame:
    """Add ``leading``, true for exactly the first ``quota`` rows of each group, and the ``group_size``."""
    return apply_cutoffs(
        df, group_cols, order, find_cutoffs(df, group_cols, order, quota)
    )


def with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    agg_op: AggregateOp,
    value: str,
) -> DataFrame:
    """Add ``earlier_sum`` or ``earlier_max`` of ``value`` over the group's preceding rows (0 or null if none)."""
    bucketed, bucket_cols = _with_bucket_keys(
        df.withColumn("_value", F.col(value)), order
    )
    aggregated = _with_running_aggregate(
        bucketed, group_cols, bucket_cols, order.keys, agg_op
    )
    return aggregated.select(*df.columns, F.expr(f"_before AS earlier_{agg_op}"))


def with_sorted_position(df: DataFrame, *sort_by: Column) -> DataFrame:
    """Add each row's 0-based global ``position``, for sort keys of any type."""
    # These ids increase with the sort order. Materialize them because recomputation may assign different ids.
    indexed = materialize(
        df.orderBy(*sort_by).withColumn("_sorted", F.monotonically_increasing_id())
    )
    return with_position(indexed, [], order_by_id("_sorted")).drop(
        "_sorted", "group_size"
    )
