"""Fixed-size batching. A group's remainder is its trailing rows that do not fill a batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.ranking import SortOrder, with_position
from topicmill.session import run_concurrently

BATCH_SIZE = 16


def _validate_batch_size(batch_size: int) -> int:
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    return batch_size


def assign_batches(
    df: DataFrame,
    group_by: Sequence[str],
    order: SortOrder,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add ``batch_no`` (zero-based per group) and ``pos`` within the batch; both are null for remainder rows."""
    in_batch = (
        f"position < group_size - group_size % {_validate_batch_size(batch_size):d}"
    )
    return with_position(df, group_by, order).select(
        *df.columns,
        F.expr(f"if({in_batch}, position div {batch_size}, NULL) AS batch_no"),
        F.expr(f"if({in_batch}, int(position % {batch_size}), NULL) AS pos"),
    )


def in_full_batches(
    df: DataFrame, order: SortOrder, batch_size: int = BATCH_SIZE
) -> Column:
    """Return a filter predicate that excludes the remainder rows.

    The remainder is among the last ``batch_size`` rows, so a count and a top-k find it without a shuffle.
    """
    last_keys_df = (
        df.selectExpr(f"{order.key} AS key")
        .orderBy(F.desc("key"))
        .limit(_validate_batch_size(batch_size))
    )
    n_rows, last_keys = run_concurrently(
        df.sparkSession, df.count, last_keys_df.toArrow
    )
    if not (remainder := n_rows % batch_size):
        return F.lit(True)
    first_dropped = last_keys["key"][remainder - 1].as_py()
    return F.expr(
        f"{order.key} < struct({', '.join(f'{value}L AS {name}' for name, value in first_dropped.items())})"
    )


def group_into_batches(
    batched_df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Aggregate ``assign_batches`` output to one row per batch, with the columns in ``members`` in batch order."""
    members = F.sort_array(F.collect_list(F.struct("pos", *columns)))
    return (
        batched_df.filter("batch_no IS NOT NULL")
        .groupBy(*group_by, "batch_no")
        .agg(members.alias("members"))
    )
