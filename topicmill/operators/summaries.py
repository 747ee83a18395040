"""Size checks for tables that are usually small but have no guaranteed bound, such as per-label aggregates."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from topicmill.storage import materialize

MAX_SUMMARY_ROWS = 100_000
MAX_SUMMARY_BYTES = 16 << 20

_VALUE_BYTES = 8


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(0).cast("long"),
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return F.zeroifnull(F.array_size(value).cast("long") * _VALUE_BYTES)
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
        return F.zeroifnull(total)
    return (
        F.zeroifnull(F.octet_length(value))
        if isinstance(kind, StringType | BinaryType)
        else F.lit(_VALUE_BYTES)
    )


def collect_if_small(rows: DataFrame, max_rows: int, max_bytes: int) -> pa.Table | None:
    """Collect all rows if they are within both limits, otherwise return ``None``.

    A task measures at most ``max_rows + 1`` rows, and sends none to the driver unless all fit.
    """
    total_bytes = F.sum(_estimate_bytes(F.col("row"), rows.schema)).over(
        Window.partitionBy()
    )
    within_limits = F.expr(f"count(*) OVER () <= {max_rows:d}") & (
        total_bytes <= max_bytes
    )
    flagged = (
        rows.limit(max_rows + 1)
        .selectExpr("struct(*) AS row")
        .withColumn("fits", within_limits)
    )
    table = flagged.filter("fits").select("row.*").toArrow()
    return table if table.num_rows or rows.isEmpty() else None


def collect_bounded(
    rows: DataFrame, description: str, max_rows: int, max_bytes: int = MAX_SUMMARY_BYTES
) -> pa.Table:
    """Collect data that must fit in memory, such as model weights. Raise ``ValueError`` if it exceeds a limit."""
    table = collect_if_small(rows, max_rows, max_bytes)
    if table is None:
        raise ValueError(
            f"{description} must fit in {max_rows:,} rows and {max_bytes:,} bytes"
        )
    return table


def to_local_if_small(summary: DataFrame) -> DataFrame | None:
    """Return the summary as a local DataFrame if it is small enough, otherwise ``None``."""
    table = collect_if_small(summary, MAX_SUMMARY_ROWS, MAX_SUMMARY_BYTES)
    return (
        None
        if table is None
        else summary.sparkSession.createDataFrame(table, summary.schema)
    )


def settle(summary: DataFrame) -> DataFrame:
    """Materialize a summary as a local DataFrame if it is small enough, otherwise in shared storage."""
    if summary.isLocal():
        return summary
    local_df = to_local_if_small(summary)
    return materialize(summary) if local_df is None else local_df


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a summary to the rows, broadcasting it to avoid a shuffle if it is small enough.

    A larger summary falls back to a shuffle join. It is materialized first,
    which lets adaptive query execution split skewed partitions.
    """
    summary = settle(summary)
    return rows.join(F.broadcast(summary) if summary.isLocal() else summary, on, how)
