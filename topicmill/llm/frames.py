"""DataFrame helpers shared by the corpus operators. They use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.columns import unique_column_name
from topicmill.session import default_settings
from topicmill.storage import materialize

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame to shared storage and immediately clean up its upstream shuffle files."""
    with default_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any columns with the same names."""
    temp_name = unique_column_name(rows, "result")
    with_struct_df = rows.withColumn(temp_name, struct_col)
    fields = with_struct_df.schema[temp_name].dataType.names
    return with_struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def document_key() -> Column:
    """Return a non-null document join key that distinguishes different texts with the same ``doc_id``."""
    # Match the materialised type exactly, so joins need no cast and can reuse the existing partitioning.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: long, version: long>"
    )


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash. A pre-filter limits the shuffle to about twice that."""
    fraction = (2 * max_rows + 32) / max(rows.count(), 1)
    return (
        rows.filter(draw(*rows.columns) < fraction)
        .distinct()
        .orderBy(draw(*rows.columns))
        .limit(max_rows)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda x: body(x))[0]
