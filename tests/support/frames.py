"""Helpers for building small test DataFrames."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow so that later scans do not need Python workers."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def evaluate(spark: SparkSession, column_fn, value_type: str, values) -> list:
    """Apply a column function to each value and collect the results."""
    result: Column = column_fn(F.col("value"))
    return [
        row[0]
        for row in frame(spark, f"value {value_type}", zip(values))
        .select(result)
        .collect()
    ]


def make_corpus(spark: SparkSession, class_sizes: list[int]) -> DataFrame:
    """Build a corpus with the given class sizes, with labels '0', '1' and so on in consecutive blocks of rows."""
    labels = [str(label) for label, size in enumerate(class_sizes) for _ in range(size)]
    return frame(
        spark,
        "row_no bigint, label string, text string",
        [(*row, "text") for row in enumerate(labels)],
    )
