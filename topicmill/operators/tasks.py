"""Work that is expensive per row: spreading it over tasks, and running NumPy as a column function or as a sum."""

import math
import operator
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

from topicmill.storage import size_in_bytes

Total = TypeVar("Total")

MAX_FAN_IN = 256
_FAN_IN_BYTES = 24 << 20
_SLICE_BYTES = 4 << 20
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 192 << 10
_PARTIAL_SUM = StructType([StructField("total", BinaryType())])

# Fetching through Arrow costs more per call and less per byte.
_MAX_PICKLED_BYTES = 256 << 10


def repartition_if_needed(rows: DataFrame) -> DataFrame:
    """Deal the rows out over the cores if their files have too few row groups to keep all cores busy.

    Input of any real size is split well enough by its scan, and is returned without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    files = [] if rows.isStreaming else rows.inputFiles()
    if len(files) >= cores:
        return rows
    size = sum(size_in_bytes(rows.sparkSession, unquote(uri)) for uri in files)
    tasks = min(cores, size // _MIN_TASK_BYTES)
    return (
        rows.repartition(tasks)
        if tasks > len(files) and size < cores * _ROW_GROUP_BYTES
        else rows
    )


def batch_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: pa.DataType,
    once: bool = False,
):
    """An Arrow UDF that gives null for null and hands ``function`` the other values in slices of bounded size.

    Nested calls of such UDFs run in one Python worker without going back to the JVM. Set
    ``once`` on the outermost: the optimizer would otherwise copy the whole chain into
    any filter on its result.
    """

    def apply(values: pa.Array) -> pa.Array:
        present = values.drop_null()
        if not len(present):
            return pa.nulls(len(values), result_type)
        rows = math.ceil(len(present) / math.ceil(present.nbytes / _SLICE_BYTES))
        results = pa.concat_arrays(
            [function(present[at : at + rows]) for at in range(0, len(present), rows)]
        )
        if not values.null_count:
            return results
        valid = values.is_valid().to_numpy(zero_copy_only=False)
        return results.take(pa.array(np.cumsum(valid) - 1, mask=~valid))

    apply.__name__ = function.__name__
    udf = F.arrow_udf(apply, from_arrow_type(result_type))
    return udf.asNondeterministic() if once else udf


def _make_partial_aggregator(
    measure: Callable[[pa.RecordBatch], Total], add: Callable[[Total, Total], Total]
):
    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = map(measure, filter(len, batches))
        if (first := next(measured, None)) is not None:
            yield pa.record_batch(
                {"total": [pickle.dumps(reduce(add, measured, first))]}
            )

    return partial_sum


def add_up(
    rows: DataFrame,
    measure: Callable[[pa.RecordBatch], Total],
    add: Callable[[Total, Total], Total],
    max_bytes: int,
    partitions: int | None = None,
) -> Total | None:
    """Add up what ``measure`` takes from every Arrow batch of the rows; ``None`` without rows.

    A total is made of built-in containers and NumPy arrays of ``max_bytes`` at most, and each task contributes one.
    They are added in a tree, which is the narrower the larger they may be, so that neither a task nor the caller
    is flooded. ``partitions`` saves looking up their number.
    """

    def add_totals(totals: pa.RecordBatch) -> Total:
        return reduce(
            add, (pickle.loads(total.as_buffer()) for total in totals["total"])
        )

    fan_in = max(2, min(MAX_FAN_IN, _FAN_IN_BYTES // max(max_bytes, 1)))
    partitions = partitions or rows.rdd.getNumPartitions()
    totals = rows.mapInArrow(_make_partial_aggregator(measure, add), _PARTIAL_SUM)
    while partitions > fan_in:
        partitions = math.ceil(partitions / fan_in)
        totals = totals.repartition(partitions).mapInArrow(
            _make_partial_aggregator(add_totals, add), _PARTIAL_SUM
        )
    if max_bytes > _MAX_PICKLED_BYTES:
        fetched = [total.as_buffer() for total in totals.toArrow()["total"]]
    else:
        fetched = [row.total for row in totals.collect()]
    return reduce(add, map(pickle.loads, fetched)) if fetched else None


def sum_vectors(
    rows: DataFrame,
    measure: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    partitions: int | None = None,
) -> np.ndarray:
    """``add_up`` for a vector of ``size`` doubles; zeros without rows."""
    total = add_up(rows, measure, operator.add, 8 * size, partitions)
    return np.zeros(size) if total is None else total
