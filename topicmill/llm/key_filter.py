"""A bounded-size Bloom filter that prunes large, non-matching rows before a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.frames import document_key, stored
from topicmill.operators.columns import unique_column_name
from topicmill.operators.tasks import add_up

_FILTER_BYTES_PER_KEY = 4
_MAX_FILTER_BYTES = 64 << 20


def may_be_among(key: Column, keys: DataFrame) -> Column:
    """Return a join prefilter predicate that is true for every ``key`` in ``keys``, with few false positives.

    Uses a broadcast single-hash Bloom filter. The false positive rate rises once the filter reaches its size limit.
    """
    n_bytes = min(_MAX_FILTER_BYTES, 1 + _FILTER_BYTES_PER_KEY * keys.count())

    def build_bitset(batch: pa.RecordBatch) -> np.ndarray:
        bits = np.zeros(n_bytes, np.uint8)
        positions = batch["place"].to_numpy()
        np.bitwise_or.at(bits, positions // 8, (1 << positions % 8).astype(np.uint8))
        return bits

    bitset = add_up(
        keys.select(F.pmod(F.xxhash64("key"), F.lit(8 * n_bytes)).alias("place")),
        build_bitset,
        np.bitwise_or,
        n_bytes,
    )
    broadcast_bitset = keys.sparkSession.sparkContext.broadcast(
        np.zeros(n_bytes, np.uint8) if bitset is None else bitset
    )

    def is_bit_set(positions: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_bitset.value[positions.to_numpy() // 8]
            >> positions.to_numpy() % 8
            & 1
            == 1
        )

    return F.arrow_udf(is_bit_set, "boolean").asNondeterministic()(
        F.pmod(F.xxhash64(key), F.lit(8 * n_bytes))
    )


def deduplicate_by_key(
    docs: DataFrame, keys: DataFrame, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one document per ``key`` in ``keys_to_keep``. ``keys`` must contain the ``document_key`` of every row.

    Only dropped rows, duplicates and a few Bloom filter false positives are shuffled.
    """
    keep_flags = keys_to_keep.select("key").distinct().withColumn("stays", F.lit(True))
    affected_keys = stored(
        keys.groupBy("key")
        .count()
        .join(keep_flags, "key", "left")
        .filter("stays IS NULL OR count > 1")
    )

    key = unique_column_name(docs, "key")
    may_be_affected = may_be_among(document_key(), affected_keys)
    keys_to_drop = affected_keys.filter("stays IS NULL").select(F.col("key").alias(key))
    candidate_docs = (
        docs.filter(may_be_affected)
        .withColumn(key, document_key())
        .dropDuplicates([key])
    )
    return docs.filter(~may_be_affected).union(
        candidate_docs.join(keys_to_drop, key, "left_anti").drop(key)
    )
