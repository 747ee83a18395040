"""Shared streaming utilities: file sources, triggers, deduplication and sinks.

A job started without a trigger interval processes all available data and then stops.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicmill.session import default_settings
from topicmill.sources.keyed_table import KeyedTable

MAX_BYTES_PER_TRIGGER = 64 << 30

# Arbitrarily late data must still be processed, so state cannot be evicted by a watermark. RocksDB keeps
# the state on executor disks instead of the heap, and changelog checkpointing uploads only the changes.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER,
    **options: str,
) -> DataFrame:
    """Stream the files that arrive in a folder in size-limited micro-batches.

    By default Spark skips files modified over a week before the newest one, so ``maxFileAge`` is raised to include them.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_bytes_per_trigger, **options
    ).load(path)


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key. Rows with the same key must be identical."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    # Deduplicate each Arrow batch first: streaming dropDuplicates shuffles every row, so a hot key would overload one task.
    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def _start_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


def start_append(
    stream_df: DataFrame,
    path: str,
    checkpoint_path: str,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, checkpointing to ``checkpoint_path``."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start_query(writer, checkpoint_path, interval)


def start_file_trigger(
    stream_df: DataFrame,
    callback: Callable[[], None],
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a callback at least once after any file arrives, even one with no rows. The stream's data is not read."""
    return _start_query(
        stream_df.writeStream.foreachBatch(lambda *_: callback()),
        checkpoint_path,
        interval,
    )


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return _STATE_STORE
    # State store partitions are never coalesced, and Spark's default of 200 would overload a single machine.
    return _STATE_STORE | {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}


def start_upsert(
    stream_df: DataFrame,
    table: KeyedTable,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a table exactly once. For aggregations, only the updated groups are upserted."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id + 1):
            raise ValueError(
                f"the table {table.path} is ahead of the stream's progress in {checkpoint_path}"
            )
        if table.holds(batch_id):
            # A replayed batch still has to run for its state to be committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, version=batch_id)

    with default_settings(table.spark, _get_state_store_settings(table.spark)):
        return _start_query(
            stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            checkpoint_path,
            interval,
        )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
