"""Storage layout for multi-pass training, in which each job reads only the batches it needs.

Examples are sorted once, serialized into Arrow blocks and written to shared storage by part, where a part
is one large batch or several consecutive small ones. Blocks reach Python without row-by-row conversion.
They are cached as memory allows; blocks that do not fit or are lost with an executor are re-read from storage.
Passthrough columns are stored in a separate column next to each block, so training updates do not read them.
"""

import math
import posixpath
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.kernels.objective import Examples
from topicmill.model import MAX_LABELS
from topicmill.operators.batching import BATCH_SIZE
from topicmill.operators.ranking import SortOrder, with_position
from topicmill.operators.scoring import with_label_id
from topicmill.operators.summaries import collect_bounded
from topicmill.operators.tasks import sum_vectors
from topicmill.storage import create_scratch_folder

Aggregator = Callable[[Examples], np.ndarray]

# Reserved part ids for examples outside the training batches.
TEST_REMAINDER, TEST, REMAINDER = -3, -2, -1

MAX_FOLDERS = 64

# Below this many examples per task, the task startup overhead dominates.
HEAD_ROWS_PER_TASK = 16_000
ENCODER_ROWS_PER_TASK = 2_000

# Rows held in memory by a worker that runs many updates; 250 MB at 1,000 features.
MAX_ROWS_PER_WORKER = 32_000

# The limit grows by up to this factor when the examples are known to have fewer features.
_WIDE, _MAX_NARROW_FACTOR = 1_000, 8

AVERAGE_EVERY = 100

# A task trains replicas sequentially and returns only their sum. This caps the work lost if the task fails.
MAX_REPLICAS_PER_TASK = 256

_MEASURED_ROWS = 10_000

# A core's shard of a batch is split into several tasks so that none sorts and caches more rows than this.
_MAX_EVEN_ROWS = 1_000_000

# Small row groups let Spark split a batch across all cores. Parquet must be configured to check the row group
# size after every block, and the blocks benefit from neither dictionary encoding nor column statistics.
_BLOCK_FILE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#block": False,
    "parquet.column.statistics.enabled#others": False,
}


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(block: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each Arrow batch into one row per part."""
    for unsorted in batches:
        batch = unsorted.sort_by("part")
        part_ids, starts = np.unique(batch["part"].to_numpy(), return_index=True)
        parts = [
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        ]
        yield pa.record_batch(
            {
                "part": part_ids,
                "digest": np.add.reduceat(batch["digest"].to_numpy(), starts),
                "block": [
                    _serialize_batch(part.select(["position", "label_id", "inputs"]))
                    for part in parts
                ],
                "others": [
                    _serialize_batch(pa.RecordBatch.from_struct_array(part["others"]))
                    for part in parts
                ],
            }
        )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for packed in batches:
        for block, others in zip(packed["block"], packed["others"]):
            yield _deserialize_batch(others).append_column(
                "inputs", _deserialize_batch(block)["inputs"]
            )


def store_blocks(
    df: DataFrame,
    labels: Sequence[str],
    others: Sequence[str | Column],
    digest: Column,
    **partition_exprs: str,
) -> DataFrame:
    """Write examples to Parquet as serialized blocks and return the stored table.

    ``df`` must have ``part``, ``position``, ``label`` and ``inputs``. ``partition_exprs`` maps each
    partition column to a SQL expression over ``part``.
    """
    blocks_df = (
        with_label_id(df.withColumn("others", F.struct(*others)), labels)
        .select(
            "part",
            "position",
            F.expr("coalesce(label_id, -1) AS label_id"),
            "inputs",
            digest,
            "others",
        )
        .mapInArrow(_pack, "part bigint, digest bigint, block binary, others binary")
        .withColumns({name: F.expr(expr) for name, expr in partition_exprs.items()})
    )
    path = posixpath.join(create_scratch_folder(df.sparkSession), "blocks")
    blocks_df.write.options(**_BLOCK_FILE_OPTIONS).parquet(
        path, partitionBy=[*partition_exprs]
    )
    return df.sparkSession.read.schema(blocks_df.schema).parquet(path)


def unpack_blocks(blocks_df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the output of ``store_blocks`` into the passthrough columns followed by ``inputs``."""
    return blocks_df.select("block", "others").mapInArrow(_unpack, schema)


def examples_in(packed: pa.RecordBatch) -> pa.RecordBatch:
    """Deserialize one or more stored blocks into a single batch of ``position``, ``label_id`` and ``inputs``."""
    return pa.concat_batches(list(map(_deserialize_batch, packed["block"])))


def portions_of(packed: pa.RecordBatch) -> Iterator[Examples]:
    """Yield the examples in stored blocks as chunks of bounded size, merging small blocks for aggregation."""
    pending, remaining_capacity = [], _MEASURED_ROWS
    for block in map(_deserialize_batch, packed["block"]):
        while len(block) >= remaining_capacity:
            yield Examples.of(pa.concat_batches([*pending, block[:remaining_capacity]]))
            block = block[remaining_capacity:]
            pending = []
            remaining_capacity = _MEASURED_ROWS
        if len(block):
            pending.append(block)
            remaining_capacity -= len(block)
    if pending:
        yield Examples.of(pa.concat_batches(pending))


def iter_batches(
    packed: Iterator[pa.RecordBatch], boundaries: np.ndarray
) -> Iterator[Examples]:
    """Sort a worker's examples by position and iterate over the batches between consecutive ``boundaries``."""
    sorted_batch = pa.concat_batches(
        [examples_in(blocks) for blocks in packed]
    ).sort_by("position")
    examples = Examples.of(sorted_batch)
    offsets = np.searchsorted(sorted_batch["position"], boundaries).tolist()
    return map(examples.between, offsets, offsets[1:])


def _repartition_by_position(
    blocks_df: DataFrame, rows: int, num_tasks: int
) -> DataFrame:
    """Repartition a part of ``rows`` examples into one equal position range per task, in deterministic order."""

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for examples in (
            _deserialize_batch(block) for packed in batches for block in packed["block"]
        ):
            positions = examples["position"].to_numpy()
            row_task_ids = (positions % rows * num_tasks // rows).astype(np.int32)
            task_ids, first_indices = np.unique(row_task_ids, return_index=True)
            task_blocks = [
                _serialize_batch(examples.filter(row_task_ids == task_id))
                for task_id in task_ids
            ]
            yield pa.record_batch(
                {
                    "task": task_ids,
                    "first": positions[first_indices],
                    "block": task_blocks,
                }
            )

    sharded_df = blocks_df.mapInArrow(
        split_blocks, "task int, first long, block binary"
    ).repartitionById(num_tasks, "task")
    return sharded_df.sortWithinPartitions("first").select("block")


def _packed_aggregator(
    aggregator: Aggregator,
) -> Callable[[pa.RecordBatch], np.ndarray]:
    return lambda packed: sum(map(aggregator, portions_of(packed)))


def _filter_eligible_rows(rows: DataFrame, labels: Sequence[str] | None) -> DataFrame:
    rows = rows.filter("split IN ('train', 'test') AND label IS NOT NULL")
    return (
        rows
        if labels is None
        else rows.filter((F.col("split") == "test") | F.col("label").isin(list(labels)))
    )


def assign_split_positions(
    rows: DataFrame, order: SortOrder, labels: Sequence[str] | None = None
) -> DataFrame:
    """Filter to the rows a ``TrainingSet`` with these labels uses, and add their ``position`` within each split.

    Calling this before encoding shuffles the texts instead of the much larger features.
    """
    return with_position(_filter_eligible_rows(rows, labels), ["split"], order).drop(
        "group_size"
    )


class TrainingSet:
    """Training examples grouped into consecutive batches, plus the test examples that fill complete test batches.

    ``examples_df`` must have ``split``, ``label``, ``inputs`` and the columns of ``order``. Pass ``None`` as ``order``
    if ``assign_split_positions`` was already applied. ``inputs`` is computed once, after the labels have been counted
    and validated; the other columns are read up to three times. ``labels`` defaults to the training labels by
    descending frequency. Training examples with any other label are dropped; such test examples are kept and count
    as misclassified. The ``fingerprint`` changes with any example's split, label, sort position or inputs.

    ``batches_per_epoch`` overrides ``batch_size``, so batches grow with the data while the number of updates stays
    fixed. A batch of more than ``rows_per_task`` examples is stored as its own part and processed by multiple tasks.
    Smaller batches, and batches sharded across a fixed number of ``workers``, are grouped into parts sized to fit in
    worker memory. With ``replicas``, each replica takes ``batch_size`` examples from every batch, and a part has at
    most ``average_every`` batches. A known input ``width`` lets a single worker hold more examples.

    With ``even_shares``, each large batch and the test batches are shuffled once to balance their examples across
    cores. An update waits for its slowest task, so this pays off when compute cost far exceeds shuffle cost.
    Use the set as a context manager to release its cache.
    """

    def __init__(
        self,
        examples_df: DataFrame,
        order: SortOrder | None,
        labels: Sequence[str] | None = None,
        batch_size: int = BATCH_SIZE,
        batches_per_epoch: int | None = None,
        test_batch_size: int = BATCH_SIZE,
        rows_per_task: int = HEAD_ROWS_PER_TASK,
        workers: int | None = None,
        replicas: int | None = None,
        average_every: int = AVERAGE_EVERY,
        width: int | None = None,
        even_shares: bool = False,
    ):
        if any(
            size is not None and size < 1
            for size in (batch_size, test_batch_size, batches_per_epoch, workers)
        ):
            raise ValueError(
                "batch sizes, batches_per_epoch and workers must be positive"
            )
        if replicas is not None and (
            min(replicas, average_every) < 1 or workers or batches_per_epoch
        ):
            raise ValueError(
                "replicas and average_every must be positive, and exclude workers and batches_per_epoch"
            )
        self.spark = examples_df.sparkSession
        self.replicas = replicas
        self._even_shares = even_shares
        self._rows_per_task = rows_per_task
        self._workers = workers or replicas or 1
        self._cached: dict[int, tuple[DataFrame, int]] = {}

        examples_df = _filter_eligible_rows(examples_df, labels)
        self._take_census(examples_df, labels)
        self.test_rows -= self.test_rows % test_batch_size
        if batches_per_epoch is None:
            self.batch_size = batch_size * (replicas or 1)
            self.batches = self.train_rows // self.batch_size
        else:
            self.batch_size = self.train_rows // batches_per_epoch
            # Full-batch training always has one batch, even if it is empty.
            self.batches = (
                batches_per_epoch if self.batch_size or batches_per_epoch == 1 else 0
            )
        capacity_factor = (
            max(1, min(_WIDE // width, _MAX_NARROW_FACTOR))
            if width and not (workers or replicas)
            else 1
        )
        max_batches_per_part = (
            self._workers
            * capacity_factor
            * MAX_ROWS_PER_WORKER
            // max(self.batch_size, 1)
        )
        if replicas:
            max_batches_per_part = min(max_batches_per_part, average_every)
        elif not workers and self.batch_size > rows_per_task:
            max_batches_per_part = 1
        self.batches_per_part = max(1, min(self.batches, max_batches_per_part))
        self._parts_per_folder = max(
            1, math.ceil(self.batches / self.batches_per_part / MAX_FOLDERS)
        )
        others = examples_df.drop("inputs", "position").columns
        self._schema = examples_df.select(*others, "inputs").schema
        self._blocks = self._store(
            self._number_parts(examples_df, order),
            order.keys if order else ["position"],
            others,
        )
        # A sum modulo 2^64 is independent of how the examples are grouped into blocks.
        digest_sum = self._blocks.selectExpr(
            "sum(cast(digest AS decimal(38)))"
        ).first()[0]
        self.fingerprint = (
            f"{self.train_rows} {self.test_rows} {int(digest_sum or 0) % 2**64}"
        )

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *_) -> None:
        for blocks_df, _ in self._cached.values():
            blocks_df.unpersist()
        self._cached.clear()

    def blocks(self, part: int) -> tuple[DataFrame, int]:
        """Return a part's stored blocks and their partition count."""
        return self._cached.get(part) or self._open(part)

    def edges(self, batch_range: range) -> np.ndarray:
        """Return the start position of each batch in ``batch_range``, followed by the end position of the last."""
        return self.batch_size * np.arange(batch_range.start, batch_range.stop + 1)

    def shares(self, batch_range: range) -> tuple[DataFrame, int]:
        """Shard batches of one part evenly into one partition per worker; return the blocks and partition count.

        The number of synchronous workers is capped by the batch size and by the session's task slots.
        Replicas that outnumber the slots share partitions, within which their blocks are sorted by ``worker``.
        """
        num_slots = self._slots()
        workers = self.replicas or min(self._workers, self.batch_size, num_slots)
        start, end = self.edges(batch_range)[[0, -1]]

        def shard_by_worker(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for examples in map(examples_in, batches):
                positions = examples["position"].to_numpy()
                indices = np.flatnonzero((start <= positions) & (positions < end))
                indices = indices[np.argsort(positions[indices] % workers)]
                worker_ids, offsets = np.unique(
                    positions[indices] % workers, return_index=True
                )
                if len(worker_ids):
                    shards = [
                        _serialize_batch(examples.take(idx))
                        for idx in np.split(indices, offsets[1:])
                    ]
                    yield pa.record_batch(
                        {"worker": worker_ids.astype(np.int32), "block": shards}
                    )

        blocks_df, _ = self.blocks(batch_range.start // self.batches_per_part)
        if workers == 1:
            return blocks_df.coalesce(1).selectExpr("0 AS worker", "block"), workers
        num_tasks = min(
            workers, num_slots * math.ceil(workers / num_slots / MAX_REPLICAS_PER_TASK)
        )
        sharded_df = blocks_df.mapInArrow(
            shard_by_worker, "worker int, block binary"
        ).repartitionById(num_tasks, "worker")
        return (
            sharded_df.sortWithinPartitions("worker")
            if num_tasks < workers
            else sharded_df
        ), num_tasks

    def test_total(self, aggregator: Aggregator, size: int) -> np.ndarray:
        """Sum ``aggregator`` over the examples in complete test batches."""
        blocks_df, num_tasks = self.blocks(TEST)
        return sum_vectors(blocks_df, _packed_aggregator(aggregator), size, num_tasks)

    def train_total(self, aggregator: Aggregator, size: int) -> np.ndarray:
        """Sum ``aggregator`` over all training examples, including the remainder."""
        blocks_df, num_tasks = self._select(f"folder >= {REMAINDER}", self.train_rows)
        return sum_vectors(blocks_df, _packed_aggregator(aggregator), size, num_tasks)

    def examples(self) -> DataFrame:
        """Return all examples with their stored ``inputs``, including the remainders.

        The result remains valid after the ``with`` block exits.
        """
        return unpack_blocks(self._blocks, self._schema)

    def _slots(self) -> int:
        return max(
            1,
            self.spark.sparkContext.defaultParallelism
            // int(self.spark.conf.get("spark.task.cpus", "1")),
        )

    def _take_census(
        self, examples_df: DataFrame, labels: Sequence[str] | None
    ) -> None:
        counts_df = examples_df.groupBy(
            F.expr("if(split = 'train', label, NULL) AS train_label")
        ).count()
        label_stats = collect_bounded(
            counts_df, "a model's labels", MAX_LABELS + 1
        ).to_pydict()
        counts = dict(zip(label_stats["train_label"], label_stats["count"]))
        self.test_rows: int = counts.pop(None, 0)
        self.train_rows: int = sum(counts.values())
        self.labels = tuple(
            sorted(counts, key=lambda label: (-counts[label], label))
            if labels is None
            else labels
        )
        min_count = min(counts.values(), default=1)
        self.class_weights = np.array(
            [min_count / counts.get(label, min_count) for label in self.labels]
        )

    def _number_parts(
        self, examples_df: DataFrame, order: SortOrder | None
    ) -> DataFrame:
        full_batch_only = (
            self.batches == 1
            and self.batch_size == self.train_rows
            and not self.test_rows
        )
        if order and full_batch_only and not self._even_shares:
            return examples_df.selectExpr(
                "*",
                "0L AS position",
                f"if(split = 'train', 0L, {TEST_REMAINDER}) AS part",
            )
        part_expr = f"""CASE
            WHEN split = 'test' THEN if(position < {self.test_rows}, {TEST}, {TEST_REMAINDER})
            WHEN position >= {self.batches * self.batch_size} THEN {REMAINDER}
            ELSE position div {max(self.batches_per_part * self.batch_size, 1)}
        END AS part"""
        return (
            assign_split_positions(examples_df, order) if order else examples_df
        ).selectExpr("*", part_expr)

    def _store(
        self, df: DataFrame, sort_keys: Sequence[str], others: Sequence[str]
    ) -> DataFrame:
        digest = F.expr(
            f"xxhash64(split, label, {', '.join(sort_keys)}, inputs) AS digest"
        )
        partition_expr = f"if(part < 0, part, part div {self._parts_per_folder})"
        return store_blocks(df, self.labels, others, digest, folder=partition_expr)

    def _open(self, part: int) -> tuple[DataFrame, int]:
        rows = (
            self.test_rows if part == TEST else self.batches_per_part * self.batch_size
        )
        if part != TEST and self._parts_per_folder > 1:
            # Too many parts to cache individually; rely on Parquet statistics to skip the others in the folder.
            return self._select(
                f"folder = {part // self._parts_per_folder} AND part = {part}", rows
            )
        blocks_df, num_tasks = self._select(f"folder = {part}", rows)
        shared_by_tasks = (
            part == TEST or self.batches_per_part == 1 and not self.replicas
        )
        if self._even_shares and shared_by_tasks and rows > self._rows_per_task:
            num_waves = math.ceil(rows / self._slots() / _MAX_EVEN_ROWS)
            num_tasks = min(
                math.ceil(rows / self._rows_per_task), num_waves * self._slots()
            )
            blocks_df = _repartition_by_position(blocks_df, rows, num_tasks)
        self._cached[part] = blocks_df.persist(StorageLevel.MEMORY_ONLY), num_tasks
        return self._cached[part]

    def _select(self, condition: str, rows: int) -> tuple[DataFrame, int]:
        num_tasks = max(1, math.ceil(rows / self._rows_per_task))
        blocks_df = self._blocks.filter(condition).select("block").coalesce(num_tasks)
        return blocks_df, 1 if num_tasks == 1 else blocks_df.rdd.getNumPartitions()
