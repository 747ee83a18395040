"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.llm.batches import from_bytes, concat_ranges, iter_batch_slices
from topicmill.llm.frames import stored
from topicmill.llm.packing_plan import Layout, plan_layouts
from topicmill.llm.tokens import SLICE_BYTES, SharedTokenizer
from topicmill.operators.ranking import random_order, with_position
from topicmill.operators.tasks import repartition_if_needed

CAPACITY = 2048

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = (
    "slot_length",
    "first_position",
    "end_position",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, ``length`` and
    the binary ``ids``. Null or empty text yields one piece containing only ``eos_id``. Every row is treated as a
    document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], SLICE_BYTES):
                ids, doc_offsets = tokenizer.encode(batch["text"][batch_slice], eos_id)
                piece_counts = -(-np.diff(doc_offsets) // capacity)
                doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
                piece_offsets = np.append(
                    doc_offsets[doc_indices] + piece_indices * capacity, len(ids)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": np.diff(piece_offsets),
                        "ids": from_bytes(ids, piece_offsets),
                    }
                )

    return repartition_if_needed(
        docs.select(F.col("doc_id").cast("long"), "text")
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def _slots(layouts: list[Layout]) -> pa.Table:
    """Assign each run in each layout a range of positions among the pieces of that length."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.runs:
            first_position = assigned_counts[length]
            assigned_counts[length] += copies * layout.sequences
            slots.append(
                (
                    length,
                    first_position,
                    assigned_counts[length],
                    copies,
                    sequence_id,
                    offset,
                )
            )
            offset += copies * length
        sequence_id += layout.sequences
    return pa.table(
        dict(
            zip(
                _SLOT_FIELDS, np.array(slots, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
            )
        )
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and a contiguous ``offset`` within it.

    Remaining capacity is first filled exactly with one, two or three pieces; the rest are packed by best fit. Only
    the length histogram is collected, and the broadcast plan has a few rows per length. Pieces of the same length
    are numbered within hash buckets, so skewed lengths are not a problem.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and other columns are preserved. Duplicate rows
    are packed separately. Pieces with a null or non-positive length are dropped, and empty input returns no rows.
    Raises ``ValueError`` if any piece is longer than ``capacity``.
    """
    payload = F.struct("*").alias("payload")
    keyed = (
        pieces.drop("sequence_id", "offset")
        .filter("length > 0")
        .select("doc_id", "piece", "length", payload)
    )
    keyed = stored(keyed)
    histogram = dict(
        keyed.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than the capacity of {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _slots(plan_layouts(histogram, capacity))
    )

    numbered = with_position(
        keyed, ["length"], random_order(["doc_id", "piece"], 0, "packing")
    )
    join_condition = F.expr(
        "length = slot_length AND position >= first_position AND position < end_position"
    )
    return numbered.join(F.broadcast(slots), join_condition).selectExpr(
        "payload.*",
        "first_sequence + (position - first_position) DIV copies AS sequence_id",
        "first_offset + (position - first_position) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )
