"""Exact substring deduplication: remove every byte of any long substring that occurs more than once (Lee et al., 2022).

Repeated substrings are adjacent in the corpus's suffix array, which is too large for one task and is built in blocks:

1. Each window of the minimum length gets an anchor, its minimum rolling hash (a minimizer), so identical windows
   have the same anchor. Consecutive windows with the same anchor form a segment.
2. Segments are deduplicated by their 128-bit digests; every window of a duplicated segment is a repeat.
   A segment that shares its anchor with no other distinct segment can only have further repeats within itself.
3. The remaining segments are hash-partitioned into blocks by anchor, and prefix-free parsing sorts their suffixes.
4. A skewed anchor with too many segments for one block (e.g. boilerplate) is split by recursing on its segments
   with a wider anchor, and finally with the full window. Nothing is sampled or capped.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from topicmill.kernels.arrays import list_sizes, sizes_to_offsets
from topicmill.llm.batches import (
    RollingHash,
    from_bytes,
    concat_ranges,
    mix64,
    iter_batch_slices,
    to_bytes,
)
from topicmill.llm.frames import document_key, stored, with_struct_fields
from topicmill.llm.prefix_free import find_repeat_starts
from topicmill.llm.shingles import hash_words
from topicmill.llm.skew import salted_join
from topicmill.operators.columns import unique_column_name
from topicmill.operators.tasks import repartition_if_needed

MIN_LENGTH = 400
MIN_PASSAGE_WORDS = 51
BLOCK_BYTES = 1 << 20

_CODE_BYTES = 2
_MAX_WINDOWS = 1_024
_SLICE_BYTES = 128 << 10
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_flagged_runs(
    flags: np.ndarray, offsets: np.ndarray, split_points: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each run of true flags, split at text boundaries and ``split_points``."""
    edges = np.union1d(
        np.flatnonzero(flags[1:] != flags[:-1]) + 1,
        offsets if split_points is None else np.append(offsets, split_points),
    )
    flagged_idx = np.flatnonzero(flags[edges[:-1]])
    return (
        np.searchsorted(offsets, edges[flagged_idx], side="right") - 1,
        edges[flagged_idx],
        edges[flagged_idx + 1],
    )


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[tuple]:
    """Yield ``(ids, bytes, text offsets, chunk start)`` per chunk, splitting long texts into overlapping chunks."""
    for rows in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["bytes"], _SLICE_BYTES)
    ):
        data, offsets = to_bytes(rows["bytes"])
        for chunk_start in range(0, len(data) - overlap, _SLICE_BYTES):
            chunk = data[chunk_start : chunk_start + _SLICE_BYTES + overlap]
            yield rows["id"], chunk, np.clip(
                offsets - chunk_start, 0, len(chunk)
            ), chunk_start


def _split_into_segments(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return one row per segment with its text ``id``, ``start``, number of ``windows``, ``anchor`` and ``digest``.

    ``recurs`` is true if the anchor occurs more than once in the segment; only then can two of its windows be equal.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        hashes_per_window = window_bytes - anchor_bytes + 1
        for ids, data, offsets, chunk_start in _iter_text_chunks(
            batches, window_bytes - 1
        ):
            hashes = hasher.windows(data, anchor_bytes)
            anchors = _sliding_minimum(hashes, hashes_per_window)
            is_full_window = np.repeat(
                offsets[1:] - window_bytes, np.diff(offsets)
            ) >= np.arange(len(data))
            text_idx, starts, ends = _find_flagged_runs(
                is_full_window, offsets, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            )
            n_splits = -((starts - ends) // _MAX_WINDOWS)
            text_idx = np.repeat(text_idx, n_splits)
            ends = np.repeat(ends, n_splits)
            starts = np.repeat(starts, n_splits) + _MAX_WINDOWS * concat_ranges(
                np.zeros_like(n_splits), n_splits
            )
            ends = np.minimum(ends, starts + _MAX_WINDOWS)
            window_ranges, view = list(
                zip(starts.tolist(), (ends - 1).tolist())
            ), memoryview(data)
            anchor_counts = [
                np.count_nonzero(
                    hashes[first : last + hashes_per_window] == anchors[first]
                )
                for first, last in window_ranges
            ]
            yield pa.record_batch(
                {
                    "id": ids.take(text_idx),
                    "start": chunk_start + starts - offsets[text_idx],
                    "windows": ends - starts,
                    "anchor": anchors[starts].view(np.int64),
                    "digest": [
                        xxh3_128_digest(view[first : last + window_bytes])
                        for first, last in window_ranges
                    ],
                    "recurs": np.array(anchor_counts) > 1,
                }
            )

    id_type = texts.schema["id"].dataType.simpleString()
    eligible_texts = texts.where(F.length("bytes") >= window_bytes)
    return eligible_texts.mapInArrow(
        segment_batches,
        f"id {id_type}, start long, windows long, anchor long, digest binary, recurs boolean",
    )


def _with_segment_bytes(
    segments: DataFrame, texts: DataFrame, window_bytes: int
) -> DataFrame:
    """Return each segment's ``bytes`` and ``block``, using its digest as ``id``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["bytes"], _SLICE_BYTES)
        ):
            (data, offsets), flat_segments = (
                to_bytes(rows["bytes"]),
                rows["wanted"].flatten(),
            )
            starts = (
                np.repeat(offsets[:-1], list_sizes(rows["wanted"]))
                + flat_segments.field("start").to_numpy()
            )
            ends = starts + flat_segments.field("windows").to_numpy() + window_bytes - 1
            segment_bytes = [
                data[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield pa.record_batch(
                {
                    "id": flat_segments.field("digest"),
                    "block": flat_segments.field("block"),
                    "bytes": segment_bytes,
                }
            )

    segments_by_text = segments.groupBy("id").agg(
        F.expr("collect_list(struct(start, windows, digest, block)) AS wanted")
    )
    return (
        texts.join(segments_by_text, "id")
        .drop("id")
        .mapInArrow(extract_segments, "id binary, block long, bytes binary")
    )


def _find_repeats_in_blocks(segments: DataFrame, window_bytes: int) -> DataFrame:
    """Find runs of repeated windows within each block by sorting its suffixes."""

    def find_block_repeats(block: pa.Table) -> pa.Table:
        texts = block["bytes"].combine_chunks()
        offsets = to_bytes(texts)[1]
        text_idx, starts, ends = _find_flagged_runs(
            find_repeat_starts(texts, window_bytes), offsets
        )
        return pa.table(
            {
                "id": block["id"].take(text_idx),
                "first": starts - offsets[text_idx],
                "count": ends - starts,
            }
        )

    # Duplicate input rows share an id and each emit the same segment, so deduplicate first.
    deduplicated = segments.repartition("block").dropDuplicates(["block", "id"])
    return deduplicated.groupBy("block").applyInArrow(
        find_block_repeats, "id binary, first long, count long"
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge each segment's overlapping or adjacent runs to limit fan-out when joining back to its duplicates."""
    window_spec = (
        "PARTITION BY id ORDER BY first, count ROWS BETWEEN UNBOUNDED PRECEDING"
    )
    return (
        runs.withColumn(
            "reached",
            F.expr(f"max(first + count) OVER ({window_spec} AND 1 PRECEDING)"),
        )
        .withColumn(
            "opening",
            F.expr(
                f"max(if(first <= reached, NULL, first)) OVER ({window_spec} AND CURRENT ROW)"
            ),
        )
        .groupBy("id", "opening")
        .agg(F.expr("max(first + count) - opening AS count"))
        .toDF("digest", "first", "count")
    )


def _find_repeated_windows(
    texts: DataFrame, window_bytes: int, anchor_widths: list[int], block_bytes: int
) -> DataFrame:
    """Find repeated windows in ``texts`` (``id``, ``bytes``), as runs of ``count`` windows starting at ``first``."""
    anchor_width, *remaining_widths = anchor_widths
    segments = stored(
        _split_into_segments(repartition_if_needed(texts), window_bytes, anchor_width)
    )
    representative_cols = [
        F.first(name).alias(name) for name in ("id", "start", "windows", "recurs")
    ]
    distinct_segments = stored(
        segments.groupBy("anchor", "digest").agg(
            F.count("*").alias("copies"), *representative_cols
        )
    )
    candidate_anchors = stored(
        distinct_segments.groupBy("anchor")
        .agg(
            F.expr(f"sum(windows + {window_bytes - 1}) AS size"),
            F.expr("count(*) > 1 OR bool_or(recurs) AS contested"),
        )
        .where("contested")
    )
    fits_in_block = F.col("size") <= block_bytes if remaining_widths else F.lit(True)
    total_bytes, n_oversized = candidate_anchors.agg(
        F.sum(F.when(fits_in_block, F.col("size"))), F.count_if(~fits_in_block)
    ).first()
    block_id = F.when(
        fits_in_block,
        F.pmod(
            F.xxhash64("anchor"), F.lit(math.ceil((total_bytes or 1) / block_bytes))
        ),
    )

    runs = distinct_segments.where("copies > 1").selectExpr(
        "digest AS id", "0L AS first", "windows AS count"
    )
    if total_bytes or n_oversized:
        candidate_segments = salted_join(
            distinct_segments,
            candidate_anchors.select("anchor", block_id.alias("block")),
            "anchor",
            by="digest",
        )
        segment_texts = stored(
            _with_segment_bytes(candidate_segments, texts, window_bytes)
        )
        runs = runs.union(
            _find_repeats_in_blocks(
                segment_texts.where("block IS NOT NULL"), window_bytes
            )
        )
        if n_oversized:
            overflow = segment_texts.where("block IS NULL").drop("block")
            runs = runs.union(
                _find_repeated_windows(
                    overflow, window_bytes, remaining_widths, block_bytes
                )
            )
    repeated = salted_join(
        segments,
        stored(_merge_adjacent_runs(runs)),
        "digest",
        by=F.struct("id", "start"),
    )
    return repeated.selectExpr("id", "start + first AS first", "count")


def _anchor_widths(window_bytes: int) -> list[int]:
    if window_bytes < 1:
        raise ValueError("the minimum length must be positive")
    return sorted(
        {math.ceil(window_bytes / 4), math.ceil(window_bytes * 7 / 8), window_bytes}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = to_bytes(texts)
    base_offsets = np.repeat(offsets[:-1], list_sizes(spans))
    is_removed = np.zeros(len(data), bool)
    for start, end in zip(
        *(
            (base_offsets + spans.flatten().field(name).to_numpy()).tolist()
            for name in ("start", "end")
        )
    ):
        is_removed[start:end] = True
    text_idx, starts, ends = _find_flagged_runs(is_removed, offsets)
    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    remaining_bytes = from_bytes(
        data[~is_removed], offsets - sizes_to_offsets(ends - starts)[span_offsets]
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(span_offsets, removed_spans), remaining_bytes],
        type=_REMOVAL_RESULT_TYPE,
    )


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``removed``, the repeated UTF-8 byte spans of each text, and ``kept``, the remaining bytes.

    A byte is removed if it belongs to a substring of ``min_length`` bytes that also occurs at another position in
    any text, including overlapping positions. All occurrences are removed. Spans are maximal and end-exclusive.
    ``kept`` is binary because a span may end inside a multi-byte character. Null text is treated as empty, and very
    long texts are searched in chunks without truncation. Every row counts as a document, even with a null or
    duplicate ``doc_id``. Existing columns with the same names are overwritten. Empty input returns no rows.
    """
    texts = docs.select(
        document_key().alias("id"), F.col("text").cast("binary").alias("bytes")
    )
    repeated_windows = _find_repeated_windows(
        texts, min_length, _anchor_widths(min_length), block_bytes
    )

    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    span = F.expr(f"struct(first AS start, first + count + {min_length - 1} AS end)")
    spans_by_text = stored(
        repeated_windows.groupBy(F.col("id").alias(key_col)).agg(
            F.collect_set(span).alias(spans_col)
        )
    )

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[batch_slice], spans[batch_slice])
                for batch_slice in iter_batch_slices(texts, 8 * _SLICE_BYTES)
            ]
        )

    joined = docs.withColumn(key_col, document_key()).join(
        spans_by_text, key_col, "left"
    )
    return with_struct_fields(
        joined,
        F.arrow_udf(remove_batch_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
            "text", spans_col
        ),
    ).drop(key_col, spans_col)


def _encode_words(docs: DataFrame, min_words: int) -> DataFrame:
    """Encode words as fixed-width hashes, splitting each text into chunks that cover each distinct passage once."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RollingHash()
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"], _SLICE_BYTES)
        ):
            word_hashes, word_counts = hash_words(
                rows["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            )
            offsets = sizes_to_offsets(word_counts)
            n_passages = np.maximum(word_counts - min_words + 1, 0)
            passage_starts = concat_ranges(offsets[:-1], n_passages)
            text_salts = np.repeat(
                mix64(np.arange(len(word_counts), dtype=np.uint64)), n_passages
            )
            is_first_occurrence = np.zeros(len(word_hashes), bool)
            is_first_occurrence[
                passage_starts[
                    np.unique(
                        hasher.windows(word_hashes, min_words)[passage_starts]
                        ^ text_salts,
                        True,
                    )[1]
                ]
            ] = True
            text_idx, run_starts, run_ends = _find_flagged_runs(
                is_first_occurrence, offsets
            )
            sizes = run_ends - run_starts + min_words - 1
            codes = word_hashes.astype(f"u{_CODE_BYTES}")[
                concat_ranges(run_starts, sizes)
            ]
            columns = (
                rows["key"].take(text_idx),
                run_starts - offsets[text_idx],
                from_bytes(codes, sizes_to_offsets(sizes)),
            )
            yield pa.record_batch(list(columns), ["key", "piece", "bytes"])

    texts = repartition_if_needed(docs.select(document_key().alias("key"), "text"))
    chunks = texts.mapInArrow(
        encode_batches,
        f"key {texts.schema['key'].dataType.simpleString()}, piece long, bytes binary",
    )
    return stored(chunks.selectExpr("struct(key, piece) AS id", "bytes"))


def count_shared_passages(
    docs: DataFrame, min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Count the distinct passages of ``min_words`` words that each document shares with other documents.

    Returns ``n_shared_passages`` for each ``document_key`` that has at least one. This runs the search from
    ``remove_repeated_substrings`` on words instead of bytes, so it also finds passages of many short words. Repeats
    within a single text are ignored. Words are split on ASCII whitespace, lowercased (A-Z only) and compared by
    16-bit hashes: there are no false negatives, and the false positive rate for passages that differ in one word is
    1 in 65,536. Null and short texts have no passages. Duplicate rows share all their passages. Other columns are
    ignored, and empty input returns no rows.
    """
    window_bytes = _CODE_BYTES * min_words
    repeated_windows = _find_repeated_windows(
        _encode_words(docs, min_words),
        window_bytes,
        _anchor_widths(window_bytes),
        BLOCK_BYTES,
    )
    n_word_aligned = F.expr(
        f"ceil((first + count) / {_CODE_BYTES}) - ceil(first / {_CODE_BYTES})"
    )
    passage_counts = (
        repeated_windows.distinct()
        .groupBy("id.key")
        .agg(F.sum(n_word_aligned).alias("n_shared_passages"))
    )
    return passage_counts.where("n_shared_passages > 0")
