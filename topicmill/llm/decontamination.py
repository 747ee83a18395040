"""Detect and remove benchmark contamination in a training corpus.

Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased. Each benchmark item
is split into sliding windows of ``window_words`` words (n-grams). A shorter item forms a single window.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from topicmill.llm.batches import RollingHash, runs, iter_batch_slices
from topicmill.llm.frames import let, stored, with_struct_fields
from topicmill.operators.columns import unique_column_name
from topicmill.operators.ranking import random_order, with_preceding_aggregate
from topicmill.operators.tasks import repartition_if_needed

WINDOW_WORDS = 10

# The window index for this much benchmark text uses about 170 MB per worker.
MAX_BROADCAST_TEXT_BYTES = 32 << 20

_SLICE_BYTES = 256 << 10
_CHUNK_WORDS = 1 << 14
_FILTER_BITS_PER_WINDOW = 16
_NORMALISATION_TABLE = re.sub(
    rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]", b" ", bytes(range(256)).lower()
)

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


class _NormalisedWords:
    """The normalised words of several texts, concatenated into one buffer with a space after each word."""

    def __init__(self, texts: list[bytes]) -> None:
        data = np.frombuffer(
            b" ".join([*texts, b""]).translate(_NORMALISATION_TABLE), np.uint8
        )
        in_word = data != ord(" ")
        self._texts = texts
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._raw_starts, self._raw_ends = runs(in_word)
        self.first_of_text = np.searchsorted(self._raw_starts, self._text_starts)
        self.bounds = np.append(0, np.cumsum(self._raw_ends - self._raw_starts + 1))
        in_word[self._raw_ends] = True
        self.data = data[in_word]

    def hashes(self, width: int, hasher: RollingHash) -> np.ndarray:
        """Hash every window of ``width`` words, including windows that cross text boundaries."""
        chunk_hashes = []
        for start in range(0, len(self.bounds), _CHUNK_WORDS):
            bounds = self.bounds[start : start + _CHUNK_WORDS + width]
            chunk = self.data[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            chunk_hashes.append(
                hasher.substrings(chunk, bounds[:-width], bounds[width:])
            )
        return np.concatenate(chunk_hashes)

    def windows(
        self, start_words: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter out windows that cross a text boundary, and return the remaining start word and row indices."""
        rows = np.searchsorted(self.first_of_text, start_words, side="right") - 1
        in_bounds = start_words + width <= self.first_of_text[rows + 1]
        return start_words[in_bounds], rows[in_bounds]

    def spans(
        self, row: int, word_ranges: Iterable[tuple[int, int]]
    ) -> list[tuple[int, int, int, int]]:
        """Merge a text's overlapping or adjacent word ranges into spans with word and code point offsets."""
        word_slice = slice(self.first_of_text[row], self.first_of_text[row + 1])
        covered = np.zeros(word_slice.stop - word_slice.start, bool)
        for start_word, end in word_ranges:
            covered[start_word:end] = True
        start_words, end_words = runs(covered)
        char_starts = (
            np.flatnonzero(np.frombuffer(self._texts[row], np.uint8) & 0xC0 != 0x80)
            + self._text_starts[row]
        )
        start, end = np.searchsorted(
            char_starts,
            [
                self._raw_starts[word_slice][start_words],
                self._raw_ends[word_slice][end_words - 1],
            ],
        )
        return list(
            zip(start_words.tolist(), end_words.tolist(), start.tolist(), end.tolist())
        )


class _WindowSet(NamedTuple):
    """Index of benchmark windows, sorted by hash, with each window's item and offsets in the normalised ``text``.

    ``filter`` is a bitmap of hash prefixes that lets most lookups skip the binary search.
    """

    widths: list[int]
    filter: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    text: bytes
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, str]], window_words: int) -> "_WindowSet":
        words = _NormalisedWords([text.encode() for _, text in items])
        hasher = RollingHash()
        word_counts = np.diff(words.first_of_text)
        width_by_word = np.repeat(np.minimum(word_counts, window_words), word_counts)
        widths = np.unique(width_by_word).tolist()
        hashes = np.empty(0, np.uint64)
        locations = np.empty((0, 3), np.uint32)
        for width in widths:
            start_words, rows = words.windows(
                np.flatnonzero(width_by_word == width), width
            )
            hashes = np.append(hashes, words.hashes(width, hasher)[start_words])
            new_locations = np.column_stack(
                [words.bounds[start_words], words.bounds[start_words + width], rows]
            )
            locations = np.vstack([locations, new_locations.astype(np.uint32)])
        order = np.argsort(hashes)
        prefix_bits = (_FILTER_BITS_PER_WINDOW * (len(hashes) + 1)).bit_length()
        has_prefix = np.zeros(1 << prefix_bits, bool)
        has_prefix[hashes >> np.uint64(64 - prefix_bits)] = True
        bitmap = np.packbits(has_prefix, bitorder="little")
        item_ids = [item_id for item_id, _ in items]
        return cls(
            widths,
            bitmap,
            hashes[order],
            locations[order],
            words.data.tobytes(),
            item_ids,
        )

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the input hashes that match a benchmark window's hash."""
        prefixes = (
            hashes >> np.uint64(65 - (8 * len(self.filter)).bit_length())
        ).astype(np.int64)
        candidates = np.flatnonzero(self.filter[prefixes >> 3] >> (prefixes & 7) & 1)
        return candidates[
            self.hashes.take(
                np.searchsorted(self.hashes, hashes[candidates]), mode="clip"
            )
            == hashes[candidates]
        ]

    def holders(self, window_hash: np.uint64, content: bytes) -> set[str | None]:
        """Return the ids of the items with a window that matches ``content`` exactly."""
        candidates = self.places[
            np.searchsorted(self.hashes, window_hash) : np.searchsorted(
                self.hashes, window_hash, side="right"
            )
        ]
        return {
            self.item_ids[item_idx]
            for start, end, item_idx in candidates.tolist()
            if self.text[start:end] == content
        }


def _scan_overlaps(
    texts: list[bytes],
    prev_overlaps: list[dict | None],
    windows: _WindowSet,
    hasher: RollingHash,
) -> Iterator[tuple]:
    """Yield each text's benchmark overlap, merged with that of earlier passes. Hash hits are verified byte for byte."""
    words = _NormalisedWords(texts)
    lookup_item_ids = cache(windows.holders)
    word_ranges = defaultdict(list)
    hits = defaultdict(set)
    for width in windows.widths:
        hashes = words.hashes(width, hasher)
        for start_word, row in zip(*words.windows(windows.known(hashes), width)):
            hit = (
                hashes[start_word],
                words.data[
                    words.bounds[start_word] : words.bounds[start_word + width]
                ].tobytes(),
            )
            if lookup_item_ids(*hit):
                word_offset = start_word - words.first_of_text[row]
                word_ranges[row].append((word_offset, word_offset + width))
                hits[row].add(hit)
    for row, (n_words, prev_overlap) in enumerate(
        zip(np.diff(words.first_of_text).tolist(), prev_overlaps)
    ):
        item_ids = {item_id for hit in hits[row] for item_id in lookup_item_ids(*hit)}
        if prev_overlap:
            word_ranges[row] += [
                (span["first_word"], span["end_word"])
                for span in prev_overlap["hit_spans"]
            ]
            item_ids.update(prev_overlap["item_ids"])
        spans = words.spans(row, word_ranges[row]) if word_ranges[row] else []
        yield n_words, sum(
            end_word - start_word for start_word, end_word, _, _ in spans
        ), spans, sorted(item_ids - {None})


def _overlap_column(
    items_df: DataFrame, window_words: int, prev_overlap_col: Column
) -> Column:
    broadcast_windows = items_df.sparkSession.sparkContext.broadcast(
        tuple(_WindowSet.of(items_df.collect(), window_words))
    )

    def benchmark_overlap(texts: pa.Array, prev_overlaps: pa.Array) -> pa.Array:
        hasher = RollingHash()
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"")
        windows = _WindowSet(*broadcast_windows.value)
        overlaps = []
        for batch_slice in iter_batch_slices(text_bytes, _SLICE_BYTES):
            overlaps += _scan_overlaps(
                text_bytes[batch_slice].to_pylist(),
                prev_overlaps[batch_slice].to_pylist(),
                windows,
                hasher,
            )
        return pa.array(overlaps, _OVERLAP_TYPE)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return F.arrow_udf(
        benchmark_overlap, from_arrow_type(_OVERLAP_TYPE)
    ).asNondeterministic()("text", prev_overlap_col)


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks of about ``max_bytes``. A chunk may exceed the limit by less than one item."""
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").where(
        "text != ''"
    )
    sized_df = items_df.withColumn(
        "bytes", F.octet_length(F.concat_ws("", "item_id", "text"))
    )
    total_bytes = sized_df.agg(F.sum("bytes")).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items_df]
    sized_df = sized_df.distinct().withColumn("key", F.xxhash64("item_id", "text"))
    cumulative_df = stored(
        with_preceding_aggregate(
            sized_df, [], random_order(["key"], 0, "portions"), "sum", "bytes"
        )
    )
    chunk_ids = range(math.ceil(total_bytes / max_bytes))
    return [
        cumulative_df.where(f"earlier_sum DIV {max_bytes} = {chunk_id}").select(
            items_df.columns
        )
        for chunk_id in chunk_ids
    ]


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> tuple[DataFrame, str]:
    """Add each document's benchmark overlap as a struct column, and return the DataFrame and the column name."""
    col_name = unique_column_name(docs, "overlap")
    overlap_df = repartition_if_needed(docs).withColumn(
        col_name, F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
    )
    for chunk_id, items_df in enumerate(_split_benchmark(benchmark, max_bytes)):
        overlap_df = (stored(overlap_df) if chunk_id else overlap_df).withColumn(
            col_name, _overlap_column(items_df, window_words, F.col(col_name))
        )
    return overlap_df, col_name


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate each document with the spans that match windows of the benchmark (``item_id``, ``text``).

    Adds or overwrites the columns ``n_words``, ``n_hit`` (number of words covered by a match), ``hit_spans``
    (maximal runs of matched words, as end-exclusive word and code point offsets) and ``item_ids`` (distinct,
    sorted as strings). Null texts have no words. Duplicate rows get identical results. An item with a null id
    still matches but is omitted from ``item_ids``. Very long texts are scanned in full, chunk by chunk, and
    empty input yields no rows.

    The corpus is not shuffled. The benchmark's size is checked before it is broadcast; if it exceeds
    ``max_broadcast_bytes``, it is split into chunks with one pass over the corpus each. The result is the same.
    """
    overlap_df, col_name = _with_overlap(
        docs, benchmark, window_words, max_broadcast_bytes
    )
    return with_struct_fields(overlap_df, F.col(col_name)).drop(col_name)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match. The remaining rows are unchanged."""
    overlap_df, col_name = _with_overlap(
        docs, benchmark, window_words, max_broadcast_bytes
    )
    return overlap_df.where(F.col(col_name).n_hit == 0).drop(col_name)


def cut_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each row's ``text``.

    Null texts stay null, and all other columns are preserved regardless of their names.
    """
    overlap_df, col_name = _with_overlap(
        docs, benchmark, window_words, max_broadcast_bytes
    )

    def remove_spans(spans: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length("text"))
        return F.array_join(
            F.zip_with(
                starts,
                ends,
                lambda start, end: F.substr("text", start + 1, end - start),
            ),
            "",
        )

    return overlap_df.withColumn(
        "text",
        F.when(F.isnotnull("text"), let(F.col(col_name).hit_spans, remove_spans)),
    ).drop(col_name)
