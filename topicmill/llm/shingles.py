"""Word shingles for small batches of texts, as sets of 64-bit hashes. Hash order defines the global shingle order."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from topicmill.kernels.arrays import sizes_to_offsets
from topicmill.llm.batches import concat_ranges, runs, mix64, iter_batch_slices

_SLICE_BYTES = 256 << 10
_WORD_BYTE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
_CHUNK_BYTES = 8

# Minimum fragments per shingle by which two similar sets may differ; the total is rounded up to a power of two.
_FRAGMENTS_PER_DIFFERENCE = 1.5


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of the given sizes, modulo 2^64."""
    return np.diff(np.append(np.uint64(0), values.cumsum())[sizes_to_offsets(sizes)])


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash (the sum of its mixed eight-byte chunks) and each text's word count."""
    joined = b" ".join([*texts, b" " * _CHUNK_BYTES]).lower()
    starts, ends = runs(np.frombuffer(joined.translate(_WORD_BYTE_MASK), bool))
    n_chunks = -((starts - ends) // _CHUNK_BYTES)
    chunk_offsets = np.repeat(starts, n_chunks) + _CHUNK_BYTES * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    bytes_left = (np.repeat(ends, n_chunks) - chunk_offsets).astype(np.uint64)
    chunks = np.ndarray(len(joined) - _CHUNK_BYTES, "<u8", joined, strides=1)[
        chunk_offsets
    ]
    word_bytes = chunks << (64 - 8 * np.minimum(bytes_left, _CHUNK_BYTES))
    hashes = _segment_sums(mix64(mix64(word_bytes) + bytes_left), n_chunks)
    return hashes, np.diff(
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts]))
    )


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle ``hashes`` of each text, concatenated, and the ``sizes`` of those sets."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build the sets. A text shorter than ``shingle_words`` is one shingle; null or blank text has none."""
        words, n_words = hash_words(
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
        words = np.insert(words, np.repeat(n_words.cumsum(), padding), 0)
        n_words = n_words + padding
        windows = words
        for shift in range(1, shingle_words):
            windows = mix64(windows[:-1]) + words[shift:]
        counts = np.maximum(n_words - shingle_words + 1, 0)
        hashes = mix64(windows[concat_ranges(sizes_to_offsets(n_words)[:-1], counts)])
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], np.diff(sizes_to_offsets(is_first)[offsets]))

    def lists(self) -> pa.Array:
        """Return the sets as lists of signed integers."""
        return pa.ListArray.from_arrays(
            sizes_to_offsets(self.sizes), self.hashes.view(np.int64)
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set."""
        return pa.array(
            map(xxh3_128_digest, np.split(self.hashes, self.sizes.cumsum()[:-1])),
            pa.binary(),
        )

    def signatures(self, threshold: Fraction) -> tuple[pa.Array, np.ndarray]:
        """Return hashes of each set's largest segments, and how many must be unique to it to rule out any match.

        A segment is the part of a set in one fragment (hash range). Matching sets differ in at most d shingles, and
        so in at most d segments: their largest common segment is among the d + 1 largest of both.
        The fragment count depends on the larger set's size, so each set is partitioned at every applicable count.
        """

        def max_match_size(sizes: np.ndarray) -> np.ndarray:
            return sizes * threshold.denominator // threshold.numerator

        def fragment_bits(sizes: np.ndarray) -> np.ndarray:
            return np.frexp(
                _FRAGMENTS_PER_DIFFERENCE * (max_match_size(sizes) - sizes + 1)
            )[1].astype(np.int64)

        n_required = max_match_size(self.sizes) - self.sizes + 1
        min_bits = fragment_bits(self.sizes)
        n_partitionings = fragment_bits(max_match_size(self.sizes)) - min_bits + 1
        set_ids = np.repeat(np.arange(len(n_partitionings)), n_partitionings)
        bits = concat_ranges(min_bits, n_partitionings).astype(np.uint64)
        partitioning_ids = np.repeat(np.arange(len(set_ids)), self.sizes[set_ids])
        hashes = self.hashes[
            concat_ranges(sizes_to_offsets(self.sizes)[set_ids], self.sizes[set_ids])
        ]
        fragments = (hashes >> (64 - bits)[partitioning_ids]).view(np.int64)
        segment_starts = np.flatnonzero(
            np.diff(fragments, prepend=-1) | np.diff(partitioning_ids, prepend=-1)
        )
        lengths = np.diff(segment_starts, append=len(hashes))
        partitioning_ids = partitioning_ids[segment_starts]
        segment_hashes = mix64(_segment_sums(hashes, lengths) + bits[partitioning_ids])

        # The sort is stable, so segments of equal length stay in fragment order.
        by_length = np.argsort((partitioning_ids << 32) - lengths, kind="stable")
        n_segments = np.bincount(partitioning_ids, minlength=len(set_ids))
        n_selected = np.minimum(n_segments, n_required[set_ids])
        selected = segment_hashes[
            by_length[concat_ranges(sizes_to_offsets(n_segments)[:-1], n_selected)]
        ]
        offsets = sizes_to_offsets(n_selected)[sizes_to_offsets(n_partitionings)]
        return (
            pa.ListArray.from_arrays(offsets, selected.view(np.int64)),
            n_required * n_partitionings,
        )


def iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    """Yield small slices of each batch with the shingle sets of their ``text`` column."""
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], _SLICE_BYTES):
            yield batch[row_slice], ShingleSets.of(
                batch["text"][row_slice], shingle_words
            )
