"""Helpers for one Arrow batch of texts inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15


def iter_batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Consecutive ranges of the texts within both bounds. A text above the bound is a range of its own."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        fitting = int(
            np.searchsorted(
                ends, (ends[start - 1] if start else 0) + max_bytes, side="right"
            )
        )
        stop = min(max(fitting, start + 1), start + (max_rows or len(texts)))
        yield slice(start, stop)
        start = stop


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts followed by the total. Null counts as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each range of ``values`` between consecutive bounds, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``[start, start + size)``, end to end."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the maximal runs of true flags."""
    changes = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return changes[::2], changes[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers: the finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RollingHash:
    """Polynomial hashes modulo 2^64 of many substrings at once. Their leading bits are the well mixed ones."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def _prefix_sums(self, data: np.ndarray) -> np.ndarray:
        if len(self._powers) < len(data):
            size = len(data) * 5 // 4
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64)) * np.uint64(
                _HASH_BASE
            )
            self._inverses = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=sums[1:])
        return sums

    def windows(self, data: np.ndarray, width: int) -> np.ndarray:
        """The hash of every ``width`` consecutive bytes, by start."""
        sums = self._prefix_sums(data)
        return (sums[width:] - sums[:-width]) * self._inverses[
            : max(len(sums) - width, 0)
        ]

    def substrings(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """The hash of ``data[start:end]`` for each of the non-empty ranges."""
        sums = self._prefix_sums(data)
        return (sums[ends] - sums[starts]) * self._inverses[starts]
