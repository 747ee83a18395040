"""Compute a bin-packing plan for sequences from a histogram of piece lengths.

The histogram has at most ``capacity`` entries, and each step allocates a length to all sequences
with the same layout at once. Time and memory are therefore independent of corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_ROLLBACKS = 16


class Layout(NamedTuple):
    """A pattern of ``(length, copies)`` runs, used ``sequences`` times, with ``room`` unused tokens per sequence."""

    room: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


class ComplementIndex:
    """Index from a target sum to the available single lengths, pairs and triples that add up to it.

    A pair is stored as its shorter length, and a triple as its shortest, with the remainder looked up as a pair.
    Entries are built lazily and pruned as lengths are exhausted.
    """

    def __init__(self, available: np.ndarray) -> None:
        self._available = available
        self._pairs: dict[int, np.ndarray] = {}
        self._triples: dict[int, np.ndarray] = {}

    def _pair_entry(self, total: int) -> np.ndarray:
        shorter = (
            self._pairs[total]
            if total in self._pairs
            else np.arange(total // 2, 0, -1, dtype=np.int32)
        )
        if len(shorter):
            shorter = shorter[
                (self._available[shorter] > 0) & (self._available[total - shorter] > 0)
            ]
        self._pairs[total] = shorter
        return shorter

    def _triple_entry(self, total: int) -> np.ndarray:
        shortest = (
            self._triples[total]
            if total in self._triples
            else np.arange(total // 3, 0, -1, dtype=np.int32)
        )
        self._triples[total] = shortest[self._available[shortest] > 0]
        return self._triples[total]

    def combinations(self, total: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of lengths that sum to ``total``.

        They are ordered by fewest pieces, then most balanced, which saves short lengths for small gaps.
        """
        if total == 0:
            yield ()
        elif self._available[total]:
            yield (total,)
        for shorter in self._pair_entry(total).tolist():
            yield total - shorter, shorter
        for shortest in self._triple_entry(total).tolist():
            middle_lengths = self._pair_entry(total - shortest)
            for middle in middle_lengths[middle_lengths >= shortest].tolist():
                yield total - shortest - middle, middle, shortest


def _iter_initial_runs(
    available: np.ndarray, max_length: int, capacity: int
) -> Iterator[Counter]:
    """Yield candidate initial runs: as many copies of ``max_length`` as fit, then runs leaving a gap for a triple."""
    if (copies := min(int(available[max_length]), capacity // max_length)) > 1:
        yield Counter({max_length: copies})
    initial_runs = Counter({max_length: 1})
    gap = capacity - max_length
    for length in range(max_length, 0, -1):
        if gap <= 3 * length:
            break
        if copies := min(
            int(available[length]) - initial_runs[length],
            (gap - 2 * length - 1) // length,
        ):
            initial_runs[length] += copies
            gap -= copies * length
    yield initial_runs


def _allocate_sequences(available: np.ndarray, required: Counter) -> Layout | None:
    """Allocate as many full sequences of the ``required`` lengths as possible, updating ``available`` in place.

    Returns None if there are not enough pieces for one sequence.
    """
    n_sequences = min(
        int(available[length]) // copies for length, copies in required.items()
    )
    for length, copies in required.items():
        available[length] -= copies * n_sequences
    return Layout(0, tuple(required.items()), n_sequences) if n_sequences else None


def _pack_with_singles(available: np.ndarray, capacity: int) -> list[Layout]:
    """Fill sequences exactly with one or two pieces. This runs first because some optimal packing includes them all."""
    exact_fits = [
        [capacity],
        *([capacity - shorter, shorter] for shorter in range(1, capacity // 2 + 1)),
    ]
    return [
        layout
        for lengths in exact_fits
        if (layout := _allocate_sequences(available, Counter(lengths)))
    ]


def _pack_with_combinations(available: np.ndarray, capacity: int) -> Iterator[Layout]:
    """Start sequences with the longest available length and fill their remaining capacity exactly."""
    index = ComplementIndex(available)

    def try_allocations(length: int) -> Iterator[Layout | None]:
        for initial_runs in _iter_initial_runs(available, length, capacity):
            for complement in index.combinations(
                capacity - sum(initial_runs.elements())
            ):
                yield _allocate_sequences(available, initial_runs + Counter(complement))

    for length in np.flatnonzero(available)[::-1].tolist():
        while available[length] and (
            layout := next(filter(None, try_allocations(length)), None)
        ):
            yield layout


def _pack_best_fit(available: np.ndarray, capacity: int) -> list[Layout]:
    """Pack by best-fit decreasing: assign each length to the fullest sequence that still has room for it."""
    layouts: list[Layout] = []
    for length in np.flatnonzero(available)[::-1].tolist():
        remaining = int(available[length])
        while remaining:
            best_fit_index = bisect_left(
                layouts, length, key=lambda layout: layout.room
            )
            fits_existing = best_fit_index < len(layouts)
            target = (
                layouts.pop(best_fit_index)
                if fits_existing
                else Layout(capacity, (), remaining)
            )
            copies = min(target.room // length, remaining)
            n_sequences = min(target.sequences, remaining // copies)
            insort(
                layouts,
                Layout(
                    target.room - copies * length,
                    (*target.runs, (length, copies)),
                    n_sequences,
                ),
            )
            if fits_existing and n_sequences < target.sequences:
                insort(
                    layouts, target._replace(sequences=target.sequences - n_sequences)
                )
            remaining -= copies * n_sequences
    return layouts


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts that cover every piece in the histogram exactly once.

    Filling one gap exactly can consume short pieces that are better used elsewhere. The most recent combinations
    are therefore rolled back in batches and repacked by best fit, and the plan with the fewest sequences is chosen.
    """
    available = np.zeros(capacity + 1, np.int64)
    available[list(histogram)] = list(histogram.values())
    fixed_layouts = _pack_with_singles(available, capacity)
    combined = list(_pack_with_combinations(available, capacity))
    plans = [combined + _pack_best_fit(available, capacity)]
    rollback_size = 1 + len(combined) // _MAX_ROLLBACKS
    while combined:
        combined, rolled_back = combined[:-rollback_size], combined[-rollback_size:]
        for layout in rolled_back:
            for length, copies in layout.runs:
                available[length] += copies * layout.sequences
        plans.append(combined + _pack_best_fit(available, capacity))
    return fixed_layouts + min(
        plans, key=lambda plan: sum(layout.sequences for layout in plan)
    )
