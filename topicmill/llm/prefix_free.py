"""Suffix sorting of repetitive texts by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A trigger window, selected by its rolling hash, ends one phrase and starts the next. The distinct phrases form the
dictionary, and the texts encoded as phrase sequences form the parse. No phrase suffix longer than a trigger is a
proper prefix of another, so text suffixes can be ordered by their phrase suffixes, with ties broken by the parse
suffixes that follow. Only the dictionary and the parse are suffix-sorted.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from topicmill.kernels.arrays import sizes_to_offsets
from topicmill.llm.batches import RollingHash, from_bytes, concat_ranges, to_bytes

TRIGGER_BYTES = 8
PHRASE_BYTES = 64

_KEY_BYTES = 7
_COMPARED_BYTES = 1 << 20


def _suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the inverse suffix array of multiple strings by prefix doubling.

    Ranks start at 1, and equal suffixes share a rank. ``keys`` must order the suffixes by their first ``depth``
    symbols, then by whether they are longer than ``depth``.
    """
    ranks = np.empty(len(keys), np.int64)
    suffixes = positions = np.arange(len(keys))
    while len(suffixes):
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1]) + 1
        is_tied = ~(is_boundary[:-1] & is_boundary[1:]) & (
            suffix_lengths[suffixes] > depth
        )
        suffixes = suffixes[is_tied]
        positions = positions[is_tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + depth]
        depth = 2 * depth
    return ranks


def _suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _byte_suffix_ranks(data: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    prefixes = np.ndarray(
        len(data), ">u8", np.pad(data, (0, _KEY_BYTES)), strides=1
    ).astype(np.uint64)
    capped_lengths = np.minimum(suffix_lengths, _KEY_BYTES + 1).astype(np.uint64)
    unused_bits = 64 - 8 * np.minimum(capped_lengths, _KEY_BYTES)
    return _suffix_ranks(
        prefixes >> unused_bits << unused_bits | capped_lengths,
        suffix_lengths,
        _KEY_BYTES,
    )


class PrefixFreeParse:
    """The dictionary, the parse and their suffix arrays, built from concatenated texts and their offsets."""

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, phrase_bytes: int = PHRASE_BYTES
    ) -> None:
        suffix_lengths = _suffix_lengths(offsets)
        triggers = np.flatnonzero(
            RollingHash().windows(data, TRIGGER_BYTES) < (1 << 64) // phrase_bytes
        )
        self._starts = np.union1d(
            triggers[suffix_lengths[triggers] >= TRIGGER_BYTES],
            offsets[offsets < len(data)],
        )
        sizes = np.minimum(
            np.diff(self._starts, append=len(data)) + TRIGGER_BYTES,
            suffix_lengths[self._starts],
        )
        phrases = from_bytes(
            data[concat_ranges(self._starts, sizes)], sizes_to_offsets(sizes)
        ).dictionary_encode()

        dictionary, entry_offsets = to_bytes(phrases.dictionary)
        self._entry_of_phrase = entry_offsets[phrases.indices.to_numpy()]
        self._rest_of_phrase = _suffix_lengths(entry_offsets)
        self._dictionary_ranks = _byte_suffix_ranks(dictionary, self._rest_of_phrase)

        parse = self._dictionary_ranks[self._entry_of_phrase]
        remaining_phrases = _suffix_lengths(np.searchsorted(self._starts, offsets))
        parse_ranks = _suffix_ranks(
            2 * parse + (remaining_phrases > 1), remaining_phrases, 1
        )
        self._following_ranks = np.roll(parse_ranks, -1) * (remaining_phrases > 1)

    def sort(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``positions`` in suffix order and an upper bound on the common prefix length of each adjacent pair."""
        phrase_indices = np.searchsorted(self._starts, positions, side="right") - 1
        dict_offsets = (
            self._entry_of_phrase[phrase_indices]
            + positions
            - self._starts[phrase_indices]
        )
        ranks = self._dictionary_ranks[dict_offsets]
        order = np.argsort(ranks << 32 | self._following_ranks[phrase_indices])
        is_tied = np.diff(ranks[order]) == 0
        return positions[order], np.where(
            is_tied,
            np.iinfo(np.int64).max,
            self._rest_of_phrase[dict_offsets[order[1:]]],
        )


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    windows = sliding_window_view(data, limit)
    batch_size = 1 + _COMPARED_BYTES // limit
    prefix_lengths = np.empty(len(left), np.int64)
    for start in range(0, len(left), batch_size):
        mismatches = (
            windows[left[start : start + batch_size]]
            != windows[right[start : start + batch_size]]
        )
        prefix_lengths[start : start + batch_size] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), limit
        )
    return prefix_lengths


def find_repeat_starts(
    texts: pa.Array, length: int, phrase_bytes: int = PHRASE_BYTES
) -> np.ndarray:
    """Return a mask of the positions in the concatenated texts where a repeated ``length``-byte substring starts."""
    data, offsets = to_bytes(texts)
    is_repeated = np.zeros(len(data), bool)
    starts = np.flatnonzero(_suffix_lengths(offsets) >= length)
    if not len(starts):
        return is_repeated
    sorted_starts, max_prefix_lengths = PrefixFreeParse(
        data, offsets, phrase_bytes
    ).sort(starts)
    previous = np.full(len(data) + 1, -1)
    previous[sorted_starts[1:]] = np.where(
        max_prefix_lengths >= length, sorted_starts[:-1], -1
    )
    positions = np.flatnonzero(previous >= 0)
    predecessors = previous[positions]

    # If two adjacent suffixes stay adjacent after advancing one byte, their common prefix shrinks by one,
    # so only the last pair in each such run needs to be compared.
    run_ends = np.flatnonzero(
        (previous[positions + 1] != predecessors + 1)
        | (data[positions] != data[predecessors])
    )
    match_ends = run_ends + _common_prefix_lengths(
        data, positions[run_ends], predecessors[run_ends], length
    )
    is_match = (
        np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - np.arange(len(positions))
        >= length
    )
    is_repeated[positions[is_match]] = is_repeated[predecessors[is_match]] = True
    return is_repeated
