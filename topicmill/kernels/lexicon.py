"""Vectorized maximum-probability segmentation of unspaced text into dictionary words."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from topicmill.kernels.arrays import sizes_to_offsets

TIE_TOLERANCE = 1e-9
NO_ID = np.iinfo(np.int64).min
_NO_NODE = -1
_CODE_POINT_BITS = 21


class Texts(NamedTuple):
    """Concatenated strings, stored as UTF-8 bytes, code points and per-string code point offsets."""

    utf8: np.ndarray
    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build from a string array without nulls. Invalid UTF-8 bytes become replacement characters."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(strings)], strings),
            pa.scalar("", strings.type),
        )[0]
        try:
            text = joined.as_py()
        except UnicodeDecodeError:
            return cls.of(
                pa.array(
                    [
                        raw.decode(errors="replace")
                        for raw in strings.cast(pa.binary()).to_pylist()
                    ]
                )
            )
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        offsets = sizes_to_offsets(pc.utf8_length(strings).to_numpy())
        return cls(np.frombuffer(joined.as_buffer(), np.uint8), code_points, offsets)

    def parts(self, starts: np.ndarray) -> pa.StringArray:
        """Split the text into substrings that start at the given code point offsets."""
        lead_bytes = np.flatnonzero(self.utf8 & 0xC0 != 0x80)
        offsets = np.append(lead_bytes[starts], len(self.utf8)).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(self.utf8)
        )


def _edge_key(node: np.ndarray, code_point: np.ndarray) -> np.ndarray:
    return (node + 1) << _CODE_POINT_BITS | code_point


class Lexicon(NamedTuple):
    """An array-backed trie with one entry per node, plus a trailing sentinel for unknown characters.

    ``score`` is negative infinity for nodes that are only a prefix of a word, and
    ``shorter`` points to the longest word that is a proper prefix of the node's text.
    """

    edges: pd.Index
    length: np.ndarray
    score: np.ndarray
    token_id: np.ndarray
    shorter: np.ndarray

    @classmethod
    def build(cls, entries: pa.StructArray, log_total: float) -> "Lexicon":
        """Build the trie from non-empty ``word`` entries; duplicates use their maximum ``freq`` and ``token_id``.

        A word's score is its log relative frequency, with the frequency clamped to at least 1.
        """
        words = Texts.of(entries.field("word"))
        word_lengths = np.diff(words.bounds)
        node = np.full(len(word_lengths), _NO_NODE)
        levels = [np.empty(0, np.int64)]
        for depth in range(word_lengths.max(initial=0)):
            active = np.flatnonzero(word_lengths > depth)
            codes, level = pd.factorize(
                _edge_key(node[active], words.points[words.bounds[active] + depth])
            )
            node[active] = sum(map(len, levels)) + codes
            levels.append(level)

        edges = np.concatenate(levels)
        length = np.append(np.repeat(np.arange(len(levels)), list(map(len, levels))), 1)
        score = np.where(length == 1, -log_total, -np.inf)
        np.maximum.at(
            score,
            node,
            np.log(np.maximum(entries.field("freq").to_numpy(), 1)) - log_total,
        )
        token_id = np.full(len(length), NO_ID)
        np.maximum.at(
            token_id, node, entries.field("token_id").fill_null(NO_ID).to_numpy()
        )
        prefix_node = np.full(len(length), _NO_NODE)
        for depth in range(2, len(levels)):
            parent = (levels[depth] >> _CODE_POINT_BITS) - 1
            prefix_node[length == depth] = np.where(
                np.isfinite(score[parent]), parent, prefix_node[parent]
            )
        return cls(pd.Index(edges), length, score, token_id, prefix_node)

    def cut(self, texts: Texts, char_fallback: bool) -> tuple[np.ndarray, np.ndarray]:
        """Segment the texts and return each token's start offset and its token id or ``NO_ID``.

        With ``char_fallback``, words without a token id are split into characters.
        """
        char_nodes = self.edges.get_indexer(texts.points)
        longest_nodes = self._longest_words(texts, char_nodes)
        # Split into spans at boundaries that no word crosses, so all spans can be solved in parallel.
        next_positions = np.arange(1, len(longest_nodes) + 1)
        ends = next_positions[
            np.maximum.accumulate(next_positions - 1 + self.length[longest_nodes])
            == next_positions
        ]
        starts = np.append(0, ends)[:-1]
        best_nodes = self._best_words(longest_nodes, starts, ends)

        is_start = np.zeros(len(best_nodes), bool)
        while len(starts):
            is_start[starts] = True
            starts = starts + self.length[best_nodes[starts]]
            active = np.flatnonzero(starts < ends)
            starts, ends = starts[active], ends[active]
        if char_fallback:
            word_nodes = best_nodes[np.flatnonzero(is_start)]
            oov_positions = np.flatnonzero(
                np.repeat(self.token_id[word_nodes] == NO_ID, self.length[word_nodes])
            )
            is_start[oov_positions], best_nodes[oov_positions] = (
                True,
                char_nodes[oov_positions],
            )
        starts = np.flatnonzero(is_start)
        return starts, self.token_id[best_nodes[starts]]

    def _longest_words(self, texts: Texts, char_nodes: np.ndarray) -> np.ndarray:
        """Return the node of the longest match starting at each code point, without crossing text boundaries."""
        within_text = np.ones(len(char_nodes) + 1, bool)
        within_text[texts.bounds] = False
        longest_nodes = char_nodes.copy()
        node = char_nodes
        positions, depth = np.arange(len(char_nodes)), 1
        while len(positions):
            active = np.flatnonzero((node != _NO_NODE) & within_text[positions + depth])
            positions = positions[active]
            node = self.edges.get_indexer(
                _edge_key(node[active], texts.points[positions + depth])
            )
            matches = np.flatnonzero((node != _NO_NODE) & np.isfinite(self.score[node]))
            longest_nodes[positions[matches]] = node[matches]
            depth += 1
        return longest_nodes

    def _best_words(
        self, longest_nodes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the first word's node in the best segmentation from each code point to the end of its span."""
        best_nodes = longest_nodes.copy()
        suffix_scores = np.zeros(len(longest_nodes) + 1)
        positions = ends - 1
        while len(positions):
            node = longest_nodes[positions]
            best_scores = (
                self.score[node] + suffix_scores[positions + self.length[node]]
            )
            indices = np.arange(len(positions))
            while len(with_prefix := np.flatnonzero(self.shorter[node] != _NO_NODE)):
                indices = indices[with_prefix]
                node = self.shorter[node[with_prefix]]
                scores = (
                    self.score[node]
                    + suffix_scores[positions[indices] + self.length[node]]
                )
                better = np.flatnonzero(scores > best_scores[indices] + TIE_TOLERANCE)
                best_scores[indices[better]], best_nodes[positions[indices[better]]] = (
                    scores[better],
                    node[better],
                )
            # The suffix score at a span's start must stay 0 because the previous span ends there.
            active = np.flatnonzero(positions > starts)
            suffix_scores[positions[active]] = best_scores[active]
            positions = positions[active] - 1
            starts = starts[active]
        return best_nodes
