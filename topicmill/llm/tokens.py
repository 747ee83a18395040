"""Encode text as token ids using a saved tokenizer from the ``tokenizers`` library.

Ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""

import hashlib
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path, PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from topicmill.llm.batches import from_bytes, iter_batch_slices, to_bytes
from topicmill.storage import read_file

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 3 << 20
MAX_CACHE_BYTES = 16 << 20

_BYTES_PER_CALL = 64 << 10
_ID_LIST_TYPE = pa.list_(pa.uint32())

# Normalizers and pre-tokenizers known not to use context across the boundaries found by ``_word_starts``.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_SPLITTERS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


_LETTER = _byte_class(rb"[A-Za-z]")
_PUNCTUATION = _byte_class(rb"[\n!-/:-@\[-`{-~]")
# Leading bytes of UTF-8 characters that cannot be whitespace.
_NON_WHITESPACE = _byte_class(rb"[!-~\xc3-\xe0\xe4-\xf4]")


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag boundaries no token can span: at a word's leading space, at punctuation after a letter, after a lone LF."""
    is_letter, is_punct, is_non_space = (
        np.frombuffer(data.tobytes().translate(table), bool)
        for table in (_LETTER, _PUNCTUATION, _NON_WHITESPACE)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_start[1:-1] |= is_letter[:-1] & is_punct[1:]
    is_start[2:-1] |= is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    return is_start


def _supports_word_level_encoding(definition: dict) -> bool:
    steps = []
    for component, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(component):
            steps += step.get(sequence_key, [step])
    all_steps_supported = all(
        step in _WORD_LEVEL_STEPS + _WORD_SPLITTERS for step in steps
    )
    no_normalized_tokens = not any(
        token["normalized"] for token in definition["added_tokens"]
    )
    return (
        all_steps_supported
        and no_normalized_tokens
        and any(step in _WORD_SPLITTERS for step in steps)
    )


class _CachingEncoder:
    """Produces the same ids as ``tokenizers``, several times faster, by caching the ids of each distinct word.

    A text is encoded without splitting if it contains an added token or the tokenizer uses context across words.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(definition)
        self._wordwise = _supports_word_level_encoding(config)
        self._added = "|".join(
            rf"\Q{token['content']}\E" for token in config["added_tokens"]
        )
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_start = (
            _word_starts(data) if self._wordwise else np.zeros(len(data) + 1, bool)
        )
        if self._added:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, self._added)
            ).to_pylist():
                is_start[text_offsets[row] : text_offsets[row + 1]] = False
        is_start[text_offsets] = True
        return np.flatnonzero(is_start)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the ids of distinct words. The lookup is built on ``words``, which is much smaller than the cache."""
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._ask_library(misses[chunk])
                    for chunk in iter_batch_slices(misses, _BYTES_PER_CALL)
                ),
            ]
        )
        self._words, ids = pa.concat_arrays([self._words, misses]), self._ids.take(
            cache_indices
        )
        # Frequent words tend to be cached early, so evict the newest entries first.
        while self._words.nbytes > MAX_CACHE_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_bytes(texts)
        word_offsets = self._cuts(texts, data, text_offsets)
        words = from_bytes(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast to the executors. ``version`` combines the file's name with a hash of its content."""

    version: str
    greatest_id: int
    _shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load and broadcast a tokenizer JSON file from local disk or any file system that Spark supports."""
        content = (
            Path(path).read_bytes() if os.path.isfile(path) else read_file(spark, path)
        )
        version = (
            f"{PurePosixPath(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        )
        max_token_id = max(
            tokenizers.Tokenizer.from_buffer(content).get_vocab().values()
        )
        return cls(
            version,
            max_token_id,
            spark.sparkContext.broadcast({"definition": content.decode()}),
        )

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the total length.

        Call this inside a task. Null texts are treated as empty. No special tokens are added except ``eos_id``,
        which is appended to each text if given.
        """
        # Workers reuse a broadcast value across tasks, so an encoder cached in it is reused too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _CachingEncoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        pa.default_memory_pool().release_unused()
        if eos_id is not None:
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
        return ids.astype(ID_TYPE, copy=False), offsets

    def count(self, text: Column) -> Column:
        """Return the number of tokens in each text, or 0 for null."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = [
                np.diff(self.encode(texts[chunk])[1])
                for chunk in iter_batch_slices(texts, SLICE_BYTES)
            ]
            return pa.array(np.concatenate(counts) if counts else [], pa.int64())

        return F.arrow_udf(count_tokens, "long")(text)
