"""Word-level tokenization of a text column, with character fallback for out-of-vocabulary words.

Spark lowercases the texts and splits them on special and added tokens. Only the search for the
most probable segmentation, which has no built-in equivalent, runs in NumPy.
"""

import math
import posixpath
from collections.abc import Callable, Mapping, Sequence
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.framing import MAX_LENGTH, SequenceFormat
from topicmill.functions.text import (
    CLS,
    PAD,
    SEP,
    SPECIAL_TOKENS,
    UNK,
    lower_except_tokens,
    split_at_tokens,
)
from topicmill.kernels.arrays import list_sizes, sizes_to_offsets
from topicmill.kernels.lexicon import NO_ID, Lexicon, Texts
from topicmill.operators.columns import with_derived_columns
from topicmill.operators.summaries import collect_if_small
from topicmill.operators.tasks import batch_udf, repartition_if_needed
from topicmill.storage import materialize

MAX_BROADCAST_ENTRIES = 2_000_000
MAX_BROADCAST_BYTES = 64 << 20

_ID_LIST_TYPE = pa.list_(pa.int64())
_PARTS_AND_IDS_TYPE = pa.struct({"parts": pa.list_(pa.string()), "ids": _ID_LIST_TYPE})


def _build_lexicon(entries: pa.Table) -> Lexicon:
    log_total = math.log(pc.sum(entries["freq"]).as_py() or entries.num_rows or 1)
    return Lexicon.build(entries.to_struct_array().combine_chunks(), log_total)


def _distribute_lexicon(
    entries_df: DataFrame, max_broadcast_entries: int
) -> tuple[Callable[[], Lexicon], pa.Table]:
    """Return a function that loads the lexicon inside a task, along with the special token entries.

    A dictionary within the size limits is broadcast. A larger one is written to files that each worker loads once.
    """
    sc = entries_df.sparkSession.sparkContext
    local_entries = collect_if_small(
        entries_df, max_broadcast_entries, MAX_BROADCAST_BYTES
    )
    if local_entries is not None:
        broadcast_lexicon = sc.broadcast(tuple(_build_lexicon(local_entries)))
        return lambda: Lexicon(*broadcast_lexicon.value), local_entries.filter(
            pc.field("word").isin(SPECIAL_TOKENS)
        )

    materialized_df = materialize(entries_df)
    worker_cache = sc.broadcast([])
    file_names = [posixpath.basename(file) for file in materialized_df.inputFiles()]
    for file in materialized_df.inputFiles():
        sc.addFile(file)

    def load_lexicon() -> Lexicon:
        if not worker_cache.value:
            worker_cache.value.extend(
                _build_lexicon(
                    pq.read_table([SparkFiles.get(name) for name in file_names])
                )
            )
        return Lexicon(*worker_cache.value)

    return (
        load_lexicon,
        materialized_df.filter(F.col("word").isin(*SPECIAL_TOKENS)).toArrow(),
    )


def _validate_added_tokens(added_tokens: Mapping[str, int]) -> dict[str, int]:
    if invalid := [
        token
        for token in added_tokens
        if token in ("", *SPECIAL_TOKENS) or token != token.rstrip()
    ]:
        raise ValueError(
            f"an added token can neither be empty or special nor end in white space: {invalid}"
        )
    return dict(added_tokens)


def content_digest(df: DataFrame) -> str:
    """Return a short content hash of a DataFrame that is independent of row order and storage layout."""
    row_hash = F.conv(
        F.substring(F.sha2(F.to_json(F.struct("*")), 256), 1, 16), 16, 10
    ).cast("decimal(20)")
    return f"{int(df.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}"


def select_dictionary_columns(segment_words: DataFrame) -> DataFrame:
    """Select ``word`` and ``freq`` from a segmentation dictionary, casting ``freq`` to bigint."""
    return segment_words.selectExpr("word", "bigint(freq) AS freq")


class Tokenizer:
    """Segments texts into the most probable sequence of dictionary words and looks up their token ids.

    The dictionary is the union of ``segment_words`` (``word``, ``freq``) and ``vocabulary``
    (``token``, ``token_id``). Duplicate tokens resolve to their highest id. Raises ``ValueError``
    if a special token is missing from the vocabulary.

    ``added_tokens`` have their own ids and are not part of the dictionary. Like special tokens they are
    never split, but they are matched after lowercasing.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        segment_words: DataFrame,
        lowercase: bool = False,
        added_tokens: Mapping[str, int] | None = None,
        max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    ):
        self.vocabulary = vocabulary.selectExpr("token", "bigint(token_id) AS token_id")
        self.segment_words = select_dictionary_columns(segment_words)
        self.lowercase = lowercase
        self.added_tokens = _validate_added_tokens(added_tokens or {})
        entries_df = (
            self.vocabulary.selectExpr("token AS word", "0L AS freq", "token_id")
            .unionByName(
                self.segment_words.selectExpr(
                    "word", "greatest(freq, 0L) AS freq", "NULL AS token_id"
                )
            )
            .filter("word != ''")
        )
        self._lexicon, special_entries = _distribute_lexicon(
            entries_df, max_broadcast_entries
        )
        sorted_entries = special_entries.drop_null().sort_by("token_id").to_pylist()
        self.special_ids: dict[str, int] = {
            entry["word"]: entry["token_id"] for entry in sorted_entries
        }
        if missing := [
            token for token in SPECIAL_TOKENS if token not in self.special_ids
        ]:
            raise ValueError(f"the vocabulary lacks the special tokens {missing}")

    def with_added_tokens(self, tokens: Sequence[str]) -> "Tokenizer":
        """Return a copy with ``tokens`` added, assigning consecutive ids after the current maximum."""
        max_id = max(
            [
                self.vocabulary.agg(F.max("token_id")).first()[0],
                *self.added_tokens.values(),
            ]
        )
        new_tokens = dict.fromkeys(
            token for token in tokens if token not in self.added_tokens
        )
        token_to_id = {
            token: token_id for token_id, token in enumerate(new_tokens, max_id + 1)
        }
        tokenizer = copy(self)
        tokenizer.added_tokens = _validate_added_tokens(self.added_tokens | token_to_id)
        return tokenizer

    def with_lowercase(self, lowercase: bool) -> "Tokenizer":
        """Return a copy with lowercasing enabled or disabled."""
        tokenizer = copy(self)
        tokenizer.lowercase = lowercase
        return tokenizer

    def frame(self, max_length: int = MAX_LENGTH) -> SequenceFormat:
        """Return the encoder input format for ``max_length``, using this vocabulary's special token ids."""
        return SequenceFormat(
            self.special_ids[CLS],
            self.special_ids[SEP],
            self.special_ids[PAD],
            max_length,
        )

    def segment(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``words`` and ``word_ids`` for the raw text, so concatenating the words reproduces it."""
        unsplit_text = F.when(F.isnotnull(text_col), F.array(text_col))
        return _with_token_columns(
            df, self._parts(unsplit_text, protected={}, spell_out=False), "word"
        )

    def words(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``words`` and ``word_ids``, segmented as in ``tokenize`` but without character fallback."""
        return _with_token_columns(
            df,
            self._parts(
                self._pieces(F.col(text_col)), self._protected, spell_out=False
            ),
            "word",
        )

    def tokens(self, text: Column) -> Column:
        """Return a struct of tokens (``parts``) and their ``ids``; out-of-vocabulary characters get a null id."""
        return self._parts(self._pieces(text), self._protected, spell_out=True)

    def tokenize(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``tokens`` and ``token_ids``; out-of-vocabulary characters get a null id."""
        return _with_token_columns(df, self.tokens(F.col(text_col)), "token")

    def fill_unknown(self, token_ids: Column) -> Column:
        """Replace nulls in the ids from ``tokenize`` with the unknown token id."""
        return F.transform(
            token_ids,
            lambda token_id: F.coalesce(token_id, F.lit(self.special_ids[UNK])),
        )

    def ids(self, text: Column) -> Column:
        """Return token ids without building the token strings; out-of-vocabulary characters map to ``UNK``."""
        load_lexicon = self._lexicon
        protected = self._protected
        unknown_id = self.special_ids[UNK]

        def token_ids(pieces: pa.Array) -> pa.Array:
            _, _, ids, offsets = _cut(pieces, load_lexicon(), protected, spell_out=True)
            return pa.ListArray.from_arrays(
                offsets, np.where(ids == NO_ID, unknown_id, ids)
            )

        return batch_udf(token_ids, _ID_LIST_TYPE)(self._pieces(text))

    def token_ids(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``token_ids`` column computed by ``ids``."""
        return repartition_if_needed(df).withColumn(
            "token_ids", self.ids(F.col(text_col))
        )

    def encoder_inputs(
        self, df: DataFrame, text_col: str = "text", max_length: int = MAX_LENGTH
    ) -> DataFrame:
        """Add ``input_ids`` and ``attention_mask``, with boundary tokens, truncated and padded to ``max_length``."""
        seq_format = self.frame(max_length)

        def build_input_columns(ids: Column) -> dict[str, Column]:
            return {
                "input_ids": seq_format.input_ids(ids),
                "attention_mask": seq_format.attention_mask(ids),
            }

        return with_derived_columns(
            repartition_if_needed(df), self.ids(F.col(text_col)), build_input_columns
        )

    @property
    def _protected(self) -> dict[str, int]:
        return self.special_ids | self.added_tokens

    def _pieces(self, text: Column) -> Column:
        return split_at_tokens(
            lower_except_tokens(text) if self.lowercase else text, [*self._protected]
        )

    def _parts(
        self, pieces: Column, protected: dict[str, int], spell_out: bool
    ) -> Column:
        load_lexicon = self._lexicon

        def cut_text(batch: pa.Array) -> pa.Array:
            texts, starts, ids, offsets = _cut(
                batch, load_lexicon(), protected, spell_out
            )
            tokens = pa.ListArray.from_arrays(offsets, texts.parts(starts))
            nullable_ids = pa.ListArray.from_arrays(
                offsets, pa.array(ids, mask=ids == NO_ID)
            )
            return pa.StructArray.from_arrays(
                [tokens, nullable_ids], type=_PARTS_AND_IDS_TYPE
            )

        return batch_udf(cut_text, _PARTS_AND_IDS_TYPE, once=True)(pieces)


def _with_token_columns(df: DataFrame, tokens: Column, prefix: str) -> DataFrame:
    return with_derived_columns(
        repartition_if_needed(df),
        tokens,
        lambda col: {f"{prefix}s": col["parts"], f"{prefix}_ids": col["ids"]},
    )


def _cut(
    pieces: pa.ListArray, lexicon: Lexicon, protected: dict[str, int], spell_out: bool
):
    """Segment a batch of text pieces and return their texts, token start positions, token ids and row offsets.

    A piece that matches a protected token becomes a single token with that id.
    """
    flat_pieces = pieces.flatten()
    texts = Texts.of(flat_pieces)
    starts, ids = lexicon.cut(texts, spell_out)
    protected_idx = (
        pc.index_in(flat_pieces, pa.array([*protected], flat_pieces.type))
        .fill_null(-1)
        .to_numpy()
    )
    is_protected = protected_idx >= 0
    piece_offsets = np.searchsorted(starts, texts.bounds)
    keep_mask = np.repeat(~is_protected, np.diff(piece_offsets))
    keep_mask[piece_offsets[:-1][is_protected]] = True
    ids[piece_offsets[:-1][is_protected]] = np.array([*protected.values()], np.int64)[
        protected_idx[is_protected]
    ]
    starts, ids = starts[keep_mask], ids[keep_mask]
    return (
        texts,
        starts,
        ids,
        np.searchsorted(starts, texts.bounds[sizes_to_offsets(list_sizes(pieces))]),
    )
