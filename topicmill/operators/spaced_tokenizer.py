"""Dictionary-free tokenization of whitespace-delimited and mixed-script text, using only built-in Spark functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.text import SPECIAL_TOKENS, UNK, split_words
from topicmill.operators.columns import unique_column_name
from topicmill.operators.summaries import collect_if_small
from topicmill.operators.tasks import repartition_if_needed
from topicmill.storage import materialize

MAX_INLINE_TOKENS = 200_000
MAX_INLINE_BYTES = 4 << 20


def _inline_lookup(entries: list[dict]) -> Callable[[Column], Column]:
    """Build a lookup backed by a hash table literal. Spark scans maps linearly, so each bucket is a separate map."""
    buckets = [{} for _ in entries]
    for entry in entries:
        buckets[entry["hash"] % len(buckets)][entry["token"]] = entry["token_id"]
    hash_table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, bigint>>")
    return lambda token: F.try_element_at(
        hash_table[F.pmod(F.hash(token), F.lit(len(buckets)))], token
    )


class SpacedTokenizer:
    """Splits text with ``split_words`` and looks up token ids in a ``vocabulary`` (``token``, ``token_id``).

    Duplicate tokens resolve to their highest id. Raises ``ValueError`` if the vocabulary lacks the unknown token.

    The vocabulary is filtered to tokens that splitting can produce. If small enough, it is inlined in the query plan,
    which avoids a shuffle and supports streaming. Otherwise ids are looked up with a join.
    """

    def __init__(
        self, vocabulary: DataFrame, max_inline_tokens: int = MAX_INLINE_TOKENS
    ):
        token = F.col("token")
        is_matchable = (
            (F.length(token) == 1)
            | token.isin(*SPECIAL_TOKENS)
            | (split_words(token) == F.array(token))
        )
        self._ids = (
            vocabulary.filter(is_matchable)
            .groupBy(token)
            .agg(F.expr("bigint(max(token_id)) AS token_id"))
        )
        inline_vocab = collect_if_small(
            self._ids.withColumn("hash", F.hash(token)),
            max_inline_tokens,
            MAX_INLINE_BYTES,
        )
        entries = (
            self._ids.filter(token == UNK).toArrow()
            if inline_vocab is None
            else inline_vocab
        ).to_pylist()
        self._unknown_id = next(
            (entry["token_id"] for entry in entries if entry["token"] == UNK), None
        )
        if self._unknown_id is None:
            raise ValueError(f"the vocabulary lacks the special token {UNK}")
        self._lookup = None if inline_vocab is None else _inline_lookup(entries)

    def tokenize(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``words`` and ``token_ids`` for the full text, overwriting any columns with these names.

        An out-of-vocabulary word falls back to one id per code point; missing code points get the unknown token's id.
        Both columns are null for null text and empty arrays for blank text.
        """
        segmented = repartition_if_needed(df).withColumn(
            "words", split_words(F.col(text_col))
        )
        return (
            self._join_ids(segmented)
            if self._lookup is None
            else segmented.withColumn("token_ids", self._inline_ids())
        )

    def _inline_ids(self) -> Column:
        def encode_char(character: Column) -> Column:
            return F.coalesce(self._lookup(character), F.lit(self._unknown_id))

        def encode_word(word: Column, word_id: Column) -> Column:
            return F.when(word_id.isNotNull(), F.array(word_id)).otherwise(
                F.transform(F.split(word, ""), encode_char)
            )

        return F.flatten(
            F.zip_with("words", F.transform("words", self._lookup), encode_word)
        )

    def _join_ids(self, segmented: DataFrame) -> DataFrame:
        """Look up ids by join. The bounded character set is broadcast; AQE handles skew from frequent words."""
        row_id_col = unique_column_name(segmented, "_row")
        indexed = materialize(
            segmented.drop("token_ids").withColumn(
                row_id_col, F.monotonically_increasing_id()
            )
        )
        words = indexed.select(
            row_id_col, F.posexplode("words").alias("word_no", "token")
        )
        multi_char_words = words.filter("length(token) > 1").join(
            materialize(self._ids), "token", "left"
        )
        explode_sql = "posexplode(if(token_id IS NULL, split(token, ''), array(token))) AS (part_no, token)"
        token_ids_df = (
            multi_char_words.unionByName(
                words.filter("length(token) = 1"), allowMissingColumns=True
            )
            .selectExpr(row_id_col, "word_no", "token_id AS word_id", explode_sql)
            .join(F.broadcast(self._ids.filter("length(token) = 1")), "token", "left")
            .withColumn(
                "id", F.coalesce("word_id", "token_id", F.lit(self._unknown_id))
            )
            .groupBy(row_id_col)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(word_no, part_no, id))).id AS token_ids"
                )
            )
        )
        ids_or_empty = F.when(F.isnotnull("words"), F.coalesce("token_ids", F.array()))
        return (
            indexed.join(token_ids_df, row_id_col, "left")
            .withColumn("token_ids", ids_or_empty)
            .drop(row_id_col)
        )
