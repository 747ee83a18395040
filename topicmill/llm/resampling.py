"""Select documents similar to a target corpus by importance resampling (DSIR; Xie, Santurkar, Ma and Liang, 2023).

Both corpora are modeled by their hashed unigram and bigram counts. A document's importance weight is the mean
log-likelihood ratio of its hash buckets under the target versus the raw corpus. Adding Gumbel noise to the weights
and taking the top scores samples documents without replacement. Log values are stored as integers scaled by 1,000.

Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.kernels.arrays import sizes_to_offsets
from topicmill.llm.batches import iter_batch_slices
from topicmill.llm.frames import document_key, stored, with_struct_fields
from topicmill.llm.key_filter import may_be_among
from topicmill.operators.columns import unique_column_name
from topicmill.operators.ranking import with_sorted_position
from topicmill.operators.summaries import collect_bounded
from topicmill.operators.tasks import repartition_if_needed, sum_vectors
from topicmill.session import run_concurrently

BUCKETS = 10_000
LONGEST_GRAM = 2
PERCENT = 25
MIN_WORDS = 20
SEED = 7

# Limits the size of the broadcast gains array, which takes eight bytes per bucket.
MAX_BUCKETS = 1 << 22

_SCALE = 1000
_SLICE_BYTES = 256 << 10
_SENTINEL = b"\0"
_GAP = re.compile(rb"([\x00-\x2f\x3a-\x60\x7b-\x7f]+)")


class _HashedNgrams(NamedTuple):
    """Features for a batch of texts: the word count per text, and the row index and hash bucket per n-gram."""

    n_words: np.ndarray
    rows: np.ndarray
    buckets: np.ndarray


def _features(
    texts: pa.Array, buckets: int, longest_gram: int
) -> Iterator[_HashedNgrams]:
    """Yield hashed n-grams for each slice of texts, joining them with sentinels to tokenize in one regex pass."""
    for batch_slice in iter_batch_slices(texts, _SLICE_BYTES):
        raw_texts = (
            texts[batch_slice].cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        # With a sentinel at both ends, separators and words alternate, starting and ending with a separator.
        tokens = _GAP.split(_SENTINEL.join([b"", *raw_texts, b""]).lower())[1:-1]
        words = tokens[1::2]
        word_starts = np.fromiter(map(len, tokens), np.int64, len(tokens)).cumsum()[
            :-1:2
        ]
        text_starts = sizes_to_offsets(
            [len(text) + len(_SENTINEL) for text in raw_texts]
        )
        word_rows = np.searchsorted(text_starts, word_starts, side="right") - 1

        checksums = list(map(crc32, words))
        ngram_rows = [word_rows]
        hashes = [np.array(checksums, np.uint32)]
        for shift in range(1, longest_gram):
            # Compute each n-gram's checksum incrementally from that of its (n-1)-gram prefix.
            checksums = list(
                map(crc32, words[shift:], map(crc32, repeat(b" "), checksums))
            )
            in_same_text = word_rows[:-shift] == word_rows[shift:]
            ngram_rows.append(word_rows[shift:][in_same_text])
            hashes.append(np.array(checksums, np.uint32)[in_same_text])
        n_words = np.bincount(word_rows, minlength=len(raw_texts))
        yield _HashedNgrams(
            n_words, np.concatenate(ngram_rows), np.concatenate(hashes) % buckets
        )


def count_ngram_buckets(
    docs: DataFrame, buckets: int = BUCKETS, longest_gram: int = LONGEST_GRAM
) -> np.ndarray:
    """Count all word n-grams in the corpus per hash bucket, using the CRC-32 of their space-joined words."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        feature_batches = _features(batch["text"], buckets, longest_gram)
        return sum(
            (
                np.bincount(features.buckets, minlength=buckets)
                for features in feature_batches
            ),
            np.zeros(buckets),
        )

    return sum_vectors(repartition_if_needed(docs.select("text")), count_batch, buckets)


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) of the target corpus versus the raw corpus."""

    gains: np.ndarray
    longest_gram: int = LONGEST_GRAM

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        buckets: int = BUCKETS,
        longest_gram: int = LONGEST_GRAM,
    ) -> "ImportanceModel":
        """Fit on every ``text`` in both corpora. Add-one smoothing gives an empty corpus a uniform distribution."""
        if not 1 <= buckets <= MAX_BUCKETS or longest_gram < 1:
            raise ValueError(
                f"buckets must be from 1 to {MAX_BUCKETS:,}, and n-grams at least one word long"
            )
        raw_counts, target_counts = run_concurrently(
            docs.sparkSession,
            lambda: count_ngram_buckets(docs, buckets, longest_gram) + 1,
            lambda: count_ngram_buckets(target, buckets, longest_gram) + 1,
        )
        gains = np.floor(
            _SCALE
            * np.log(
                target_counts * raw_counts.sum() / (raw_counts * target_counts.sum())
            )
        )
        return cls(gains.astype(np.int64), longest_gram)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export each ``bucket`` and its ``gain``, so later shards can be weighted consistently without refitting."""
        table = pa.table({"bucket": np.arange(len(self.gains)), "gain": self.gains})
        return spark.createDataFrame(table).withColumn(
            "longest_gram", F.lit(self.longest_gram)
        )

    @classmethod
    def from_table(cls, gains: DataFrame) -> "ImportanceModel":
        """The model of a stored ``to_table``; raises ``ValueError`` if its buckets have gaps or repeats."""
        model_df = gains.select("bucket", "gain", "longest_gram")
        table = collect_bounded(
            model_df, "the gains", MAX_BUCKETS, 24 * MAX_BUCKETS
        ).sort_by("bucket")
        if not len(table) or not np.array_equal(table["bucket"], np.arange(len(table))):
            raise ValueError(
                "there must be buckets, numbered from 0 without gaps or repeats"
            )
        return cls(table["gain"].to_numpy(), table["longest_gram"][0].as_py())


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean feature gain, rounded down) to every row.

    Texts are never truncated. All three values are zero if the text is null or has no words. Existing columns with
    the same names are overwritten, and the corpus is not shuffled.
    """
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(model.gains)
    longest_gram = model.longest_gram

    def compute_weights(texts: pa.Array) -> pa.Array:
        gains = broadcast_gains.value
        results = [np.empty((3, 0), np.int64)]
        for n_words, ngram_rows, buckets in _features(texts, len(gains), longest_gram):
            n_features = np.bincount(ngram_rows, minlength=len(n_words))
            total_gain = np.bincount(ngram_rows, gains[buckets], len(n_words)).astype(
                np.int64
            )
            results.append(
                np.stack([n_words, n_features, total_gain // np.maximum(n_features, 1)])
            )
        return pa.StructArray.from_arrays(
            list(np.hstack(results)), ["n_words", "n_features", "weight"]
        )

    return with_struct_fields(
        repartition_if_needed(docs),
        F.arrow_udf(compute_weights, "n_words long, n_features long, weight long")(
            "text"
        ),
    )


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Derive Gumbel noise, scaled by 1,000, from the SHA-256 of ``<seed>:<doc_id>``. A null id is treated as empty."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-_SCALE * F.ln(-F.ln(uniform)))


def _score_and_rank(
    docs: DataFrame, model: ImportanceModel, percent: int, min_words: int, seed: int
) -> DataFrame:
    if not 0 <= percent <= 100:
        raise ValueError(f"the percentage must be from 0 to 100, not {percent}")
    weighted = add_importance_weights(
        docs.select(document_key().alias("key"), "text"), model
    ).drop("text")
    scored = stored(
        weighted.withColumn(
            "score", F.col("weight") + gumbel_noise(F.col("key.doc_id"), seed)
        )
    )
    eligible = scored.filter(F.col("n_words") >= min_words)
    ordered = with_sorted_position(
        eligible, F.desc("score"), F.asc_nulls_last("key.doc_id"), F.asc("key.version")
    )
    rank = F.when(
        F.col("position") < percent * eligible.count() // 100, F.col("position") + 1
    )
    ranked = ordered.select(*scored.columns, rank.alias("rank"))
    return ranked.unionByName(
        scored.filter(F.col("n_words") < min_words), allowMissingColumns=True
    )


def compute_sample_ranks(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``add_importance_weights`` columns, ``score`` and, if sampled, ``rank``.

    The score is the weight plus noise. Of the rows with at least ``min_words`` words, the top ``percent`` percent by
    score are sampled, rounding down. Ranks start at 1, with ties broken by ascending ``doc_id``, nulls last.
    Duplicate rows are ranked separately. Other columns are ignored, and empty input returns no rows. The sort is
    distributed and involves only the scores, not the texts.
    """
    return _score_and_rank(docs, model, percent, min_words, seed).selectExpr(
        "key.doc_id", "* EXCEPT (key)"
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the rows sampled by ``compute_sample_ranks``, unchanged.

    Rows with the same id and text are kept or dropped together. Only the sampled texts and a few false positives
    from the prefilter are shuffled.
    """
    sampled_keys = stored(
        _score_and_rank(docs, model, percent, min_words, seed)
        .filter("rank IS NOT NULL")
        .select("key")
        .distinct()
    )
    key_col = unique_column_name(docs, "key")
    prefiltered = docs.filter(may_be_among(document_key(), sampled_keys))
    return (
        prefiltered.withColumn(key_col, document_key())
        .join(sampled_keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col)
    )
