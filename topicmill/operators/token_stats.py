"""Vocabulary coverage and sequence length statistics for a corpus, all computed on untruncated texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.framing import NUM_BOUNDARY_TOKENS, MAX_LENGTH
from topicmill.operators.tokenizer import Tokenizer

# Quantiles have a rank error of 0.01%. HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
_QUANTILE_ACCURACY = 10_000
_SKETCH_BITS = 14


def token_frequencies(corpus: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each token's id (null if unknown), total ``occurrences`` and document frequency (``n_rows``)."""
    # Append each row's distinct tokens to its token array so that one aggregation computes both counts.
    counts_df = (
        tokenizer.tokenize(corpus.select("text"))
        .selectExpr(
            "size(tokens) AS n_tokens",
            "posexplode(concat(tokens, array_distinct(tokens))) AS (place, token)",
        )
        .groupBy("token")
        .agg(
            F.expr("count_if(place < n_tokens) AS occurrences"),
            F.expr("count_if(place >= n_tokens) AS n_rows"),
        )
    )
    token_ids_df = tokenizer.vocabulary.groupBy("token").agg(
        F.expr("max(token_id) AS token_id")
    )
    return counts_df.join(token_ids_df, "token", "left").select(
        "token", "token_id", "occurrences", "n_rows"
    )


def fallback_words(corpus: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return the words that fall back to characters, with their ``tokens`` and unknown token count."""
    oov_words_df = (
        tokenizer.words(corpus.select("text"))
        .selectExpr("inline(arrays_zip(words, word_ids)) AS (word, word_id)")
        .filter("word_id IS NULL AND length(word) > 1")
        .groupBy("word")
        .agg(F.expr("count(*) AS occurrences"))
    )
    known_chars_df = (
        tokenizer.vocabulary.filter("length(token) = 1")
        .selectExpr("token", "true AS known")
        .distinct()
    )
    return (
        oov_words_df.selectExpr("*", "explode(split(word, '')) AS token")
        .join(known_chars_df, "token", "left")
        .groupBy("word", "occurrences")
        .agg(
            F.expr("split(word, '') AS tokens"),
            F.expr("count_if(known IS NULL) AS unknown_tokens"),
        )
    )


def coverage(
    corpus: DataFrame, tokenizer: Tokenizer, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Compute unknown token, truncation and padding statistics per label."""
    capacity = tokenizer.frame(max_length).capacity
    return (
        tokenizer.tokenize(corpus.select("label", "text"))
        .selectExpr(
            "label", "size(token_ids) AS n", "size(array_compact(token_ids)) AS known"
        )
        .groupBy("label")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("sum(n) AS n_tokens"),
            F.expr("sum(n - known) AS unknown_tokens"),
            F.expr("try_divide(sum(n - known), sum(n)) AS unknown_rate"),
            F.expr(f"count_if(n > {capacity}) AS truncated_rows"),
            F.expr(f"sum(greatest(n - {capacity}, 0)) AS lost_tokens"),
            F.expr(f"sum(greatest({capacity} - n, 0)) AS padding"),
        )
    )


def length_quantiles(
    corpus: DataFrame, tokenizer: Tokenizer, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the untruncated sequence length per label, including boundary tokens."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    quantiles = f"percentile_approx(size(token_ids) + {NUM_BOUNDARY_TOKENS}L, array({fractions}), {_QUANTILE_ACCURACY})"
    return (
        tokenizer.token_ids(corpus.select("label", "text"))
        .groupBy("label")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.lit(list(percentiles)).alias("pct"),
            F.expr(f"{quantiles} AS seq_length"),
        )
        .selectExpr("label", "n_rows", "inline(arrays_zip(pct, seq_length))")
        .select("label", "pct", "n_rows", "seq_length")
    )


def distinct_words(corpus: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each label's word count and approximate distinct counts of all words and out-of-vocabulary words."""
    approx_distinct_template = (
        f"hll_sketch_estimate(hll_sketch_agg({{}}, {_SKETCH_BITS}))"
    )
    return (
        tokenizer.segment(corpus.select("label", "text"))
        .selectExpr(
            "label", "inline_outer(arrays_zip(words, word_ids)) AS (word, word_id)"
        )
        .groupBy("label")
        .agg(
            F.expr("count(word) AS n_words"),
            F.expr(approx_distinct_template.format("binary(word)")).alias(
                "distinct_words"
            ),
            F.expr(
                approx_distinct_template.format(
                    "if(word_id IS NULL, binary(word), NULL)"
                )
            ).alias("distinct_missing"),
        )
    )
