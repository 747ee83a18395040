"""Queries for tokenizing the corpus and measuring vocabulary coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions import text
from topicmill.operators import token_stats
from topicmill.operators.spaced_tokenizer import SpacedTokenizer
from topicmill.plans.preparation import store_encoded_batches
from topicmill.queries.inputs import load_valid_headlines
from topicmill.sources.pretrained import load_tokenizer
from topicmill.sources.tables import read_table
from topicmill.storage import new_work_path

LENGTH_PERCENTS = (50, 90, 95, 99)

_SPACE_CLASS = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
_SPECIAL_TOKEN = r"\[(?:PAD|UNK|CLS|SEP|MASK)\]"
_STRETCHES_SQL = f"""
SELECT row_no, text, regexp_split_to_array(text, '{_SPECIAL_TOKEN}') AS stretches,
       regexp_extract_all(text, '{_SPECIAL_TOKEN}') AS specials
FROM headlines
"""


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "headlines").select("row_no", "text")


def short_text_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming lines that are long enough to classify, preserving their whitespace."""
    return (
        read_table(spark, data_dir, "incoming_lines")
        .filter(text.long_enough(F.col("text")))
        .drop("sent_at")
    )


SHORT_TEXT_FILTER_SQL = f"""
SELECT line_id, text FROM incoming_lines
WHERE length(regexp_replace(text, '^{_SPACE_CLASS}+|{_SPACE_CLASS}+$', '', 'g')) >= 3
"""


def protected_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each headline, preserving special tokens."""
    return _texts(spark, data_dir).select(
        "row_no", text.lower_except_tokens(F.col("text")).alias("lowered")
    )


PROTECTED_LOWERCASE_SQL = f"""
SELECT row_no, array_to_string(
    list_transform(stretches, lambda s, i: lower(replace(s, 'İ', 'i' || chr(775))) || coalesce(specials[i], '')), ''
) AS lowered
FROM ({_STRETCHES_SQL})
"""


def special_token_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each headline at special token boundaries so that those tokens stay intact."""
    return _texts(spark, data_dir).select(
        "row_no", text.split_at_tokens(F.col("text")).alias("pieces")
    )


SPECIAL_TOKEN_SPLIT_SQL = f"""
SELECT row_no, list_filter(
    flatten(list_transform(stretches, lambda s, i: [regexp_replace(s, '{_SPACE_CLASS}+$', ''), specials[i]])),
    lambda piece: piece <> ''
) AS pieces
FROM ({_STRETCHES_SQL})
"""


def dictionary_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each headline into its most probable word sequence."""
    return (
        load_tokenizer(spark, data_dir)
        .segment(_texts(spark, data_dir))
        .select("row_no", "words")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each headline into words, falling back to characters for out-of-vocabulary words."""
    return (
        load_tokenizer(spark, data_dir)
        .tokenize(_texts(spark, data_dir))
        .select("row_no", "tokens")
    )


def tokenize_uncased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and tokenize each headline, returning the tokens and their ids."""
    tokenizer = load_tokenizer(spark, data_dir, lowercase=True)
    ids = tokenizer.fill_unknown(F.col("token_ids"))
    return tokenizer.tokenize(_texts(spark, data_dir)).select(
        "row_no", "tokens", ids.alias("token_ids")
    )


def tokenize_spaced_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words and token ids for each document and headline, treating Latin alphanumeric runs as words."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "'documents' AS origin", "doc_id AS id", "text"
    )
    headlines = _texts(spark, data_dir).selectExpr(
        "'headlines' AS origin", "row_no AS id", "text"
    )
    tokenizer = SpacedTokenizer(read_table(spark, data_dir, "vocabulary"))
    return tokenizer.tokenize(documents.union(headlines)).drop("text")


TOKENIZE_SPACED_TEXT_SQL = rf"""
WITH ids AS (SELECT token, max(token_id) AS token_id FROM vocabulary GROUP BY token),
cut AS MATERIALIZED (
    SELECT origin, id, regexp_extract_all(
        regexp_replace(text, '{_SPACE_CLASS}+({_SPECIAL_TOKEN}|$)', '\1', 'g'),
        '(?s){_SPECIAL_TOKEN}|(?:[A-Za-zÀ-ÖØ-öø-ɏ]|[0-9](?:\.[0-9])*)+|.'
    ) AS words
    FROM (
        SELECT 'documents' AS origin, doc_id AS id, text FROM documents
        UNION ALL SELECT 'headlines', row_no, text FROM headlines
    )
),
spelled AS (
    SELECT origin, id, word_no, if(token_id IS NULL, regexp_extract_all(token, '(?s).'), [token]) AS tokens
    FROM (SELECT origin, id, unnest(range(len(words))) AS word_no, unnest(words) AS token FROM cut)
    LEFT JOIN ids USING (token)
),
encoded AS (
    SELECT origin, id,
           list(coalesce(token_id, (SELECT token_id FROM ids WHERE token = '[UNK]')) ORDER BY word_no, part_no) AS found
    FROM (SELECT origin, id, word_no, unnest(range(len(tokens))) AS part_no, unnest(tokens) AS token FROM spelled)
    LEFT JOIN ids USING (token) GROUP BY origin, id
)
SELECT origin, id, words, if(words IS NULL, NULL, coalesce(found, [])) AS token_ids
FROM cut LEFT JOIN encoded USING (origin, id)
"""


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's token ids without adding special tokens or truncating."""
    return (
        load_tokenizer(spark, data_dir).token_ids(_texts(spark, data_dir)).drop("text")
    )


def frame_and_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each non-null text to encoder inputs: 45 token ids and an attention mask."""
    texts = _texts(spark, data_dir).filter("text IS NOT NULL")
    return load_tokenizer(spark, data_dir).encoder_inputs(texts).drop("text")


def encoded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and store the corpus as batches of token ids, attention masks and label ids."""
    corpus = read_table(spark, data_dir, "headlines")
    return store_encoded_batches(
        corpus, load_tokenizer(spark, data_dir), new_work_path(spark, "encoded")
    )


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each token, including out-of-vocabulary characters."""
    return token_stats.token_frequencies(
        _texts(spark, data_dir), load_tokenizer(spark, data_dir)
    )


def fallback_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that fall back to character tokens, as candidates to add to the vocabulary."""
    return token_stats.fallback_words(
        _texts(spark, data_dir), load_tokenizer(spark, data_dir)
    )


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown token, truncation and padding statistics per label."""
    return token_stats.coverage(
        load_valid_headlines(spark, data_dir), load_tokenizer(spark, data_dir)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate token count quantiles per label to help choose the maximum sequence length."""
    tokenizer = load_tokenizer(spark, data_dir)
    return token_stats.length_quantiles(
        load_valid_headlines(spark, data_dir), tokenizer, LENGTH_PERCENTS
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per label and how many are out of vocabulary."""
    return token_stats.distinct_words(
        load_valid_headlines(spark, data_dir), load_tokenizer(spark, data_dir)
    )
