"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns, regardless of column names. Every stage processes texts without truncation and
returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import decontamination, language, packing, secrets, simhash
from topicmill.llm.frames import stored
from topicmill.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    load_named_tokenizer,
    read_table,
)
from topicmill.storage import materialize_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows are each classified on their full text.
    """
    return language.keep_identified(docs, language.LanguageModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single row with the smallest ``doc_id`` even if that row is duplicated.

    Null and blank texts form one group. All shingles are used, even for very long texts.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table anywhere in their text.

    Null texts, empty texts and uncontaminated duplicate rows are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the text with a placeholder, keeping all documents.

    Null texts remain null. The ``n_chars`` column is recomputed if present.
    """
    redacted = secrets.redact_secrets(
        docs, secrets.SecretModel.fit(secrets.bootstrap_samples(docs))
    )
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece, with its token ``ids``, a position in a training sequence.

    Null or empty texts yield only the end token ID, and long texts are split into pieces. Other columns are dropped.
    """
    return packing.pack(
        packing.split_into_pieces(
            docs, load_named_tokenizer(spark, PACKING_TOKENIZER), PACKING_END_ID
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized to shared storage and read back, then its intermediate tables are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        *upstream, (_, last_stage) = stages
        docs = (
            materialize_and_clean_up(partial(run_stages, upstream), stored)
            if upstream
            else read_table(spark, sf_dir, "documents")
        )
        return last_stage(spark, docs, sf_dir)

    return materialize_and_clean_up(partial(run_stages, STAGES), stored)
