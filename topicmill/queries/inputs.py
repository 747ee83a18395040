"""Input loaders and constants shared across queries."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from topicmill.model import Model
from topicmill.operators.encoder import Encoder, pool_states
from topicmill.operators.labels import filter_valid_rows
from topicmill.operators.ranking import order_by_id
from topicmill.session import run_concurrently
from topicmill.sources.checkpoints import load_tuned_model, get_latest_head
from topicmill.sources.pretrained import load_encoder, load_encoder_for
from topicmill.sources.tables import SCHEMAS, read_table
from topicmill.streaming.core import read_file_stream

HEADLINE_IDS = ("row_no",)
EXAMPLE_ORDER = order_by_id("example_id")
STATE_WIDTH = 32

USABLE_HEADLINES_SQL = (
    "SELECT * FROM headlines WHERE label IS NOT NULL AND text IS NOT NULL"
)

RESOLVED_REVIEWS_SQL = """
SELECT *, CASE WHEN flag = '否' THEN assigned_label ELSE corrected_label END AS label FROM review_rows
"""


def load_valid_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headlines with a non-null label and text."""
    return filter_valid_rows(read_table(spark, data_dir, "headlines"))


def load_stored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the examples with stored hidden states, using the first (CLS) vector as ``features``."""
    return pool_states(read_table(spark, data_dir, "hidden_states"), STATE_WIDTH)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. The path is a glob so that it can match either a single file or a directory."""
    return read_file_stream(
        spark, posixpath.join(data_dir, f"{{{name}.parquet}}"), SCHEMAS[name]
    )


def load_latest_head(spark: SparkSession, data_dir: str) -> Model:
    """Load the latest head; raise ``ValueError`` if its input width does not match the stored features."""
    return get_latest_head(
        read_table(spark, data_dir, "head_checkpoints")
    ).require_width(STATE_WIDTH)


def load_classifier(spark: SparkSession, data_dir: str) -> tuple[Encoder, Model]:
    """Load the pretrained encoder and the latest classification head."""
    return tuple(
        run_concurrently(
            spark,
            lambda: load_encoder(spark, data_dir),
            lambda: load_latest_head(spark, data_dir),
        )
    )


def load_tuned_classifier(spark: SparkSession, data_dir: str) -> tuple[Encoder, Model]:
    """Load the latest fine-tuned model and an encoder built from its weights."""
    model = load_tuned_model(spark, data_dir)
    return load_encoder_for(spark, data_dir, model), model
