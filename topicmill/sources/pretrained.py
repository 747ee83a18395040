"""Load pretrained tokenizers and encoders from a directory of tables or a model file."""

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.framing import MAX_LENGTH
from topicmill.model import Model
from topicmill.operators.encoder import (
    Encoder,
    SuppliedEncoder,
    compute_encoder_fingerprint,
)
from topicmill.operators.tokenizer import Tokenizer
from topicmill.sources.line_files import read_vocabulary
from topicmill.sources.model_files import distribute_model
from topicmill.sources.tables import SCHEMAS, read_table
from topicmill.storage import exists, list_names, read_file, replace_file, write_table

# Tokenizer file names and the lowercase config key follow the conventions of downloaded pretrained models.
VOCABULARY_FILE = "vocab.txt"
ADDED_TOKENS_FILE = "added_tokens.json"
SETTINGS_FILE = "tokenizer_config.json"
LOWERCASE_SETTING = "do_lower_case"


def _load_tokenizer_settings(
    spark: SparkSession, model_dir: str, lowercase: bool | None
) -> dict:
    """Load the added tokens and, unless ``lowercase`` is given, the saved lowercase setting (off by default)."""
    paths = (
        posixpath.join(model_dir, name) for name in (SETTINGS_FILE, ADDED_TOKENS_FILE)
    )
    settings, added_tokens = (
        json.loads(read_file(spark, path)) if exists(spark, path) else {}
        for path in paths
    )
    lowercase = (
        bool(settings.get(LOWERCASE_SETTING)) if lowercase is None else lowercase
    )
    return {"lowercase": lowercase, "added_tokens": added_tokens}


def save_tokenizer(tokenizer: Tokenizer, model_dir: str) -> None:
    """Save a tokenizer's vocabulary, dictionary, added tokens and lowercase setting to a new or empty directory."""
    spark = tokenizer.vocabulary.sparkSession
    if list_names(spark, model_dir):
        raise FileExistsError(f"{model_dir} is not empty")
    files = {
        SETTINGS_FILE: {LOWERCASE_SETTING: tokenizer.lowercase},
        ADDED_TOKENS_FILE: tokenizer.added_tokens,
    }
    for name, content in files.items():
        replace_file(
            spark,
            posixpath.join(model_dir, name),
            json.dumps(content, ensure_ascii=False).encode(),
        )
    # Write the vocabulary last so that a partially written directory cannot be loaded.
    write_table(
        tokenizer.segment_words, posixpath.join(model_dir, "segment_words.parquet")
    )
    write_table(tokenizer.vocabulary, posixpath.join(model_dir, "vocabulary.parquet"))


def load_vocabulary(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the ``vocabulary`` table, falling back to the ``vocab.txt`` that downloaded models provide."""
    file_names = list_names(spark, model_dir)
    if "vocabulary.parquet" not in file_names and VOCABULARY_FILE in file_names:
        return read_vocabulary(spark, posixpath.join(model_dir, VOCABULARY_FILE))
    return read_table(spark, model_dir, "vocabulary")


def load_tokenizer(
    spark: SparkSession,
    model_dir: str,
    lowercase: bool | None = None,
    needs_dictionary: bool = False,
) -> Tokenizer:
    """Load a tokenizer from a directory's vocabulary, ``segment_words`` table and any saved settings.

    If that table is missing, word frequencies are uniform, or ``ValueError`` is raised if ``needs_dictionary`` is set.
    """
    if "segment_words.parquet" in list_names(spark, model_dir):
        segment_words = read_table(spark, model_dir, "segment_words")
    elif needs_dictionary:
        raise ValueError(
            f"{model_dir} lacks the segmenter's dictionary, segment_words.parquet"
        )
    else:
        segment_words = spark.createDataFrame([], SCHEMAS["segment_words"])
    return Tokenizer(
        load_vocabulary(spark, model_dir),
        segment_words,
        **_load_tokenizer_settings(spark, model_dir, lowercase),
    )


def load_encoder(
    spark: SparkSession,
    model_dir: str,
    lowercase: bool | None = None,
    max_length: int = MAX_LENGTH,
) -> Encoder:
    """Load an encoder from the ``vocabulary``, ``segment_words`` and ``encoder_weights`` tables."""
    tables = (
        read_table(spark, model_dir, name)
        for name in ("vocabulary", "segment_words", "encoder_weights")
    )
    return Encoder.load(
        *tables, max_length, **_load_tokenizer_settings(spark, model_dir, lowercase)
    )


def load_encoder_for(
    spark: SparkSession,
    model_dir: str,
    model: Model,
    lowercase: bool | None = None,
    max_length: int = MAX_LENGTH,
) -> Encoder:
    """Load the encoder that ``model`` expects. For a fine-tuned model, only the tokenizer is read from ``model_dir``.

    Raises ``ValueError`` if the model was trained with a different vocabulary or dictionary. A model with no encoder
    fingerprint is assumed to need the segmentation dictionary, and is rejected if the directory has none.
    """
    if model.encoder_weights:
        tokenizer = load_tokenizer(
            spark, model_dir, lowercase, needs_dictionary=model.encoder is None
        )
        return Encoder.of_tuned(tokenizer, model, max_length)
    return load_encoder(spark, model_dir, lowercase, max_length).for_model(model)


def load_onnx_encoder(
    spark: SparkSession, path: str, tokenizer: Tokenizer, max_length: int = MAX_LENGTH
) -> SuppliedEncoder:
    """Load an ONNX model as an encoder.

    The model must map ``input_ids``, ``attention_mask`` and optional ``token_type_ids`` to its last hidden state.
    ``path`` is the model file, or a directory with one ``.onnx`` file and its external weights. The fingerprint
    covers the contents of all these files. Executors require the ``onnxruntime`` package.
    """
    model = distribute_model(spark, path)
    fingerprint = compute_encoder_fingerprint(
        f"model {model.files.digest[:16]}", tokenizer, max_length
    )
    return SuppliedEncoder(tokenizer, model, fingerprint, max_length)
