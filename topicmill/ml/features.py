"""Transformers for tokenization and feature extraction. Each overwrites its output column if it already exists."""

import posixpath
from dataclasses import astuple, replace
from typing import Self

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.framing import MAX_LENGTH, SequenceFormat
from topicmill.functions.text import CLS
from topicmill.ml.persistence import StoredStage, load_arrays, save_arrays
from topicmill.operators.columns import unique_column_name, with_derived_columns
from topicmill.operators.encoder import (
    EXTERNAL_BATCH_SIZE,
    Network,
    encode_with_external_model,
)
from topicmill.operators.spaced_tokenizer import SpacedTokenizer
from topicmill.operators.tasks import repartition_if_needed
from topicmill.operators.tokenizer import Tokenizer
from topicmill.sources.model_files import OnnxModel, copy_files, distribute_model
from topicmill.sources.pretrained import load_tokenizer, save_tokenizer

_MODEL_FOLDER = "model"


class _HasMaxLength(Params):
    maxLength = Param(
        Params._dummy(),
        "maxLength",
        "tokens per text, start and end included",
        TypeConverters.toInt,
    )


class _TokenizerStage(Transformer, HasInputCol, HasOutputCol, StoredStage):
    lowercase = Param(
        Params._dummy(),
        "lowercase",
        "lower-case all but the special tokens",
        TypeConverters.toBoolean,
    )

    def __init__(self, tokenizer: Tokenizer, defaults: dict, params: dict):
        super().__init__()
        self._tokenizer = tokenizer
        self._setDefault(
            inputCol="text", lowercase=tokenizer.lowercase, **defaults
        )._set(**params)

    @property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer configured with the current parameters."""
        return self._tokenizer.with_lowercase(self.getOrDefault(self.lowercase))

    def save_data(self, spark: SparkSession, folder: str) -> None:
        """Save the vocabulary, dictionary and added tokens."""
        save_tokenizer(self._tokenizer, folder)

    @classmethod
    def load_data(cls, spark: SparkSession, folder: str) -> Self:
        """Load the stage from a saved tokenizer."""
        return cls(load_tokenizer(spark, folder, needs_dictionary=True))


class WordTokenizer(_TokenizerStage):
    """Converts text to tokens, or to token ids if ``asIds`` is set, without truncation. Null text produces null."""

    asIds = Param(
        Params._dummy(),
        "asIds",
        "give token ids instead of tokens",
        TypeConverters.toBoolean,
    )

    def __init__(self, tokenizer: Tokenizer, **params: object):
        super().__init__(tokenizer, {"outputCol": "tokens", "asIds": False}, params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = repartition_if_needed(dataset)
        text = F.col(self.getInputCol())
        output_col = self.getOutputCol()
        if self.getOrDefault(self.asIds):
            return df.withColumn(output_col, self.tokenizer.ids(text))
        return with_derived_columns(
            df,
            self.tokenizer.tokens(text),
            lambda tokenized: {output_col: tokenized["parts"]},
        )


class LeadingTokens(_TokenizerStage, _HasMaxLength):
    """Tokenizes text and truncates it to the tokens that an encoder with ``maxLength`` would receive.

    The CLS token is prepended so that there is at least one feature even if all texts are blank.
    """

    def __init__(self, tokenizer: Tokenizer, **params: object):
        super().__init__(
            tokenizer, {"outputCol": "tokens", "maxLength": MAX_LENGTH}, params
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sequence_format = self.tokenizer.frame(self.getOrDefault(self.maxLength))
        output_col = self.getOutputCol()
        tokens = self.tokenizer.tokens(F.col(self.getInputCol()))

        def build_output_columns(tokenized: Column) -> dict[str, Column]:
            return {
                output_col: F.array_prepend(
                    sequence_format.truncate(tokenized["parts"]), CLS
                )
            }

        return with_derived_columns(
            repartition_if_needed(dataset), tokens, build_output_columns
        )


class SpacedWordTokenizer(Transformer, HasInputCol, HasOutputCol, StoredStage):
    """Converts space-delimited or mixed-script text to token ids without using Python workers.

    The output is not truncated. Null text produces null.
    """

    def __init__(self, vocabulary: DataFrame, **params: object):
        super().__init__()
        self._vocabulary = vocabulary.select("token", "token_id")
        self._tokenizer = SpacedTokenizer(vocabulary)
        self._setDefault(inputCol="text", outputCol="token_ids")._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Nest the input columns in a struct to avoid name collisions with the columns the tokenizer adds.
        nested_df = dataset.select(
            F.struct("*").alias("own"), F.col(self.getInputCol()).alias("text")
        )
        ids_col = unique_column_name(dataset, f"_{self.uid}")
        tokenized_df = self._tokenizer.tokenize(nested_df).select(
            "own.*", F.col("token_ids").alias(ids_col)
        )
        return tokenized_df.withColumn(self.getOutputCol(), F.col(ids_col)).drop(
            ids_col
        )

    def save_data(self, spark: SparkSession, folder: str) -> None:
        """Save the vocabulary as Parquet."""
        self._vocabulary.write.parquet(folder)

    @classmethod
    def load_data(cls, spark: SparkSession, folder: str) -> Self:
        """Load the stage from a saved vocabulary."""
        return cls(spark.read.parquet(folder))


class TextEncoder(Transformer, HasInputCol, HasOutputCol, _HasMaxLength, StoredStage):
    """Truncates token ids, adds special tokens, and outputs the encoder's CLS embedding as an array of doubles."""

    def __init__(self, network: Network, **params: object):
        super().__init__()
        self.network = network
        self._setDefault(
            inputCol="token_ids",
            outputCol="features",
            maxLength=network.frame.max_length,
        )._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        network = self.network.with_max_length(self.getOrDefault(self.maxLength))
        inputs = network.embedding_rows(spark, F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), network.features(spark, inputs))

    def save_data(self, spark: SparkSession, folder: str) -> None:
        """Save the weights and their corresponding token ids."""
        save_arrays(spark, folder, self.network.as_arrays())

    @classmethod
    def load_data(cls, spark: SparkSession, folder: str) -> Self:
        """Load the stage from saved weights. Raises ``ValueError`` on a shape mismatch."""
        return cls(Network.from_arrays(load_arrays(spark, folder)))


class OnnxEncoder(Transformer, HasInputCol, HasOutputCol, _HasMaxLength, StoredStage):
    """Like ``TextEncoder``, but for an external ONNX model of any size.

    Saving copies the model files, so the saved stage is self-contained.
    """

    batchSize = Param(
        Params._dummy(),
        "batchSize",
        "texts per call of the model",
        TypeConverters.toInt,
    )

    def __init__(self, model: OnnxModel, frame: SequenceFormat, **params: object):
        super().__init__()
        self.model, self._frame = model, frame
        self._setDefault(inputCol="token_ids", outputCol="features")
        self._setDefault(
            maxLength=frame.max_length, batchSize=EXTERNAL_BATCH_SIZE
        )._set(**params)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sequence_format = replace(
            self._frame, max_length=self.getOrDefault(self.maxLength)
        )
        token_ids = F.col(self.getInputCol())
        features = encode_with_external_model(
            self.model, sequence_format, token_ids, self.getOrDefault(self.batchSize)
        )
        return dataset.withColumn(self.getOutputCol(), features)

    def save_data(self, spark: SparkSession, folder: str) -> None:
        """Save the model files and the input sequence format, including its special token ids."""
        copy_files(spark, self.model.files, posixpath.join(folder, _MODEL_FOLDER))
        save_arrays(spark, folder, {"frame": astuple(self._frame)})

    @classmethod
    def load_data(cls, spark: SparkSession, folder: str) -> Self:
        """Load the stage from a saved model and distribute the model files to the executors."""
        sequence_format = SequenceFormat(*load_arrays(spark, folder)["frame"].tolist())
        return cls(
            distribute_model(spark, posixpath.join(folder, _MODEL_FOLDER)),
            sequence_format,
        )
