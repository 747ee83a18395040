"""Encode texts as feature vectors, using a pretrained encoder's output at the first token."""

import hashlib
from collections.abc import Callable
from dataclasses import astuple, dataclass, field, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from topicmill.functions.framing import MAX_LENGTH, SequenceFormat
from topicmill.functions.vectors import first_vector, is_finite_vector
from topicmill.kernels import attention
from topicmill.kernels.arrays import (
    from_matrix,
    list_sizes,
    list_values,
    sizes_to_offsets,
    to_matrix,
)
from topicmill.model import Model, as_tensor
from topicmill.operators.summaries import collect_bounded
from topicmill.operators.tasks import batch_udf, repartition_if_needed
from topicmill.operators.tokenizer import (
    Tokenizer,
    content_digest,
    select_dictionary_columns,
)
from topicmill.session import run_concurrently

MAX_TOKENS = 500_000
MAX_LAYERS = 100
MAX_WEIGHT_BYTES = 512 << 20
EXTERNAL_BATCH_SIZE = 256

ModelLoader = Callable[[], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def pool_states(hidden_states_df: DataFrame, width: int) -> DataFrame:
    """Replace encoder ``states`` with their first vector, ``features``, dropping rows where it is invalid."""
    pooled = first_vector(F.col("states"))
    valid_df = hidden_states_df.where(is_finite_vector(pooled, width))
    return valid_df.withColumn("features", pooled.cast("array<double>")).drop("states")


def _fingerprint(
    weights_id: str,
    tokens: pa.Table,
    dict_digest: str,
    tokenizer: Tokenizer,
    max_length: int,
) -> str:
    vocab_digest = hashlib.sha256(
        repr([tokens["token"].to_pylist(), tokenizer.added_tokens]).encode()
    ).hexdigest()
    settings = f"max_length {max_length}, lowercase {tokenizer.lowercase}"
    return f"{weights_id}, vocabulary {vocab_digest[:16]}, dictionary {dict_digest}, {settings}"


def _tokens_and_fingerprint(
    weights_id: str, tokenizer: Tokenizer, max_length: int
) -> tuple[pa.Table, str]:
    tokens, dict_digest = run_concurrently(
        tokenizer.vocabulary.sparkSession,
        lambda: collect_bounded(
            tokenizer.vocabulary, "the tokens", MAX_TOKENS, MAX_WEIGHT_BYTES
        ).sort_by("token_id"),
        lambda: content_digest(tokenizer.segment_words),
    )
    return tokens, _fingerprint(weights_id, tokens, dict_digest, tokenizer, max_length)


def compute_encoder_fingerprint(
    weights_id: str, tokenizer: Tokenizer, max_length: int
) -> str:
    """Return a fingerprint of everything a text's features depend on, given an identifier for the weights."""
    return _tokens_and_fingerprint(weights_id, tokenizer, max_length)[1]


@dataclass(frozen=True, eq=False)
class Network:
    """A one-layer transformer from token ids to features. Row ``i`` of its ``embedding`` belongs to ``token_ids[i]``.

    Raises ``ValueError`` if the tensor shapes are inconsistent.
    """

    token_ids: np.ndarray
    weights: attention.Tensors
    frame: SequenceFormat

    def __post_init__(self):
        actual = {name: tensor.shape for name, tensor in self.weights.items()}
        width = self.weights["embedding"].shape[1]
        ffn_width = len(self.weights.get("up.weight", ()))
        n_positions = max(
            self.frame.max_length, len(self.weights.get("position.weight", ()))
        )
        dense_shapes = dict.fromkeys(
            ("query", "key", "value", "output"), (width, width)
        )
        dense_shapes |= {"up": (ffn_width, width), "down": (width, ffn_width)}
        expected = {
            "embedding": (len(self.token_ids), width),
            "position.weight": (n_positions, width),
        }
        for layer, shape in dense_shapes.items():
            expected |= {f"{layer}.weight": shape, f"{layer}.bias": shape[:1]}
        for layer in ("norm0", "norm1", "norm2"):
            expected |= {f"{layer}.weight": (1, width), f"{layer}.bias": (width,)}
        for name in sorted(expected.keys() | actual.keys()):
            if actual.get(name) != expected.get(name):
                raise ValueError(
                    f"the encoder's {name} has shape {actual.get(name)}, not {expected.get(name)}"
                )
        if width % attention.HEADS:
            raise ValueError(
                f"{attention.HEADS} attention heads cannot share a width of {width}"
            )

    def with_max_length(self, max_length: int) -> "Network":
        """Return a copy with a different maximum input length, which the position embeddings must cover."""
        return replace(self, frame=replace(self.frame, max_length=max_length))

    def as_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the network to a dict of named arrays."""
        return self.weights | {
            "token_ids": self.token_ids,
            "frame": np.array(astuple(self.frame)),
        }

    @classmethod
    def from_arrays(cls, arrays: dict[str, np.ndarray]) -> "Network":
        """Deserialize a network from the output of ``as_arrays``."""
        weights = dict(arrays)
        return cls(
            weights.pop("token_ids"),
            weights,
            SequenceFormat(*weights.pop("frame").tolist()),
        )

    def embedding_rows(self, spark: SparkSession, token_ids: Column) -> Column:
        """Truncate the ids, add start and end tokens, and map them to embedding row indices, without padding.

        An id with no embedding fails the job.
        """
        index = spark.sparkContext.broadcast(pd.Index(self.token_ids))
        start_id = self.frame.start_id
        end_id = self.frame.end_id
        capacity = self.frame.capacity

        def embedding_rows(ids: pa.Array) -> pa.Array:
            seqs = pc.list_slice(ids, 0, capacity)
            offsets = sizes_to_offsets(list_sizes(seqs))
            flat_ids = np.insert(
                list_values(seqs),
                np.repeat(offsets, 2)[1:-1],
                np.tile([start_id, end_id], len(seqs)),
            )
            row_ids = index.value.get_indexer(flat_ids).astype(np.int32)
            if row_ids.min() < 0:
                raise ValueError(
                    f"the encoder has no embedding for the token id {flat_ids[row_ids.argmin()]}"
                )
            return pa.ListArray.from_arrays(
                offsets + 2 * np.arange(len(offsets)), row_ids
            )

        return batch_udf(embedding_rows, pa.list_(pa.int32()))(token_ids)

    def features(self, spark: SparkSession, embedding_rows: Column) -> Column:
        """Return the first token's last hidden state, in double precision."""
        weights = spark.sparkContext.broadcast(self.weights)

        def encode(inputs: pa.Array) -> pa.Array:
            return from_matrix(
                attention.encode(
                    weights.value, list_values(inputs), list_sizes(inputs)
                )[0]
            )

        return batch_udf(encode, pa.list_(pa.float64()))(embedding_rows)


@dataclass(frozen=True, eq=False)
class Encoder:
    """A tokenizer and a ``Network`` whose weights are stored in tables, which allows fine-tuning.

    The ``fingerprint`` identifies the pretrained weights, vocabulary, segmenter dictionary and tokenizer settings,
    so that a model is never used with a mismatched encoder. Raises ``ValueError`` if the shapes are inconsistent.
    """

    tokenizer: Tokenizer
    token_ids: np.ndarray
    weights: attention.Tensors
    fingerprint: str
    max_length: int = MAX_LENGTH
    network: Network = field(init=False)

    def __post_init__(self):
        network = Network(
            self.token_ids, self.weights, self.tokenizer.frame(self.max_length)
        )
        object.__setattr__(self, "network", network)
        if not np.isin([*self.tokenizer.added_tokens.values()], self.token_ids).all():
            raise ValueError(
                "the encoder has no embedding for some of the tokenizer's added tokens"
            )

    @classmethod
    def load(
        cls,
        vocabulary: DataFrame,
        segment_words: DataFrame,
        layers: DataFrame,
        max_length: int = MAX_LENGTH,
        **tokenizer_settings,
    ) -> "Encoder":
        """Load a ``vocabulary`` with an ``embedding`` per token, and ``layers`` with ``weight`` and ``bias``."""
        vocab_df = vocabulary.select("token_id", "token", "embedding")
        tokenizer, dict_digest, tokens, layer_table = run_concurrently(
            vocabulary.sparkSession,
            lambda: Tokenizer(vocabulary, segment_words, **tokenizer_settings),
            lambda: content_digest(select_dictionary_columns(segment_words)),
            lambda: collect_bounded(
                vocab_df, "the embeddings", MAX_TOKENS, MAX_WEIGHT_BYTES
            ).sort_by("token_id"),
            lambda: collect_bounded(
                layers, "the encoder's layers", MAX_LAYERS, MAX_WEIGHT_BYTES
            ).sort_by("layer"),
        )
        vectors = tokens["embedding"].combine_chunks()
        weights = {
            "embedding": as_tensor(
                to_matrix(vectors, len(vectors[0]), "embeddings"), "the embedding"
            )
        }
        for layer in layer_table.to_pylist():
            for param in (
                ("weight",) if layer["layer"] == "position" else ("weight", "bias")
            ):
                name = f"{layer['layer']}.{param}"
                weights[name] = as_tensor(layer[param], f"the encoder's {name}")
        digest = hashlib.sha256(
            b"".join(tensor.tobytes() for tensor in weights.values())
        ).hexdigest()
        fingerprint = _fingerprint(
            f"weights {digest[:16]}", tokens, dict_digest, tokenizer, max_length
        )
        return cls(
            tokenizer, tokens["token_id"].to_numpy(), weights, fingerprint, max_length
        )

    @classmethod
    def of_tuned(
        cls, tokenizer: Tokenizer, model: Model, max_length: int = MAX_LENGTH
    ) -> "Encoder":
        """Build an encoder from a fine-tuned model; raises ``ValueError`` if it does not match the tokenizer."""
        weights_id = (model.encoder or "unknown weights").partition(",")[0]
        tokens, fingerprint = _tokens_and_fingerprint(weights_id, tokenizer, max_length)
        encoder = cls(
            tokenizer,
            tokens["token_id"].to_numpy(),
            model.encoder_weights,
            fingerprint,
            max_length,
        )
        return encoder.for_model(model)

    @property
    def width(self) -> int:
        """The number of features."""
        return self.weights["embedding"].shape[1]

    def for_model(self, model: Model) -> "Encoder":
        """Check that the model is compatible and return this encoder, with the model's weights if it is fine-tuned."""
        model.require_width(self.width).require_encoder(self.fingerprint)
        return (
            replace(self, weights=model.encoder_weights)
            if model.encoder_weights
            else self
        )

    def features(self, text: Column) -> Column:
        """Return the text's feature vector in double precision, or null for null text."""
        spark = self.tokenizer.vocabulary.sparkSession
        return self.network.features(
            spark, self.network.embedding_rows(spark, self.tokenizer.ids(text))
        )

    def embed(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``features`` column computed from ``text_col``."""
        return repartition_if_needed(df).withColumn(
            "features", self.features(F.col(text_col))
        )

    def inputs(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``inputs``: the unpadded embedding row indices of the truncated text with start and end tokens."""
        inputs = self.network.embedding_rows(
            df.sparkSession, self.tokenizer.ids(F.col(text_col))
        )
        return repartition_if_needed(df).withColumn("inputs", inputs)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the ``inputs`` column with the encoded ``features``."""
        return df.withColumn(
            "features", self.network.features(df.sparkSession, F.col("inputs"))
        ).drop("inputs")


def encode_with_external_model(
    load_model: ModelLoader,
    seq_format: SequenceFormat,
    token_ids: Column,
    batch_size: int,
) -> Column:
    """Run an external model on the formatted ids and return the first token's hidden state, or null for null ids.

    The other hidden states never leave the worker.
    """

    def make_predict_fn():
        model = load_model()
        return lambda ids, mask: model(ids.astype(np.int64), mask.astype(np.int64))[
            :, 0
        ].astype(np.float64)

    encode = predict_batch_udf(
        make_predict_fn,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[seq_format.max_length]] * 2,
    )
    # Spark evaluates a Python UDF on every row, even inside a conditional expression.
    ids = F.coalesce(token_ids, F.array())
    return F.when(
        token_ids.isNotNull(),
        encode(seq_format.input_ids(ids), seq_format.attention_mask(ids)),
    )


@dataclass(frozen=True, eq=False)
class SuppliedEncoder:
    """A user-supplied frozen encoder of any size.

    ``load_model`` is called once per Python worker. It returns a function that maps ids and an attention
    mask, both of shape ``(n_texts, max_length)``, to the last hidden states at all positions.
    """

    tokenizer: Tokenizer
    load_model: ModelLoader
    fingerprint: str
    max_length: int = MAX_LENGTH
    batch_size: int = EXTERNAL_BATCH_SIZE

    @cached_property
    def width(self) -> int:
        """The number of features, inferred by encoding an empty text on an executor."""
        empty_text_df = self.tokenizer.vocabulary.sparkSession.sql("SELECT '' AS text")
        return len(self.embed(empty_text_df).first().features)

    def for_model(self, model: Model) -> "SuppliedEncoder":
        """Return this encoder; raises ``ValueError`` unless the model is a compatible head-only model."""
        if (
            model.require_width(self.width)
            .require_encoder(self.fingerprint)
            .encoder_weights
        ):
            raise ValueError("a fine-tuned model brings its own encoder")
        return self

    def embed(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``features`` column computed from ``text_col``."""
        return repartition_if_needed(df).withColumn(
            "features", self.features(F.col(text_col))
        )

    def features(self, text: Column) -> Column:
        """Return the text's feature vector, or null for null text."""
        seq_format = self.tokenizer.frame(self.max_length)
        return encode_with_external_model(
            self.load_model, seq_format, self.tokenizer.ids(text), self.batch_size
        )


AnyEncoder = Encoder | SuppliedEncoder
