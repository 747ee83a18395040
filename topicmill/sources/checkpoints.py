"""Checkpoint I/O for linear head tables, fine-tuned model tables and directories of single-file Parquet checkpoints."""

import posixpath
import re
from dataclasses import dataclass, replace
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from topicmill import storage
from topicmill.functions.naming import checkpoint_step, parse_step
from topicmill.kernels.arrays import to_matrix
from topicmill.kernels.attention import Tensors
from topicmill.kernels.objective import HEAD
from topicmill.model import Model, as_tensor
from topicmill.operators.encoder import MAX_TOKENS
from topicmill.operators.summaries import collect_bounded
from topicmill.sources.tables import read_table

MAX_HEADS = 256
MAX_TENSORS = 256
MAX_CHECKPOINT_BYTES = 1 << 30

# A checkpoint file has one row per tensor; the metadata columns through run_id are repeated in every row.
_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_FILE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "labels": pa.list_(pa.string()),
        "updates": pa.int64(),
        "step": pa.int64(),
        "encoder": pa.string(),
        "accuracy": pa.float64(),
        "run_id": pa.int64(),
        "tensor": pa.string(),
        "shape": pa.list_(pa.int64()),
        "weight": _FLOAT_LIST_TYPE,
        "m": _FLOAT_LIST_TYPE,
        "v": _FLOAT_LIST_TYPE,
    }
)

# Matches characters that are special in paths or globs, and leading characters that mark a file as hidden.
_UNSAFE_NAME_PATTERN = re.compile(r"[%/:\\*?\[\]{}\x00-\x1f]|\A[_.]")


@dataclass(frozen=True)
class Checkpoint:
    """A named model, with its accuracy at save time and the ID of the run that saved it, if known."""

    name: str
    model: Model
    accuracy: float | None = None
    run_id: int | None = None


def _head(weight: list | None, bias: list | None, name: str) -> np.ndarray:
    weight_matrix = as_tensor(weight, f"the weight of {name}")
    bias_vector = as_tensor(bias, f"the bias of {name}")
    if weight_matrix.ndim != 2 or bias_vector.shape != weight_matrix.shape[:1]:
        raise ValueError(f"the shapes of the weight and the bias of {name} do not fit")
    return np.column_stack([weight_matrix, bias_vector])


def read_heads(heads: DataFrame) -> dict[int, Checkpoint]:
    """Collect linear heads keyed by ascending ``checkpoint_id``. Raises ``ValueError`` on a shape mismatch."""
    table = collect_bounded(heads, "the heads", MAX_HEADS, MAX_CHECKPOINT_BYTES)
    checkpoints = {}
    for row in table.sort_by("checkpoint_id").to_pylist():
        name, optimizer = row["file_name"], row["optimizer"]
        m, v = (
            {HEAD: as_tensor(optimizer[moment], f"moment {moment} of {name}")}
            for moment in "mv"
        )
        head = {HEAD: _head(row["weight"], row["bias"], name)}
        model = Model(
            tuple(row["labels"]), head, m, v, optimizer["updates"], parse_step(name)
        )
        checkpoints[row["checkpoint_id"]] = Checkpoint(name, model)
    if not checkpoints:
        raise ValueError("the table holds no head")
    return checkpoints


def get_latest_head(heads: DataFrame) -> Model:
    """Return the head with the highest ``checkpoint_id``."""
    (checkpoint,) = read_heads(heads.orderBy(F.desc("checkpoint_id")).limit(1)).values()
    return checkpoint.model


def _build_tuned_tensors(
    name: str, layers: list[dict], suffix: str, vectors: pa.ListArray
) -> Tensors:
    """Build the weight tensors, or the optimizer moment selected by ``suffix``. Position embeddings have no bias."""
    by_name = {layer["layer"]: layer for layer in layers}
    if len(by_name) < len(layers) or HEAD not in by_name:
        raise ValueError(f"{name} must have a head, and no layer twice")
    head = _head(
        by_name[HEAD][f"weight{suffix}"], by_name.pop(HEAD)[f"bias{suffix}"], name
    )
    tensors = {
        HEAD: head,
        "embedding": as_tensor(
            to_matrix(vectors, head.shape[1] - 1, "embeddings"), "the embedding"
        ),
    }
    for layer in sorted(by_name):
        for param in ("weight",) if layer == "position" else ("weight", "bias"):
            tensors[f"{layer}.{param}"] = as_tensor(
                by_name[layer][param + suffix], f"{layer}.{param}{suffix} of {name}"
            )
    return tensors


def get_latest_tuned_model(
    checkpoints: DataFrame, embeddings: DataFrame, vocabulary: DataFrame
) -> Model:
    """Return the fine-tuned model with the highest ``checkpoint_id``, including its optimizer moments.

    Raises ``ValueError`` unless it has exactly one embedding per vocabulary token and matching moment shapes.
    """
    latest_checkpoint = checkpoints.orderBy(F.desc("checkpoint_id")).limit(1)
    rows = collect_bounded(
        latest_checkpoint, "a checkpoint", 1, MAX_CHECKPOINT_BYTES
    ).to_pylist()
    if not rows:
        raise ValueError("the table holds no fine-tuned model")
    row, name = rows[0], rows[0]["file_name"]
    checkpoint_embeddings = embeddings.where(
        F.col("checkpoint_id") == row["checkpoint_id"]
    )
    joined_df = checkpoint_embeddings.join(
        vocabulary.selectExpr("token_id", "true AS listed"), "token_id", "full"
    )
    vectors = collect_bounded(
        joined_df, "the embeddings", MAX_TOKENS, MAX_CHECKPOINT_BYTES
    ).sort_by("token_id")
    if any(column.null_count for column in vectors.columns) or len(
        vectors["token_id"].unique()
    ) < len(vectors):
        raise ValueError(
            f"{name} must have exactly one embedding for each token of the vocabulary"
        )
    weights, m, v = (
        _build_tuned_tensors(
            name, row["layers"], suffix, vectors[column].combine_chunks()
        )
        for suffix, column in (("", "embedding"), ("_m", "m"), ("_v", "v"))
    )
    return Model(tuple(row["labels"]), weights, m, v, row["updates"], parse_step(name))


def load_tuned_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the latest model from the ``tuned_checkpoints``, ``tuned_embeddings`` and ``vocabulary`` tables."""
    table_names = ("tuned_checkpoints", "tuned_embeddings", "vocabulary")
    return get_latest_tuned_model(
        *(read_table(spark, model_dir, name) for name in table_names)
    )


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize a small table to Parquet in memory."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, use_dictionary=False)
    return sink.getvalue().to_pybytes()


def _read_files(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_FILE_SCHEMA)).parquet(path, **options)


def load_checkpoint(spark: SparkSession, path: str) -> Checkpoint:
    """Load a single checkpoint file. Raises ``ValueError`` on a shape mismatch."""
    table = collect_bounded(
        _read_files(spark, path), "a checkpoint", MAX_TENSORS, MAX_CHECKPOINT_BYTES
    )
    rows = table.drop_columns(["weight", "m", "v"]).to_pylist()
    if [row["tensor"] for row in rows].count(HEAD) != 1:
        raise ValueError(f"{path} is not one checkpoint")
    weights, m, v = (
        {
            row["tensor"]: tensor.values.to_numpy().reshape(row["shape"])
            for row, tensor in zip(rows, table[column])
        }
        for column in ("weight", "m", "v")
    )
    metadata = rows[0]
    model = Model(
        tuple(metadata["labels"]),
        weights,
        m,
        v,
        metadata["updates"],
        metadata["step"],
        metadata["encoder"],
    )
    return Checkpoint(
        metadata["file_name"], model, metadata["accuracy"], metadata["run_id"]
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model in a checkpoint file, or the latest one in a heads table or ``load_tuned_model`` directory.

    The step is parsed from the checkpoint name. A model without a step can score but cannot resume training.
    """
    if "tuned_checkpoints.parquet" in storage.list_names(spark, path):
        return load_tuned_model(spark, path)
    df = spark.read.parquet(path)
    if "checkpoint_id" in df.columns:
        return get_latest_head(df)
    return replace(
        load_checkpoint(spark, path).model, step=parse_step(posixpath.basename(path))
    )


def _escape_file_name(name: str) -> str:
    return _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name) or "%"


def validate_encoder_fingerprint(
    spark: SparkSession, directory: str, fingerprint: str
) -> None:
    """Raise ``ValueError`` if any checkpoint under ``directory`` was trained with a different encoder or tokenizer."""
    if storage.list_names(spark, directory):
        mismatched_df = _read_files(spark, directory, recursiveFileLookup=True).where(
            F.col("encoder") != fingerprint
        )
        if row := mismatched_df.select("file_name", "encoder").first():
            raise ValueError(
                f"{row.file_name} was trained on the encoder ({row.encoder}), not on ({fingerprint})"
            )


@dataclass(frozen=True)
class CheckpointFolder:
    """A checkpoint store keyed by name. Files are written atomically and never overwritten."""

    spark: SparkSession
    path: str

    def path_of(self, name: str) -> str:
        """Return the path for a checkpoint name, whether or not the file exists."""
        return posixpath.join(self.path, _escape_file_name(name))

    def names(self) -> list[str]:
        """List the names of all stored checkpoints."""
        return [unquote(name) for name in storage.list_names(self.spark, self.path)]

    def save(self, checkpoint: Checkpoint) -> bool:
        """Save a checkpoint unless its name already exists, and return whether it was written."""
        model = checkpoint.model
        state = (model.labels, model.updates, model.step, model.encoder)
        metadata = (checkpoint.name, *state, checkpoint.accuracy, checkpoint.run_id)
        rows = [
            (
                *metadata,
                name,
                weight.shape,
                weight.ravel(),
                model.m[name].ravel(),
                model.v[name].ravel(),
            )
            for name, weight in model.weights.items()
        ]
        content = to_parquet_bytes(pa.table(list(zip(*rows)), schema=_FILE_SCHEMA))
        return storage.create_file(self.spark, self.path_of(checkpoint.name), content)

    def save_heads(self, heads: DataFrame) -> None:
        """Save the row with the lowest ``checkpoint_id`` for each new ``file_name`` in a heads table of any size.

        Files are written on the executors and can be read by ``load``, like those written by ``save``.
        """
        first_head = F.expr(
            "min_by(struct(labels, weight, bias, optimizer), checkpoint_id) AS first"
        )
        new_heads = (
            heads.join(self._stored(), "file_name", "left_anti")
            .groupBy("file_name")
            .agg(first_head)
        )
        tensors = new_heads.select("file_name", "first.*").select(
            "file_name",
            "labels",
            "optimizer.updates",
            checkpoint_step(F.col("file_name")).alias("step"),
            F.lit(HEAD).alias("tensor"),
            F.expr("array(size(weight), size(get(weight, 0)) + 1) AS shape"),
            F.expr(
                "flatten(zip_with(weight, bias, (row, last) -> array_append(row, last))) AS weight"
            ),
            *(F.flatten(f"optimizer.{moment}").alias(moment) for moment in "mv"),
        )
        files = tensors.to(from_arrow_schema(_FILE_SCHEMA)).withColumn(
            "name", F.col("file_name")
        )
        storage.create_files(
            files, "name", self.path, _escape_file_name, format="parquet"
        )

    def _stored(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame(_FILE_SCHEMA.empty_table())
        return _read_files(self.spark, self.path)

    def load(self, name: str) -> Checkpoint:
        """Load a checkpoint by name."""
        return load_checkpoint(self.spark, self.path_of(name))

    def latest_of_run(self, run_id: int) -> Checkpoint | None:
        """Return the run's checkpoint with the highest step, or ``None`` if it has none in this directory."""
        if not self.names():
            return None
        run_checkpoints = _read_files(self.spark, self.path).where(
            F.col("run_id") == run_id
        )
        name = run_checkpoints.agg(F.max_by("file_name", "step")).first()[0]
        return None if name is None else self.load(name)

    def heads(self) -> DataFrame:
        """Return all stored heads, one row per file, label and position. A shape mismatch fails the read."""
        shape_is_valid = "size(shape) = 2 AND shape[0] = size(labels) AND shape[0] * shape[1] = size(weight)"
        validated_cells = f"""if(
            {shape_is_valid} AND size(m) = size(weight) AND size(v) = size(weight),
            arrays_zip(weight, m, v),
            raise_error('the shapes of ' || file_name || ' do not fit')
        )"""
        return (
            self._stored()
            .where(F.col("tensor") == HEAD)
            .selectExpr(
                "file_name",
                "labels",
                "shape",
                "updates",
                f"posexplode({validated_cells}) AS (place, cell)",
            )
            .selectExpr(
                "*",
                "int(place div shape[1]) AS label_id",
                "int(place % shape[1]) AS pos",
            )
            .selectExpr(
                "file_name",
                "label_id",
                "pos",
                "labels[label_id] AS label",
                "cell.*",
                "updates",
            )
        )
