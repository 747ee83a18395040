"""A classifier's trainable state and the Adam optimizer that updates it."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from topicmill.kernels.attention import Tensors
from topicmill.kernels.objective import HEAD

# Adam without weight decay: the decay rates of the two moments, and the epsilon that prevents division by zero.
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-8

MAX_LABELS = 10_000


def step_size(rate: float, n_updates: np.ndarray | int) -> np.ndarray | float:
    """Return Adam's bias-corrected learning rate for the given 1-based update number."""
    return rate * np.sqrt(1 - BETA2**n_updates) / (1 - BETA1**n_updates)


def as_tensor(values: list, description: str) -> np.ndarray:
    """Convert nested lists to a float64 array. Raises ``ValueError`` if they are ragged or have non-finite values."""
    try:
        tensor = np.array(values, dtype=np.float64)
    except (TypeError, ValueError) as error:
        raise ValueError(f"{description} has no regular shape") from error
    if not np.isfinite(tensor).all():
        raise ValueError(f"{description} holds values that are missing or not finite")
    return tensor


@dataclass(frozen=True, eq=False)
class Model:
    """Labels, weights and optimizer state. A label's id is its index in ``labels``.

    ``weights`` always contains the head, plus the encoder's tensors after fine-tuning.
    ``step`` is the index of the last update: -1 before the first, or ``None`` if unknown.
    ``encoder`` is the fingerprint of the pretrained encoder used for training, if known.
    """

    labels: tuple[str, ...]
    weights: Tensors
    m: Tensors
    v: Tensors
    updates: int = 0
    step: int | None = -1
    encoder: str | None = None

    def __post_init__(self):
        if None in self.labels or len(set(self.labels)) != len(self.labels):
            raise ValueError("a model's labels must be distinct and not null")
        if self.head.ndim != 2 or len(self.head) != len(self.labels):
            raise ValueError(
                f"a head of shape {self.head.shape} does not fit {len(self.labels)} labels"
            )
        shapes = [
            {name: tensor.shape for name, tensor in tensors.items()}
            for tensors in (self.weights, self.m, self.v)
        ]
        if not shapes[0] == shapes[1] == shapes[2]:
            raise ValueError(
                "the shapes of the optimizer's moments do not fit the weights"
            )

    @classmethod
    def untrained(cls, labels: Sequence[str], weights: Tensors) -> "Model":
        """Create a model with the given initial weights and zeroed optimizer state."""
        zeros = {name: np.zeros_like(tensor) for name, tensor in weights.items()}
        return cls(tuple(labels), weights, zeros, zeros)

    @classmethod
    def zeros(cls, labels: Sequence[str], width: int) -> "Model":
        """Create a model with a zero-initialized head, which predicts a uniform distribution over the labels."""
        return cls.untrained(labels, {HEAD: np.zeros((len(labels), width + 1))})

    @property
    def head(self) -> np.ndarray:
        """The head's weight matrix, with one row per label and the bias in the last column."""
        return self.weights[HEAD]

    @property
    def width(self) -> int:
        """The number of input features to the head."""
        return self.head.shape[1] - 1

    @property
    def encoder_weights(self) -> Tensors:
        """The fine-tuned encoder weights; empty if only the head was trained."""
        return {name: tensor for name, tensor in self.weights.items() if name != HEAD}

    def require_width(self, width: int) -> "Model":
        """Return ``self``, or raise ``ValueError`` if the head does not expect ``width`` features."""
        if self.width != width:
            raise ValueError(
                f"a head of shape {self.head.shape} does not fit {width} features and a bias"
            )
        return self

    def require_step(self) -> "Model":
        """Return ``self``, or raise ``ValueError`` if the step to resume training from is unknown."""
        if self.step is None:
            raise ValueError("cannot resume from a checkpoint whose name has no step")
        return self

    def require_encoder(self, fingerprint: str) -> "Model":
        """Return ``self``, or raise ``ValueError`` if the model records a different encoder fingerprint."""
        if self.encoder not in (None, fingerprint):
            raise ValueError(
                f"the model was trained on the encoder ({self.encoder}), not on ({fingerprint})"
            )
        return self

    def extended(self, weights: Tensors) -> "Model":
        """Return a copy with additional trainable tensors. Existing tensors keep their values and optimizer state."""
        zeros = {name: np.zeros_like(tensor) for name, tensor in weights.items()}
        return replace(
            self, weights=weights | self.weights, m=zeros | self.m, v=zeros | self.v
        )

    def updated(self, gradient: Tensors, rate: float) -> "Model":
        """Return a copy with one Adam update applied."""
        n_updates = self.updates + 1
        corrected_rate = step_size(rate, n_updates)
        m = {
            name: BETA1 * moment + (1 - BETA1) * gradient[name]
            for name, moment in self.m.items()
        }
        v = {
            name: BETA2 * moment + (1 - BETA2) * gradient[name] ** 2
            for name, moment in self.v.items()
        }
        weights = {
            name: weight - corrected_rate * m[name] / (np.sqrt(v[name]) + EPSILON)
            for name, weight in self.weights.items()
        }
        step = None if self.step is None else self.step + 1
        return replace(self, weights=weights, m=m, v=v, updates=n_updates, step=step)


def build_head_table(
    spark: SparkSession, labels: Sequence[str], **matrices: np.ndarray
) -> DataFrame:
    """Flatten head-shaped matrices into columns, one row per ``label`` and ``pos``. The last ``pos`` is the bias."""
    label_id, pos = np.indices(next(iter(matrices.values())).shape, dtype=np.int32)
    key_columns = {
        "label": pa.array(labels, pa.string()).take(label_id.ravel()),
        "pos": pos.ravel(),
    }
    return spark.createDataFrame(
        pa.table(
            key_columns | {name: matrix.ravel() for name, matrix in matrices.items()}
        )
    )
