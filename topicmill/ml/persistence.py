"""MLlib readers and writers for stages that persist tables or tensors in addition to their parameters."""

import io
import posixpath
from abc import abstractmethod
from collections.abc import Mapping
from typing import Self

import numpy as np
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
)
from pyspark.sql import SparkSession

from topicmill.storage import read_file, replace_file

_DATA_FOLDER = "data"
_ARRAYS_FILE = "arrays.npz"


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Write the metadata last so that a partially written stage cannot be loaded.
        self.instance.save_data(self.sparkSession, posixpath.join(path, _DATA_FOLDER))
        super().saveImpl(path)


class _StageReader(MLReader):
    def __init__(self, kind: type["StoredStage"]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> "StoredStage":
        expected_class_name = f"{self._kind.__module__}.{self._kind.__name__}"
        metadata = DefaultParamsReader.loadMetadata(
            path, self.sparkSession, expected_class_name
        )
        stage = self._kind.load_data(
            self.sparkSession, posixpath.join(path, _DATA_FOLDER)
        )._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class StoredStage(Params, MLReadable, MLWritable):
    """Base class for stages saved in MLlib's layout: parameters in ``metadata`` and all other state in ``data``."""

    @abstractmethod
    def save_data(self, spark: SparkSession, folder: str) -> None:
        """Save all state other than the parameters to a new folder."""

    @classmethod
    @abstractmethod
    def load_data(cls, spark: SparkSession, folder: str) -> Self:
        """Load a stage written by ``save_data``, with default parameters."""

    def setParams(self, **params: object) -> Self:
        """Set parameters by name."""
        return self._set(**params)

    def write(self) -> _StageWriter:
        """Return an ``MLWriter`` for this stage."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> _StageReader:
        """Return an ``MLReader`` for this class."""
        return _StageReader(cls)


def save_arrays(
    spark: SparkSession, folder: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Save named arrays to a single ``.npz`` file in ``folder``."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    replace_file(spark, posixpath.join(folder, _ARRAYS_FILE), buffer.getvalue())


def load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    with np.load(
        io.BytesIO(read_file(spark, posixpath.join(folder, _ARRAYS_FILE)))
    ) as arrays:
        return dict(arrays)
