"""Distribute model files to the executors as a content-addressed archive.

The files are streamed by the JVM, so their size is limited only by executor disk space. Each executor fetches and
unpacks an archive once, and its Python workers share that copy.
"""

import hashlib
import posixpath
from collections.abc import Callable, Iterable
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from topicmill import storage


@dataclass(frozen=True)
class DistributedFiles:
    """Files available on every executor. ``names`` are relative to ``source``, and ``digest`` is the content hash."""

    source: str
    names: tuple[str, ...]
    digest: str
    archive: str

    def local_path(self, name: str) -> str:
        """Return a file's executor-local path; the directory layout is preserved. Call this inside a task."""
        return posixpath.join(SparkFiles.get(self.archive), name)


def _sha256(spark: SparkSession, path: str) -> str:
    with closing(storage.open_stream(spark, path)) as input_stream:
        return spark._jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(
            input_stream
        )


def _combine_digests(digests: Iterable[str]) -> str:
    return hashlib.sha256(repr(sorted(digests)).encode()).hexdigest()


def _write_archive(spark: SparkSession, files: dict[str, str], path: str) -> None:
    java_zip = spark._jvm.java.util.zip
    output_stream = spark._jvm.java.io.BufferedOutputStream(
        storage.create_stream(spark, path)
    )
    with closing(java_zip.ZipOutputStream(output_stream)) as archive:
        # Skip compression because model weights compress poorly.
        archive.setLevel(java_zip.Deflater.NO_COMPRESSION)
        for name, source in files.items():
            archive.putNextEntry(java_zip.ZipEntry(name))
            with closing(storage.open_stream(spark, source)) as input_stream:
                input_stream.transferTo(archive)


def distribute_files(spark: SparkSession, path: str) -> DistributedFiles:
    """Distribute a file, or all non-hidden files under a directory, to all current and future executors.

    The digest depends only on file contents, so it is stable when a model is moved or renamed.
    The same files are distributed only once per session.
    """
    files = storage.list_files_recursive(spark, path)
    digests = {name: _sha256(spark, source) for name, source in files.items()}
    archive_name = (
        f"model-{hashlib.sha256(repr(digests).encode()).hexdigest()[:32]}.zip"
    )
    if not any(
        posixpath.basename(uri) == archive_name
        for uri in spark.sparkContext.listArchives
    ):
        archive_path = posixpath.join(
            storage.create_scratch_folder(spark), archive_name
        )
        _write_archive(spark, files, archive_path)
        spark.sparkContext.addArchive(storage.to_qualified_uri(spark, archive_path))
    return DistributedFiles(
        path, tuple(files), _combine_digests(digests.values()), archive_name
    )


def copy_files(spark: SparkSession, files: DistributedFiles, target_dir: str) -> None:
    """Copy the source files to a new directory. Raises ``ValueError`` if they changed after being distributed."""
    digests = []
    for name, source in storage.list_files_recursive(spark, files.source).items():
        output_stream = storage.create_stream(
            spark, target := posixpath.join(target_dir, name)
        )
        with closing(output_stream), closing(
            storage.open_stream(spark, source)
        ) as input_stream:
            input_stream.transferTo(output_stream)
        digests.append(_sha256(spark, target))
    if _combine_digests(digests) != files.digest:
        raise ValueError(
            f"the files of {files.source} have changed since they were loaded"
        )


@dataclass(frozen=True)
class OnnxModel:
    """A model that maps ``input_ids``, ``attention_mask`` and optional ``token_type_ids`` to its last hidden state."""

    files: DistributedFiles
    graph: str
    threads: int

    def __call__(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Load the model inside a task and return its inference function. Requires the ``onnxruntime`` package."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = self.threads
        session = onnxruntime.InferenceSession(
            self.files.local_path(self.graph), options
        )
        input_names = [node.name for node in session.get_inputs()]
        output_name = session.get_outputs()[0].name

        def run_inference(input_ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(input_ids),
            }
            return session.run(
                [output_name], {name: inputs[name] for name in input_names}
            )[0]

        return run_inference


def distribute_model(spark: SparkSession, path: str) -> OnnxModel:
    """Distribute a model file, or a directory with one ``.onnx`` file and its external weights, to the executors."""
    files = distribute_files(spark, path)
    graph_files = (
        files.names
        if len(files.names) == 1
        else [name for name in files.names if name.endswith(".onnx")]
    )
    if len(graph_files) != 1:
        raise ValueError(
            f"{path} must hold exactly one .onnx file, not {len(graph_files)}"
        )
    return OnnxModel(files, graph_files[0], int(spark.conf.get("spark.task.cpus", "1")))
