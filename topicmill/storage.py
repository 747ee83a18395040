"""Shared storage utilities for work folders, durable intermediate tables and small files.

Paths can be on any Hadoop-compatible file system.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_OWN_MARK = "_topicmill"
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_in_scope")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicmill-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in shared storage."""
    return posixpath.join(
        get_shared_root(spark), "topicmill", f"{purpose}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    path = new_work_path(spark, "scratch")
    fs, folder = _get_fs_and_path(spark, path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    _scoped_scratch_folders.get([]).append(path)
    return path


@contextmanager
def claiming(spark: SparkSession, path: str) -> Iterator[None]:
    """Add this library's ownership marker to the output written at the path, even if the block fails.

    Raises ``FileExistsError`` on entry if the path has content but no marker, including another Spark job's table.
    Only a ``_temporary`` folder left by an uncommitted write is ignored.
    """
    fs, folder = _get_fs_and_path(spark, path)
    marker_path = posixpath.join(path, _OWN_MARK)
    if fs.exists(folder) and not exists(spark, marker_path):
        if any(
            status.getPath().getName() != "_temporary"
            for status in fs.listStatus(folder)
        ):
            raise FileExistsError(
                f"{path} holds files that are not marked as the output of an earlier run"
            )
    try:
        yield
    finally:
        if fs.exists(folder):
            replace_file(spark, marker_path, b"")


def _get_writer(rows: DataFrame) -> DataFrameWriter:
    return (rows.coalesce(1) if rows.isLocal() else rows).write


@contextmanager
def replacing(rows: DataFrame, path: str) -> Iterator[DataFrameWriter]:
    """Yield a writer that overwrites only this library's previous output at the path; see ``claiming``."""
    with claiming(rows.sparkSession, path):
        yield _get_writer(rows).mode("overwrite").options(
            partitionOverwriteMode="STATIC", **MARK_SUCCESS
        )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write the rows as a Parquet table, overwriting any previous run's output, and read it back."""
    with replacing(rows, path) as writer:
        writer.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the rows in shared storage so they are computed once and survive executor loss."""
    path = posixpath.join(create_scratch_folder(rows.sparkSession), "rows")
    _get_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_clean_up(
    compute: Callable[[], DataFrame],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Store the result of ``compute``, then delete the scratch folders that the computation created."""
    token = _scoped_scratch_folders.set(scratch_paths := [])
    try:
        rows = compute()
    finally:
        _scoped_scratch_folders.reset(token)
    stored_df = store(rows)
    for path in scratch_paths:
        fs, folder = _get_fs_and_path(rows.sparkSession, path)
        fs.delete(folder, True)
    return stored_df


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert the path to a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def relative_name(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return a file URI's path relative to ``folder``, or its base name if ``folder`` is the file itself."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    depth = fs.makeQualified(hadoop_path).depth()
    return F.regexp_replace(uri, rf"^[^/]*(//[^/]*)?(/[^/]+){{0,{depth}}}/", "")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files_recursive(spark: SparkSession, path: str) -> dict[str, str]:
    """Return ``{relative path: full path}`` for the non-hidden files under a folder, or a single entry for a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        return {hadoop_path.getName(): path}
    file_paths = {}
    for name in list_names(spark, path):
        for relative_path, full_path in list_files_recursive(
            spark, child_path := posixpath.join(path, name)
        ).items():
            file_paths[
                name if full_path == child_path else posixpath.join(name, relative_path)
            ] = full_path
    return file_paths


def open_stream(spark: SparkSession, path: str):
    """Open a Java input stream for a file. The caller must close it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.open(hadoop_path)


def create_stream(spark: SparkSession, path: str):
    """Open a Java output stream, overwriting any existing file at the path. The caller must close it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.create(hadoop_path, True)


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    with closing(open_stream(spark, path)) as stream:
        return bytes(stream.readAllBytes())


def replace_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    with closing(create_stream(spark, path)) as stream:
        stream.write(content)


def create_file(spark: SparkSession, path: str, content: bytes) -> bool:
    """Create a file if it does not exist, and return whether it was created.

    The content is written to a hidden staging file and then renamed, so readers never see a partial file.
    """
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        return False
    staging_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    replace_file(spark, staging_path, content)
    _, staging_file = _get_fs_and_path(spark, staging_path)
    if not fs.exists(target) and fs.rename(staging_file, target):
        return True
    fs.delete(staging_file, False)
    if not fs.exists(target):
        raise OSError(f"could not create {path}")
    return False


def create_files(
    rows: DataFrame,
    name: str,
    folder: str,
    sanitize_name: Callable[[str], str] = str,
    **options: str,
) -> None:
    """Write one file to the folder per distinct value of the column ``name``, using that value as the file name.

    All rows for a file must be in the same partition. Tasks write to a hidden staging folder using Spark's commit
    protocol. Each file is then renamed into place unless the target exists, so readers never see a partial file.
    ``sanitize_name`` converts a column value to a valid file name.
    """
    spark = rows.sparkSession
    staging_path = posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")
    # The prefix prevents Spark from treating certain names as special partition values.
    prefixed_df = rows.withColumn(name, F.concat(F.lit("file-"), name))
    prefixed_df.write.save(
        staging_path, partitionBy=name, maxRecordsPerFile=0, **options
    )
    fs, staging_folder = _get_fs_and_path(spark, staging_path)
    for status in fs.globStatus(staging_folder.suffix(f"/{name}=*/part-*")):
        file_name = unquote(status.getPath().getParent().getName()).removeprefix(
            f"{name}=file-"
        )
        _, target = _get_fs_and_path(
            spark, path := posixpath.join(folder, sanitize_name(file_name))
        )
        if (
            not fs.exists(target)
            and not fs.rename(status.getPath(), target)
            and not fs.exists(target)
        ):
            raise OSError(f"could not create {path}")
    fs.delete(staging_folder, True)
