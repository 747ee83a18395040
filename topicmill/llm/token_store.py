"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by ``doc_id``.

A store is a directory. All numbers in its files are little-endian.

``ids/*.ids``      Raw unsigned token ids, 16-bit if all fit and otherwise 32-bit, in ascending ``doc_id`` order.
``index/*.mph``    One index partition: its pilots, then one ``RECORD_DTYPE`` record per key, in slot order.
``shards``         Parquet: each shard's id, file, size and global ``start`` offset.
``parts``          Parquet: each index partition's id, file and key count.
``documents``      Parquet: each document's location. The index is built from it; lookups do not read it.
``_store.json``    The id width and the number of index partitions. It is written last and marks the store complete.

Every task attempt writes to unique file names, and a file is committed only once a Parquet table lists it,
so lost executors and speculative tasks cannot corrupt a store. Tasks open the files through PyArrow,
which supports mounted file systems, HDFS, S3, GCS and Azure.
"""

import json
import math
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topicmill import storage
from topicmill.llm import perfect_hash
from topicmill.llm.batches import from_bytes, mix64, iter_batch_slices
from topicmill.llm.frames import SHUFFLE_CLEANUP_CONF
from topicmill.llm.perfect_hash import PILOT_TYPE
from topicmill.llm.tokens import ID_TYPE, SLICE_BYTES, SharedTokenizer
from topicmill.operators.ranking import order_by_id, with_preceding_aggregate
from topicmill.session import default_settings

SHARD_BYTES = 1 << 30
KEYS_PER_PART = 1 << 16

# A shard's id is its first doc_id. Offsets are in tokens, not bytes.
RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

_SETTINGS_FILE = "_store.json"
_IDS_PER_READ = 1 << 22
_SPARK_HASH_SEED = 42
_TABLE_SCHEMAS = {
    "documents": "doc_id long, shard long, file string, offset long, n_tokens long",
    "shards": "shard long, file string, n_tokens long, start long",
    "parts": "part long, file string, n_keys long",
}


def _create_file(root: str, name: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(posixpath.join(root, name))
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def _open(root: str, name: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(posixpath.join(root, name))
    return filesystem.open_input_file(path)


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, count: int, start: int, byte_offset: int = 0
) -> np.ndarray:
    content = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(content, dtype, count)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    """Hash keys bijectively, so a missing key is never mistaken for the key stored in its slot."""
    return mix64(~keys)


def _with_partition_id(keys: DataFrame, n_partitions: int) -> DataFrame:
    return keys.withColumn(
        "part", F.shiftrightunsigned(F.xxhash64("doc_id"), 1) % n_partitions
    )


def _get_partition_id(doc_id: int, n_partitions: int) -> int:
    return (
        xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED)
        >> 1
    ) % n_partitions


def _write_shards(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    root: str,
    id_type: np.dtype,
    shard_bytes: int,
) -> DataFrame:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = last_key = None
        with ExitStack() as stack:
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_batch_slices(batch["text"], SLICE_BYTES)
            ):
                keys = rows["doc_id"].to_numpy()
                if file is None or file.tell() >= shard_bytes and keys[0] != last_key:
                    stack.close()
                    shard, name = keys[0], f"ids/{keys[0]:020d}-{uuid.uuid4().hex}.ids"
                    file = stack.enter_context(_create_file(root, name))
                ids, bounds = tokenizer.encode(rows["text"], end_id)
                offsets, last_key = (
                    file.tell() // id_type.itemsize + bounds[:-1],
                    keys[-1],
                )
                file.write(ids.astype(id_type).tobytes())
                locations = {
                    "shard": np.full(len(keys), shard),
                    "file": pa.repeat(name, len(keys)),
                    "offset": offsets,
                }
                yield pa.record_batch(
                    {"doc_id": keys, **locations, "n_tokens": np.diff(bounds)}
                )

    valid_docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sorted_docs = valid_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_docs.mapInArrow(write_partition, _TABLE_SCHEMAS["documents"])


def _write_index(documents: DataFrame, root: str, n_partitions: int) -> DataFrame:
    def write_partition(entries: pa.Table) -> pa.Table:
        keys = entries["doc_id"].to_numpy().view(np.uint64)
        pilots = perfect_hash.find_pilots(keys)
        slots = perfect_hash.hash_to_slots(
            keys, pilots[perfect_hash.hash_to_buckets(keys, len(keys))], len(keys)
        )
        records = np.empty(len(keys), RECORD_DTYPE)
        records["fingerprint"][slots] = _fingerprints(keys)
        for field in RECORD_DTYPE.names[1:]:
            records[field][slots] = entries[field].to_numpy()
        partition_id = entries["part"][0].as_py()
        name = f"index/{partition_id:010d}-{uuid.uuid4().hex}.mph"
        with _create_file(root, name) as file:
            file.write(pilots.tobytes() + records.tobytes())
        return pa.table({"part": [partition_id], "file": [name], "n_keys": [len(keys)]})

    first_occurrences = documents.groupBy("doc_id").agg(
        F.min("shard").alias("shard"),
        F.min("offset").alias("offset"),
        F.min_by("n_tokens", "offset").alias("n_tokens"),
    )
    return (
        _with_partition_id(first_occurrences, n_partitions)
        .groupBy("part")
        .applyInArrow(write_partition, _TABLE_SCHEMAS["parts"])
    )


def write_token_store(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    path: str,
    shard_bytes: int = SHARD_BYTES,
    keys_per_part: int = KEYS_PER_PART,
) -> "TokenStore":
    """Write each document's token ids and ``end_id`` to a new store. An existing complete store is never overwritten.

    Null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` cannot be looked up and are
    dropped. Rows with a duplicate ``doc_id`` are all written, ordered by text, and the index points to the first.
    Other columns are ignored. A task rolls over to a new shard after writing ``shard_bytes``; long texts are
    never truncated or split across shards. Empty input produces a store with no keys.
    """
    spark = docs.sparkSession
    if storage.exists(spark, posixpath.join(path, _SETTINGS_FILE)):
        raise FileExistsError(f"{path} is a token store already")
    root = storage.to_qualified_uri(spark, path)
    id_type = (
        np.dtype("<u2") if max(tokenizer.greatest_id, end_id) < 1 << 16 else ID_TYPE
    )

    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        locations = _write_shards(docs, tokenizer, end_id, root, id_type, shard_bytes)
        documents = storage.write_table(locations, posixpath.join(path, "documents"))
    sizes = documents.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n_tokens"))
    shards = with_preceding_aggregate(
        sizes, [], order_by_id("shard"), "sum", "n_tokens"
    ).withColumnRenamed("earlier_sum", "start")
    storage.write_table(shards, posixpath.join(path, "shards"))
    n_partitions = max(1, math.ceil(documents.count() / keys_per_part))
    storage.write_table(
        _write_index(documents, root, n_partitions), posixpath.join(path, "parts")
    )

    settings = {
        "tokenizer": tokenizer.version,
        "end_id": end_id,
        "id_type": id_type.str,
        "parts": n_partitions,
    }
    storage.create_file(
        spark, posixpath.join(path, _SETTINGS_FILE), json.dumps(settings).encode()
    )
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a complete token store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._root = storage.to_qualified_uri(spark, path)
        self.settings = json.loads(
            storage.read_file(spark, posixpath.join(path, _SETTINGS_FILE))
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            posixpath.join(self._path, name)
        )

    def keys(self) -> DataFrame:
        """Return every ``doc_id`` that was written."""
        return self._table("documents").select("doc_id")

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return the ``shard``, ``offset`` and ``n_tokens`` of each distinct ``doc_id`` found in the index."""
        root = self._root

        def probe_index(requested: pa.Table, partition: pa.Table) -> pa.Table:
            doc_ids, records = requested["doc_id"].to_numpy(), np.empty(0, RECORD_DTYPE)
            found = np.zeros(len(doc_ids), bool)
            if len(doc_ids) and partition.num_rows:
                n_keys = partition["n_keys"][0].as_py()
                hash_keys = doc_ids.view(np.uint64)
                with _open(root, partition["file"][0].as_py()) as file:
                    pilots = _read_array(
                        file, PILOT_TYPE, perfect_hash.bucket_count(n_keys), 0
                    )
                    records = _read_array(file, RECORD_DTYPE, n_keys, 0, pilots.nbytes)
                records = records[
                    perfect_hash.hash_to_slots(
                        hash_keys,
                        pilots[perfect_hash.hash_to_buckets(hash_keys, n_keys)],
                        n_keys,
                    )
                ]
                found = records["fingerprint"] == _fingerprints(hash_keys)
                records = records[found]
            return pa.table(
                {
                    "doc_id": doc_ids[found],
                    **{field: records[field] for field in RECORD_DTYPE.names[1:]},
                }
            )

        requested = _with_partition_id(
            keys.select(F.col("doc_id").cast("long")).dropna().distinct(),
            self.settings["parts"],
        )
        cogrouped = requested.groupBy("part").cogroup(
            self._table("parts").groupBy("part")
        )
        return cogrouped.applyInArrow(
            probe_index, "doc_id long, shard long, offset long, n_tokens long"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the global ``start`` offset, ``n_tokens`` and ``ids`` of each distinct ``doc_id`` found in the store.

        ``ids`` is binary with 32 bits per id, regardless of the stored width. Adjacent reads are coalesced.
        """
        root = self._root
        id_type = np.dtype(self.settings["id_type"])

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard, offset, n_tokens = (
                    batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
                )
                is_boundary = (
                    (np.diff(shard) != 0)
                    | (np.diff(offset) != n_tokens[:-1])
                    | (np.diff(offset // _IDS_PER_READ) != 0)
                )
                for rows in np.split(
                    np.arange(len(batch)), np.flatnonzero(is_boundary) + 1
                ):
                    bounds = np.append(0, np.cumsum(n_tokens[rows]))
                    with _open(root, batch["file"][rows[0]].as_py()) as file:
                        ids = _read_array(
                            file, id_type, bounds[-1], offset[rows[0]]
                        ).astype(ID_TYPE)
                    metadata = batch.select(["doc_id", "start", "n_tokens"]).take(rows)
                    yield metadata.append_column("ids", from_bytes(ids, bounds))

        return (
            self.locate(keys)
            .join(self._table("shards").drop("n_tokens").hint("merge"), "shard")
            .withColumn("start", F.col("start") + F.col("offset"))
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_partition, "doc_id long, start long, n_tokens long, ids binary"
            )
        )

    @cached_property
    def _files(self) -> tuple[dict, dict]:
        """Manifests of the index partitions and shards, with one entry per file."""
        partitions = {
            row.part: (row.file, row.n_keys)
            for row in self._table("parts").toLocalIterator()
        }
        return partitions, {
            row.shard: row.file for row in self._table("shards").toLocalIterator()
        }

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or ``None``. Takes three reads at any store size: pilot, record and ids."""
        partitions, shards = self._files
        partition_id = _get_partition_id(doc_id, self.settings["parts"])
        if partition_id not in partitions:
            return None
        (name, n_keys), key = partitions[partition_id], np.array(
            [doc_id], np.int64
        ).view(np.uint64)
        with _open(self._root, name) as file:
            slot = perfect_hash.hash_to_slots(
                key,
                _read_array(
                    file, PILOT_TYPE, 1, perfect_hash.hash_to_buckets(key, n_keys)[0]
                ),
                n_keys,
            )
            (record,) = _read_array(
                file,
                RECORD_DTYPE,
                1,
                slot[0],
                perfect_hash.bucket_count(n_keys) * PILOT_TYPE.itemsize,
            )
        if record["fingerprint"] != _fingerprints(key)[0]:
            return None
        with _open(self._root, shards[record["shard"]]) as file:
            return _read_array(
                file,
                np.dtype(self.settings["id_type"]),
                record["n_tokens"],
                record["offset"],
            )
