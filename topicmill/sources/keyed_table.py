"""A Parquet table with one row per key, stored as versioned snapshots.

An upsert is a regular Spark job: it unions the latest snapshot with the new rows, aggregates by key and writes the next
snapshot. A snapshot is committed once Spark writes its ``_SUCCESS`` marker. Nothing is renamed or rewritten, so
updates are atomic, even on an object store. The caller is responsible for expiring old snapshots.
"""

import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill import storage


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table at ``path`` that supports upserts by key.

    Upserts are last-write-wins unless ``combine`` is set. ``combine`` must aggregate to one row per key and be
    commutative and associative, so the result does not depend on row order or batching.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether any snapshot has been committed."""
        return self.holds(0)

    def holds(self, version: int) -> bool:
        """Return whether ``version`` or a later one has been committed."""
        return version <= self._last_snapshot()[0]

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        _, path = self._last_snapshot()
        return self.spark.read.schema(self.schema).parquet(*[path] if path else [])

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``rows``, written as ``version`` (by default, the next version)."""
        version = self._last_snapshot()[0] + 1 if version is None else version
        path = posixpath.join(self.path, f"{version:012d}-{uuid.uuid4().hex}")
        rows.write.options(**storage.MARK_SUCCESS).parquet(path)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or update rows. Without ``combine``, ``rows`` must contain at most one row per key.

        Streaming jobs pass their batch ID as ``version``; versions that are already committed are skipped.
        """
        if version is not None and self.holds(version):
            return
        if self.combine:
            rows = self.combine(self.read().unionByName(rows))
        elif self.exists():
            union_df = (
                self.read()
                .withColumn("is_new", F.lit(False))
                .unionByName(rows.withColumn("is_new", F.lit(True)))
            )
            rows = (
                union_df.groupBy(*self.key)
                .agg(F.max_by(F.struct(rows.columns), "is_new").alias("row"))
                .select("row.*")
            )
        self.replace(rows, version)

    def _last_snapshot(self) -> tuple[int, str | None]:
        for name in reversed(storage.list_names(self.spark, self.path)):
            if storage.exists(self.spark, posixpath.join(self.path, name, "_SUCCESS")):
                return int(name.partition("-")[0]), posixpath.join(self.path, name)
        return -1, None
