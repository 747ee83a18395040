"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Totals are additive: an insert is a positive delta, a delete is a negative delta, and an update is both. A commit
reads only its own batch and the current totals, never the corpus, and batches can be applied in any order.
"""

import hashlib
import json
import posixpath
import uuid
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill import storage
from topicmill.llm.tokens import SharedTokenizer
from topicmill.operators.tasks import repartition_if_needed

GROUP_COLUMNS = ("source", "lang", "tokenizer")

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs long, n_tokens long"
)


def count_tokens(docs_df: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Replace ``text`` with the ``tokenizer`` version and ``n_tokens``, overwriting columns with those names.

    Null and empty texts have 0 tokens, and long texts are not truncated. Store the result: deleting or updating
    a document requires its previous count.
    """
    count_columns = {
        "tokenizer": F.lit(tokenizer.version),
        "n_tokens": tokenizer.count(F.col("text")),
    }
    return repartition_if_needed(docs_df).withColumns(count_columns).drop("text")


def _to_signed_deltas(counts_df: DataFrame, sign: int) -> DataFrame:
    group_keys = (F.col(name).cast("string") for name in GROUP_COLUMNS)
    measures = {"n_docs": F.lit(1), "n_tokens": F.zeroifnull("n_tokens")}
    return counts_df.select(
        *group_keys,
        *((sign * value.cast("long")).alias(name) for name, value in measures.items()),
    )


def to_insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents. Rows are not deduplicated, and null counts are treated as 0."""
    return _to_signed_deltas(counts_df, 1)


def to_delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents."""
    return _to_signed_deltas(counts_df, -1)


def to_update_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source, language or tokenizer has changed."""
    return to_delete_deltas(before_df).union(to_insert_deltas(after_df))


@dataclass(frozen=True)
class TokenTotals:
    """A table of token totals at ``path``, backed by a commit log.

    Each commit writes a new snapshot of the totals and publishes it by creating the next numbered file in
    ``commits``, which records the snapshot path and batch id. The previous commit's batch first gets a marker file
    in ``batches``. An interrupted commit has no effect, and no commit has to read or list the full history.
    """

    spark: SparkSession
    path: str

    def _commit_file(self, version: int) -> str:
        return posixpath.join(self.path, "commits", f"{version:012d}.json")

    def _receipt(self, batch_key: str) -> str:
        return posixpath.join(
            self.path, "batches", hashlib.sha256(batch_key.encode()).hexdigest()
        )

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version and its commit. Versions are consecutive from 1, which allows binary search."""

        def is_unused(version: int) -> bool:
            return not storage.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
        if not version:
            return 0, {"batch": None, "totals": None}
        return version, json.loads(
            storage.read_file(self.spark, self._commit_file(version))
        )

    def _totals_of(self, commit: dict) -> DataFrame:
        paths = (
            [posixpath.join(self.path, commit["totals"])] if commit["totals"] else []
        )
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per group, or an empty DataFrame before the first commit.

        A null source or language forms its own group. Groups whose totals are both 0 are dropped, and totals
        can be temporarily negative if a delete arrives before its insert.
        """
        return self._totals_of(self._latest()[1])

    def commit(self, deltas_df: DataFrame, batch_id: int | str) -> bool:
        """Apply the deltas idempotently. Return True if applied, or False if the batch was already committed.

        Empty batches are also recorded. This method can be passed to a stream's ``foreachBatch``.
        """
        batch_key = str(batch_id)
        while True:
            version, latest_commit = self._latest()
            if batch_key == latest_commit["batch"] or storage.exists(
                self.spark, self._receipt(batch_key)
            ):
                return False
            if version:
                storage.create_file(
                    self.spark,
                    self._receipt(latest_commit["batch"]),
                    latest_commit["batch"].encode(),
                )
            totals_df = (
                self._totals_of(latest_commit)
                .unionByName(deltas_df.select(*GROUP_COLUMNS, "n_docs", "n_tokens"))
                .groupBy(*GROUP_COLUMNS)
                .agg(
                    F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
                )
                .filter("n_docs != 0 OR n_tokens != 0")
            )
            commit = {"batch": batch_key, "totals": f"totals/{uuid.uuid4().hex}"}
            storage.write_table(totals_df, posixpath.join(self.path, commit["totals"]))
            # Optimistic concurrency: if another writer committed this version first, retry on top of its totals.
            if storage.create_file(
                self.spark, self._commit_file(version + 1), json.dumps(commit).encode()
            ):
                return True
