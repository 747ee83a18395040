"""Salted joins for skewed join keys, using only built-in Spark functions.

Keys are hashed into a few buckets per shuffle partition, and the rows in each bucket are counted. Rows in a skewed
bucket are spread across several salts, and the lookup rows in that bucket are replicated for each salt. The result
matches a plain join, whether or not adaptive query execution is enabled and able to split that join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.columns import unique_column_name

# Each salt holds half an average partition, or eight average buckets, so the lookup side grows by at most an eighth.
_BUCKETS_PER_PARTITION = 16
_BUCKETS_PER_SALT = 8
_SMALL_ROW_COUNT = 64


def _hash_bucket(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


@dataclass(frozen=True)
class KeyLoad:
    """Join key distribution: total ``rows``, hash bucket count (``lanes``) and ``salts`` per skewed bucket."""

    rows: int
    lanes: int
    salts: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyLoad":
        """Measure key skew in one pass. Collects one count per bucket, regardless of key cardinality."""
        n_buckets = _BUCKETS_PER_PARTITION * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sizes = dict(df.groupBy(_hash_bucket(key, n_buckets)).count().collect())
        n_rows = sum(sizes.values())
        rows_per_salt = max(n_rows * _BUCKETS_PER_SALT / n_buckets, _SMALL_ROW_COUNT)
        return cls(
            n_rows,
            n_buckets,
            {
                bucket: math.ceil(size / rows_per_salt)
                for bucket, size in sizes.items()
                if size > rows_per_salt
            },
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        key: str,
        by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted ``df.join(lookup, key, how)``, inner or left, for a ``lookup`` with few rows per key.

        ``by`` distinguishes rows that share a key. The salt is hashed from it, so task retries are deterministic.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a salted join is inner or left, not {how}")
        if df.select(key).dtypes != lookup.select(key).dtypes:
            raise TypeError(
                f"{key} must have the same type on both sides, or equal keys would hash apart"
            )
        if not self.salts:
            return df.join(lookup, key, how)
        salts_by_bucket = F.map_from_arrays(
            F.lit(list(self.salts)), F.lit(list(self.salts.values()))
        )
        n_salts = F.coalesce(
            F.try_element_at(salts_by_bucket, _hash_bucket(key, self.lanes)), F.lit(1)
        )
        salt_col = unique_column_name(df.join(lookup, key), "salt")
        salted = df.withColumn(
            salt_col, F.when(n_salts > 1, F.pmod(F.hash(by), n_salts)).otherwise(0)
        )
        replicated_lookup = lookup.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated_lookup, [key, salt_col], how).drop(salt_col)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, by: Column | str, how: str = "inner"
) -> DataFrame:
    """Measure key skew in ``df`` and run ``KeyLoad.join``. ``df`` is read twice, so it should be materialized."""
    return KeyLoad.of(df, key).join(df, lookup, key, by, how)
