"""SimHash near-duplicate detection: documents are linked when their fingerprints have a small Hamming distance.

Fingerprints are split into blocks. Two that differ in at most d bits agree in all but d blocks, so they share
the bucket keyed on those blocks (Manku, Jain and Das Sarma, 2007), where their distance is verified.
The same holds within a bucket, so oversized buckets are split recursively on the bits that vary among their members.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from topicmill.llm.components import connected_components
from topicmill.llm.frames import document_key, stored
from topicmill.llm.key_filter import deduplicate_by_key
from topicmill.llm.skew import salted_join
from topicmill.operators.tasks import repartition_if_needed

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 1024

_FINGERPRINT_BITS = 64
_EXPECTED_BUCKET_SIZE = 256
_MAX_PARTS = 32
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits that are set in over half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted.
    A text shorter than ``shingle_words`` is one shingle; null or blank text has fingerprint 0.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return F.arrow_udf(simhash, "long")(text)


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    Larger inputs use more, smaller blocks. Each mask then keeps more bits, so collisions between unrelated
    fingerprints do not increase. The number of blocks does not affect which matches are found.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    for n_blocks in range(max_distance + 1, _FINGERPRINT_BITS + 1):
        if (
            n_fingerprints
            >> (_FINGERPRINT_BITS * (n_blocks - max_distance) // n_blocks)
            <= _EXPECTED_BUCKET_SIZE
        ):
            break
    blocks = [
        (1 << _FINGERPRINT_BITS * (i + 1) // n_blocks)
        - (1 << _FINGERPRINT_BITS * i // n_blocks)
        for i in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(members: DataFrame) -> DataFrame:
    """Explode ``masks`` and assign each row a sub-bucket from its ``bucket``, mask and masked ``fingerprint``."""
    exploded = members.withColumn("mask", F.explode("masks"))
    return exploded.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
    )


def _split_into_block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits round-robin across ``n_blocks`` masks."""
    all_bits = F.expr(
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), place -> shiftleft(1L, place))"
    )
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block_index: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block_index)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask)


def _salt_and_pair_buckets(members: DataFrame) -> DataFrame:
    """Salt each bucket into ``parts`` groups and collect a ``members`` list for every pair of groups."""
    return (
        members.withColumn("part", F.expr("pmod(xxhash64(fingerprint), parts)"))
        .withColumn(
            "other", F.expr("explode(array_remove(sequence(0L, parts - 1), part))")
        )
        .groupBy("bucket", F.least("part", "other"), F.greatest("part", "other"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .select("members")
    )


def candidate_tiles(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``members`` lists of up to about twice ``tile_size`` that cover every pair within ``max_distance``.

    Splitting a bucket of n distinct fingerprints on b blocks replicates each b times, into buckets that are smaller
    by a factor of about the b-th root of n or more. This saves comparisons once n exceeds b^b.
    """
    masks = block_masks(fingerprints.count(), max_distance)
    n_blocks = max_distance + 1
    is_oversized = F.col("size") > max(
        _MAX_PARTS * tile_size, float(n_blocks) ** n_blocks
    )
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    initial_columns = {"bucket": F.lit(0), "masks": F.lit(masks).cast("array<long>")}
    pending = fingerprints.select("fingerprint").withColumns(initial_columns)
    tiles = []
    while True:
        members = _assign_buckets(pending)
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits
        )
        large_buckets = stored(
            bucket_stats.filter(F.col("size") > 2 * tile_size).select(
                "bucket",
                F.ceil(F.col("size") / tile_size).alias("parts"),
                F.when(
                    is_oversized, _split_into_block_masks(F.col("varying"), n_blocks)
                ).alias("masks"),
            )
        )
        if large_buckets.isEmpty():
            return reduce(
                DataFrame.union,
                tiles,
                _salt_and_pair_buckets(members.withColumn("parts", F.expr("2L"))),
            )
        joined = stored(
            salted_join(
                members, large_buckets, "bucket", by="fingerprint", how="left"
            ).fillna({"parts": 2})
        )
        tiles.append(_salt_and_pair_buckets(joined.filter("masks IS NULL")))
        pending = joined.filter("masks IS NOT NULL")
        if pending.isEmpty():
            return reduce(DataFrame.union, tiles)


def _spanning_edges(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Return at most one edge per member, giving the same components as all pairs within ``max_distance``."""
    bits = members.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    roots = np.arange(len(members))
    unvisited = np.count_nonzero(adjacency, axis=1) > 1
    while unvisited.any():
        root = unvisited.argmax()
        frontier = adjacency[root]
        while frontier.any():
            roots[frontier] = root
            unvisited &= ~frontier
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return np.stack([members, members[roots]])[:, members != members[roots]]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the components of distinct fingerprints linked within ``max_distance``."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = np.hstack(
                [
                    _spanning_edges(np.sort(tile.values), max_distance)
                    for tile in batch["members"]
                ]
            )
            yield pa.record_batch({"a": a, "b": b})

    return candidate_tiles(fingerprints, max_distance, tile_size).mapInArrow(
        verify_candidates, "a long, b long"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key`` and ``fingerprint``, and the ``first`` key of each fingerprint's group."""
    fingerprints = stored(
        repartition_if_needed(docs.select("doc_id", "text")).select(
            document_key().alias("key"),
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct = stored(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        link_fingerprints(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    linked = stored(distinct.join(roots, "fingerprint"))
    canonical_keys = stored(linked.groupBy("root").agg(F.min("first").alias("leading")))
    groups = distinct.join(
        salted_join(linked.drop("first"), canonical_keys, "root", by="fingerprint"),
        "fingerprint",
        "left",
    )
    return fingerprints, stored(
        groups.selectExpr("fingerprint", "coalesce(leading, first).key AS first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ``doc_id`` in its component).

    Fingerprints are deduplicated before comparison, and pairs are never materialized as rows. Null and blank texts
    have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null ``doc_id`` are also
    matched normally; a group of only such rows has a null ``component_id``. Other columns are ignored.
    Long texts are not truncated, and empty input returns no rows.
    """
    fingerprints, groups = _cluster_documents(docs, shingle_words, max_distance)
    grouped = salted_join(fingerprints, groups, "fingerprint", by="key")
    return grouped.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, unchanged: one with the smallest ``doc_id``.

    Rows to drop are chosen by key alone. Only dropped or duplicated texts, plus a few others, are shuffled.
    """
    fingerprints, groups = _cluster_documents(docs, shingle_words, max_distance)
    return deduplicate_by_key(docs, fingerprints, groups.selectExpr("first AS key"))
