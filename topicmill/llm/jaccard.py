"""Exact Jaccard self-join on word shingles using vertical partitioning (Rong, Lin, Silva, Wang, Lu and Du, 2017).

The global shingle ordering is partitioned into fragments, which splits each set into segments. A pair's overlap is
counted per fragment and then summed, so no task needs two complete sets. Every edge is verified this way.

Candidate pairs are pruned with filters that produce no false negatives:

1. Identical sets are deduplicated, and a set that shares none of its largest segments cannot have a match.
2. Matching sets share a probe, one of the few rarest shingles of each (prefix filter). Sets are bucketed by probe.
3. Each set is first compared with the pivot of its largest bucket, which connects near-duplicates with one pair each.
4. Only sets outside a bucket's largest component then search the bucket, tile by tile, for sets in other
   components that pass the positional and bitmap filters. The top candidates are verified first, and more in later
   rounds, until each is connected or rejected. Pairs within a component are therefore never enumerated.

``similar_pairs`` instead returns every edge between distinct sets. Two sets with the same previous probe already
share an earlier bucket, so it groups by previous probe rather than by component and runs a single round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.kernels.arrays import list_sizes
from topicmill.llm.batches import from_bytes, concat_ranges, to_bytes
from topicmill.llm.components import connected_components
from topicmill.llm.frames import document_key, stored
from topicmill.llm.key_filter import deduplicate_by_key, may_be_among
from topicmill.llm.shingles import iter_shingle_sets
from topicmill.llm.skew import KeyLoad, salted_join
from topicmill.operators.tasks import repartition_if_needed

_BITMAP_BITS = 1024
_INITIAL_CANDIDATE_LIMIT = 8
_CANDIDATE_LIMIT_GROWTH = 16
_PAIRS_PER_BATCH = 1 << 16
_DUPLICATE_AGGREGATES = "min(key.doc_id) AS first_id", "count(*) AS n_rows"


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. Documents match if their shingle sets have a Jaccard similarity of at least ``min_percent``.

    ``fragments`` and ``tile_size`` (the number of sets per side of a tile) do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    fragments: int = 8
    tile_size: int = 2048

    def __post_init__(self):
        if (
            min(self.shingle_words, self.fragments, self.tile_size) < 1
            or not 1 <= self.min_percent <= 100
        ):
            raise ValueError(
                "all settings must be positive, and the percentage at most 100"
            )


def _compute_signatures(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's ``key``, a unique ``row`` ID, and its shingle set's ``size``, ``digest`` and signatures."""
    shingle_words = settings.shingle_words
    threshold = Fraction(settings.min_percent, 100)

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, sets in iter_shingle_sets(batches, shingle_words):
            columns = (
                rows["key"],
                sets.sizes,
                sets.digests(),
                *sets.signatures(threshold),
            )
            yield pa.record_batch(
                list(columns), ["key", "size", "digest", "signatures", "needed"]
            )

    texts = repartition_if_needed(docs.select(document_key().alias("key"), "text"))
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, size long, digest binary, signatures array<long>, needed long"
    )
    return stored(
        texts.mapInArrow(compute_batch_signatures, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )


def _find_candidate_sets(
    docs: DataFrame, signatures: DataFrame, distinct_sets: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``node``, ``size`` and ``shingles`` of the distinct sets that pass the signature filter."""
    unique_signature_counts = (
        signatures.withColumn("set", F.xxhash64("digest"))
        .select("row", "set", F.explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(F.min("row").alias("node"), F.expr("min(set) = max(set) AS in_one_set"))
        .filter("in_one_set")
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    candidate_sets = (
        distinct_sets.filter("size > 0")
        .join(unique_signature_counts, "node", "left")
        .filter("coalesce(own, 0) < needed")
    )
    keys = stored(candidate_sets.select("key", "node"))
    prefiltered_docs = docs.select(document_key().alias("key"), "text").filter(
        may_be_among(F.col("key"), keys)
    )
    texts = (
        prefiltered_docs.join(keys, "key")
        .dropDuplicates(["key"])
        .select("node", "text")
    )

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in iter_shingle_sets(batches, shingle_words):
            yield pa.record_batch(
                {"node": rows["node"], "size": sets.sizes, "shingles": sets.lists()}
            )

    return stored(
        texts.mapInArrow(extract_shingles, "node long, size long, shingles array<long>")
    )


def _build_profiles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's ``node``, ``size``, ``shared`` shingles (rarest first), parity ``bitmap`` and ``n_probes``.

    Shingles unique to one set contribute to no overlap and are treated as rarer than any shared shingle.
    """

    def add_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch["shared"].flatten().to_numpy().view(np.uint64)
            counts = list_sizes(batch["shared"])
            bitmaps = np.zeros((len(batch), _BITMAP_BITS // 64), np.uint64)
            word_indices = (
                np.repeat(np.arange(len(batch)), counts),
                shingles % _BITMAP_BITS // 64,
            )
            np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << shingles % 64)
            yield batch.append_column(
                "bitmap",
                from_bytes(bitmaps, np.arange(len(batch) + 1) * bitmaps.shape[1]),
            )

    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = stored(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    sorted_shingles = F.expr(
        "sort_array(collect_list(struct(holders, shingle))).shingle AS shared"
    )
    shared_shingles = (
        salted_join(postings, frequencies, "shingle", by="node")
        .groupBy("node", "size")
        .agg(sorted_shingles)
    )
    n_probes = F.expr(f"int(size(shared) - ({min_percent} * size + 99) div 100 + 1)")
    sets_with_probes = shared_shingles.withColumn("n_probes", n_probes).filter(
        "n_probes > 0"
    )
    return stored(
        sets_with_probes.mapInArrow(
            add_bitmaps,
            "node long, size long, shared array<long>, n_probes int, bitmap binary",
        )
    )


def _build_prefix_index(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per set and ``probe``, with the ``previous`` probe (the node ID for a set's first probe).

    ``reach`` is the maximum size of a matching set that shares no shingle rarer than this probe.
    """
    probes = "posexplode(slice(shared, 1, n_probes)) AS (place, probe)"
    postings = profiles.selectExpr("*", "size(shared) AS n_shared", probes)
    previous_probe = "coalesce(get(shared, place - 1), node) AS previous"
    max_match_size = (
        f"({100 + min_percent}L * (n_shared - place)) div {min_percent} - size AS reach"
    )
    return postings.selectExpr(
        "probe",
        "node",
        "size",
        "size - n_shared AS n_own",
        max_match_size,
        "bitmap",
        previous_probe,
    )


def count_overlaps(pairs: DataFrame, sets: DataFrame, fragments: int) -> DataFrame:
    """Add the intersection size ``overlap`` and the combined size ``total`` to distinct pairs ``a``, ``b``.

    ``sets`` must have ``node``, ``size`` and ``shared`` columns. Each fragment of the global ordering is joined and
    counted separately. Sets that appear in many pairs are salted.
    """
    fragment_expr = (
        f"shiftrightunsigned(shiftrightunsigned(shingle, 32) * {fragments}, 32)"
    )
    segments_expr = f"transform(sequence(0, {fragments - 1}), number -> filter(shared, shingle -> {fragment_expr} = number))"
    paired_sets = sets.join(
        pairs.selectExpr("explode(array(a, b)) AS node").distinct(), "node", "left_semi"
    )
    segments = stored(
        paired_sets.selectExpr(
            "node", "size", f"posexplode({segments_expr}) AS (fragment, segment)"
        )
    )

    def build_join_key(node_col: str) -> Column:
        return F.struct(node_col, "fragment").cast("struct<node: long, fragment: int>")

    pair_fragments = pairs.withColumn(
        "fragment", F.explode(F.sequence(F.lit(0), F.lit(fragments - 1)))
    )
    key_load = KeyLoad.of(
        pair_fragments.select(
            F.explode(F.array(build_join_key("a"), build_join_key("b"))).alias("place")
        ),
        "place",
    )
    for side, other_side in ("ab", "ba"):
        side_segments = segments.select(build_join_key("node"), "size", "segment").toDF(
            "place", f"size_{side}", f"segment_{side}"
        )
        pair_fragments = key_load.join(
            pair_fragments.withColumn("place", build_join_key(side)),
            side_segments,
            "place",
            by=other_side,
        )
    return pair_fragments.groupBy(pairs.columns).agg(
        F.sum(F.size(F.array_intersect("segment_a", "segment_b"))).alias("overlap"),
        F.max(F.col("size_a") + F.col("size_b")).alias("total"),
    )


def _top_candidates_in_tiles(
    tiles: pa.RecordBatch, min_percent: int, limit: float
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``limit`` candidates that pass the filters per query and tile, best first. Tiles must be complete."""
    columns = "node", "size", "reach", "n_own", "root", "asks", "opens"
    node, size, max_match_size, n_unshared, root, is_query, is_tile_start = (
        np.asarray(tiles[name]) for name in columns
    )
    bitmaps = to_bytes(tiles["bitmap"])[0].view(np.uint64).reshape(len(tiles), -1)
    queries = np.flatnonzero(is_query)
    targets = np.flatnonzero(~is_query)
    tile_offset = is_tile_start.cumsum() << 40
    target_keys = tile_offset[targets] + size[targets]
    starts = np.searchsorted(
        target_keys, tile_offset[queries] + size[queries] * min_percent // 100
    )
    counts = np.maximum(
        np.searchsorted(
            target_keys, tile_offset[queries] + max_match_size[queries], side="right"
        )
        - starts,
        0,
    )
    for chunk in np.split(
        np.arange(len(queries)),
        np.flatnonzero(np.diff(counts.cumsum() // _PAIRS_PER_BATCH)) + 1,
    ):
        a = np.repeat(queries[chunk], counts[chunk])
        b = targets[concat_ranges(starts[chunk], counts[chunk])]
        slack = (
            (100 - min_percent) * (size[a] + size[b]) // (100 + min_percent)
            - n_unshared[a]
            - n_unshared[b]
        )
        is_candidate = (
            (slack >= 0) & (root[a] != root[b]) & (size[a] <= max_match_size[b])
        )
        a, b = a[is_candidate], b[is_candidate]
        # The Hamming distance between two bitmaps is a lower bound on the size of the symmetric difference.
        slack = slack[is_candidate] - np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        remaining = np.flatnonzero(slack >= 0)
        remaining = remaining[
            np.lexsort((node[b[remaining]], -slack[remaining], a[remaining]))
        ]
        top_k = remaining[
            np.arange(len(remaining)) - np.searchsorted(a[remaining], a[remaining])
            < limit
        ]
        a, b = a[top_k], b[top_k]
        yield pa.record_batch(
            {
                "a": node[a],
                "b": node[b],
                "root_a": root[a],
                "root_b": root[b],
                "spare": slack[top_k],
            }
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split, flagging each tile's first row in ``opens``."""
    pending = None
    for batch in filter(len, batches):
        rows = (
            batch
            if pending is None
            else pa.concat_batches([pending.drop_columns("opens"), batch])
        )
        keys = np.column_stack(
            [rows[name] for name in ("probe", "asking_part", "offered_part")]
        )
        is_tile_start = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        rows, last_tile_start = (
            rows.append_column("opens", pa.array(is_tile_start)),
            np.flatnonzero(is_tile_start)[-1],
        )
        pending = rows[last_tile_start:]
        if last_tile_start:
            yield rows[:last_tile_start]
    if pending is not None:
        yield pending


def _flag_query_members(members: DataFrame, key_load: KeyLoad) -> DataFrame:
    """Add the query flag ``asks``, true unless a member has the most frequent ``root`` in its bucket."""
    most_frequent_roots = (
        members.groupBy("probe", "root")
        .count()
        .groupBy("probe")
        .agg(F.expr("max_by(root, count) AS largest"))
    )
    return key_load.join(
        members, stored(most_frequent_roots), "probe", by="node"
    ).withColumn("asks", F.expr("root != largest"))


def _generate_candidates(
    members: DataFrame,
    key_load: KeyLoad,
    settings: JoinSettings,
    limit: float = math.inf,
) -> DataFrame:
    """For each query member ``a``, return up to ``limit`` candidates ``b`` per tile that have a different root."""
    min_percent = settings.min_percent
    tile_size = settings.tile_size
    tile_grids = members.groupBy("probe").agg(
        F.ceil(F.count_if("asks") / tile_size).alias("asking_parts"),
        F.ceil(F.count("*") / tile_size).alias("offered_parts"),
        F.max(F.when(F.col("asks"), F.col("reach"))).alias("asked_reach"),
        F.min(F.when(F.col("asks"), F.col("size"))).alias("asking_size"),
    )
    query_tiles = """transform(sequence(0L, offered_parts - 1), part ->
        struct(true AS asks, pmod(xxhash64(node), asking_parts) AS asking_part, part AS offered_part))"""
    target_tiles = """transform(sequence(0L, asking_parts - 1), part ->
        struct(false AS asks, part AS asking_part, pmod(xxhash64(node), offered_parts) AS offered_part))"""
    tile_assignments = f"if(asks, {query_tiles}, array()) || if(size <= asked_reach AND asking_size <= reach, {target_tiles}, array())"
    tile_keys = "probe", "asking_part", "offered_part"
    tiles = (
        key_load.join(
            members, stored(tile_grids.filter("asking_parts > 0")), "probe", by="node"
        )
        .selectExpr(
            "probe",
            "node",
            "size",
            "reach",
            "n_own",
            "root",
            "bitmap",
            f"inline({tile_assignments})",
        )
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "size")
    )

    def generate_partition_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from _top_candidates_in_tiles(batch, min_percent, limit)

    return tiles.mapInArrow(
        generate_partition_candidates,
        "a long, b long, root_a long, root_b long, spare long",
    )


def _select_top_candidates(
    members: DataFrame, key_load: KeyLoad, settings: JoinSettings, limit: int
) -> DataFrame:
    """Return the top ``limit`` candidates for each query across all its tiles, with their rank in ``place``."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("spare"), "b"))
    candidates = _generate_candidates(members, key_load, settings, limit).distinct()
    return stored(candidates.withColumn("place", rank).filter(F.col("place") <= limit))


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, settings: JoinSettings
) -> DataFrame:
    overlaps = count_overlaps(pairs, profiles, settings.fragments)
    return overlaps.filter(
        f"100 * overlap >= {settings.min_percent} * (total - overlap)"
    )


def _link_to_pivots(
    members: DataFrame, key_load: KeyLoad, profiles: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its pivot as ``root`` if they match. A pivot is its own root."""
    pivot = F.expr("max(struct(reach - size AS room, node)).node AS pivot")
    pivots = stored(
        members.groupBy("probe")
        .agg(pivot, F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    member_pivots = key_load.join(
        members.select("probe", "node"), pivots, "probe", by="node"
    )
    assignments = stored(
        member_pivots.groupBy(F.col("node").alias("a")).agg(
            F.expr("max(struct(crowd, pivot)).pivot AS b")
        )
    )
    non_pivots = stored(
        assignments.join(assignments.selectExpr("b AS a").distinct(), "a", "left_anti")
    )
    edges = _verify_pairs(non_pivots, profiles, settings)
    return stored(
        assignments.drop("b")
        .join(edges, "a", "left")
        .selectExpr("a AS node", "coalesce(b, a) AS root")
    )


def _find_components(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each ``node`` that may have a match, with the ``root`` of its connected component."""
    members = stored(
        _build_prefix_index(profiles, settings.min_percent).drop("previous")
    )
    key_load = KeyLoad.of(members, "probe")
    roots = _link_to_pivots(members, key_load, profiles, settings)
    flagged_members = _flag_query_members(members.join(roots, "node"), key_load)

    limit = _INITIAL_CANDIDATE_LIMIT
    checked_pairs = []
    while True:
        candidates = _select_top_candidates(
            stored(flagged_members), key_load, settings, limit
        )
        pairs = candidates.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b", "root_a", "root_b"
        )
        for previous_pairs in checked_pairs:
            pairs = pairs.join(previous_pairs, ["a", "b"], "left_anti")
        checked_pairs.append(stored(pairs.dropDuplicates(["a", "b"])))
        if not checked_pairs[-1].isEmpty():
            merged_roots = connected_components(
                _verify_pairs(checked_pairs[-1], profiles, settings).selectExpr(
                    "root_a a", "root_b b"
                )
            )
            remapped_roots = salted_join(
                roots,
                stored(merged_roots).toDF("root", "new_root"),
                "root",
                by="node",
                how="left",
            )
            roots = stored(
                remapped_roots.selectExpr("node", "coalesce(new_root, root) AS root")
            )
        pending_queries = candidates.filter(F.col("place") == limit).selectExpr(
            "a AS node", "true AS asks"
        )
        if pending_queries.isEmpty():
            return roots
        flagged_members = (
            members.join(roots, "node")
            .join(pending_queries, "node", "left")
            .fillna({"asks": False})
        )
        limit *= _CANDIDATE_LIMIT_GROWTH


def _find_all_edges(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return every matching pair of nodes ``a`` and ``b``, with their ``overlap`` and ``total`` size."""
    members = stored(
        _build_prefix_index(profiles, settings.min_percent).withColumnRenamed(
            "previous", "root"
        )
    )
    key_load = KeyLoad.of(members, "probe")
    candidates = _generate_candidates(
        stored(_flag_query_members(members, key_load)), key_load, settings
    )
    pairs = stored(
        candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    return stored(_verify_pairs(pairs, profiles, settings))


def _build_distinct_sets(
    docs: DataFrame,
    signatures: DataFrame,
    settings: JoinSettings,
    *duplicate_aggs: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets (with ``node`` and ``duplicate_aggs`` computed over their rows) and their profiles."""
    representative = F.expr("min(struct(row AS node, key, size, needed)) AS one")
    distinct_sets = stored(
        signatures.groupBy("digest")
        .agg(representative, *duplicate_aggs)
        .selectExpr("* EXCEPT (one)", "one.*")
    )
    candidate_sets = _find_candidate_sets(
        docs, signatures, distinct_sets, settings.shingle_words
    )
    return distinct_sets, _build_profiles(candidate_sets, settings.min_percent)


def similarity_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Texts are never truncated, and a text
    shorter than a shingle forms a single shingle. Shingles are compared by 64-bit hash. The ``min_percent``
    threshold is inclusive. ``component_id`` is the smallest ``doc_id`` in the row's connected component, including
    its own, and ``component_size`` is the number of rows in that component.

    Null and blank texts have no shingles and match nothing, not even each other. Duplicate rows are kept and match.
    Rows with a null ``doc_id`` match as usual; a component of only such rows has a null ``component_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    signatures = _compute_signatures(docs, settings)
    distinct_sets, profiles = _build_distinct_sets(
        docs, signatures, settings, *map(F.expr, _DUPLICATE_AGGREGATES)
    )
    roots = _find_components(profiles, settings)

    component_aggs = F.min("first_id").alias("component_id"), F.sum("n_rows").alias(
        "component_size"
    )
    components = stored(
        distinct_sets.join(roots, "node").groupBy("root").agg(*component_aggs)
    )
    set_components = distinct_sets.join(
        salted_join(roots, components, "root", by="node"), "node", "left"
    ).selectExpr(
        "digest",
        "coalesce(component_id, first_id) AS first_id",
        "coalesce(component_size, n_rows) AS n_rows",
    )
    return salted_join(
        signatures, stored(set_components), "digest", by="row"
    ).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "if(size > 0, first_id, key.doc_id) AS component_id",
        "if(size > 0, n_rows, 1) AS component_size",
    )


def drop_similar(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Keep exactly one unchanged row per ``similarity_groups`` component, by smallest ``doc_id`` with nulls last.

    Null and blank texts match nothing and are kept, but rows with the same ID and text are still deduplicated.
    Texts are never truncated. Other columns are preserved regardless of name, and empty input returns no rows.
    """
    signatures = _compute_signatures(docs, settings)
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_sets, profiles = _build_distinct_sets(
        docs, signatures, settings, F.min(sort_key).alias("first")
    )
    roots = _find_components(profiles, settings)
    groups = (
        distinct_sets.filter("size > 0")
        .join(roots, "node", "left")
        .groupBy(F.coalesce("root", "node"))
    )
    representative_keys = groups.agg(F.min("first").alias("first")).select("first.key")
    return deduplicate_by_key(
        docs,
        signatures,
        representative_keys.union(signatures.filter("size = 0").select("key")),
    )


class SimilarPairs(NamedTuple):
    """Full join result. Rows with identical shingles form one set, so duplicates are not expanded into pairs.

    ``pairs`` has ``set_a`` and ``set_b``, their smallest document IDs ``doc_a`` and ``doc_b`` (smaller first), and
    their ``overlap``, ``union_size`` and ``similarity``. ``members`` has each row's ``doc_id``, ``set_id``,
    ``n_shingles`` and ``n_links``, the number of other rows it matches, including its duplicates.
    """

    pairs: DataFrame
    members: DataFrame


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Return all matching pairs of distinct sets, for tasks that need more than components, such as threshold tuning.

    Texts of any length match as in ``similarity_groups``. Null and blank texts share a set but match nothing.
    Duplicate rows are kept. A set whose rows all have a null ``doc_id`` gets a null ID and comes first in its pairs.
    Other columns are ignored, and empty input returns no rows. Output size and cost are quadratic in the number of
    distinct near-duplicates of a text.
    """
    signatures = _compute_signatures(docs, settings)
    distinct_sets, profiles = _build_distinct_sets(
        docs, signatures, settings, *map(F.expr, _DUPLICATE_AGGREGATES)
    )
    edges = _find_all_edges(profiles, settings)
    sets = distinct_sets.withColumn("set_id", F.lower(F.hex("digest")))
    key_load = KeyLoad.of(edges.selectExpr("explode(array(a, b)) AS node"), "node")
    for side, other_side in ("ab", "ba"):
        side_sets = sets.selectExpr(
            f"node AS {side}", f"struct(first_id, set_id, n_rows) AS side_{side}"
        )
        edges = key_load.join(edges, side_sets, side, by=other_side)
    ordered_sides = "least(side_a, side_b) AS a", "greatest(side_a, side_b) AS b"
    edges = stored(
        edges.selectExpr(*ordered_sides, "overlap", "total - overlap AS union_size")
    )

    endpoints = edges.selectExpr(
        "inline(array(struct(a.set_id, b.n_rows), struct(b.set_id, a.n_rows)))"
    )
    neighbour_counts = endpoints.groupBy("set_id").agg(
        F.sum("n_rows").alias("n_partners")
    )
    match_counts = sets.join(neighbour_counts, "set_id", "left").selectExpr(
        "digest",
        "set_id",
        "if(size > 0, n_rows - 1 + coalesce(n_partners, 0), 0) AS n_links",
    )
    members = salted_join(signatures, stored(match_counts), "digest", by="row")
    id_columns = (
        "a.set_id AS set_a",
        "b.set_id AS set_b",
        "a.first_id AS doc_a",
        "b.first_id AS doc_b",
    )
    return SimilarPairs(
        edges.selectExpr(
            *id_columns, "overlap", "union_size", "overlap / union_size AS similarity"
        ),
        members.selectExpr("key.doc_id", "set_id", "size AS n_shingles", "n_links"),
    )
