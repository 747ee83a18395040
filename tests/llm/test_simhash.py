import math
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows, table
from tests.support.frames import frame
from topicmill.llm import key_filter, queries, simhash
from topicmill.llm.components import connected_components


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def test_simhash_groups_matches_brute_force(spark, corpus_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in table(corpus_dir, "documents")
    }
    groups = reference_connected_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]
    assert len(groups) < len(fingerprints)
    assert_rows_equal(queries.simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "fingerprints, masks", [(0, 5), (10**6, 5), (10**8, 15), (10**10, 35), (10**12, 70)]
)
def test_block_masks_tolerate_any_four_bit_difference(fingerprints, masks):
    rng = random.Random(1)
    actual_masks = simhash.block_masks(fingerprints, 4)
    assert len(actual_masks) == masks
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in actual_masks)


@pytest.mark.parametrize("tile_size", [8, simhash.TILE_SIZE])
def test_skewed_bucket_preserves_connected_components(spark, tile_size):
    rng = random.Random(2)
    fingerprints = {rng.getrandbits(24) << rng.choice([0, 39]) for _ in range(900)}
    edges_df = simhash.link_fingerprints(
        frame(spark, "fingerprint bigint", zip(fingerprints)), 4, tile_size
    ).distinct()
    expected = reference_connected_components(
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4
    )
    assert (
        reference_connected_components(edges_df.collect()) == expected
        and len(expected) > 20
    )


def test_oversized_bucket_is_split_without_losing_near_duplicate_pairs(spark):
    rng = random.Random(3)
    # All fingerprints match on two of the three blocks, and some have the sign bit set.
    fingerprints = {(rng.getrandbits(15) - 2**14) << 49 for _ in range(2_500)}
    tiles = simhash.candidate_tiles(
        frame(spark, "fingerprint bigint", zip(fingerprints)), 2, tile_size=2
    ).collect()
    candidate_pairs = [
        pair for (members,) in tiles for pair in combinations(sorted(members), 2)
    ]
    expected_pairs = {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    }
    assert len(expected_pairs) > len(fingerprints) and expected_pairs <= set(
        candidate_pairs
    )
    assert len(candidate_pairs) < math.comb(len(fingerprints), 2) / 5


def test_connected_components_on_chain_star_and_pair(spark):
    edges = [
        *zip(range(120), range(1, 121)),
        *((-1, leaf) for leaf in range(200, 400)),
        (500, 501),
        (501, 500),
    ]
    nodes_by_root = defaultdict(set)
    for node, root in connected_components(
        frame(spark, "a long, b long", [*edges, (9, None), (700, 700)])
    ).collect():
        nodes_by_root[root].add(node)
    assert set(
        map(frozenset, nodes_by_root.values())
    ) == reference_connected_components(edges)
    assert all(root in nodes for root, nodes in nodes_by_root.items())


@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(key_filter, "_MAX_FILTER_BYTES", filter_bytes)
    long_text = generate_text(1, 3_000)
    short_text = generate_text(2, 50)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (9, long_text.upper()),
        (4, short_text),
        (4, short_text),
        (None, short_text),
        (4, "same id"),
    ]
    rows += [(7, None), (8, ""), (None, "without an id")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key", "fingerprint", "first"
    )
    expected_rows = [
        (3, f"{long_text} more"),
        (4, short_text),
        (4, "same id"),
        (7, None),
        (None, "without an id"),
    ]
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df),
        [(*row, *["theirs"] * 4) for row in expected_rows],
    )
    expected_groups = [
        (5, 3),
        (3, 3),
        (9, 3),
        (4, 4),
        (4, 4),
        (None, 4),
        (4, 4),
        (7, 7),
        (8, 7),
        (None, None),
    ]
    assert_rows_equal(
        simhash.near_duplicate_groups(docs_df).drop("fingerprint"), expected_groups
    )


def test_deduplication_keeps_documents_without_near_duplicates(spark):
    rows = [(seed, generate_text(seed, 60)) for seed in range(20)]
    assert_rows_equal(simhash.drop_near_duplicates(documents(spark, rows)), rows)


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert collect_rows(queries.simhash_groups(spark, empty_corpus_dir)) == []
