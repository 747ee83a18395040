import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    table,
)
from tests.support.frames import frame
from topicmill.llm import queries, search

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(query_rows, candidate_rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in candidate_rows
            if key != query_id
        ]
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), key) for score, key in scores
        )[:k]
        results += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(ranked, 1)
        ]
    return results


def test_nearest_vectors_matches_brute_force(spark, corpus_dir):
    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in table(corpus_dir, "embeddings")
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    expected = reference_top_k([row for row in vectors if row[0] % 50 == 0], vectors, 5)
    result_df = queries.nearest_vectors(spark, corpus_dir)
    assert_rows_equal(result_df, expected)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_rows_equal(
            result_df, connection.execute(queries.NEAREST_VECTORS_SQL).fetchall()
        )


@pytest.mark.parametrize("scale", [1, 10_001, 2**31 + 1])
def test_handles_ties_across_tiles_at_varying_scales(spark, scale):
    rows = list(
        enumerate((np.random.default_rng(1).integers(-3, 4, (400, 2)) * scale).tolist())
    )
    result_df = search.top_k(
        frame(spark, VECTORS_SCHEMA, rows[::9]),
        frame(spark, VECTORS_SCHEMA, rows),
        7,
        4,
        20,
        150,
    )
    assert not any(
        node in get_physical_plan(result_df) for node in ("Broadcast", "Cartesian")
    )
    assert_rows_equal(result_df, reference_top_k(rows[::9], rows, 7))


@pytest.mark.parametrize(("scale", "k"), [(1, 7), (2**31 + 1, 7), (1, 60)])
def test_score_thresholds_from_earlier_rounds_preserve_ties(spark, scale, k):
    rows = list(
        enumerate((np.random.default_rng(3).integers(-3, 4, (300, 2)) * scale).tolist())
    )
    result_df = search.top_k(
        frame(spark, VECTORS_SCHEMA, rows[::30]),
        frame(spark, VECTORS_SCHEMA, rows),
        k,
        4,
        candidate_block=1,
    )
    assert_rows_equal(result_df, reference_top_k(rows[::30], rows, k))


def make_clustered_vectors() -> tuple[np.ndarray, pa.Table]:
    rng = np.random.default_rng(2)
    points = rng.integers(-200, 200, (40, 16))[
        rng.integers(0, 40, 4_000)
    ] + rng.integers(-5, 5, (4_000, 16))
    distances = np.linalg.norm(points[:, None] - points[:32], axis=2).astype(np.float32)
    return points, pa.table(
        {
            "vec_id": np.arange(len(points)),
            "vector": list(points),
            "distances": list(distances),
        }
    )


def test_score_threshold_reduces_scoring_and_matches_in_later_block():
    _, rows = make_clustered_vectors()
    query_rows = rows[:20]
    later_block = search.Block.of(rows[3_900:])
    earlier_matches, _ = search.search_block(
        search.Block.of(query_rows), search.Block.of(rows[:3_900]), 5
    )
    thresholds = [score for _, _, score in earlier_matches[4::5]]
    baseline, n_scored_baseline = search.search_block(
        search.Block.of(query_rows), later_block, 5
    )
    matches, n_scored = search.search_block(
        search.Block.of(query_rows.append_column("floor", [thresholds])), later_block, 5
    )
    assert matches == [
        (query_id, key, score)
        for query_id, key, score in baseline
        if score >= thresholds[query_id]
    ]
    assert n_scored < n_scored_baseline / 4 and len(matches) < len(baseline) / 4


def test_pivots_prune_most_clustered_candidates():
    points, rows = make_clustered_vectors()
    matches, n_scored = search.search_block(
        search.Block.of(rows[:20]), search.Block.of(rows), 5
    )
    vectors = list(enumerate(points.tolist()))
    assert matches == [
        (query_id, key, score)
        for query_id, _, key, score in reference_top_k(vectors[:20], vectors, 5)
    ]
    assert n_scored < 0.2 * 20 * len(points)


@pytest.fixture
def shuffled(monkeypatch) -> list:
    """Capture the query and candidate DataFrames shuffled to tiles in each search round."""
    rounds, original_tiles = [], search._tiles

    def capture_tiles(*args):
        rounds.append(original_tiles(*args))
        return rounds[-1]

    monkeypatch.setattr(search, "_tiles", capture_tiles)
    return rounds


def test_clustered_queries_are_routed_to_few_blocks(spark, shuffled):
    rows = list(enumerate(make_clustered_vectors()[0].tolist()))
    result_df = search.top_k(
        frame(spark, VECTORS_SCHEMA, rows[:50]),
        frame(spark, VECTORS_SCHEMA, rows),
        5,
        candidate_block=100,
    )
    assert_rows_equal(result_df, reference_top_k(rows[:50], rows, 5))
    assert (
        sum(queries_df.count() for queries_df, _ in shuffled)
        < 0.2 * 50 * len(rows) / 100
    )


def test_unneeded_candidate_blocks_are_not_shuffled(spark, shuffled):
    rows = list(enumerate(make_clustered_vectors()[0].tolist()))
    max_norm_query = [max(rows, key=lambda row: sum(x * x for x in row[1]))]
    result_df = search.top_k(
        frame(spark, VECTORS_SCHEMA, max_norm_query),
        frame(spark, VECTORS_SCHEMA, rows),
        5,
        candidate_block=100,
    )
    assert_rows_equal(result_df, reference_top_k(max_norm_query, rows, 5))
    assert sum(candidates_df.count() for _, candidates_df in shuffled) < 0.2 * len(rows)


def test_duplicate_query_and_candidate_vectors_do_not_skew_tiles(spark, shuffled):
    points = np.random.default_rng(4).integers(-50, 50, (900, 3))
    points[::3] = 60
    rows = list(enumerate(points.tolist()))
    result_df = search.top_k(
        frame(spark, VECTORS_SCHEMA, rows[:300]),
        frame(spark, VECTORS_SCHEMA, rows),
        5,
        4,
        25,
        50,
    )
    assert_rows_equal(result_df, reference_top_k(rows[:300], rows, 5))
    for round_dfs in shuffled:
        for df, block_size in zip(round_dfs, (25, 50)):
            assert (
                max(
                    tile["count"]
                    for tile in df.groupBy(*search._TILE).count().collect()
                )
                < 2 * block_size
            )


@pytest.mark.parametrize("pivots", [1, 40])
def test_outlier_queries_match_brute_force(spark, pivots):
    rng = np.random.default_rng(5)
    rows = list(enumerate(rng.integers(0, 30, (300, 3)).tolist()))
    query_rows = list(enumerate(rng.integers(-900, 900, (20, 4)).tolist(), 1_000))
    result_df = search.top_k(
        frame(spark, VECTORS_SCHEMA, query_rows),
        frame(spark, VECTORS_SCHEMA, rows),
        3,
        pivots,
        candidate_block=20,
    )
    assert_rows_equal(result_df, reference_top_k(query_rows, rows, 3))


def test_handles_nulls_duplicates_and_mismatched_dimensions(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [1, 1, 9])]
    vectors_df = with_conflicting_columns(
        frame(
            spark, VECTORS_SCHEMA, [*valid_rows, (None, [9]), (5, None), (6, [1, None])]
        ),
        "score",
        "distances",
    )
    assert_rows_equal(
        search.top_k(vectors_df, vectors_df, 5),
        reference_top_k(valid_rows[:2] + valid_rows[3:], valid_rows, 5),
    )


def test_query_without_candidates_returns_no_rows(spark):
    single_vector_df = frame(spark, VECTORS_SCHEMA, [(1, [1])])
    assert collect_rows(search.top_k(single_vector_df, single_vector_df, 5)) == []


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert collect_rows(queries.nearest_vectors(spark, empty_corpus_dir)) == []
