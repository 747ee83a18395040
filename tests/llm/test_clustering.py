from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import run_duckdb_query, with_conflicting_columns
from tests.support.compare import assert_rows_equal, get_physical_plan
from tests.support.frames import frame
from topicmill.llm import clustering, queries
from topicmill.session import forced_settings

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_k_means(
    rows: list[tuple], clusters: int, rounds: int
) -> tuple[list[tuple], list[list[int]]]:
    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            row[0] is not None and sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:clusters]]
    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, vector in rows:
            groups[find_nearest_centroid(vector)[0]].append(vector)
        centroids = [
            [sum(column) // len(members) for column in zip(*members)] or previous
            for members, previous in zip(groups, centroids)
        ]
    return [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows
    ], centroids


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 200), st.integers(0, 24), st.integers(0, 24), st.integers(0, 1000)
)
def test_popcount_dot_products_are_exact(dimensions, left_bits, right_bits, seed):
    rng = np.random.default_rng(seed)
    left, right = (
        rng.integers(-(2**bits), 2**bits, (5, dimensions))
        for bits in (left_bits, right_bits)
    )
    packed = clustering.to_bit_planes(left)
    assert packed.shape[1] <= left_bits + 1 and packed.shape[2] == -(-dimensions // 64)
    np.testing.assert_array_equal(clustering.from_bit_planes(packed, dimensions), left)
    np.testing.assert_array_equal(
        clustering.dot_products(packed[:, None], clustering.to_bit_planes(right)),
        left @ right.T,
    )


@pytest.mark.parametrize("dimensions", [3, 70])
def test_clusters_match_reference_k_means_regardless_of_partitioning(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = [
        rng.integers(-bound, bound, dimensions).tolist()
        for bound in [2] * 60 + [100] * 30 + [10**7] * 3
    ]
    rows = [
        *enumerate(vectors, -20),
        (None, vectors[0]),
        (None, vectors[70]),
        (5, vectors[25]),
        (5, vectors[80]),
    ]
    invalid_rows = [
        (200, None),
        (201, []),
        (202, [None] * dimensions),
        (203, [0] * (dimensions + 1)),
    ]
    df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, rows + invalid_rows),
        "cluster",
        "distance",
        "planes",
    )
    with forced_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = clustering.cluster_vectors(
            df.repartition(9), clusters=6, rounds=4, dimensions=dimensions
        )
    assignments, centroids = reference_k_means(rows, clusters=6, rounds=4)
    assert_rows_equal(result.assignments, assignments, tolerance=0)
    assert result.centroids.tolist() == centroids


def test_ties_resolve_to_lowest_cluster_id_and_empty_clusters_are_kept(spark):
    result = clustering.cluster_vectors(
        frame(spark, VECTORS_SCHEMA, [(vec_id, [-3, 4]) for vec_id in range(3)]),
        dimensions=2,
    )
    assert_rows_equal(result.assignments, [(vec_id, 0, 0) for vec_id in range(3)])
    assert_rows_equal(
        result.clusters(),
        [(0, [-3, 4], 3, 0, 0), (1, [-3, 4], 0, 0, 0), (2, [-3, 4], 0, 0, 0)],
    )


def test_means_round_toward_negative_infinity(spark):
    result = clustering.cluster_vectors(
        frame(spark, VECTORS_SCHEMA, [(1, [-1, 1]), (2, [-2, 2])]),
        clusters=1,
        dimensions=2,
    )
    assert_rows_equal(result.clusters(), [(0, [-2, 1], 2, 2, 2)])


def test_distances_are_exact_within_64_bits_and_raise_on_overflow(spark):
    max_value = 1_518_500_249
    rows = [(vec_id, [max_value * (-1) ** vec_id]) for vec_id in range(4)]
    result = clustering.cluster_vectors(
        frame(spark, VECTORS_SCHEMA, rows), clusters=1, rounds=0, dimensions=1
    )
    assert sorted(row.distance for row in result.assignments.collect()) == [
        0,
        0,
        4 * max_value**2,
        4 * max_value**2,
    ]
    assert result.clusters().first().inertia is None
    with pytest.raises(Exception, match="exceed 64 bits"):
        clustering.cluster_vectors(
            frame(spark, VECTORS_SCHEMA, [(1, [max_value + 1])]), dimensions=1
        )


def test_streaming_assignments_from_saved_centroids_match_batch(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).integers(-50, 50, (40, 3)).tolist()))
    df, clusters_path, source_path, sink_path = frame(spark, VECTORS_SCHEMA, rows), *(
        str(tmp_path / name) for name in "cap"
    )
    clustering.cluster_vectors(
        df, clusters=5, rounds=1, dimensions=3
    ).clusters().write.parquet(clusters_path)
    df.write.parquet(source_path)
    centroids = clustering.read_centroids(spark.read.parquet(clusters_path))
    writer = clustering.assign_clusters(
        spark.readStream.schema(VECTORS_SCHEMA).parquet(source_path), centroids
    ).writeStream
    writer.trigger(availableNow=True).start(
        sink_path, checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(sink_path).drop("vector"),
        reference_k_means(rows, clusters=5, rounds=1)[0],
        tolerance=0,
    )
    with pytest.raises(ValueError, match="without gaps"):
        clustering.read_centroids(
            spark.read.parquet(clusters_path).filter("cluster != 2")
        )


def test_refining_clusters_matches_a_single_longer_run(spark):
    rows = list(
        enumerate(np.random.default_rng(1).integers(-500, 500, (200, 3)).tolist())
    )
    df = with_conflicting_columns(
        frame(
            spark, VECTORS_SCHEMA, [*rows, (200, None), (201, [1, None, 3]), (202, [1])]
        ),
        "planes",
    )
    initial = clustering.cluster_vectors(df, clusters=5, rounds=1, dimensions=3)
    refined = clustering.refine_clusters(
        df, clustering.read_centroids(initial.clusters()), rounds=2
    )
    assignments, centroids = reference_k_means(rows, clusters=5, rounds=3)
    assert_rows_equal(refined.assignments, assignments, tolerance=0)
    assert refined.centroids.tolist() == centroids != initial.centroids.tolist()

    empty_result = clustering.refine_clusters(df.limit(0), refined.centroids)
    assert (
        empty_result.centroids.tolist() == centroids
        and empty_result.assignments.isEmpty()
    )
    with pytest.raises(ValueError, match="must lie within"):
        clustering.refine_clusters(df, np.array([[2**40, 0, 0]]))


def test_invalid_vectors_are_kept_with_null_cluster(spark):
    centroids = np.array([[2, 0], [0, 2]])
    invalid_vectors = [None, [], [1, None], [1, 2, 3], [2**62, 0], [0, -(2**63)]]
    rows = [(1, [1, 1]), (1, [1, 1]), (None, [-1, 3]), *enumerate(invalid_vectors, 2)]
    df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, rows), "cluster", "result"
    )
    assigned = clustering.assign_clusters(df, centroids).select(
        "vec_id", "cluster", "distance", "result"
    )
    expected = [
        (1, 0, 2),
        (1, 0, 2),
        (None, 1, 2),
        *((vec_id, None, None) for vec_id, _ in rows[3:]),
    ]
    assert_rows_equal(assigned, [(*row, "theirs") for row in expected])
    assert (
        "Exchange" not in get_physical_plan(assigned)
        and clustering.assign_clusters(df.limit(0), centroids).isEmpty()
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_duckdb_query(corpus_dir, queries.VECTOR_CLUSTERS_SQL)
    assert_rows_equal(queries.vector_clusters(spark, corpus_dir), expected, tolerance=0)


def test_empty_input_returns_no_rows(spark, empty_corpus_dir):
    assert queries.vector_clusters(spark, empty_corpus_dir).collect() == []
