"""Exact k-means on integer vectors, with distances computed from bit planes.

Plane j of a vector holds bit j of all its components in two's complement, 64 components per word. The dot product
of two vectors is the sum, over all pairs of their planes, of the two planes' weights times the popcount of their
bitwise AND. All arithmetic is in integers, so the result does not depend on partitioning or summation order.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.kernels.arrays import (
    from_matrix,
    list_sizes,
    list_values,
    sizes_to_offsets,
)
from topicmill.llm.frames import stored, with_struct_fields
from topicmill.operators.summaries import collect_bounded
from topicmill.operators.tasks import batch_udf, repartition_if_needed

DEFAULT_CLUSTERS = 16
DEFAULT_ROUNDS = 3
DEFAULT_DIMENSIONS = 64
DEFAULT_SEED = 1

# The centroids are serialised with every task, so cap clusters * dimensions.
MAX_CENTROID_COMPONENTS = 1 << 22

_WORD_BITS = 64
_WORDS_PER_BATCH = 1 << 16
_ASSIGNMENT_TYPE = pa.struct({"cluster": pa.int32(), "distance": pa.int64()})


def to_bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Pack integer vectors into shape (vectors, planes, words), using the fewest planes. The last plane is the sign."""
    num_vectors, dimensions = vectors.shape
    num_planes = int((vectors ^ (vectors >> 63)).max(initial=0)).bit_length() + 1
    packed = np.zeros(
        (num_vectors, num_planes, 8 * math.ceil(dimensions / _WORD_BITS)), np.uint8
    )
    for plane in range(num_planes):
        bits = np.packbits(
            (vectors >> plane & 1).astype(bool), axis=1, bitorder="little"
        )
        packed[:, plane, : bits.shape[1]] = bits
    return packed.view(np.uint64)


def _bit_plane_weights(planes: np.ndarray) -> list[int]:
    sign_plane = planes.shape[-2] - 1
    return [1 << plane for plane in range(sign_plane)] + [-(1 << sign_plane)]


def from_bit_planes(planes: np.ndarray, dimensions: int) -> np.ndarray:
    """Unpack bit planes into integer vectors. Inverse of ``to_bit_planes``."""
    bits = np.unpackbits(
        planes.view(np.uint8), axis=2, count=dimensions, bitorder="little"
    )
    return np.einsum("vpd,p->vd", bits, np.array(_bit_plane_weights(planes)))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute dot products of packed vectors. Leading axes are broadcast, and plane counts may differ."""
    total = 0
    for i, left_weight in enumerate(_bit_plane_weights(left)):
        for j, right_weight in enumerate(_bit_plane_weights(right)):
            popcount = np.bitwise_count(left[..., i, :] & right[..., j, :]).sum(
                axis=-1, dtype=np.int64
            )
            total += left_weight * right_weight * popcount
    return total


def _find_nearest_centroids(
    planes: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid (lowest index on ties) and squared distance. Both inputs are packed."""
    centroid_sq_norms = dot_products(centroids, centroids)
    batch_size = 1 + _WORDS_PER_BATCH // centroids[:, 0].size
    cluster_ids = np.empty(len(planes), np.int32)
    distances = dot_products(planes, planes)
    for start in range(0, len(planes), batch_size):
        partial_distances = centroid_sq_norms - 2 * dot_products(
            planes[start : start + batch_size, None], centroids
        )
        cluster_ids[start : start + batch_size] = partial_distances.argmin(axis=1)
        distances[start : start + batch_size] += partial_distances.min(axis=1)
    return cluster_ids, distances


def _bit_planes_from_arrow(list_array: pa.Array, dimensions: int) -> np.ndarray:
    """Convert an Arrow array of packed vectors to NumPy, sign-extending them to a common plane count."""
    words = (
        list_values(list_array)
        .view(np.uint64)
        .reshape(-1, math.ceil(dimensions / _WORD_BITS))
    )
    plane_counts = list_sizes(list_array) // words.shape[1]
    return words[
        sizes_to_offsets(plane_counts)[:-1, None]
        + np.minimum(np.arange(plane_counts.max()), plane_counts[:, None] - 1)
    ]


def _component_limit(dimensions: int) -> int:
    """Return the largest absolute component value for which all squared distances fit in 64 bits."""
    return math.isqrt((2**63 - 1) // dimensions) // 2


def _pack_vectors(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    limit = _component_limit(dimensions)

    def pack_planes(list_array: pa.Array) -> pa.Array:
        components = list_values(list_array).reshape(-1, dimensions)
        if not -limit <= components.min() <= components.max() <= limit:
            raise ValueError(
                f"components must lie within {limit:,} of 0, or squared distances exceed 64 bits"
            )
        return from_matrix(
            to_bit_planes(components).view(np.int64).reshape(len(list_array), -1)
        )

    vector = F.col("vector").cast("array<long>")
    is_valid = (F.array_size(vector) == dimensions) & (
        F.array_size(F.array_compact(vector)) == dimensions
    )
    planes = batch_udf(pack_planes, pa.list_(pa.int64()), once=True)(vector)
    return stored(
        repartition_if_needed(
            vectors_df.select("vec_id", "vector").filter(is_valid)
        ).select("vec_id", planes.alias("planes"))
    )


def _init_centroids(
    packed_df: DataFrame, clusters: int, dimensions: int, seed: int
) -> np.ndarray:
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)

    def unpack_planes(list_array: pa.Array) -> pa.Array:
        return from_matrix(
            from_bit_planes(_bit_planes_from_arrow(list_array, dimensions), dimensions)
        )

    vectors_df = packed_df.select(
        sort_key.alias("lot"),
        batch_udf(unpack_planes, pa.list_(pa.int64()))("planes").alias("vector"),
    )
    sample = (
        vectors_df.orderBy(F.asc_nulls_last("lot"), "vector").limit(clusters).toArrow()
    )
    return list_values(sample["vector"].combine_chunks()).reshape(-1, dimensions)


def _update_centroids(packed_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the centroids after one round. Each task emits one partial sum per cluster, regardless of its size."""
    (clusters, dimensions), packed_centroids = centroids.shape, to_bit_planes(centroids)

    def sum_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions), np.int64)
        sizes = np.zeros(clusters, np.int64)
        for batch in filter(len, batches):
            planes = _bit_planes_from_arrow(batch["planes"], dimensions)
            cluster_ids, _ = _find_nearest_centroids(planes, packed_centroids)
            np.add.at(sums, cluster_ids, from_bit_planes(planes, dimensions))
            sizes += np.bincount(cluster_ids, minlength=clusters)
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "size": sizes[non_empty],
                "sums": from_matrix(sums[non_empty]),
            }
        )

    means = (
        packed_df.select("planes")
        .mapInArrow(sum_clusters, "cluster long, size long, sums array<long>")
        .selectExpr("cluster", "size", "posexplode(sums) AS (component, total)")
        .groupBy("cluster", "component")
        .agg(
            F.expr("sum(cast(total AS decimal(28))) AS total"),
            F.expr("sum(size) AS size"),
        )
        .selectExpr(
            "cluster", "component", "(total - pmod(total, size)) div size AS mean"
        )
        .toArrow()
    )
    new_centroids = centroids.copy()
    new_centroids[means["cluster"].to_numpy(), means["component"].to_numpy()] = means[
        "mean"
    ].to_numpy()
    return new_centroids


def _assign_packed_vectors(packed_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    dimensions = centroids.shape[1]
    packed_centroids = to_bit_planes(centroids)

    def nearest_centroid(list_array: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _find_nearest_centroids(
                _bit_planes_from_arrow(list_array, dimensions), packed_centroids
            ),
            type=_ASSIGNMENT_TYPE,
        )

    return with_struct_fields(
        packed_df, batch_udf(nearest_centroid, _ASSIGNMENT_TYPE, once=True)("planes")
    ).drop("planes")


@dataclass(frozen=True, eq=False)
class Clustering:
    """K-means result: ``centroids`` by cluster id, and ``assignments`` (``vec_id``, ``cluster``, squared ``distance``)."""

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return each ``cluster`` with its ``centroid``, ``size``, ``cluster_inertia`` and the total ``inertia``.

        Inertia is the sum of squared distances, or null if it overflows 64 bits. Empty clusters are included.
        The result is built on the driver and is about the size of the centroids.
        """
        stats_df = self.assignments.groupBy("cluster").agg(
            F.count("*"), F.expr("sum(cast(distance AS decimal(28)))")
        )
        stats_by_cluster = {
            cluster: (size, int(inertia))
            for cluster, size, inertia in stats_df.collect()
        }
        stats = [
            stats_by_cluster.get(cluster, (0, 0))
            for cluster in range(len(self.centroids))
        ]
        inertias = [inertia for _, inertia in stats]

        def to_nullable_int64(values: list[int]) -> pa.Array:
            return pa.array(
                [value if value < 2**63 else None for value in values], pa.int64()
            )

        columns = {
            "cluster": np.arange(len(stats), dtype=np.int32),
            "centroid": from_matrix(self.centroids),
            "size": to_nullable_int64([size for size, _ in stats]),
            "cluster_inertia": to_nullable_int64(inertias),
            "inertia": to_nullable_int64([sum(inertias)] * len(inertias)),
        }
        return self.assignments.sparkSession.createDataFrame(pa.table(columns))


def _run_k_means(
    packed_df: DataFrame, centroids: np.ndarray, rounds: int
) -> Clustering:
    for _ in range(rounds):
        prev_centroids = centroids
        centroids = _update_centroids(packed_df, centroids)
        if np.array_equal(prev_centroids, centroids):
            break
    return Clustering(centroids, stored(_assign_packed_vectors(packed_df, centroids)))


def cluster_vectors(
    vectors_df: DataFrame,
    clusters: int = DEFAULT_CLUSTERS,
    rounds: int = DEFAULT_ROUNDS,
    dimensions: int = DEFAULT_DIMENSIONS,
    seed: int = DEFAULT_SEED,
) -> Clustering:
    """Run k-means on the integer ``vector`` column. Only ``vector`` and ``vec_id`` are read.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; null ids sort last,
    and duplicate ids are ordered by vector. Each round updates the centroid of every non-empty cluster to the mean
    of its vectors, rounded down. Ties go to the lowest cluster id, so the second of two equal centroids gets no
    vectors. With fewer vectors than ``clusters`` there is one centroid per vector, and empty input yields none.

    Vectors that are null, contain a null or do not have exactly ``dimensions`` components are skipped. Duplicate
    rows are all counted. The job fails if a component is so large that squared distances could overflow 64 bits.
    """
    if (
        min(clusters, dimensions) < 1
        or rounds < 0
        or clusters * dimensions > MAX_CENTROID_COMPONENTS
    ):
        raise ValueError(
            f"clusters times dimensions must be from 1 to {MAX_CENTROID_COMPONENTS:,}, and rounds from 0"
        )
    packed_df = _pack_vectors(vectors_df, dimensions)
    return _run_k_means(
        packed_df, _init_centroids(packed_df, clusters, dimensions, seed), rounds
    )


def _check_centroids(centroids: np.ndarray) -> None:
    if not 0 < centroids.size <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"the centroids must have from 1 to {MAX_CENTROID_COMPONENTS:,} components in all"
        )
    limit = _component_limit(centroids.shape[1])
    if not -limit <= centroids.min() <= centroids.max() <= limit:
        raise ValueError(f"the centroids' components must lie within {limit:,} of 0")


def refine_clusters(
    vectors_df: DataFrame, centroids: np.ndarray, rounds: int = DEFAULT_ROUNDS
) -> Clustering:
    """Warm-start k-means from existing centroids, preserving their cluster ids.

    Invalid vectors and ties are handled as in ``cluster_vectors``. Resuming on the same vectors gives the same
    result as one longer run, so a long fit can be checkpointed. If rows were added, the clusters adapt to them.
    Empty input leaves the centroids unchanged.
    """
    _check_centroids(centroids)
    return _run_k_means(
        _pack_vectors(vectors_df, centroids.shape[1]), centroids, rounds
    )


def read_centroids(clusters: DataFrame) -> np.ndarray:
    """Read centroids from saved ``Clustering.clusters`` output. Raise ``ValueError`` on missing or duplicate ids."""
    limit = MAX_CENTROID_COMPONENTS
    table = collect_bounded(
        clusters.select("cluster", "centroid"), "centroids", limit, 16 * limit
    ).sort_by("cluster")
    if not len(table) or table["cluster"].to_pylist() != list(range(len(table))):
        raise ValueError(
            "there must be clusters, numbered from 0 without gaps or repeats"
        )
    return np.array(table["centroid"].to_pylist(), np.int64)


def assign_clusters(vectors_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each row's integer ``vector`` to its nearest centroid, adding ``cluster`` and squared ``distance``.

    Use this for vectors that arrive after fitting. Nothing is shuffled or materialised, so streaming input works.
    Ties go to the lowest cluster id. Both columns are null if the vector is null, contains a null, differs in length
    from the centroids, or has a component so large that its distance could overflow 64 bits. Duplicate rows are
    kept, existing columns with the same names are overwritten, and empty input yields no rows.
    """
    _check_centroids(centroids)
    dimensions = centroids.shape[1]
    limit = _component_limit(centroids.shape[1])
    packed_centroids = to_bit_planes(centroids)

    def nearest_centroid(list_array: pa.Array) -> pa.Array:
        planes = to_bit_planes(list_values(list_array).reshape(-1, dimensions))
        return pa.StructArray.from_arrays(
            _find_nearest_centroids(planes, packed_centroids), type=_ASSIGNMENT_TYPE
        )

    vector = F.col("vector").cast("array<long>")
    is_valid = (F.array_size(vector) == dimensions) & F.forall(
        vector, lambda x: x.between(-limit, limit)
    )
    return with_struct_fields(
        vectors_df,
        batch_udf(nearest_centroid, _ASSIGNMENT_TYPE, once=True)(
            F.when(is_valid, vector)
        ),
    )
