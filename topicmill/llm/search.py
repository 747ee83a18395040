"""Exact top-k inner product search, using a pivot table to prune candidates (Micó, Oncina and Vidal, 1994).

Each vector's distances to a few pivots are precomputed. By the triangle inequality, the largest difference between
a query's and a candidate's pivot distances is a lower bound on their distance d, which gives an upper bound on their
score (|q|² + |x|² - d²) / 2. Candidates are scored in descending order of upper bound, stopping at the first whose
bound is below the k-th best score. The more clustered the vectors are, the earlier the search stops.

The same bound prunes whole cells before the shuffle. A cell holds the candidates with the same two nearest pivots,
and the ranges of their pivot distances give one upper bound for all of them. Each query first searches one block of
its own cell. Its k-th best score becomes its threshold (``floor``), and it is routed only to cells whose upper bound
meets that threshold. Their blocks are searched in waves of increasing size, each raising the threshold for the next.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from topicmill.kernels.arrays import (
    from_matrix,
    list_sizes,
    list_values,
    sizes_to_offsets,
)
from topicmill.llm.frames import bounded_sample, stored, with_struct_fields

PIVOTS = 32
PIVOT_SAMPLE = 1_024
QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 8_192

# Tolerance relative to the distances and norms involved, well above float32 rounding error.
_ROUNDING = 1e-6
# Only this many pivots define cells, which caps the cell count at 1,024 regardless of the number of candidates.
_CELL_PIVOTS = 32
_ROUTED_AT_ONCE = 512
_FIRST_STEP = 32
_WAVE_GROWTH = 16
_LAST_LEVEL = np.iinfo(np.uint16).max
_LONG = np.iinfo(np.int64)
_TILE = ("region", "query_block", "candidate_block")
_MATCHES = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Return null for a null vector or any null or non-finite value."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    )


def _to_padded_matrix(vectors: pa.Array, width: int = 1) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix with at least ``width`` columns."""
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = list_values(vectors)
    return matrix


def _choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Select ``count`` pivots from a sample by farthest-first traversal, starting from the origin."""
    sample = bounded_sample(vectors, PIVOT_SAMPLE).toArrow()["vector"].combine_chunks()
    points = np.pad(_to_padded_matrix(sample), ((1, 0), (0, 0))).astype(np.float64)
    pivot_idx = [0]
    min_distances = np.full(len(points), np.inf)
    while len(pivot_idx) <= count:
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[pivot_idx[-1]], axis=1)
        )
        pivot_idx.append(min_distances.argmax())
    return points[pivot_idx[1:]]


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``distances`` to the pivots, its squared norm (``square``) and its ``cell``."""

    def compute_pivot_fields(batch: pa.Array) -> pa.Array:
        points = _to_padded_matrix(batch, pivots.shape[1]).astype(np.float64)
        padded_pivots = np.pad(pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1])))
        distances = np.stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots], axis=1
        )
        nearest_pivots = distances[:, :_CELL_PIVOTS].argsort(axis=1, kind="stable")[
            :, :2
        ]
        cells = nearest_pivots[:, 0] * _CELL_PIVOTS + nearest_pivots[:, -1]
        fields = [
            from_matrix(distances.astype(np.float32)),
            np.square(points).sum(axis=1),
            cells.astype(np.int32),
        ]
        return pa.StructArray.from_arrays(fields, ["distances", "square", "cell"])

    pivot_fields = F.arrow_udf(
        compute_pivot_fields,
        "struct<distances: array<float>, square: double, cell: int>",
    )("vector")
    return stored(with_struct_fields(vectors, pivot_fields))


def _to_distance_matrix(distance_lists: pa.Array) -> np.ndarray:
    """Stack one or more lists of pivot distances as the columns of a matrix."""
    return list_values(distance_lists).reshape(len(distance_lists), -1).T.copy()


def _rounding_error_bounds(
    distances: np.ndarray, squared_norms: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the rounding error in each vector's pivot distances."""
    return _ROUNDING * (distances.max(axis=0) + np.sqrt(squared_norms))


def _score_upper_bounds(
    squared_norm_sums: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each vector pair's score, given its sum of squared norms and minimum distance."""
    return np.maximum(
        (squared_norm_sums * (1 + _ROUNDING) - np.maximum(min_distances, 0) ** 2) / 2,
        _LONG.min,
    )


class Block(NamedTuple):
    """In-memory pivot table rows, sorted by ascending id. ``distances`` has one row per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray
    slack: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build from a non-empty table with ``vec_id``, ``vector``, ``distances`` and an optional query ``floor``."""
        rows = rows.sort_by("vec_id")
        vectors = _to_padded_matrix(rows["vector"].combine_chunks())
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        distances = _to_distance_matrix(rows["distances"].combine_chunks())
        thresholds = (
            rows["floor"].to_numpy()
            if "floor" in rows.column_names
            else np.full(len(rows), _LONG.min)
        )
        return cls(
            rows["vec_id"].to_numpy(),
            vectors,
            squared_norms,
            distances,
            _rounding_error_bounds(distances, squared_norms),
            thresholds,
        )


def _sort_by_upper_bound(
    upper_bounds: np.ndarray,
) -> tuple[np.ndarray, Callable[[int], int]]:
    """Return the descending sort order of one or more upper bounds, and a function mapping a score to a cutoff index.

    All bounds from the cutoff onward are below that score. Bounds are rounded up to 16-bit levels so that a radix
    sort can order them in linear time.
    """
    max_bound = upper_bounds.max()
    bin_width = max(max_bound - upper_bounds.min(), 1) / _LAST_LEVEL
    levels = ((max_bound - upper_bounds) / bin_width).astype(np.uint16)
    order = np.argsort(levels, kind="stable")
    levels = levels.take(order)
    return order, lambda score: levels.searchsorted(
        np.uint16(min((max_bound - score) / bin_width, _LAST_LEVEL)), side="right"
    )


def search_block(
    queries: Block, candidates: Block, k: int
) -> tuple[list[tuple[int, int, int]], int]:
    """Find each query's top k candidates that score at or above its threshold.

    Returns the matches as ``(query_id, vec_id, score)`` tuples, and the number of pairs scored.
    """
    max_inner_product = math.sqrt(queries.squares.max() * candidates.squares.max())
    exact_dtype = (
        np.float32
        if max_inner_product < 2**24
        else np.float64 if max_inner_product < 2**53 else object
    )
    width = min(queries.vectors.shape[1], candidates.vectors.shape[1])
    vectors = candidates.vectors[:, :width].astype(exact_dtype)
    matches = []
    total_scored = 0

    for row, query_id in enumerate(queries.ids.tolist()):
        min_distances = np.abs(
            candidates.distances - queries.distances[:, row, None]
        ).max(axis=0)
        upper_bounds = _score_upper_bounds(
            queries.squares[row] + candidates.squares,
            min_distances - candidates.slack - queries.slack[row],
        )
        threshold = queries.floors[row]
        candidate_idx = np.flatnonzero(
            (upper_bounds >= threshold) & (candidates.ids != query_id)
        )
        if not len(candidate_idx):
            continue
        order, find_cutoff = _sort_by_upper_bound(upper_bounds.take(candidate_idx))
        candidate_idx = candidate_idx.take(order)
        query = queries.vectors[row, :width].astype(exact_dtype)
        top_idx, top_scores, n_scored = np.empty(0, np.int64), np.empty(0, np.int64), 0
        while len(
            batch_idx := candidate_idx[n_scored : 2 * n_scored + max(k, _FIRST_STEP)]
        ):
            batch_scores = vectors.take(batch_idx, axis=0) @ query
            n_scored = n_scored + len(batch_idx)
            batch_scores = (
                batch_scores.clip(_LONG.min, _LONG.max)
                if exact_dtype is object
                else batch_scores
            ).astype(np.int64)
            if not (meets_threshold := batch_scores >= threshold).any():
                continue
            top_idx, top_scores = np.append(
                top_idx, batch_idx[meets_threshold]
            ), np.append(top_scores, batch_scores[meets_threshold])
            top_order = np.lexsort((top_idx, ~top_scores))[:k]
            top_idx, top_scores = top_idx[top_order], top_scores[top_order]
            if len(top_scores) == k:
                threshold = top_scores[-1]
                candidate_idx = candidate_idx[: find_cutoff(threshold)]
        total_scored += n_scored
        matches += [
            (query_id, *match)
            for match in zip(candidates.ids[top_idx].tolist(), top_scores.tolist())
        ]
    return matches, total_scored


def _lookup(values: Iterable[int], index_col: str) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[{index_col}]")


def _block_id(n_blocks: Column, side: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(side), "vec_id"), n_blocks).cast("int")


class Regions(NamedTuple):
    """Sorted non-empty ``cells``, with their pivot distance ranges and maximum squared norms.

    A region is either consecutive small cells packed into one block, or a large cell hash-partitioned into several.
    ``firsts`` holds the index of each region's first cell, and ``blocks`` its number of blocks.
    """

    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    squares: np.ndarray
    firsts: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, n_pivots: int, block_size: int) -> "Regions | None":
        """Build from a full pivot table, or return ``None`` if it is empty. Collects one row per cell to the driver."""
        range_exprs = [
            f"array({', '.join(f'{agg_func}(distances[{i}])' for i in range(n_pivots))})"
            for agg_func in ("min", "max")
        ]
        cell_stats = table.groupBy("cell").agg(
            F.count("*"), F.max("square"), *map(F.expr, range_exprs)
        )
        summary = (
            cell_stats.toDF("cell", "size", "square", "lows", "highs")
            .toArrow()
            .sort_by("cell")
        )
        if not len(summary):
            return None
        sizes = summary["size"].to_numpy()
        region_starts = []
        remaining_capacity = 0
        for cell_idx, size in enumerate(sizes):
            if size > remaining_capacity:
                region_starts.append(cell_idx)
                remaining_capacity = block_size
            remaining_capacity -= size
        lows, highs = (
            _to_distance_matrix(summary[name].combine_chunks())
            for name in ("lows", "highs")
        )
        n_blocks = -(-np.add.reduceat(sizes, region_starts) // block_size)
        return cls(
            summary["cell"].to_numpy(),
            lows,
            highs,
            summary["square"].to_numpy(),
            np.array(region_starts),
            n_blocks,
        )

    def home(self) -> Column:
        """Return the region of each row's ``cell``, or an adjacent region if the cell has no candidates."""
        all_cells = np.arange(_CELL_PIVOTS**2)
        return _lookup(
            self.cells[self.firsts[1:]].searchsorted(all_cells, side="right"), "cell"
        )

    def within_reach(
        self, distances: pa.Array, squared_norms: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        """Return, for each query, the regions containing a cell whose upper bound meets the query's threshold."""
        query_distances = _to_distance_matrix(distances)
        query_sq_norms = squared_norms.to_numpy()
        min_distances = np.zeros((len(query_sq_norms), len(self.cells)), np.float32)
        for pivot_distance, low, high in zip(
            query_distances[:, :, None], self.lows, self.highs
        ):
            min_distances = np.maximum(
                min_distances, np.maximum(low - pivot_distance, pivot_distance - high)
            )
        tolerance = _rounding_error_bounds(query_distances, query_sq_norms)[
            :, None
        ] + _rounding_error_bounds(self.highs, self.squares)
        upper_bounds = np.maximum.reduceat(
            _score_upper_bounds(
                query_sq_norms[:, None] + self.squares, min_distances - tolerance
            ),
            self.firsts,
            axis=1,
        )
        meets_threshold = upper_bounds >= thresholds.to_numpy()[:, None]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(meets_threshold.sum(axis=1)),
            meets_threshold.nonzero()[1].astype(np.int32),
        )

    def waves(self) -> Iterator[range]:
        """Yield exponentially growing ranges of per-region block ids, or nothing if there is only one block overall."""
        block_ids = range(self.blocks.max() if self.blocks.sum() > 1 else 0)
        start, stop = 0, _WAVE_GROWTH
        while block_range := block_ids[start:stop]:
            yield block_range
            start, stop = stop, stop * _WAVE_GROWTH


def _route_queries(
    queries: DataFrame, regions: Regions, block_range: range
) -> DataFrame:
    """Return one row per query and unpruned ``region``, with the blocks of ``block_range`` to search in ``meet``."""

    def find_candidate_regions(
        distances: pa.Array, squared_norms: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        batch_slices = (
            slice(start, start + _ROUTED_AT_ONCE)
            for start in range(0, len(thresholds), _ROUTED_AT_ONCE)
        )
        return pa.concat_arrays(
            [
                regions.within_reach(
                    distances[batch_slice],
                    squared_norms[batch_slice],
                    thresholds[batch_slice],
                )
                for batch_slice in batch_slices
            ]
        )

    routed = stored(
        queries.withColumn(
            "region",
            F.arrow_udf(find_candidate_regions, "array<int>")(
                "distances", "square", "floor"
            ),
        )
    )
    first_block = F.when(
        F.col("region") == regions.home(), max(block_range[0], 1)
    ).otherwise(block_range[0])
    last_block = _lookup(np.minimum(regions.blocks - 1, block_range[-1]), "region")
    query_regions = routed.withColumn("region", F.explode("region")).filter(
        first_block <= last_block
    )
    return query_regions.withColumn("meet", F.sequence(first_block, last_block))


def _group_by_tile(rows: DataFrame) -> GroupedData:
    # Tiles are small but compute-heavy, so set the partition count explicitly to keep AQE from coalescing by size.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.drop("square", "cell", "meet")
        .repartition(n_partitions, *_TILE)
        .groupBy(*_TILE)
    )


def _tiles(
    visits: DataFrame, offered: DataFrame, n_regions: int, query_block: int
) -> tuple[DataFrame, DataFrame]:
    """Add tile keys to the routed queries (``visits``) and the candidates (``offered``).

    Each candidate is replicated once per query block routed to its region.
    """
    query_counts = dict(visits.groupBy("region").count().collect())
    n_blocks = _lookup(
        (
            math.ceil(query_counts.get(region, 0) / query_block)
            for region in range(n_regions)
        ),
        "region",
    )
    tiled_queries = visits.withColumn(
        "query_block", _block_id(n_blocks, "query")
    ).withColumn("candidate_block", F.explode("meet"))
    return tiled_queries, offered.filter(n_blocks > 0).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = PIVOTS,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """Return each query's top k candidates by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. Other columns are ignored, as are rows with a null id,
    vector or component. Candidates with the query's own id are excluded. Ties are broken by ascending id, and a
    query with fewer than k candidates returns all of them. Queries are deduplicated, but duplicate candidates
    count separately. Shorter vectors are zero-padded, and scores are clamped to the int64 range. If either input
    is empty, no rows are returned.

    Neither side is broadcast: a task holds one block of each, even if a third of the vectors are identical. Pivots
    are selected from a sample of ``PIVOT_SAMPLE`` candidates and affect only performance, not the results.
    """
    if min(k, n_pivots, query_block, candidate_block) < 1:
        raise ValueError("k, the number of pivots and the block sizes must be positive")

    def select_valid_vectors(rows: DataFrame) -> DataFrame:
        typed = rows.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        return typed.filter(
            F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
        )

    def search_tile(query_rows: pa.Table, offered: pa.Table) -> pa.Table:
        matches = (
            search_block(Block.of(query_rows), Block.of(offered), k)[0]
            if len(query_rows) and len(offered)
            else []
        )
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 3).T), schema=_MATCHES
        )

    candidates = select_valid_vectors(candidates)
    pivots = _choose_pivots(candidates, n_pivots)
    indexed_queries, indexed_candidates = _with_pivot_distances(
        select_valid_vectors(queries).distinct(), pivots
    ), _with_pivot_distances(candidates, pivots)
    if (regions := Regions.of(indexed_candidates, n_pivots, candidate_block)) is None:
        return indexed_candidates.selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score"
        )
    indexed_candidates = indexed_candidates.withColumn("region", regions.home())
    indexed_candidates = indexed_candidates.withColumn(
        "candidate_block", _block_id(_lookup(regions.blocks, "region"), "candidate")
    )

    def find_matches(visits: DataFrame, block_range: range) -> DataFrame:
        candidates_in_range = indexed_candidates.filter(
            F.col("candidate_block").between(block_range[0], block_range[-1])
        )
        query_groups, candidate_groups = map(
            _group_by_tile,
            _tiles(visits, candidates_in_range, len(regions.blocks), query_block),
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )

    def select_top_matches(matches: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )

    top_matches = select_top_matches(
        find_matches(
            indexed_queries.withColumns({"region": regions.home(), "meet": F.lit([0])}),
            range(1),
        )
    )
    for block_range in regions.waves():
        top_matches = stored(top_matches)
        thresholds = top_matches.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        queries_with_threshold = indexed_queries.join(
            thresholds, "vec_id", "left"
        ).withColumn("floor", F.coalesce("floor", F.lit(_LONG.min)))
        top_matches = select_top_matches(
            top_matches.drop("rank").union(
                find_matches(
                    _route_queries(queries_with_threshold, regions, block_range),
                    block_range,
                )
            )
        )
    return top_matches
