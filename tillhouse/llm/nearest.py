"""Exact top-k inner product search, implemented as a Voronoi-partitioned kNN join.

See Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce" (2012). An extra coordinate
maps all candidates onto a sphere, where a higher inner product means a shorter distance. Queries and candidates
are assigned to their nearest pivot. A few distances per pivot then bound the k-th neighbour distance of every
query in a cell, and each candidate is replicated only to the cell groups where it could be a neighbour.

Groups and their candidates are split into blocks, so skewed cells cannot overload a task. Pruning is effective
on clustered vectors. On uniformly distributed high-dimensional vectors it helps little, and every query block
is compared with every candidate block.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets
from tillhouse.llm.frames import bounded_sample
from tillhouse.llm.vectors import is_finite, to_matrix, normalize_rows
from tillhouse.llm.workers import ship_package
from tillhouse.runtime import materialize

_SAMPLE_PER_PIVOT = 32
_KMEANS_ITERATIONS = 5
_TILE_ROWS = 1024
_NO_SCORE = np.iinfo(np.int64).min
# Well above the rounding error of distances on the unit sphere, so pruning never drops a true neighbour.
_TOLERANCE = 1e-5


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x). Return null unless every component is a finite number."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = 256,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return the k candidates with the highest inner product for each query, excluding the query's own id.

    Ties are broken by lower id, and a query with fewer than k candidates returns all of them. Rows with a null
    id, vector or component are skipped. Shorter vectors, including empty ones, are zero-padded.
    Duplicate candidates are ranked separately; queries are deduplicated by id, keeping the greatest vector.
    Scores are exact and clamped to the range of a long. Other columns are ignored, and the result is empty
    if either input is empty.

    Args:
        queries: DataFrame with ``vec_id`` and an integer array ``embedding``; see :func:`quantize`.
        candidates: DataFrame with the same columns as ``queries``.
        k: Number of neighbours per query.
        pivots: Number of Voronoi cells. Pivots are fitted on a sample of 32 candidates each, and k + 1
            distances per cell are collected to the driver. Does not affect the result.
        block_values: Approximate number of vector components per task, for each of queries and candidates.

    Returns:
        ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    candidates = _filter_valid_vectors(candidates)
    sphere = _Sphere.around(queries, candidates)
    centroids = _fit_pivots(candidates, sphere, pivots)
    assigned = materialize(
        _assign_cells(queries, sphere, centroids, True).unionByName(
            _assign_cells(candidates, sphere, centroids, False)
        )
    )
    plan = _build_partition_plan(
        assigned, centroids, k, max(1, block_values // sphere.width)
    )
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _replicate_to_tasks(assigned, plan)
        .groupBy("group", "query_block", "candidate_block")
        .applyInArrow(
            lambda rows: _block_top_k(rows, sphere.width, k),
            "query_id long, vec_id long, score long",
        )
        .select(
            "query_id",
            F.row_number().over(score_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    return rows.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))


class _Sphere(NamedTuple):
    """Projects vectors onto the unit sphere so that a higher inner product means a shorter distance."""

    width: int
    radius: float

    @classmethod
    def around(cls, queries: DataFrame, candidates: DataFrame) -> "_Sphere":
        squared_norm = F.aggregate(
            "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        width, max_squared_norm = (
            candidates.unionByName(queries)
            .agg(F.max(F.size("embedding")), F.max(squared_norm))
            .first()
        )
        return cls(width or 1, math.sqrt(max_squared_norm or 1))

    def points(self, vectors: pa.Array | pa.ChunkedArray, is_query: bool) -> np.ndarray:
        scaled = to_matrix(vectors, self.width) / self.radius
        if is_query:
            return np.column_stack((normalize_rows(scaled), np.zeros(len(scaled))))
        return np.column_stack(
            (scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0)))
        )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared = (
        (left * left).sum(axis=1)[:, None]
        + (right * right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _fit_pivots(candidates: DataFrame, sphere: _Sphere, pivots: int) -> np.ndarray:
    """Fit pivots with k-means on a bounded sample, using farthest-first initialization."""
    sample = (
        bounded_sample(candidates, pivots * _SAMPLE_PER_PIVOT, "vec_id")
        .select("embedding")
        .collect()
    )
    if not sample:
        return np.zeros((1, sphere.width + 1))
    points = sphere.points(
        pa.array([row[0] for row in sample], pa.list_(pa.int64())), False
    )
    seed_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(seed_indices) < pivots and min_distances.max() > _TOLERANCE:
        seed_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[seed_indices[-1]], axis=1)
        )
    centroids = points[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        cells = _pairwise_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return centroids


def _assign_cells(
    vectors: DataFrame, sphere: _Sphere, centroids: np.ndarray, is_query: bool
) -> DataFrame:
    """Assign each row to the ``cell`` of its nearest pivot and add its ``distance`` to that pivot."""

    @F.arrow_udf("cell long, distance double")
    def find_nearest_pivot(embeddings: pa.Array) -> pa.Array:
        distances = _pairwise_distances(sphere.points(embeddings, is_query), centroids)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    assigned = vectors.withColumn("place", find_nearest_pivot("embedding"))
    return assigned.select(
        "vec_id", "embedding", "place.*", F.lit(is_query).alias("is_query")
    )


class _PartitionPlan(NamedTuple):
    """Describes how query and candidate rows are routed to tasks."""

    group_of_cell: np.ndarray
    # Indexed by cell and group: candidates closer to their pivot than this bound are pruned for the group.
    least_distance: np.ndarray
    query_blocks: list[int]
    candidate_blocks: list[int]


def _build_partition_plan(
    assigned: DataFrame, centroids: np.ndarray, k: int, block_rows: int
) -> _PartitionPlan:
    """Derive the query cell groups and their distance bounds from per-cell statistics."""
    counts = np.zeros((2, len(centroids)), np.int64)
    radii = np.zeros((2, len(centroids)))
    cell_stats = assigned.groupBy(F.col("is_query").cast("int"), "cell").agg(
        F.count("*"), F.max("distance")
    )
    for side, cell, count, radius in cell_stats.collect():
        counts[side, cell], radii[side, cell] = count, radius
    (candidate_counts, query_counts), (candidate_radii, query_radii) = counts, radii

    pivot_distances = _pairwise_distances(centroids, centroids)
    # By the triangle inequality, this bounds the k-th neighbour distance of every query in a cell.
    upper_bounds = query_radii + _knn_distance_bounds(assigned, pivot_distances, k + 1)
    cell_lower_bounds = pivot_distances - query_radii - upper_bounds - _TOLERANCE
    groups = _group_cells(pivot_distances, query_counts, block_rows) or [[0]]
    lower_bounds = np.column_stack(
        [cell_lower_bounds[:, cells].min(axis=1) for cells in groups]
    )
    group_of_cell = np.zeros(len(centroids), np.int64)
    for group, cells in enumerate(groups):
        group_of_cell[cells] = group

    def count_blocks(row_counts: np.ndarray) -> list[int]:
        return [max(1, math.ceil(count / block_rows)) for count in row_counts]

    candidates_per_group = candidate_counts @ (candidate_radii[:, None] >= lower_bounds)
    return _PartitionPlan(
        group_of_cell,
        lower_bounds,
        count_blocks(np.bincount(group_of_cell, query_counts)),
        count_blocks(candidates_per_group),
    )


def _knn_distance_bounds(
    assigned: DataFrame, pivot_distances: np.ndarray, count: int
) -> np.ndarray:
    """Return a radius for each pivot that is guaranteed to contain ``count`` candidates with distinct ids."""
    distance_window = Window.partitionBy("cell").orderBy("distance", "vec_id")
    ranked = assigned.filter(~F.col("is_query")).withColumn(
        "rank", F.row_number().over(distance_window)
    )
    closest = (
        ranked.filter(F.col("rank") <= count)
        .select("vec_id", "cell", "distance")
        .collect()
    )
    bounds_by_id = {
        vec_id: pivot_distances[cell] + distance for vec_id, cell, distance in closest
    }
    if len(bounds_by_id) < count:
        return np.full(len(pivot_distances), np.inf)
    return np.partition(list(bounds_by_id.values()), count - 1, axis=0)[count - 1]


def _group_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray, block_rows: int
) -> list[list[int]]:
    """Greedily group neighbouring cells until their queries fill a block, so that they share candidates."""
    groups = []
    remaining = np.flatnonzero(query_counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        group_size = max(
            1, np.searchsorted(np.cumsum(query_counts[remaining]), block_rows, "right")
        )
        groups.append(remaining[:group_size].tolist())
        remaining = remaining[group_size:]
    return groups


def _replicate_to_tasks(assigned: DataFrame, plan: _PartitionPlan) -> DataFrame:
    """Replicate each row to every task that needs it."""

    @F.arrow_udf("array<int>")
    def find_target_groups(
        is_query: pa.Array, cells: pa.Array, distances: pa.Array
    ) -> pa.Array:
        query_mask = plan.group_of_cell[cells.to_numpy(), None] == np.arange(
            len(plan.query_blocks)
        )
        candidate_mask = (
            distances.to_numpy()[:, None] >= plan.least_distance[cells.to_numpy()]
        )
        mask = np.where(
            is_query.to_numpy(zero_copy_only=False)[:, None], query_mask, candidate_mask
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(mask.sum(axis=1)), np.nonzero(mask)[1].astype(np.int32)
        )

    def explode_blocks(block_counts: list[int], is_partitioned_side: Column) -> Column:
        num_blocks = F.lit(block_counts)[F.col("group")]
        hashed_block = F.array(F.pmod(F.hash("vec_id", "embedding"), num_blocks))
        return F.explode(
            F.when(is_partitioned_side, hashed_block).otherwise(
                F.sequence(F.lit(0), num_blocks - 1)
            )
        )

    return (
        assigned.withColumn(
            "group", F.explode(find_target_groups("is_query", "cell", "distance"))
        )
        .withColumn("query_block", explode_blocks(plan.query_blocks, F.col("is_query")))
        .withColumn(
            "candidate_block", explode_blocks(plan.candidate_blocks, ~F.col("is_query"))
        )
        .drop("distance")
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using doubles if every partial sum fits exactly and Python ints otherwise."""
    left_floats = left.astype(float)
    right_floats = right.astype(float)
    if np.abs(left_floats).sum(axis=1).max() * np.abs(right_floats).max() < 2**52:
        return (left_floats @ right_floats.T).astype(np.int64)
    limit = np.iinfo(np.int64).max
    return np.clip(left.astype(object) @ right.astype(object).T, -limit, limit).astype(
        np.int64
    )


def _block_top_k(rows: pa.Table, width: int, k: int) -> pa.Table:
    """Return the top k candidates for each query in a block pair, scanning the candidates cell by cell."""
    queries = rows.filter(rows["is_query"])
    candidates = rows.filter(pc.invert(rows["is_query"])).sort_by("cell")
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_matrix(queries["embedding"], width)
    ids = candidates["vec_id"].to_numpy()
    vectors = to_matrix(candidates["embedding"], width)
    query_floats = query_vectors.astype(float)
    query_norms = np.linalg.norm(query_floats, axis=1)
    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)

    for start, end in pairwise(
        run_offsets(candidates["cell"].to_numpy(), np.arange(len(ids)) // _TILE_ROWS)
    ):
        centroid = vectors[start:end].mean(axis=0)
        radius = np.linalg.norm(vectors[start:end] - centroid, axis=1).max()
        upper_bounds = query_floats @ centroid + query_norms * (
            radius + _TOLERANCE * (radius + np.linalg.norm(centroid))
        )
        active_queries = np.flatnonzero(
            np.maximum(upper_bounds, _NO_SCORE) >= best_scores[:, -1]
        )
        for offset in range(0, len(active_queries), _TILE_ROWS):
            tile = active_queries[offset : offset + _TILE_ROWS]
            scores = _inner_products(query_vectors[tile], vectors[start:end])
            scores[query_ids[tile, None] == ids[start:end]] = _NO_SCORE
            improved = scores.max(axis=1) >= best_scores[tile, -1]
            tile = tile[improved]
            all_scores = np.hstack((best_scores[tile], scores[improved]))
            all_ids = np.hstack(
                (best_ids[tile], np.tile(ids[start:end], (len(tile), 1)))
            )
            order = np.lexsort((all_ids, ~all_scores))[:, :k]
            best_scores[tile] = np.take_along_axis(all_scores, order, axis=1)
            best_ids[tile] = np.take_along_axis(all_ids, order, axis=1)

    results = {
        "query_id": np.repeat(query_ids, k),
        "vec_id": best_ids.ravel(),
        "score": best_scores.ravel(),
    }
    return pa.table(results).filter(results["score"] != _NO_SCORE)
