"""Exact near-duplicate detection for embeddings, using tiled comparison in principal-component order.

Unit vectors are rotated so that their leading dimensions carry the most variance. Each tile of pairs
accumulates dot products a few dimensions at a time. The remaining dimensions contribute at most the product of
the two suffix norms, so rows, columns and whole tiles are pruned as soon as they cannot reach the threshold.

Identical vectors are deduplicated first. The distinct vectors are bucketed into bands along the first component,
so matches only occur in the same or adjacent bands. Bands are split into blocks of bounded size, so a large
label cannot overload a task. Tasks return match counts and one edge per vector, never all pairs. The cost is
still quadratic in the number of same-label vectors in adjacent bands, so labels should be cluster assignments.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import fingerprint
from tillhouse.llm.graph import lowest_linked_ids, union_components
from tillhouse.llm.vectors import is_finite, to_matrix, normalize_rows
from tillhouse.llm.workers import aggregate_counts
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize, staged

_TILE_ROWS = 256
_STEPS = 3
# Well above the rounding error of the rotation, so pruning never drops a true match.
_TOLERANCE = 1e-9


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float, block_rows: int = 8192
) -> DataFrame:
    """Match vectors with the same label whose double-precision cosine similarity is at least ``threshold``.

    A row never matches if its id, label or vector is null, or if the vector is empty, all zeros or contains a
    null or non-finite value. Vectors of different dimensions never match. Duplicate rows match each other and
    each get an output row. An id shared by different vectors can merge their connected components. Other
    columns are ignored, and empty input returns an empty result.

    Args:
        vectors: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        threshold: Minimum cosine similarity for a match. Must be at most 1.
        block_rows: Approximate vectors per block; each task compares two blocks. Does not affect the result.

    Returns:
        One row per input row, with ``vec_id``, ``n_links`` (number of other rows matched directly),
        ``component_id`` (lowest id in the connected component) and ``kept`` (whether that id is ``vec_id``).
    """
    if threshold > 1:
        raise ValueError("No cosine is above 1")
    embedding = F.col("embedding")
    # Upcast float32 vectors only inside the tasks, which halves the bytes shuffled.
    is_float32 = vectors.select(embedding).dtypes[0][1] == "array<float>"
    typed_df = vectors.select(
        F.col("vec_id").cast("long"),
        "label",
        embedding.cast("array<float>" if is_float32 else "array<double>"),
    )
    is_valid = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(embedding)
    )
    is_valid &= F.exists(embedding, lambda x: x != 0)
    join_key = fingerprint("label", "embedding")
    distinct_df = (
        typed_df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumns({"identity": join_key, "width": F.size(embedding)})
    )
    with staged(distinct_df) as staged_df:
        axes = _principal_axes(staged_df)
        banded_df = materialize(
            staged_df.withColumn("band", _assign_band(axes[:, 0].copy(), threshold))
        )
    matches_df = materialize(
        _replicate_to_block_pairs(banded_df, block_rows)
        .groupBy("label", "width", "left", "right")
        .applyInArrow(
            lambda block_pair: _cluster_block_pair(block_pair, axes, threshold),
            "identity struct<high: long, low: long>, links long, node long, root long",
        )
    )
    match_counts = matches_df.groupBy("identity").agg(F.sum("links").alias("links"))
    components_df = (
        banded_df.join(match_counts, "identity", "left")
        .join(lowest_linked_ids(matches_df.select("node", "root")), "node", "left")
        .select("identity", "copies", "links", F.coalesce("root", "node").alias("root"))
    )
    # Key invalid rows by id to avoid skew, since null join keys would all land in one partition.
    keyed_df = typed_df.select(
        "vec_id",
        F.when(is_valid, join_key).otherwise(fingerprint("vec_id")).alias("identity"),
    )
    component_id = F.coalesce("root", "vec_id")
    return join_lookup(keyed_df, components_df, "identity", "left").select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two, preserving cosines but avoiding overflow in squares."""
    matrix = to_matrix(vectors, dim).astype(np.float64, copy=False)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _principal_axes(distinct_df: DataFrame) -> np.ndarray:
    """Compute the principal axes of the unit vectors that have the most common dimension.

    Axes are returned as columns in descending order of variance. Vectors of any other dimension are not
    rotated, which prunes less but finds the same matches.
    """
    dim = distinct_df.agg(F.mode("width", deterministic=True)).first()[0] or 1

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            (
                normalize_rows(_rescale_vectors(batch["embedding"], dim)),
                np.ones(len(batch)),
            )
        )
        return (augmented.T @ augmented).ravel()

    embeddings_df = distinct_df.filter(F.col("width") == dim).select("embedding")
    moments = aggregate_counts(embeddings_df, compute_moments, (dim + 1) ** 2).reshape(
        dim + 1, -1
    )
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()


def _assign_band(first_axis: np.ndarray, threshold: float) -> Column:
    """Bucket vectors into bands along the first axis. Matching vectors fall in the same or adjacent bands."""
    # Upper bound on the distance between matching unit vectors along any axis.
    band_width = math.sqrt(2 - 2 * threshold + _TOLERANCE)

    @F.arrow_udf("long")
    def compute_band(vectors: pa.Array) -> pa.Array:
        dim_mask = pc.list_value_length(vectors).to_numpy() == len(first_axis)
        projections = np.zeros(len(vectors))
        projections[dim_mask] = (
            normalize_rows(_rescale_vectors(vectors.filter(dim_mask), len(first_axis)))
            * first_axis
        ).sum(axis=1)
        return pa.array(np.floor(projections / band_width).astype(np.int64))

    return compute_band("embedding")


def _replicate_to_block_pairs(banded_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every (``left``, ``right``) block pair in which it could have a match.

    Each block's self-join runs in one of the pairs it is already shuffled to, flagged by ``meets_itself``.
    """
    neighbour_window = (
        Window.partitionBy("label", "width").orderBy("band").rangeBetween(-1, 1)
    )
    bands_df = (
        banded_df.groupBy("label", "width", "band")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .withColumn(
            "neighbours",
            F.collect_list(F.struct("band", "blocks")).over(neighbour_window),
        )
    )
    own_block = F.array("band", F.pmod("identity.low", "blocks"))
    other_block = F.array("neighbour.band", "block")
    min_band = F.array_min("neighbours")
    max_band = F.array_max("neighbours")
    first_block = F.array(min_band["band"], F.lit(0))
    last_block = F.array(max_band["band"], max_band["blocks"] - 1)
    return (
        join_lookup(banded_df, bands_df, ["label", "width", "band"])
        .withColumn("neighbour", F.explode("neighbours"))
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("neighbour.blocks") - 1))
        )
        .withColumn(
            "meets_itself",
            other_block
            == F.when(own_block == last_block, first_block).otherwise(last_block),
        )
        .filter((own_block != other_block) | F.col("meets_itself"))
        .select(
            *banded_df.drop("band").columns,
            F.least(own_block, other_block).alias("left"),
            F.greatest(own_block, other_block).alias("right"),
            (own_block <= other_block).alias("in_left"),
            "meets_itself",
        )
    )


class _Rotated(NamedTuple):
    """Input vectors, their rotated unit vectors sliced by dimension, and the suffix norms after each slice."""

    given: np.ndarray
    steps: list[np.ndarray]
    suffix_norms: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> "_Rotated":
        dim = vectors.shape[1]
        rotated = (
            normalize_rows(vectors) @ axes
            if dim == len(axes)
            else normalize_rows(vectors)
        )
        split_points = [
            math.ceil(dim * step / (_STEPS + 1)) for step in range(1, _STEPS + 1)
        ]
        suffix_norms = [
            np.linalg.norm(rotated[:, start:], axis=1) for start in split_points
        ]
        return cls(vectors, np.split(rotated, split_points, axis=1)[:-1], suffix_norms)


def _find_tile_edges(
    vectors: _Rotated, threshold: float, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching index pairs in one tile. Diagonal tiles return each pair only once."""
    partial_dots = np.zeros((len(rows), len(columns)))
    if rows[0] == columns[0]:
        partial_dots[np.tril_indices(len(rows))] = -np.inf
    for subvectors, suffix_norms in zip(vectors.steps, vectors.suffix_norms):
        partial_dots += subvectors[rows] @ subvectors[columns].T
        is_candidate = (
            partial_dots + np.outer(suffix_norms[rows], suffix_norms[columns])
            >= threshold - _TOLERANCE
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dots = partial_dots[row_mask][:, column_mask]
        if not len(rows):
            return rows, columns
    # Verify candidates on the unrotated vectors, so rounding error from the rotation cannot affect the result.
    left = vectors.given[rows]
    right = vectors.given[columns]
    cosines = (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )
    matched_rows, matched_columns = np.nonzero(
        (cosines >= threshold) & np.isfinite(partial_dots)
    )
    return rows[matched_rows], columns[matched_columns]


def _iter_tiles(block_pair: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and column indices for the tiles between two blocks, and within each block flagged for self-join."""
    in_left = block_pair["in_left"].to_numpy()
    is_self_join = block_pair["meets_itself"].to_numpy()

    def chunk_indices(mask: np.ndarray) -> list[np.ndarray]:
        indices = np.flatnonzero(mask)
        return [
            indices[start : start + _TILE_ROWS]
            for start in range(0, len(indices), _TILE_ROWS)
        ]

    yield from product(chunk_indices(in_left), chunk_indices(~in_left))
    for side_mask in (in_left, ~in_left):
        yield from combinations_with_replacement(
            chunk_indices(side_mask & is_self_join), 2
        )


def _cluster_block_pair(
    block_pair: pa.Table, axes: np.ndarray, threshold: float
) -> pa.Table:
    """Return each matched vector's match count and the lowest id in its connected component within a block pair."""
    block_pair = block_pair.sort_by("node")
    vectors = _Rotated.of(
        _rescale_vectors(block_pair["embedding"], block_pair["width"][0].as_py()), axes
    )
    row_counts = block_pair["copies"].to_numpy()
    nodes = block_pair["node"].to_numpy()
    match_counts = np.zeros(len(block_pair), np.int64)
    roots = np.arange(len(block_pair))
    for rows, columns in _iter_tiles(block_pair):
        left, right = _find_tile_edges(vectors, threshold, rows, columns)
        np.add.at(match_counts, left, row_counts[right])
        np.add.at(match_counts, right, row_counts[left])
        roots = union_components(roots, left, right)
    result = pa.table(
        {
            "identity": block_pair["identity"],
            "links": match_counts,
            "node": nodes,
            "root": nodes[roots],
        }
    )
    return result.filter(match_counts > 0)
