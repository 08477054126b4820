"""Connected components: edges are contracted in memory within each task, then merged across tasks by shuffles."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.workers import ship_package
from tillhouse.operators.components import connected_components

_EDGES_PER_TASK = 1_000_000


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into the union-find array ``roots``, which maps each index to the minimum index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def lowest_linked_ids(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each id connected to a lower id in a materialized two-column edge list.

    Each task first contracts its own edges locally, which avoids most shuffle rounds.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= edges_per_task:
                yield _contract_edges(pa.concat_batches(buffered))
                buffered = []
        if buffered:
            yield _contract_edges(pa.concat_batches(buffered))

    ship_package(edges.sparkSession)
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    return connected_components(
        edges.coalesce(num_tasks).mapInArrow(contract_partition, "node long, root long")
    )


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = union_components(np.arange(len(ids)), *endpoints.reshape(2, -1))
    return pa.record_batch({"node": ids, "root": ids[roots]})
