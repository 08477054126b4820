import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import create_df, reference_connected_components
from tillhouse.llm.embedding_dedup import near_duplicate_vectors

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_near_duplicates(rows: list[tuple], threshold: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (n, int(degree), roots[n], roots[n] == n)
        for n, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    )


@pytest.mark.parametrize(
    ("threshold", "block_rows"), [(0.93, 8192), (0.93, 60), (0.4, 300)]
)
def test_link_counts_and_components_match_brute_force(spark, threshold, block_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 12)) * np.linspace(2, 0.5, 12)
    vectors = centroids[rng.integers(150, size=900)] + rng.normal(0, 0.3, (900, 12))
    vectors[:200] = vectors[0]
    labels = np.where(rng.random(900) < 0.8, 0, 1)
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist(), labels.tolist()))
    result_df = near_duplicate_vectors(
        create_df(spark, rows, VECTORS_SCHEMA), threshold, block_rows
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        rows, threshold
    )


def test_transitive_matches_form_one_component(spark):
    rows = [
        (20 - step, [math.cos(step / 4), math.sin(step / 4)], 1) for step in range(12)
    ]
    actual = sorted(
        near_duplicate_vectors(create_df(spark, rows, VECTORS_SCHEMA), 0.93).collect()
    )
    assert [(row.n_links, row.component_id) for row in actual] == [
        (1, 9),
        *[(2, 9)] * 10,
        (1, 9),
    ]


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [3.0, 4.0], 1), (3, [3.0, -4.000001], 1)]
    actual = near_duplicate_vectors(
        create_df(spark, rows, VECTORS_SCHEMA), 0.6
    ).collect()
    assert {row.vec_id: row.component_id for row in actual} == {1: 1, 2: 1, 3: 3}


@pytest.mark.parametrize(("threshold", "component"), [(0.6, 1), (0.6 + 1e-12, 2)])
def test_single_precision_vectors_are_compared_in_double_precision(
    spark, threshold, component
):
    rows = [
        (1, [1.0, 0.0], 1),
        (2, [3.0, 4.0], 1),
        (3, [1.0, -0.0], 1),
        (4, [1e-44, 0.0], 1),
    ]
    actual = near_duplicate_vectors(
        create_df(spark, rows, VECTORS_SCHEMA.replace("double", "float")), threshold
    ).collect()
    assert {row.vec_id: row.component_id for row in actual} == {
        1: 1,
        2: component,
        3: 1,
        4: 1,
    }


def test_invalid_rows_are_singletons_and_duplicate_rows_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 1, "x") for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    rows += [
        (20, [1.0, 1.0], None, "x"),
        (21, [1.0, 1.0], None, "x"),
        (22, [1.0, 1.0, 0.0], 1, "x"),
    ]
    rows += [
        (None, [1.0, 1.0], 1, "x"),
        *[(30, [1e-200, 1e-200], 1, "x")] * 2,
        (31, [1e200, 1e200], 1, "x"),
    ]
    actual = near_duplicate_vectors(
        create_df(spark, rows, f"{VECTORS_SCHEMA}, copies string"), 0.93
    ).collect()
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, None)
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [*singletons, (30, 2, 30, True), (30, 2, 30, True), (31, 2, 30, False)]
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA), 0.93).collect()
        == []
    )
