import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df
from tillhouse.llm.nearest import quantize, top_k

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        ranked = sorted(
            (-sum(map(math.prod, zip(query, vector))), n)
            for n, vector in candidates
            if n != query_id
        )
        neighbours += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], start=1)
        ]
    return sorted(neighbours)


def run_top_k(spark, queries, candidates, k, **options) -> list[tuple]:
    result_df = top_k(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, candidates, VECTORS_SCHEMA),
        k,
        **options,
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    "options",
    [{}, {"pivots": 12, "block_values": 200}],
    ids=["one block", "many blocks"],
)
@pytest.mark.parametrize("shape", ["clustered", "tied"])
def test_neighbours_match_brute_force(spark, shape, options):
    rng = np.random.default_rng(0)
    if shape == "clustered":
        vectors = rng.integers(-900, 900, (8, 5))[
            rng.integers(8, size=600)
        ] + rng.integers(-30, 30, (600, 5))
    else:
        vectors = rng.integers(-2, 3, (600, 5))
        vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(600).tolist(), vectors.tolist()))
    assert run_top_k(spark, rows[::7], rows, 10, **options) == brute_force_top_k(
        rows[::7], rows, 10
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [-1, -1]),
        (2, [-1, -1]),
        (3, [0, 0]),
        (4, []),
        (5, [1]),
        (6, [1, 1, 9]),
    ]
    rows = [*valid_rows, (7, None), (8, [1, None]), (None, [5, 5])]
    assert run_top_k(spark, rows, rows, 10) == brute_force_top_k(
        [valid_rows[0], *valid_rows[2:]], valid_rows, 10
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(1, [2**30 + 1, 1]), (2, [2**30, 0]), (3, [2**30, 1])]
    assert run_top_k(spark, rows[:1], rows, 2) == brute_force_top_k(rows[:1], rows, 2)


def test_ignores_extra_columns(spark):
    df = create_df(
        spark,
        [(1, [1], "a", "b"), (2, [3], "a", "b")],
        f"{VECTORS_SCHEMA}, cell string, score string",
    )
    assert sorted(map(tuple, top_k(df, df, 1).collect())) == [
        (1, 1, 2, 3),
        (2, 1, 1, 3),
    ]


def test_empty_queries_or_candidates_return_empty_result(spark):
    assert (
        run_top_k(spark, [], [(1, [1])], 3) == run_top_k(spark, [(1, [1])], [], 3) == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = enumerate(
        [
            [0.5, -0.0001, 0.0009],
            [1.0, math.nan],
            [-math.inf],
            [None],
            None,
            [1e30, -1e30],
        ]
    )
    vectors = create_df(spark, rows, "vec_id long, embedding array<float>").orderBy(
        "vec_id"
    )
    quantized = [
        row[0] for row in vectors.select(quantize(F.col("embedding"), 1024)).collect()
    ]
    assert quantized == [[512, -1, 0], None, None, None, None, [2**63 - 1, -(2**63)]]
