"""Compare the distributed algorithms with brute-force results on synthetic data with hot keys."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pytest

from tests.support import create_df, values
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.versions import build_version_history, latest


def test_latest_orders_by_batch_no_before_row_id(spark):
    df = create_df(
        spark,
        "id string, batch_no int, row_id long",
        [("a", 1, 9), ("a", 2, 1), ("a", 2, 2)],
    )
    assert values(latest(df, "id")) == [("a", 2, 2)]


@pytest.mark.parametrize("slice_rows", [1, 7, 10_000])
def test_version_history_is_independent_of_slice_size(spark, slice_rows):
    rng = random.Random(5)
    rows = [
        (
            rng.choice("hhhhabc"),
            rng.randint(1, 4),
            row_id,
            rng.choice([None, "x", "x", "x", "y"]),
        )
        for row_id in range(-20, 300)
    ]
    expected = []
    for key, key_rows in groupby(
        sorted(rows, key=lambda row: row[:3]), lambda row: row[0]
    ):
        changes = [
            (value, next(run)[1])
            for value, run in groupby(key_rows, lambda row: row[3])
        ]
        for version_no, ((value, valid_from), (_, valid_to)) in enumerate(
            pairwise([*changes, (None, None)]), start=1
        ):
            expected.append((key, version_no, value, valid_from, valid_to))
    versions_df = create_df(
        spark, "id string, batch_no int, row_id long, value string", rows
    )
    assert (
        values(build_version_history(versions_df, "id", ["value"], slice_rows))
        == expected
    )


def test_exact_quantiles_match_sort_based_reference(spark):
    rng = random.Random(6)
    groups = {
        "one": [0],
        "ties": [5] * 40 + [6] * 40,
        "wide": [rng.randrange(10 ** rng.randint(1, 12)) for _ in range(501)],
    }
    quantiles = {
        "low": Fraction(1, 100),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    counts = [
        (name, *entry)
        for name, samples in groups.items()
        for entry in Counter(samples).items()
    ]
    histogram_df = create_df(spark, "name string, value long, weight long", counts)
    assert values(exact_quantiles(histogram_df, ["name"], quantiles)) == [
        (
            name,
            len(samples),
            *(
                sorted(samples)[math.ceil(q * len(samples)) - 1]
                for q in quantiles.values()
            ),
        )
        for name, samples in groups.items()
    ]


def test_connected_components_handles_long_chains_cycles_and_hubs(spark):
    rng = random.Random(7)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(300, 600), 300)),
        *((899, leaf) for leaf in range(600, 899)),
        *((rng.randrange(900, 1200), rng.randrange(900, 1200)) for _ in range(200)),
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (2001, 2000),
        (3000, 3000),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        values(connected_components(create_df(spark, "a int, b int", edges)))
        == expected
    )


@pytest.mark.parametrize(
    ("minimum", "large_basket", "block_size"),
    [(3, 16, 1024), (3, 1, 4), (1, 3, 5), (4, 6, 9)],
)
def test_frequent_pairs_are_exact_across_thresholds_and_block_sizes(
    spark, minimum, large_basket, block_size
):
    rng = random.Random(8)
    basket_sizes = [70, 60, 60, 40, 20, *(rng.randint(1, 8) for _ in range(60))]
    rows = [
        (basket, item)
        for basket, size in enumerate(basket_sizes)
        for item in rng.sample(range(90), size)
    ]
    baskets_by_item = defaultdict(set)
    for basket, item in rows:
        baskets_by_item[item].add(basket)
    expected = [
        (a, b, support, len(baskets_by_item[a]), len(baskets_by_item[b]))
        for a, b in combinations(sorted(baskets_by_item), 2)
        if (support := len(baskets_by_item[a] & baskets_by_item[b])) >= minimum
    ]
    pairs_df = frequent_pairs(
        create_df(spark, "basket int, item int", rows),
        minimum,
        large_basket,
        block_size,
    )
    assert values(pairs_df) == expected


def test_frequent_pairs_avoids_pair_explosion_on_large_basket(spark):
    # All 100,000 items are frequent and share one basket; enumerating its five billion pairs would be infeasible.
    basket_expr = "explode(array(-1, id div 2 * 2, id div 2 * 2 + 1)) AS basket"
    basket_items_df = spark.range(100_000).selectExpr(basket_expr, "id AS item")
    assert frequent_pairs(basket_items_df, 3).count() == 50_000
