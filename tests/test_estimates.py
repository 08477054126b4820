"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import fetch_sql_rows, values
from tillhouse.analytics import queries, sql
from tillhouse.analytics.estimates import approx_heavy_keys


@pytest.fixture(params=["sample_archive", "odd_archive", "empty_archive"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.approx_orders_by_state, sql.EXACT_ORDERS_BY_STATE, id="by state"
        ),
        pytest.param(
            queries.approx_buyers_by_period, sql.EXACT_BUYERS_BY_PERIOD, id="by period"
        ),
    ],
)
def test_distinct_counts(spark, data_dir, query, statement):
    exact_rows = sorted(fetch_sql_rows(data_dir, statement))
    for actual, exact in zip(values(query(spark, data_dir)), exact_rows, strict=True):
        assert actual[:2] == exact[:2]
        for estimate, count in zip(actual[2:], exact[2:], strict=True):
            assert estimate >= 1
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_delivery_percentiles(spark, data_dir):
    exact = dict(fetch_sql_rows(data_dir, sql.DELIVERY_DAYS_BY_STATE))
    actual = values(queries.approx_delivery_percentiles(spark, data_dir))
    assert [row[0] for row in actual] == sorted(exact)
    for state, count, *estimates in actual:
        days = exact[state]
        assert count == len(days)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in days
            assert bisect_left(days, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(days, estimate) >= (quantile - 0.002) * count - 1


def assert_heavy_hitters(
    actual: list[tuple], exact: dict[tuple, int], total: int
) -> None:
    estimates = {(name, value): count for name, value, count, _ in actual}
    assert len(estimates) == len(actual)
    assert all(row[3] == total for row in actual)
    assert {key for key, count in exact.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for key, count in estimates.items():
        assert exact[key] >= 0.001 * total
        assert abs(count - exact[key]) <= 0.001 * total


def test_heavy_hitters(spark, data_dir):
    exact = {
        (name, value): count
        for name, value, count in fetch_sql_rows(data_dir, sql.ITEM_ROWS_BY_KEY)
    }
    assert_heavy_hitters(
        values(queries.approx_heavy_keys(spark, data_dir)),
        exact,
        sum(exact.values()) // 2,
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    seller_id_expr = "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN string(id % 499 div 3) ELSE concat('x', id) END"
    df = spark.range(0, 600_000, 1, 5).selectExpr(f"{seller_id_expr} AS seller_id")
    counts_df = df.groupBy("seller_id").count().filter("count > 1")
    exact = {("seller_id", value): count for value, count in counts_df.collect()}
    assert_heavy_hitters(values(approx_heavy_keys(df, ("seller_id",))), exact, 600_000)
