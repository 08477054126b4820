"""Evaluate the models against simple baselines on held-out data."""

import shutil
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import duckdb
import numpy as np
import pytest

from tests.support import (
    RawRows,
    customer,
    create_df,
    item,
    order,
    product,
    fetch_sql_rows,
    values,
)
from tillhouse.analytics.sql import BUYER_VALUE
from tillhouse.models import queries, sql
from tillhouse.models.categories import suggest_categories
from tillhouse.models.delivery import (
    predict_delivery_days,
    predict_late_risk,
    predict_open_order_risk,
)
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.segments import segment_buyers
from tillhouse.operators.star import DerivedStarSchema

PREDICTION_CASES = [
    pytest.param(
        queries.delivery_time_model, sql.ROUTE_MEDIAN_DAYS, np.abs, id="delivery days"
    ),
    pytest.param(
        queries.late_delivery_model, sql.STATE_LATE_SHARE, np.square, id="late risk"
    ),
    pytest.param(
        queries.revenue_forecast, sql.WEEKDAY_MEAN_REVENUE, np.square, id="revenue"
    ),
]

DELAYED_DELIVERY_FROM_JULY_SQL = """
    if(regexp_matches(order_purchase_timestamp, '2024-(0[789]|1[012])-'), '2026-01-01',
        order_delivered_customer_date) AS order_delivered_customer_date"""

HIGHER_PRICES_FROM_OCTOBER_SQL = r"""
    if(order_id IN (SELECT regexp_extract(order_id, 'o\d+') FROM raw_orders GROUP BY 1
        HAVING bool_and(order_purchase_timestamp LIKE '2024-1_-%')), '9999', price) AS price"""


def held_out(spark, data_dir, query, baseline_sql):
    """Check that model and baseline cover the same examples, then return labels, model and baseline predictions."""
    rows = values(query(spark, data_dir))
    baseline_rows = sorted(fetch_sql_rows(data_dir, baseline_sql))
    assert [row[:-1] for row in rows] == [row[:-1] for row in baseline_rows]
    predicted = np.array([row[-1] for row in rows], dtype=float)
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    return (
        np.array([float(row[-2]) for row in rows]),
        predicted,
        np.array([row[-1] for row in baseline_rows]),
    )


@pytest.mark.parametrize(("query", "baseline", "loss"), PREDICTION_CASES)
def test_predictions_outperform_baseline(spark, sample_archive, query, baseline, loss):
    actual, predicted, baseline_predicted = held_out(
        spark, sample_archive, query, baseline
    )
    assert loss(predicted - actual).mean() < loss(baseline_predicted - actual).mean()


@pytest.mark.parametrize(("query", "baseline", "_"), PREDICTION_CASES)
def test_every_example_gets_a_prediction(
    spark, odd_archive, empty_archive, query, baseline, _
):
    assert len(held_out(spark, odd_archive, query, baseline)[0]) > 0
    assert values(query(spark, empty_archive)) == []


@pytest.mark.parametrize(
    ("query", "table", "change"),
    [
        pytest.param(
            queries.delivery_time_model,
            "raw_orders",
            DELAYED_DELIVERY_FROM_JULY_SQL,
            id="delivery days",
        ),
        pytest.param(
            queries.late_delivery_model,
            "raw_orders",
            DELAYED_DELIVERY_FROM_JULY_SQL,
            id="late risk",
        ),
        pytest.param(
            queries.revenue_forecast,
            "raw_order_items",
            HIGHER_PRICES_FROM_OCTOBER_SQL,
            id="revenue",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_archive, tmp_path, query, table, change
):
    altered_dir = shutil.copytree(odd_archive, tmp_path / "altered")
    duckdb.sql(f"""
        COPY (WITH raw_orders AS (FROM '{odd_archive}/raw_orders.parquet')
            SELECT * REPLACE ({change}) FROM '{odd_archive}/{table}.parquet')
        TO '{altered_dir}/{table}.parquet'""")
    before, after = (
        {r[:-2]: r[-2:] for r in values(query(spark, str(d)))}
        for d in (odd_archive, altered_dir)
    )
    assert any(after[key][0] != actual for key, (actual, _) in before.items())
    assert all(
        after[key][1] == pytest.approx(predicted, rel=1e-3)
        for key, (_, predicted) in before.items()
    )


@pytest.mark.parametrize(
    ("promised", "risk"), [("2024-01-20", 0.0), ("2024-01-11", 1.0)]
)
def test_delivery_models_fit_on_single_training_example(spark, promised, risk):
    orders = [
        order("old", arrived="2024-01-13 10:00:00", promised=promised),
        order("new", "2024-08-01", arrived="2024-08-09", promised="2024-08-05"),
    ]
    star = DerivedStarSchema(
        RawRows(spark, orders=orders, items=[item("old"), item("new")])
    )
    cutoff = date(2024, 7, 1)
    assert values(predict_delivery_days(star, cutoff)) == [
        ("new_1", 8, pytest.approx(3))
    ]
    assert values(predict_late_risk(star, cutoff)) == [("new", True, risk)]


def test_open_order_risk_matches_late_rate_of_similar_delivered_orders(spark):
    def make_order(order_id: str, customer_id: str, **kwargs) -> dict:
        return order(order_id, customer_id=customer_id, promised="2024-01-20", **kwargs)

    late_per_ten_orders = {"near": 1, "far": 7}
    delivered_orders = [
        make_order(
            f"{customer_id}{n}",
            customer_id,
            arrived="2024-01-21" if n % 10 < n_late else "2024-01-20 23:59:59",
        )
        for customer_id, n_late in late_per_ten_orders.items()
        for n in range(300)
    ]
    undelivered_orders = [
        *(
            make_order(customer_id, customer_id, status="shipped")
            for customer_id in late_per_ten_orders
        ),
        make_order("given up", "far", status="canceled"),
        order("no promise", status="shipped"),
    ]
    customers = [customer("near", state="SP"), customer("far", state="AM")]
    star = DerivedStarSchema(
        RawRows(
            spark, customers=customers, orders=delivered_orders + undelivered_orders
        )
    )
    risks = dict(values(predict_open_order_risk(star), "order_id", "late_probability"))
    assert risks == pytest.approx({"near": 0.1, "far": 0.7}, abs=0.02)


def test_late_risk_rises_with_order_age_and_short_lead_time_and_is_one_when_overdue(
    spark,
):
    def make_delivered_order(n: int) -> dict:
        due_days = (2, 5, 19)[n % 3]
        actual_days = 30 if n % 20 == 0 else 1 + n % 7
        return order(
            f"o{n}",
            "2024-01-01",
            arrived=f"2024-01-{1 + actual_days:02d}",
            promised=f"2024-01-{1 + due_days:02d}",
        )

    open_order_dates = {
        "fresh": ("2024-03-10", "2024-03-29"),
        "same day": ("2024-03-10", "2024-03-10"),
        "due today": ("2024-02-20", "2024-03-10"),
        "overdue": ("2024-02-19", "2024-03-09"),
    }
    orders = [
        order(name, purchased, "shipped", promised=due)
        for name, (purchased, due) in open_order_dates.items()
    ]
    star = DerivedStarSchema(
        RawRows(spark, orders=[*map(make_delivered_order, range(600)), *orders])
    )
    risks = dict(values(predict_open_order_risk(star), "order_id", "late_probability"))
    assert risks["fresh"] < 0.1 and risks["same day"] > 0.7
    assert 0.8 < risks["due today"] < risks["overdue"] == 1


def test_forecast_is_robust_to_single_outlier_order(spark):
    start = date(2024, 10, 1)
    orders = [
        order(f"o{days_ago}", str(start - timedelta(days_ago)))
        for days_ago in range(1, 365)
    ]
    items = [
        *(item(row["order_id"]) for row in orders),
        item("o100", "2", price="1000000"),
    ]
    star = DerivedStarSchema(
        RawRows(spark, customers=[customer()], orders=orders, items=items)
    )
    assert values(forecast_revenue(star, start), "forecast_revenue") == pytest.approx(
        [10] * 28, rel=0.03
    )


def test_category_model_learns_from_numeric_features(spark, sample_archive):
    rows = queries.category_model(spark, sample_archive).collect()
    train, test = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    label_counts = Counter(row.product_category_name for row in train)
    model_correct = sum(
        row.predicted_category == row.product_category_name for row in test
    )
    baseline_correct = sum(
        row.product_category_name == label_counts.most_common(1)[0][0] for row in test
    )
    assert 0.15 <= len(test) / (len(train) + len(test)) <= 0.25
    assert (model_correct - baseline_correct) / len(test) >= 0.25
    assert all(row.predicted_category in label_counts for row in rows)
    assert all(
        (row.split == "unlabelled") == (row.product_category_name in ("Unknown", ""))
        for row in rows
    )


@pytest.mark.parametrize(("category", "suggested"), [(None, None), ("toys", "Toys")])
def test_products_without_features_get_a_category_if_any_label_exists(
    spark, category, suggested
):
    products = DerivedStarSchema(
        RawRows(spark, products=[product("a", category), product("b", None)])
    ).products
    assert (
        values(suggest_categories(products, test_percent=0), "predicted_category")
        == [suggested] * 2
    )


@pytest.mark.parametrize("archive", ["sample_archive", "odd_archive"])
def test_segments_are_compact_clusters_ordered_by_spend(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    rows = values(queries.buyer_segments(spark, data_dir))
    buyers = sorted(fetch_sql_rows(data_dir, BUYER_VALUE))
    assert [row[:4] for row in rows] == [
        (buyer, recency, count, spend) for buyer, count, spend, *_, recency in buyers
    ]

    features = np.array(
        [
            (recency, np.log(count), np.log1p(float(spend)))
            for _, recency, count, spend, _ in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] - 1 for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = np.square(features[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= np.square(features).sum() / 2
    )
    assert (
        centroids[0, 2] == centroids[:, 2].min()
        and centroids[4, 2] == centroids[:, 2].max()
    )


@pytest.mark.parametrize(
    ("spent", "segments"), [([], []), ([5, 5], [1, 1]), ([90, 5, 90], [2, 1, 2])]
)
def test_fewer_distinct_buyers_than_segments(spark, spent, segments):
    schema = "customer_unique_id string, recency_days int, order_count long, revenue decimal(20,2)"
    buyers_df = create_df(
        spark,
        schema,
        [(f"u{n}", 3, 1, Decimal(amount)) for n, amount in enumerate(spent)],
    )
    assert [row[-1] for row in values(segment_buyers(buyers_df))] == segments
