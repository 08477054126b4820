"""Check each report's hardest edge case on a small dataset against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    RawRows,
    customer,
    item,
    order,
    make_payment,
    product,
    seller,
    values,
)
from tillhouse.analytics import buyers, delivery, revenue, sellers
from tillhouse.operators.cleaning import clean_valid_rows
from tillhouse.operators.star import DerivedStarSchema
from tillhouse.plans.load import load
from tillhouse.quality import (
    constraints,
    exports,
    late_data,
    plausibility,
    reconciliation,
)
from tillhouse.sources.catalog import PAYMENTS, REVIEWS
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def shop(spark) -> DerivedStarSchema:
    """Build a star schema spanning a year boundary: three delivered orders (two by one buyer) and one canceled."""
    return DerivedStarSchema(
        RawRows(
            spark,
            customers=[
                customer("c1", "u1", "SP"),
                customer("c2", "u1", "SP"),
                customer("c3", "u2", "AM"),
            ],
            products=[product("p1", "toys"), product("p2", None)],
            sellers=[seller("s1"), seller("s2"), seller("idle")],
            orders=[
                order(
                    "a",
                    "2023-12-31",
                    customer_id="c1",
                    arrived="2024-01-02 12:00:00",
                    promised="2024-01-02",
                ),
                order(
                    "b",
                    "2024-01-07",
                    customer_id="c2",
                    arrived="2024-01-08",
                    promised="2024-01-07",
                ),
                order("c", "2024-01-01", customer_id="c3"),
                order("d", "2024-01-08", "canceled", customer_id="c3"),
            ],
            items=[
                item("a", "1", "10"),
                item("a", "2", "10", "2"),
                item("a", "3", "30", seller_id="s2", product_id="p2"),
                item("b", "1", "5"),
                item("c", "1", "5", seller_id="s2", product_id="lost"),
                item("d", "1", "99"),
            ],
            reviews=[
                {
                    "review_id": "r1",
                    "order_id": "a",
                    "review_score": "5",
                    "review_comment": comment,
                }
                for comment in ("twice", "twice", None)
            ]
            + [{"order_id": "b", "review_score": score} for score in ("1", "6")],
        )
    )


@pytest.fixture(scope="module")
def stored_shop(spark, shop) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    load(shop.raw, warehouse)
    return warehouse


def test_category_revenue_share_excludes_unmatched_products(stored_shop):
    assert values(revenue.revenue_by_category(stored_shop)) == [
        (2023, "Toys", 2, 1, 20, 3, 0.4),
        (2023, "Unknown", 1, 1, 30, 1, 0.6),
        (2024, "Toys", 1, 1, 5, 1, 1.0),
    ]


def test_subtotals_count_each_order_once(stored_shop):
    rows = {row[:2]: row[2:] for row in values(revenue.revenue_rollup(stored_shop))}
    assert len(rows) == 18
    assert (rows["ALL", "ALL"], rows["2024-Q1", "ALL"], rows["ALL", "SP"]) == (
        (60, 5, 3),
        (10, 2, 2),
        (55, 4, 2),
    )


def test_weekday_mean_includes_days_with_only_canceled_orders(stored_shop):
    assert values(revenue.revenue_by_weekday(stored_shop)) == [
        (1, "Monday", 0, 2, 1, 5, Decimal("2.50")),
        (7, "Sunday", 1, 2, 2, 55, Decimal("27.50")),
    ]


def test_rolling_totals_span_days_without_sales_and_ytd_resets(stored_shop):
    rows = {
        row[1]: row[2:]
        for row in values(revenue.revenue_trend(stored_shop))
        if row[0] == "SP"
    }
    assert len(rows) == 8
    assert (rows[date(2024, 1, 6)], rows[date(2024, 1, 7)]) == (
        (0, 50, 50, 0),
        (5, 5, 55, 5),
    )


def test_tied_top_seller_reports_previous_rank_outside_top_n(stored_shop):
    assert values(sellers.top_sellers_by_month(stored_shop, count=1)) == [
        (2023, 12, 1, "s2", "RJ", 30, None),
        (2024, 1, 1, "s1", "RJ", 5, 2),
    ]


def test_joining_reviews_and_items_does_not_fan_out(shop, stored_shop):
    assert values(
        sellers.seller_scorecard(stored_shop, shop.raw.delivered(REVIEWS))
    ) == [
        ("idle", 0, 0, 0, None, 0, None),
        ("s1", 3, 2, 25, 2, 3, Decimal("3.67")),
        ("s2", 2, 2, 35, Decimal("2.50"), 2, 5),
    ]


def test_delivery_at_noon_on_promised_date_is_not_late(shop):
    assert values(delivery.delivery_by_route(shop)) == [
        ("RJ", "SP", 4, 2, Decimal("2.13"), Decimal("1.25"), 1)
    ]


def test_buyer_value_aggregates_across_customer_records(stored_shop):
    assert values(buyers.buyer_value(stored_shop)) == [
        ("u1", 2, 55, datetime(2023, 12, 31), datetime(2024, 1, 7), 0),
        ("u2", 1, 5, datetime(2024, 1, 1), datetime(2024, 1, 1), 6),
    ]


def test_cohorts_count_calendar_months_across_year_boundary(stored_shop):
    assert values(buyers.buyer_cohorts(stored_shop)) == [
        (202312, 0, 1, 1, 1.0, 50),
        (202312, 1, 1, 1, 1.0, 5),
        (202401, 0, 1, 1, 1.0, 5),
    ]


def test_backlog_includes_days_without_activity(spark):
    orders = [
        order("slow", "2024-01-01", arrived="2024-01-06", promised="2024-01-03"),
        order("open", "2024-01-01", "shipped", promised="2030-01-01"),
        order("given up", "2023-01-01", "canceled"),
    ]
    backlog = values(
        delivery.order_backlog(DerivedStarSchema(RawRows(spark, orders=orders)).orders)
    )
    assert [(day.day, *counts) for day, *counts in backlog] == [
        (1, 2, 0),
        (2, 2, 0),
        (3, 2, 0),
        (4, 2, 1),
        (5, 2, 1),
        (6, 1, 0),
    ]


def test_revenue_uses_customer_state_as_of_first_order_batch(spark):
    customer_versions = [
        customer(state=state, batch_no=batch)
        for state, batch in [("AM", 2), ("RJ", 2), ("SP", 4)]
    ]
    orders = [
        order("early"),
        order("between", batch_no=3),
        order("between", batch_no=5),
        order("late", batch_no=4),
    ]
    items = [
        item("early", price="1"),
        item("between", price="20"),
        item("late", price="300"),
    ]
    star = DerivedStarSchema(
        RawRows(spark, customers=customer_versions, orders=orders, items=items)
    )
    assert values(revenue.revenue_by_state_as_sold(star)) == [
        ("AM", 1, 0, 1, 0),
        ("RJ", 20, 0, 20, 0),
        ("SP", 300, 321, 0, 21),
    ]


def test_nulls_and_duplicates_count_as_primary_key_violations(spark):
    raw = RawRows(
        spark,
        orders=[order()],
        items=[item(), item(number="1.0"), item(number="x", freight="free")],
    )
    violations = values(
        constraints.check_tables(constraints.build_candidate_rows(raw)).filter(
            "violations > 0"
        )
    )
    assert violations == [
        ("fact_orders", "fact_key", "primary_key", 3, 2),
        ("fact_orders", "freight_value", "not_null", 3, 1),
        ("fact_orders", "order_item_id", "not_null", 3, 1),
    ]


def test_orphaned_keys_are_classified_as_quarantined_or_absent(spark):
    rows_by_source = {
        "customers": [customer(" c1 ", state="S")],
        "sellers": [seller()],
        "orders": [order()],
    }
    star = DerivedStarSchema(
        RawRows(spark, items=[item(), item(number="2")], **rows_by_source)
    )
    assert values(constraints.orphaned_keys(star.facts, star.raw)) == [
        ("customer_id", "c1", 2, 20, "quarantined"),
        ("product_id", "p1", 2, 20, "absent"),
    ]


def test_top_rejection_reason_breaks_ties_alphabetically(spark):
    raw = RawRows(
        spark,
        sellers=[
            seller(None),
            seller(state="R"),
            seller(),
            seller(),
            seller(batch_no=2),
        ],
    )
    assert values(exports.validation_counts(raw)) == [
        ("sellers", 1, 4, 2, 2, 0.5, "Invalid state length (must be 2)"),
        ("sellers", 2, 1, 1, 0, 0.0, None),
    ]


def test_versions_are_compared_after_cleaning_and_ordered_by_batch_first(spark):
    rows = [
        seller(city=None, batch_no=2),
        seller(" s1", "rj", "VILA ALTA"),
        seller(),
        seller("once"),
    ]
    assert values(exports.repeated_keys(RawRows(spark, sellers=rows))) == [
        ("sellers", "s1", 3, 2, 1, 1, 2)
    ]


def test_quarantined_row_is_repaired_only_by_later_valid_row(spark):
    rows = [
        seller(" s1 ", "R"),
        seller(),
        seller(state="R"),
        seller("s2", "R"),
        seller(None),
    ]
    actual = values(
        exports.open_quarantine(RawRows(spark, sellers=rows)), "row_id", "state"
    )
    assert actual == [(1, "repaired"), (3, "stale"), (4, "open"), (5, "no_key")]


def test_coercion_losses_exclude_missing_values_and_rejected_rows(spark):
    rows = [
        item(price="-1", freight="a"),
        item(freight="NA"),
        item(freight="z"),
        item(freight="1e9"),
        item(),
    ]
    losses_df = exports.coercion_losses(RawRows(spark, items=rows)).filter(
        "lost_count > 0"
    )
    assert values(losses_df) == [("items", "freight_value", 1, 2, 1, "z")]


@pytest.fixture(scope="module")
def latecomers(spark) -> RawRows:
    second_batch = [
        ("a", "2024-01-10"),
        ("b", "2024-01-09"),
        ("c", "junk"),
        ("d", "2024-01-10 00:00:01"),
    ]
    first_batch = [order("a", "2024-01-10"), order("invalid", "2030-01-01", None)]
    return RawRows(
        spark, orders=[*first_batch, *(order(*row, batch_no=2) for row in second_batch)]
    )


def test_row_exactly_at_watermark_is_skipped(latecomers):
    assert values(late_data.watermark_history(latecomers)) == [
        (1, None, datetime(2024, 1, 10), 1, 0),
        (2, datetime(2024, 1, 10), datetime(2024, 1, 10, 0, 0, 1), 1, 3),
    ]


def test_late_rows_are_classified_as_missed_updates_or_missed_orders(latecomers):
    actual = values(
        late_data.late_orders(latecomers, 1),
        "order_id",
        "seconds_behind",
        "order_loaded",
    )
    assert actual == [("a", 0, True), ("b", 86_400, False), ("c", None, False)]


def test_lookback_boundary_is_exclusive(latecomers):
    assert values(late_data.evaluate_watermark_lookbacks(latecomers, 1, (0, 1, 2))) == [
        (0, 0, 3, 0),
        (1, 1, 2, 1),
        (2, 2, 1, 1),
    ]


def test_timeline_check_allows_equal_timestamps_and_same_day_promised_date(spark):
    orders = [
        order("fine", arrived="2024-01-10 10:00:00", promised="2024-01-10"),
        order("odd", status="shipped", arrived="2024-01-10 09:59:59"),
    ]
    violations_df = plausibility.order_timeline_faults(
        DerivedStarSchema(RawRows(spark, orders=orders)).orders
    )
    assert values(violations_df) == [
        ("odd", 2, "arrived_before_purchase"),
        ("odd", 2, "arrived_but_not_delivered"),
    ]


def test_price_exactly_at_outlier_threshold_is_not_flagged(spark):
    prices = ["1.99", "2", "10", "10", "10", "50", "50.01"]
    items = [
        item(number=str(item_no), price=price) for item_no, price in enumerate(prices)
    ]
    outliers_df = plausibility.price_outliers(
        DerivedStarSchema(RawRows(spark, orders=[order()], items=items))
    )
    assert values(outliers_df, "price", "median_price") == [
        (Decimal("1.99"), 10),
        (Decimal("50.01"), 10),
    ]


def test_item_reconciliation_assigns_one_outcome_per_row(spark):
    items = [
        item(batch_no=2),
        item(number="1.0"),
        item(freight="free"),
        item(price="-1"),
        item(" o1", price="-1"),
    ]
    assert values(
        reconciliation.item_reconciliation(
            RawRows(spark, orders=[order()], items=items)
        )
    ) == [
        (1, "loaded", "o1_1", 1),
        (2, "superseded", "o1_1", 1),
        (3, "set_aside", None, None),
        (4, "quarantined", None, None),
        (5, "no_order", None, None),
    ]


def test_payment_reconciliation_deduplicates_payments(spark):
    order_ids = ("twice", "short", "unpaid")
    payments = [
        make_payment("twice"),
        make_payment("twice", batch_no=2),
        make_payment("short", "10.99"),
        make_payment("stray"),
    ]
    raw = RawRows(
        spark,
        orders=[*map(order, order_ids)],
        items=[*map(item, order_ids)],
        payments=payments,
    )
    df = reconciliation.payment_reconciliation(
        DerivedStarSchema(raw).order_totals(), clean_valid_rows(raw, PAYMENTS)
    )
    assert values(df) == [
        ("short", 11, Decimal("10.99"), 1, "underpaid"),
        ("stray", None, 11, 1, "no_items"),
        ("twice", 11, 11, 1, "matched"),
        ("unpaid", 11, None, 0, "no_payment"),
    ]
