from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import RawRows, customer, item, order, seller, fetch_sql_rows, values
from tillhouse.analytics import kpis, queries, sql
from tillhouse.operators.star import DerivedStarSchema
from tillhouse.plans.load import load
from tillhouse.storage.table import MissingTableError


def test_mean_delivery_time_is_weighted_by_item_count(spark):
    orders = [
        order("a", arrived="2024-01-11 10:00:00"),
        order("b", arrived="2024-01-15 10:00:00"),
    ]
    items = [item("a", "1"), item("a", "2"), item("a", "3"), item("b")]
    star = DerivedStarSchema(
        RawRows(spark, customers=[customer()], orders=orders, items=items)
    )
    assert values(kpis.delivery_time_by_state(star)) == [("SP", 2, 2)]


def test_top_sellers_breaks_ties_by_id_and_excludes_unknown_sellers(spark):
    seller_ids = [f"s{i:02d}" for i in range(11)]
    items = [
        item(number=str(i), seller_id=seller_id)
        for i, seller_id in enumerate([*seller_ids, "a stranger"])
    ]
    star = DerivedStarSchema(
        RawRows(spark, sellers=map(seller, seller_ids), orders=[order()], items=items)
    )
    assert [row.seller_id for row in kpis.top_sellers(star).collect()] == seller_ids[
        :10
    ]


@pytest.mark.parametrize("name", kpis.KPI_SECTIONS)
def test_row_order_matches_reference_sql(spark, odd_archive, name):
    actual = getattr(queries, name)(spark, odd_archive).collect()
    assert actual == fetch_sql_rows(odd_archive, getattr(sql, name.upper()))


def test_missing_warehouse_raises_error(warehouse):
    with pytest.raises(MissingTableError, match="No warehouse"):
        kpis.kpi_report(warehouse)


def test_failing_kpi_is_reported_without_blocking_other_kpis(spark, warehouse, caplog):
    def failing_kpi(star):
        return kpis.top_sellers(star).withColumn(
            "seller_city", F.raise_error("broken on purpose")
        )

    raw = RawRows(
        spark,
        customers=[customer()],
        sellers=[seller()],
        orders=[order()],
        items=[item()],
    )
    load(raw, warehouse)
    sections = {
        **kpis.KPI_SECTIONS,
        "top_sellers": replace(kpis.KPI_SECTIONS["top_sellers"], compute=failing_kpi),
    }
    report = kpis.kpi_report(warehouse, sections)
    assert list(report.failures) == ["top_sellers"]
    assert "top_sellers failed" in caplog.text
    assert values(report.rows, "kpi", "label") == [
        ("orders_by_state", "SP"),
        ("revenue_by_month", "2024-01"),
    ]
