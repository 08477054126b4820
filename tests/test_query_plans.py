"""Check the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import RawRows, item, order, write_archive
from tillhouse.analytics import queries as analytics
from tillhouse.operators import queries as operators
from tillhouse.operators.incremental import filter_by_orders
from tillhouse.operators.star import build_archive_star, build_facts
from tillhouse.plans.load import load
from tillhouse.quality import queries as quality
from tillhouse.sources import queries as sources
from tillhouse.sources.archive import Archive
from tillhouse.sources.catalog import ITEMS, ORDERS
from tillhouse.storage.schema import FACT_ORDERS


@pytest.fixture
def at_scale(spark):
    """Return a session that plans small data as if it were large: no auto-broadcast and a low skew threshold."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        sources.scan_csv,
        analytics.revenue_trend,
        analytics.top_sellers_by_month,
        analytics.buyer_value,
        analytics.products_bought_together,
        quality.customer_changes,
        quality.watermark_history,
        quality.late_orders,
    ],
)
def test_no_python_workers_and_no_cross_joins(at_scale, odd_archive, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        get_executed_plan(query(at_scale, odd_archive)),
    )


def test_orders_and_items_are_partially_deduplicated_before_shuffle(
    at_scale, odd_archive
):
    star = build_archive_star(at_scale, odd_archive)
    filtered_facts_df = build_facts(
        filter_by_orders(star.raw.rows(ITEMS), star.orders), star.orders
    )
    for df in (star.facts, filtered_facts_df):
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning(.*)\n.*WindowGroupLimit.*Partial",
            get_executed_plan(df),
        )
        assert {"order_item_id" in key for key in shuffle_keys} == {True, False}


def test_skew_join_splits_hot_order_across_tasks(at_scale, tmp_path):
    items = [item("hot", str(item_no)) for item_no in range(4000)] + [
        item(f"o{n}") for n in range(100)
    ]
    orders = [order("hot"), *(order(f"o{n}") for n in range(100))]
    facts_df = operators.fact_orders(
        at_scale, write_archive(tmp_path, orders=orders, items=items)
    )
    assert len(facts_df.collect()) == len(items)
    assert "skew=true" in get_executed_plan(facts_df)


@pytest.mark.parametrize(
    ("query", "exchanges"),
    [
        (analytics.revenue_by_month, 4),
        (analytics.orders_by_state, 6),
        (analytics.delivery_time_by_state, 6),
    ],
)
def test_items_are_aggregated_before_join_with_orders(
    at_scale, odd_archive, query, exchanges
):
    plan = get_executed_plan(query(at_scale, odd_archive))
    exchange_inputs = re.findall(r"Exchange hashpartitioning.*\n[ :+-]*(\w+)", plan)
    assert len(exchange_inputs) == exchanges
    assert set(exchange_inputs) == {"HashAggregate", "WindowGroupLimit"}


def test_scans_prune_columns_and_push_down_batch_filter(at_scale, odd_archive):
    plan = get_executed_plan(analytics.top_sellers(at_scale, odd_archive))
    columns_read = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.search(
        "shipping_limit_date|order_approved_at|order_delivered|zip_code", columns_read
    )
    assert "LessThanOrEqual(batch_no,5)" in get_executed_plan(
        Archive(at_scale, odd_archive).up_to(5).rows(ORDERS)
    )


def test_foreign_key_check_scans_each_dimension_source_once(at_scale, odd_archive):
    plan = get_executed_plan(quality.check_foreign_keys(at_scale, odd_archive))
    # Two scans for the facts, and one for each of the four dimensions.
    assert plan.count("FileScan") == 6


def test_top_sellers_avoids_global_sort(at_scale, odd_archive):
    plan = get_executed_plan(analytics.top_sellers(at_scale, odd_archive))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_month_filter_prunes_fact_partitions(spark, warehouse):
    load(RawRows(spark, orders=[order()], items=[item()]), warehouse, dimensions=())
    january_df = (
        warehouse.table(FACT_ORDERS)
        .read_stored()
        .where(F.col("purchase_month") == 202401)
    )
    assert re.search(r"PartitionFilters: \[[^\]]*202401", get_executed_plan(january_df))
    assert january_df.count() == 1
