"""Business reports computed from the archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    buyers,
    delivery,
    estimates,
    kpis,
    revenue,
    sellers,
)
from tillhouse.operators.cleaning import clean_valid_rows
from tillhouse.operators.star import build_archive_star
from tillhouse.plans.load import load
from tillhouse.sources.archive import Archive
from tillhouse.sources.catalog import CUSTOMERS, ITEMS, REVIEWS
from tillhouse.storage.warehouse import Warehouse


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a temporary warehouse and return the four KPIs in one report."""
    warehouse = Warehouse.temporary(spark)
    load(Archive(spark, data_dir), warehouse)
    return kpis.kpi_report(warehouse).rows


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue per purchase month."""
    return kpis.revenue_by_month(build_archive_star(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by delivered revenue."""
    return kpis.top_sellers(build_archive_star(spark, data_dir))


def delivery_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean days from purchase to delivery and delivered order count per customer state."""
    return kpis.delivery_time_by_state(build_archive_star(spark, data_dir))


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders of any status per customer state."""
    return kpis.orders_by_state(build_archive_star(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue, freight and order count per year and product category."""
    return revenue.revenue_by_category(build_archive_star(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered revenue and order count by period and customer state, with all subtotals."""
    return revenue.revenue_rollup(build_archive_star(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and delivered revenue per day of the week."""
    return revenue.revenue_by_weekday(build_archive_star(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delivered revenue per customer state, with trailing and year-to-date totals."""
    return revenue.revenue_trend(build_archive_star(spark, data_dir))


def revenue_by_state_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivered revenue by point-in-time customer state with revenue by current customer state."""
    return revenue.revenue_by_state_as_sold(build_archive_star(spark, data_dir))


def top_sellers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers per month, with their rank in the previous month."""
    return sellers.top_sellers_by_month(build_archive_star(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and buyer counts, revenue, delivery time and review score for every seller."""
    reviews = Archive(spark, data_dir).delivered(REVIEWS)
    return sellers.seller_scorecard(build_archive_star(spark, data_dir), reviews)


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time, freight and late item count per seller state and customer state."""
    return delivery.delivery_by_route(build_archive_star(spark, data_dir))


def order_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and 90th percentile of approval, handling and transit time per month."""
    return delivery.order_stage_times(build_archive_star(spark, data_dir).orders)


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return delivery.order_backlog(build_archive_star(spark, data_dir).orders)


def buyer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and recency per buyer, across all of their customer records."""
    return buyers.buyer_value(build_archive_star(spark, data_dir))


def buyer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for buyer cohorts defined by first purchase month."""
    return buyers.buyer_cohorts(build_archive_star(spark, data_dir))


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve buyer identities by grouping buyer ids linked through shared customer ids."""
    return buyers.buyer_identity_groups(
        clean_valid_rows(Archive(spark, data_dir), CUSTOMERS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders."""
    return baskets.products_bought_together(build_archive_star(spark, data_dir))


def approx_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per customer state."""
    return estimates.approx_orders_by_state(build_archive_star(spark, data_dir))


def approx_buyers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per period from stored monthly sketches."""
    warehouse = Warehouse.temporary(spark)
    estimates.write_monthly_buyer_sketches(
        build_archive_star(spark, data_dir), warehouse
    )
    return estimates.approx_buyers_by_period(warehouse)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivery days per customer state."""
    return estimates.approx_delivery_percentiles(build_archive_star(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter sellers and products among the valid item rows."""
    return estimates.approx_heavy_keys(
        clean_valid_rows(Archive(spark, data_dir), ITEMS)
    )
