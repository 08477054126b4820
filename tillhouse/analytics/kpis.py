"""The four core business KPIs and the report that combines them."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.grain import (
    with_purchase_date,
    item_days,
    aggregate_by_customer,
    filter_by_status,
)
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, exact_mean, sum_money
from tillhouse.operators.star import DELIVERED, StarSchema
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.sources.raw import union_all
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def revenue_by_month(star: StarSchema, status: str = DELIVERED) -> DataFrame:
    """Return delivered revenue, excluding freight, per purchase month in chronological order.

    Loads write each purchase date before its facts, so joining the date dimension would not change the result.
    """
    return (
        with_purchase_date(filter_by_status(star.order_totals(), status))
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(sum_money("revenue").alias("monthly_revenue"))
        .orderBy("year", "month")
    )


def top_sellers(
    star: StarSchema, count: int = 10, status: str = DELIVERED
) -> DataFrame:
    """Return the top sellers in the seller dimension by delivered revenue, breaking ties by lowest id."""
    sales = filter_by_status(star.order_totals("seller_id"), status)
    return (
        star.sellers.select("seller_id", "seller_city", "seller_state")
        .join(
            sales.groupBy("seller_id").agg(sum_money("revenue").alias("total_revenue")),
            "seller_id",
        )
        .orderBy(F.desc("total_revenue"), "seller_id")
        .limit(count)
    )


def delivery_time_by_state(star: StarSchema, status: str = DELIVERED) -> DataFrame:
    """Mean delivery days and delivered orders per customer state, fastest first.

    The mean is over items, so an order of three items weighs three times.
    """
    orders = filter_by_status(star.order_totals(), status).filter(
        F.isnotnull("delivery_time_days")
    )
    agg_exprs = (
        F.sum(item_days()).alias("days"),
        F.sum("item_count").alias("items"),
        F.count("*").alias("orders"),
    )
    mean_days = exact_mean(F.sum("days"), F.sum("items"))
    return (
        aggregate_by_customer(orders, star, *agg_exprs)
        .groupBy("customer_state")
        .agg(
            mean_days.alias("avg_delivery_time_days"),
            F.sum("orders").alias("delivered_orders_count"),
        )
        .orderBy("avg_delivery_time_days", "customer_state")
    )


def orders_by_state(star: StarSchema) -> DataFrame:
    """Count orders of any status per customer state, highest count first."""
    return (
        aggregate_by_customer(star.order_totals(), star, F.count("*").alias("orders"))
        .groupBy("customer_state")
        .agg(F.sum("orders").alias("total_orders"))
        .orderBy(F.desc("total_orders"), "customer_state")
    )


@dataclass(frozen=True)
class KpiSection:
    """Definition of one KPI's section in the report.

    Attributes:
        compute: The function that computes the KPI.
        ranked_by: A numeric SQL expression used as the ascending sort key. Ties are broken by label.
        columns: A mapping from report column to SQL expression. Unmapped report columns are null.
    """

    compute: Callable[[StarSchema], DataFrame]
    ranked_by: str
    columns: Mapping[str, str]


KPI_SECTIONS = {
    "revenue_by_month": KpiSection(
        revenue_by_month,
        "year",
        {
            "label": "left(string(make_date(year, month, 1)), 7)",
            "amount": "monthly_revenue",
        },
    ),
    "top_sellers": KpiSection(
        top_sellers,
        "-total_revenue",
        {
            "label": "seller_id",
            "seller_city": "seller_city",
            "seller_state": "seller_state",
            "amount": "total_revenue",
        },
    ),
    "delivery_time_by_state": KpiSection(
        delivery_time_by_state,
        "avg_delivery_time_days",
        {
            "label": "customer_state",
            "amount": "avg_delivery_time_days",
            "order_count": "delivered_orders_count",
        },
    ),
    "orders_by_state": KpiSection(
        orders_by_state,
        "-total_orders",
        {"label": "customer_state", "order_count": "total_orders"},
    ),
}

_REPORT_COLUMNS = {
    "label": "string",
    "seller_city": "string",
    "seller_state": "string",
    "amount": MONEY_TOTAL_TYPE,
    "order_count": "bigint",
}


@dataclass(frozen=True)
class KpiReport:
    """Result rows of the successful KPIs and the exception raised by each failed KPI."""

    rows: DataFrame
    failures: dict[str, Exception]


def kpi_report(
    warehouse: Warehouse, sections: Mapping[str, KpiSection] = KPI_SECTIONS
) -> KpiReport:
    """Build the KPI report using only the stored warehouse tables.

    Each KPI is computed independently, so a failure is reported without stopping the others.

    Raises:
        MissingTableError: If the warehouse does not exist.
        ExceptionGroup: If every KPI fails.
    """
    warehouse.require()

    def try_compute(name: str) -> DataFrame | Exception:
        try:
            return materialize(_compute_section(warehouse, name, sections[name]))
        except Exception as error:
            log.error("The KPI %s failed: %s", name, error)
            return error

    tasks = (partial(try_compute, name) for name in sections)
    results = dict(
        zip(sections, run_concurrently(warehouse.spark, *tasks), strict=True)
    )
    failures = {
        name: error for name, error in results.items() if isinstance(error, Exception)
    }
    if len(failures) == len(sections):
        raise ExceptionGroup("Every KPI failed", list(failures.values()))
    report_df = union_all(results[name] for name in sections if name not in failures)
    position = F.row_number().over(
        Window.partitionBy("kpi").orderBy("ranked_by", "label")
    )
    return KpiReport(
        report_df.select("kpi", position.alias("position"), *_REPORT_COLUMNS), failures
    )


def _compute_section(star: StarSchema, name: str, section: KpiSection) -> DataFrame:
    def build_column(column: str) -> Column:
        return F.expr(section.columns.get(column, "NULL")).cast(_REPORT_COLUMNS[column])

    return section.compute(star).select(
        F.lit(name).alias("kpi"),
        F.expr(section.ranked_by).cast(MONEY_TOTAL_TYPE).alias("ranked_by"),
        *(build_column(column).alias(column) for column in _REPORT_COLUMNS),
    )
