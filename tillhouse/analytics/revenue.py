"""Delivered revenue by category, period, weekday and day. Revenue is the item price, excluding freight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.grain import (
    with_purchase_date,
    join_customer,
    filter_by_status,
)
from tillhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    exact_mean,
    sum_money,
    safe_ratio,
)
from tillhouse.functions.times import rollup_period_labels, month_start
from tillhouse.operators.cleaning import clean_valid_rows
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import DerivedStarSchema, StarSchema
from tillhouse.sources.catalog import CUSTOMERS, ORDERS

ALL_STATES = "ALL"


def revenue_by_category(star: StarSchema) -> DataFrame:
    """Aggregate items, orders, revenue, freight and share of annual revenue by year and category."""
    year_revenue = F.sum("revenue").over(Window.partitionBy("year"))
    return (
        join_lookup(
            with_purchase_date(filter_by_status(star.order_totals("product_id"))),
            star.products,
            "product_id",
        )
        .groupBy(F.year("date").alias("year"), "product_category_name")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            sum_money("freight").alias("freight"),
        )
        .withColumn("revenue_share", safe_ratio(F.col("revenue"), year_revenue))
    )


def revenue_rollup(star: StarSchema) -> DataFrame:
    """Roll up revenue, items and orders by month, quarter, year and customer state, with all subtotals.

    Each order belongs to one month and one state, so order counts are additive too. Every subtotal
    can therefore be computed from the small month-by-state aggregate instead of the fact table.
    """
    orders = with_purchase_date(filter_by_status(star.order_totals())).withColumn(
        "month", month_start(F.col("date"))
    )
    agg_exprs = (
        sum_money("revenue").alias("revenue"),
        F.sum("item_count").alias("item_count"),
    )
    return (
        join_customer(orders, star)
        .groupBy("month", "customer_state")
        .agg(*agg_exprs, F.count("*").alias("order_count"))
        .withColumn("period", F.explode(rollup_period_labels(F.col("month"))))
        .withColumn(
            "customer_state", F.explode(F.array("customer_state", F.lit(ALL_STATES)))
        )
        .groupBy("period", "customer_state")
        .agg(*agg_exprs, F.sum("order_count").alias("order_count"))
    )


def revenue_by_weekday(star: StarSchema) -> DataFrame:
    """Return the order count, total revenue and average daily revenue for each day of the week."""
    daily_totals = (
        filter_by_status(star.order_totals())
        .groupBy("date_key")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    return (
        star.dates.join(daily_totals, "date_key", "left")
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(
            F.count("*").alias("day_count"),
            F.zeroifnull(F.sum("orders")).alias("order_count"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn(
            "revenue_per_day",
            exact_mean(F.col("revenue"), F.col("day_count"), MONEY_TOTAL_TYPE),
        )
    )


def daily_revenue_by_state(orders: DataFrame, star: StarSchema) -> DataFrame:
    """Aggregate order totals into revenue and order count by customer state and day, omitting days without sales."""
    return (
        join_customer(with_purchase_date(orders), star)
        .groupBy("customer_state", "date")
        .agg(sum_money("revenue").alias("revenue"), F.count("*").alias("order_count"))
    )


def revenue_trend(star: StarSchema) -> DataFrame:
    """Return gap-filled daily revenue by customer state, with rolling 7-day, 28-day and year-to-date totals.

    The windows run over one row per state and day, so their size does not grow with sales volume.
    """
    state_window = Window.partitionBy("customer_state").orderBy("date")
    ytd_window = Window.partitionBy("customer_state", F.year("date")).orderBy("date")
    gap_days = F.zeroifnull(F.datediff(F.lead("date").over(state_window), "date") - 1)

    def rolling_revenue(days: int) -> Column:
        return (
            F.sum("revenue")
            .over(state_window.rowsBetween(1 - days, 0))
            .cast(MONEY_TOTAL_TYPE)
        )

    return (
        daily_revenue_by_state(filter_by_status(star.order_totals()), star)
        .withColumn("quiet_days", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "customer_state",
            F.date_add("date", "offset").alias("date"),
            F.when(F.col("offset") == 0, F.col("revenue"))
            .otherwise(0)
            .alias("revenue"),
        )
        .select(
            "*",
            rolling_revenue(7).alias("revenue_7d"),
            rolling_revenue(28).alias("revenue_28d"),
            F.sum("revenue")
            .over(ytd_window)
            .cast(MONEY_TOTAL_TYPE)
            .alias("revenue_ytd"),
        )
    )


def revenue_by_state_as_sold(star: DerivedStarSchema) -> DataFrame:
    """Attribute revenue both to the customer's state as of the order's first batch and to their latest state.

    The dimension overwrites states (SCD Type 1), so past revenue is reattributed when a customer moves, as measured by
    ``revenue_moved_out`` and ``revenue_moved_in``. Orders with a late-arriving customer use the earliest known state.
    """
    first_batches = (
        clean_valid_rows(star.raw, ORDERS)
        .groupBy("order_id")
        .agg(F.min("batch_no").alias("arrived"))
    )
    sales = (
        filter_by_status(star.order_totals())
        .join(first_batches, "order_id")
        .groupBy("customer_id", "arrived")
        .agg(F.sum("revenue").alias("revenue"))
    )
    # Each customer's array has one entry per export batch, regardless of the number of record versions.
    state_history = (
        clean_valid_rows(star.raw, CUSTOMERS)
        .groupBy("customer_id", "batch_no")
        .agg(
            F.min_by("customer_state", "row_id").alias("first"),
            F.max_by("customer_state", "row_id").alias("last"),
        )
        .groupBy("customer_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("batch_no", "first", "last")), asc=False
            ).alias("states")
        )
    )
    states_as_of_order = F.filter(
        "states", lambda batch: batch["batch_no"] <= F.col("arrived")
    )
    state_as_sold = F.coalesce(
        F.get(states_as_of_order, 0)["last"], F.element_at("states", -1)["first"]
    )
    is_as_sold_state, is_latest_state = (
        F.col("customer_state") == F.col(name) for name in ("as_sold", "latest")
    )
    metric_conditions = {
        "revenue_as_sold": is_as_sold_state,
        "revenue_latest": is_latest_state,
        "revenue_moved_out": ~is_latest_state,
        "revenue_moved_in": ~is_as_sold_state,
    }
    return (
        sales.join(state_history, "customer_id")
        .select(
            "revenue",
            state_as_sold.alias("as_sold"),
            F.col("states")[0]["last"].alias("latest"),
        )
        .withColumn(
            "customer_state", F.explode(F.array_distinct(F.array("as_sold", "latest")))
        )
        .groupBy("customer_state")
        .agg(
            *(
                sum_money(F.when(condition, F.col("revenue"))).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
