"""Delivery times, late deliveries and order backlog."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.grain import item_days, join_customer, filter_by_status
from tillhouse.functions.numbers import exact_mean, sum_where
from tillhouse.functions.times import is_later_day, month_key, seconds_between
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.star import DELIVERED, DerivedStarSchema
from tillhouse.runtime import materialize

ABANDONED_STATUSES = ("canceled", "unavailable")

STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def delivery_by_route(star: DerivedStarSchema) -> DataFrame:
    """Return delivery time, freight and late item count per seller state and customer state.

    An item is late if it is delivered on a calendar day after its estimated delivery date.
    """
    is_late = is_later_day(
        F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    )
    shipments = filter_by_status(star.order_totals("seller_id")).filter(
        F.isnotnull("delivery_time_days")
    )
    item_count = F.sum("item_count")
    return (
        join_customer(join_lookup(shipments, star.sellers, "seller_id"), star)
        .groupBy("seller_state", "customer_state")
        .agg(
            item_count.alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            exact_mean(F.sum(item_days()), item_count).alias("avg_delivery_time_days"),
            exact_mean(F.sum("freight"), item_count).alias("avg_freight"),
            sum_where(is_late, "item_count").alias("late_items"),
        )
    )


def order_stage_times(orders: DataFrame) -> DataFrame:
    """Return the exact median and 90th percentile of each stage's duration per purchase month.

    Negative durations come from out-of-order timestamps and are counted separately.

    Args:
        orders: Cleaned orders, one row per order.
    """
    purchase_ts = F.col("order_purchase_timestamp")
    durations = (
        seconds_between(F.col(start), F.col(end)).alias(stage)
        for stage, (start, end) in STAGES.items()
    )
    group_cols = ["purchase_month", "stage"]
    histogram = materialize(
        orders.filter(purchase_ts.isNotNull())
        .select(month_key(purchase_ts).alias("purchase_month"), *durations)
        .unpivot("purchase_month", list(STAGES), "stage", "value")
        .filter(F.isnotnull("value"))
        .groupBy(*group_cols, "value")
        .agg(F.count("*").alias("weight"))
    )
    is_non_negative = F.col("value") >= 0
    counts = histogram.groupBy(*group_cols).agg(
        sum_where(is_non_negative, "weight").alias("order_count"),
        sum_where(~is_non_negative, "weight").alias("negative_count"),
    )
    probabilities = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    quantiles = exact_quantiles(
        histogram.filter(is_non_negative), group_cols, probabilities
    ).drop("total")
    return counts.join(quantiles, group_cols, "left")


def order_backlog(orders: DataFrame) -> DataFrame:
    """Count the open orders, and how many of them are overdue, at the end of each day.

    Each order contributes +1 on its purchase date and -1 on its delivery date, so a running total
    gives the backlog without joining orders to dates. Every date from the first purchase to the last
    purchase or delivery has a row. Canceled and unavailable orders are excluded, as are orders whose
    open interval cannot be determined from their timestamps.

    Args:
        orders: Cleaned orders, one row per order.
    """
    purchase_date = F.col("order_purchase_timestamp").cast("date")
    delivery_date = F.col("order_delivered_customer_date").cast("date")
    due_date = F.col("order_estimated_delivery_date").cast("date")
    has_valid_dates = (
        F.coalesce(delivery_date >= purchase_date, F.col("order_status") != DELIVERED)
        & purchase_date.isNotNull()
    )
    becomes_overdue = (due_date >= purchase_date) & F.coalesce(
        delivery_date > due_date, F.lit(True)
    )

    def make_delta(date: Column, opened: int = 0, overdue: int = 0) -> Column:
        return F.struct(
            date.alias("date"),
            F.lit(opened).alias("opened"),
            F.lit(overdue).alias("overdue"),
        )

    deltas = F.array(
        make_delta(purchase_date, opened=1),
        make_delta(delivery_date, opened=-1),
        make_delta(F.when(becomes_overdue, F.date_add(due_date, 1)), overdue=1),
        make_delta(F.when(becomes_overdue, delivery_date), overdue=-1),
    )
    # Unpartitioned windows are safe here because their input has only one row per day.
    date_window = Window.orderBy("date")
    last_observed_date = F.max(F.when(F.col("observed"), F.col("date"))).over(
        Window.partitionBy()
    )
    gap_days = F.zeroifnull(F.datediff(F.lead("date").over(date_window), "date") - 1)
    return (
        orders.filter(
            has_valid_dates & ~F.col("order_status").isin(*ABANDONED_STATUSES)
        )
        .select(F.inline(deltas))
        .filter(F.isnotnull("date"))
        .groupBy("date")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("overdue").alias("overdue"),
            F.bool_or(F.col("opened") != 0).alias("observed"),
        )
        .withColumn("last_day", last_observed_date)
        .filter(F.col("date") <= F.col("last_day"))
        .select(
            "date",
            gap_days.alias("quiet_days"),
            F.sum("opened").over(date_window).alias("open_orders"),
            F.sum("overdue").over(date_window).alias("overdue_orders"),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            F.date_add("date", "offset").alias("date"), "open_orders", "overdue_orders"
        )
    )
