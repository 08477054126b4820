"""Shared report helpers for filtering facts or order totals and joining the customer dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import DELIVERED, StarSchema


def filter_by_status(facts: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Return the fact rows with the given order status."""
    return facts.filter(F.col("order_status") == status)


def with_purchase_date(facts: DataFrame) -> DataFrame:
    """Drop rows with a null purchase timestamp and add the purchase date as ``date``."""
    purchase_date = F.col("order_purchase_timestamp").cast("date")
    return facts.filter(F.isnotnull("order_purchase_timestamp")).withColumn(
        "date", purchase_date
    )


def item_days() -> Column:
    """The delivery days of a row of order totals, counted once for each of its items."""
    return F.col("delivery_time_days") * F.col("item_count")


def aggregate_by_customer(
    orders: DataFrame, star: StarSchema, *agg_exprs: Column
) -> DataFrame:
    """Aggregate orders per customer, then inner join the customer dimension one-to-one."""
    return (
        orders.groupBy("customer_id")
        .agg(*agg_exprs)
        .join(star.customers, "customer_id")
    )


def join_customer(df: DataFrame, star: StarSchema, how: str = "inner") -> DataFrame:
    """Join the customer dimension. By default, rows with no matching customer are dropped."""
    return join_lookup(df, star.customers, "customer_id", how)
