"""Detect values that pass validation individually but are inconsistent with related values."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import from_hundredths
from tillhouse.functions.times import is_later_day
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.star import DELIVERED, StarSchema
from tillhouse.runtime import materialize
from tillhouse.sources.catalog import ORDER_TIMESTAMP_COLUMNS


def order_timeline_faults(orders: DataFrame) -> DataFrame:
    """Return one row per order and ``fault``: timestamps that are out of sequence or contradict the status.

    These orders are still loaded, so they explain negative and missing delivery times.

    Args:
        orders: Cleaned orders.
    """
    purchased_at, approved_at, shipped_at, delivered_at, estimated_delivery = map(
        F.col, ORDER_TIMESTAMP_COLUMNS
    )
    is_delivered = F.col("order_status") == DELIVERED
    fault_conditions = {
        "unreadable_purchase_time": purchased_at.isNull(),
        "approved_before_purchase": approved_at < purchased_at,
        "shipped_before_approval": shipped_at < approved_at,
        "arrived_before_shipping": delivered_at < shipped_at,
        "arrived_before_purchase": delivered_at < purchased_at,
        "promised_before_purchase": is_later_day(purchased_at, estimated_delivery),
        "delivered_without_arrival": is_delivered & delivered_at.isNull(),
        "arrived_but_not_delivered": ~is_delivered & delivered_at.isNotNull(),
    }
    faults = F.array(
        *(F.when(condition, name) for name, condition in fault_conditions.items())
    )
    return orders.select("order_id", "row_id", F.explode(faults).alias("fault")).dropna(
        subset="fault"
    )


def price_outliers(
    star: StarSchema, factor: int = 5, minimum_sales: int = 5
) -> DataFrame:
    """Return fact rows priced more than ``factor`` times above or below their product's median price.

    A misplaced decimal point or a zero price passes validation and directly affects revenue.
    Products with fewer than ``minimum_sales`` fact rows have no reliable median and are skipped.
    """
    sales = materialize(star.facts.select("fact_key", "product_id", "price"))
    histogram = sales.groupBy(
        "product_id", (F.col("price") * 100).cast("bigint").alias("value")
    ).agg(F.count("*").alias("weight"))
    median_prices = (
        exact_quantiles(histogram, ["product_id"], {"median": Fraction(1, 2)})
        .filter(F.col("total") >= minimum_sales)
        .select(
            "product_id",
            from_hundredths(F.col("median")).alias("median_price"),
            "total",
        )
    )
    price = F.col("price")
    median = F.col("median_price")
    return (
        join_lookup(sales, median_prices, "product_id")
        .filter((price > median * factor) | (price * factor < median))
        .select(
            "fact_key",
            "product_id",
            price,
            median,
            F.col("total").alias("product_sales"),
        )
    )
