"""Market basket analysis of products frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.star import StarSchema
from tillhouse.runtime import materialize


def products_bought_together(star: StarSchema, minimum_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``minimum_orders`` orders of any size and status.

    ``lift`` is the ratio of observed co-occurrences to those expected if the products were independent.
    """
    basket_items = materialize(
        star.order_totals("product_id")
        .select("order_id", "product_id")
        .toDF("basket", "item")
    )
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        frequent_pairs(basket_items, minimum_orders)
        .toDF("product_a", "product_b", "pair_orders", "orders_a", "orders_b")
        .withColumn(
            "lift",
            F.col("pair_orders").cast("double") * total_orders / lift_denominator,
        )
    )
