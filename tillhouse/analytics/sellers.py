"""Seller rankings and performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.grain import (
    with_purchase_date,
    item_days,
    join_customer,
    filter_by_status,
)
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, exact_mean, sum_money
from tillhouse.functions.times import month_start
from tillhouse.operators.cleaning import clean
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import DELIVERED, StarSchema
from tillhouse.operators.versions import top_per_group
from tillhouse.runtime import materialize
from tillhouse.sources.catalog import REVIEWS
from tillhouse.sources.raw import conform


def top_sellers_by_month(star: StarSchema, count: int = 10) -> DataFrame:
    """Return each month's top sellers by delivered revenue, with their rank in the previous month.

    The previous rank may be far outside the top ``count``. It is computed by counting the sellers
    ranked at least as high, which avoids sorting all of a month's sellers in a single task.
    """
    monthly_revenue = (
        with_purchase_date(filter_by_status(star.order_totals("seller_id")))
        .groupBy(month_start(F.col("date")).alias("first_day"), "seller_id")
        .agg(sum_money("revenue").alias("revenue"))
    )
    seller_states = star.sellers.select("seller_id", "seller_state")
    monthly_revenue = materialize(
        join_lookup(monthly_revenue, seller_states, "seller_id")
    )

    sort_key = F.struct((-F.col("revenue")).alias("behind"), "seller_id")
    top_sellers = top_per_group(
        monthly_revenue, ["first_day"], [F.desc("revenue"), F.asc("seller_id")], count
    )
    previous_month = monthly_revenue.select(
        F.add_months("first_day", 1).alias("first_day"),
        "seller_id",
        sort_key.alias("standing"),
    )
    join_keys = ["first_day", "seller_id"]
    # Both broadcasts hold at most ``count`` rows per month.
    previous_ranks = (
        F.broadcast(
            previous_month.join(F.broadcast(top_sellers), join_keys, "left_semi")
        )
        .join(
            previous_month.select("first_day", F.col("standing").alias("rival")),
            "first_day",
        )
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return top_sellers.join(previous_ranks, join_keys, "left").select(
        F.year("first_day").alias("year"),
        F.month("first_day").alias("month"),
        "position",
        "seller_id",
        "seller_state",
        "revenue",
        "previous_position",
    )


def seller_scorecard(star: StarSchema, raw_reviews: DataFrame) -> DataFrame:
    """Return one row per seller with orders, buyers, delivered revenue, delivery time and review score.

    A review counts once for each seller in its order. Facts and reviews are both aggregated before
    the join to avoid fan-out.

    Args:
        star: The star schema.
        raw_reviews: Unprocessed review rows, as received from the source.
    """
    is_delivered = F.col("order_status") == DELIVERED
    timed_item_count = F.when(F.isnotnull("delivery_time_days"), F.col("item_count"))
    delivery_metrics = {
        "revenue": F.col("revenue"),
        "timed_items": timed_item_count,
        "item_days": item_days(),
    }
    seller_orders = star.order_totals("seller_id").withColumns(
        {name: F.when(is_delivered, value) for name, value in delivery_metrics.items()}
    )
    orders_with_scores = join_lookup(
        seller_orders, _aggregate_scores_by_order(raw_reviews), "order_id", "left"
    )
    seller_totals = (
        join_customer(orders_with_scores, star, "left")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_unique_id").alias("buyers"),
            *(
                F.sum(name).alias(name)
                for name in (*delivery_metrics, "reviews", "score")
            ),
        )
    )
    return star.sellers.join(seller_totals, "seller_id", "left").select(
        "seller_id",
        F.zeroifnull("orders").alias("order_count"),
        F.zeroifnull("buyers").alias("buyer_count"),
        F.zeroifnull("revenue").cast(MONEY_TOTAL_TYPE).alias("delivered_revenue"),
        exact_mean(F.col("item_days"), F.col("timed_items")).alias(
            "avg_delivery_time_days"
        ),
        F.zeroifnull("reviews").alias("review_count"),
        exact_mean(F.col("score"), F.col("reviews")).alias("avg_review_score"),
    )


def _aggregate_scores_by_order(raw_reviews: DataFrame) -> DataFrame:
    """Count and sum valid review scores (1 to 5) per order, after deduplicating identical raw rows."""
    distinct_reviews = raw_reviews.withColumn(
        "review_comment", F.sha2("review_comment", 256)
    ).distinct()
    return (
        clean(conform(distinct_reviews, REVIEWS), REVIEWS)
        .filter(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.count("*").alias("reviews"), F.sum("review_score").alias("score"))
    )
