"""Buyers: the people behind customer records, identified by ``customer_unique_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.grain import (
    with_purchase_date,
    join_customer,
    filter_by_status,
)
from tillhouse.functions.numbers import sum_money, safe_ratio
from tillhouse.functions.times import month_key, month_start
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import StarSchema
from tillhouse.runtime import materialize

BUYER_KEY = "customer_unique_id"


def buyer_value(star: StarSchema) -> DataFrame:
    """Return delivered order count, revenue and recency per buyer.

    Recency is relative to the latest purchase date in the data, not the current date.
    """
    buyers = materialize(
        _delivered_orders(star)
        .groupBy(BUYER_KEY)
        .agg(
            F.count("*").alias("order_count"),
            sum_money("revenue").alias("revenue"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )
    last_purchase_date = F.col("last_purchase").cast("date")
    as_of_date = buyers.agg(F.max(last_purchase_date)).scalar()
    return buyers.withColumn("recency_days", F.datediff(as_of_date, last_purchase_date))


def buyer_cohorts(star: StarSchema) -> DataFrame:
    """Return monthly retention and revenue for buyer cohorts defined by first purchase month."""
    cohort = F.min("month").over(Window.partitionBy(BUYER_KEY))
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        _delivered_orders(star)
        .groupBy(
            BUYER_KEY, month_start(F.col("order_purchase_timestamp")).alias("month")
        )
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort", cohort)
        .groupBy(
            month_key(F.col("cohort")).alias("cohort_month"),
            months_since.alias("months_since"),
        )
        .agg(F.count("*").alias("active_buyers"), sum_money("revenue").alias("revenue"))
        .withColumn("cohort_size", F.first("active_buyers").over(cohort_window))
        .withColumn(
            "retention", safe_ratio(F.col("active_buyers"), F.col("cohort_size"))
        )
        .select(
            "cohort_month",
            "months_since",
            "active_buyers",
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def buyer_identity_groups(customer_versions: DataFrame) -> DataFrame:
    """Group buyer ids linked transitively by shared customer ids, labeling each group by its lowest id.

    Args:
        customer_versions: All valid, cleaned customer rows, including superseded versions.
    """
    id_pairs = materialize(
        customer_versions.select("customer_id", BUYER_KEY)
        .filter((F.col("customer_id") != "") & (F.col(BUYER_KEY) != ""))
        .distinct()
    )
    # Link each record's buyer ids to its lowest one to connect them without generating every pair.
    shared_records = (
        id_pairs.groupBy("customer_id")
        .agg(F.min(BUYER_KEY).alias("lowest"), F.count("*").alias("buyers"))
        .filter(F.col("buyers") > 1)
    )
    edges = join_lookup(id_pairs, shared_records, "customer_id").select(
        BUYER_KEY, "lowest"
    )
    members = connected_components(edges).toDF(BUYER_KEY, "group_id")
    member_counts = members.groupBy("group_id").agg(F.count("*").alias("others"))
    buyer_groups = (
        id_pairs.select(BUYER_KEY)
        .distinct()
        .join(members, BUYER_KEY, "left")
        .withColumn("group_id", F.coalesce("group_id", BUYER_KEY))
    )
    return join_lookup(buyer_groups, member_counts, "group_id", "left").select(
        BUYER_KEY, "group_id", (F.zeroifnull("others") + 1).alias("group_size")
    )


def _delivered_orders(star: StarSchema) -> DataFrame:
    return join_customer(
        with_purchase_date(filter_by_status(star.order_totals())), star
    )
