"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.grain import (
    with_purchase_date,
    join_customer,
    filter_by_status,
)
from tillhouse.functions.times import rollup_period_labels, month_start
from tillhouse.operators.star import StarSchema
from tillhouse.storage.schema import TableSpec
from tillhouse.storage.warehouse import Warehouse

MONTHLY_BUYER_SKETCHES = TableSpec(
    name="monthly_buyer_sketches",
    columns={"month": "date", "item_count": "bigint", "buyers": "binary"},
    key=("month",),
)

# 2^14 HyperLogLog registers: 16 KiB per sketch, for a standard error of 0.8%.
_HLL_BITS = 14

# Limits the quantile rank error to 1/2000 of the row count.
_QUANTILE_ACCURACY = 2_000

# Frequent-item sketches are first merged in this many groups, so that no task merges them all.
_MERGE_GROUPS = 256


def approx_orders_by_state(star: StarSchema) -> DataFrame:
    """Return exact item counts and approximate distinct order and buyer counts per customer state."""
    return (
        join_customer(star.order_totals(), star)
        .groupBy("customer_state")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.hll_sketch_estimate(_distinct_sketch("order_id")).alias("approx_orders"),
            F.hll_sketch_estimate(_distinct_sketch("customer_unique_id")).alias(
                "approx_buyers"
            ),
        )
    )


def write_monthly_buyer_sketches(star: StarSchema, warehouse: Warehouse) -> None:
    """Upsert one HyperLogLog sketch of buyers per purchase month."""
    sketches = (
        join_customer(with_purchase_date(star.order_totals()), star)
        .groupBy(month_start(F.col("date")).alias("month"))
        .agg(
            F.sum("item_count").alias("item_count"),
            _distinct_sketch("customer_unique_id").alias("buyers"),
        )
    )
    warehouse.table(MONTHLY_BUYER_SKETCHES).create().upsert(sketches)


def approx_buyers_by_period(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct buyers per month, quarter, year and overall, using only the stored sketches."""
    return (
        warehouse.table(MONTHLY_BUYER_SKETCHES)
        .read()
        .withColumn("period", F.explode(rollup_period_labels(F.col("month"))))
        .groupBy("period")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def approx_delivery_percentiles(star: StarSchema) -> DataFrame:
    """The estimated median, 90th and 99th percentile of delivery days per customer state."""
    probabilities = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    percentiles = F.percentile_approx(
        "delivery_time_days", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        join_customer(
            filter_by_status(star.facts).filter(F.isnotnull("delivery_time_days")), star
        )
        .groupBy("customer_state")
        .agg(F.count("*").alias("item_count"), percentiles.alias("days"))
        .select(
            "customer_state",
            "item_count",
            *(
                F.col("days")[index].alias(name)
                for index, name in enumerate(probabilities)
            ),
        )
    )


def approx_heavy_keys(
    df: DataFrame,
    columns: tuple[str, ...] = ("seller_id", "product_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find heavy hitters occurring in at least ``min_share`` of rows, in one pass without shuffling keys.

    Values with a frequency below ``min_share / 2`` are never reported, and the count error is less
    than ``min_share / 4`` of the total row count.
    """
    max_error = min_share / 4
    threshold = min_share - max_error
    # A frequent-items sketch with m slots has a count error of at most 3.5 / m of the total row count.
    slots = math.ceil(3.5 / max_error)
    sketch = F.expr(f"approx_top_k_accumulate(key_value, {slots})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {slots})")
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        df.unpivot([], list(columns), "key_name", "key_value")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_name", "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total_rows"))
        .groupBy("key_name")
        .agg(merged_sketch.alias("sketch"), F.sum("total_rows").alias("total_rows"))
        .select(
            "key_name", F.inline(top_k).alias("key_value", "approx_rows"), "total_rows"
        )
        .filter(F.col("approx_rows") >= threshold * F.col("total_rows"))
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings, which are valid ids.
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS)
