"""High-water mark filters for incremental loads.

The high-water mark is the latest purchase time loaded so far. It filters batch loads and is
unrelated to the event-time watermarks of Structured Streaming.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.cleaning import clean_valid_rows, cleaned_column
from tillhouse.operators.joins import reset_partitioning, join_lookup
from tillhouse.operators.validation import first_failed_rule
from tillhouse.sources.catalog import ORDERS, Source
from tillhouse.sources.raw import RawData


def purchase_time(source: Source = ORDERS) -> Column:
    """Parse a raw order's purchase timestamp with its source's cleaning function."""
    return cleaned_column(source, "order_purchase_timestamp")


def bought_after(
    raw_orders: DataFrame, mark: datetime | None, source: Source = ORDERS
) -> DataFrame:
    """Return raw orders with a parseable purchase time strictly after ``mark``, or all if it is None."""
    return (
        raw_orders
        if mark is None
        else raw_orders.filter(purchase_time(source) > timestamp_ntz_literal(mark))
    )


def with_other_versions(
    raw_orders: DataFrame, since: datetime, source: Source = ORDERS
) -> DataFrame:
    """Return the rows from :func:`bought_after`, plus all other valid versions of those orders.

    An order's latest version must take precedence even if its purchase time is earlier than a previous version's.
    """
    is_valid = first_failed_rule(source).isNull()
    order_id = cleaned_column(source, "order_id")
    incremental_df = bought_after(raw_orders, since, source)
    remaining_df = raw_orders.filter(
        is_valid
        & F.coalesce(purchase_time(source) <= timestamp_ntz_literal(since), F.lit(True))
    )
    incremental_ids_df = (
        incremental_df.filter(is_valid).select(order_id.alias("cleaned_id")).distinct()
    )
    versions_df = join_lookup(
        remaining_df.withColumn("cleaned_id", order_id),
        incremental_ids_df,
        "cleaned_id",
        "left_semi",
    )
    return incremental_df.unionByName(versions_df.drop("cleaned_id"))


def filter_by_orders(df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return the rows whose ``order_id`` matches a cleaned order exactly, without normalising it first."""
    matched_df = join_lookup(
        df, orders_df.select("order_id").distinct(), "order_id", "left_semi"
    )
    return reset_partitioning(matched_df, "order_id")


def compute_watermark(raw: RawData, max_batch_no: int | None = None) -> datetime | None:
    """Return the latest valid purchase time in exports up to ``max_batch_no``, or in all exports if None."""
    orders_df = clean_valid_rows(raw, ORDERS)
    if max_batch_no is not None:
        orders_df = orders_df.filter(F.col("batch_no") <= max_batch_no)
    return orders_df.agg(F.max("order_purchase_timestamp")).first()[0]
