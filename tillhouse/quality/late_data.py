"""Report what the watermark silently drops: late-arriving orders and updates to loaded orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_where
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    timestamp_ntz_literal,
)
from tillhouse.operators.cleaning import clean_valid_rows, cleaned_column
from tillhouse.operators.incremental import compute_watermark
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.validation import REASON_COLUMN, add_quarantine_reason
from tillhouse.runtime import materialize
from tillhouse.sources.catalog import ORDERS
from tillhouse.sources.raw import RawData


def watermark_history(raw: RawData) -> DataFrame:
    """Return the watermarks and the loaded and skipped row counts, assuming one load per export."""
    is_valid = F.isnull(REASON_COLUMN)
    orders = add_quarantine_reason(raw.rows(ORDERS), ORDERS).select(
        "batch_no",
        is_valid.alias("valid"),
        F.when(is_valid, cleaned_column(ORDERS, "order_purchase_timestamp")).alias(
            "bought"
        ),
    )
    # An unpartitioned window is safe here because it only sees one row per export.
    cumulative_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    watermarks = materialize(
        orders.groupBy("batch_no")
        .agg(F.max("bought").alias("latest"))
        .select(
            "batch_no",
            F.max("latest").over(preceding_window).alias("mark_before"),
            F.max("latest").over(cumulative_window).alias("mark_after"),
        )
    )
    is_new = F.isnull("mark_before") | (F.col("bought") > F.col("mark_before"))
    loaded_count = F.count_if(F.col("valid") & is_new)
    return (
        join_lookup(orders, watermarks, "batch_no")
        .groupBy("batch_no", "mark_before", "mark_after")
        .agg(
            loaded_count.alias("taken_rows"),
            (F.count_if("valid") - loaded_count).alias("skipped_rows"),
        )
    )


def late_orders(raw: RawData, loaded_export: int) -> DataFrame:
    """Return valid order rows from later exports that the watermark as of ``loaded_export`` filters out.

    ``order_loaded`` is true for a missed update, where another version of the order is loaded, and
    false for an order that is missed entirely.
    """
    orders = clean_valid_rows(raw, ORDERS)
    purchased_at = F.col("order_purchase_timestamp")
    in_first_load = F.col("batch_no") <= loaded_export
    watermark = timestamp_ntz_literal(compute_watermark(raw, loaded_export))
    skipped_orders = orders.filter(
        ~in_first_load
        & watermark.isNotNull()
        & F.coalesce(purchased_at <= watermark, F.lit(True))
    )
    loaded_ids = orders.filter(in_first_load | (purchased_at > watermark)).select(
        "order_id", F.lit(True).alias("found")
    )
    return join_lookup(
        skipped_orders, loaded_ids.distinct(), "order_id", "left"
    ).select(
        "row_id",
        "order_id",
        "order_status",
        "batch_no",
        seconds_between(purchased_at, watermark).alias("seconds_behind"),
        F.isnotnull("found").alias("order_loaded"),
    )


def evaluate_watermark_lookbacks(
    raw: RawData,
    loaded_export: int,
    lookback_days: Sequence[int] = (0, 1, 7, 30, 90, 365),
) -> DataFrame:
    """Compare lookback windows for the incremental load that follows ``loaded_export``.

    A lookback starts the load that many days before the watermark. Of the valid rows the watermark
    filters out, ``recovered_rows`` are picked up and ``missed_rows`` are still skipped. The cost is
    ``reloaded_rows``, the previously loaded rows that are processed again.
    """
    watermark = timestamp_ntz_literal(compute_watermark(raw, loaded_export))
    lag_seconds = seconds_between(F.col("order_purchase_timestamp"), watermark)
    counts_by_lag = (
        clean_valid_rows(raw, ORDERS)
        .filter(watermark.isNotNull())
        .groupBy(
            (F.col("batch_no") > loaded_export).alias("late"),
            F.floor(lag_seconds / SECONDS_PER_DAY).alias("days_behind"),
        )
        .count()
    )
    in_lookback = F.col("days_behind").between(0, F.col("lookback_days") - 1)
    is_skipped = F.isnull("days_behind") | (
        F.col("days_behind") >= F.col("lookback_days")
    )
    return (
        counts_by_lag.withColumn("lookback_days", F.explode(F.lit(list(lookback_days))))
        .groupBy("lookback_days")
        .agg(
            sum_where(F.col("late") & in_lookback, "count").alias("recovered_rows"),
            sum_where(F.col("late") & is_skipped, "count").alias("missed_rows"),
            sum_where(~F.col("late") & in_lookback, "count").alias("reloaded_rows"),
        )
    )
