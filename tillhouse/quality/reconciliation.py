"""Reconcile raw item rows with facts, and order totals with payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE
from tillhouse.operators.cleaning import clean, clean_valid_rows
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import fact_key, unusable_column
from tillhouse.operators.validation import REASON_COLUMN, add_quarantine_reason
from tillhouse.operators.versions import latest
from tillhouse.runtime import materialize
from tillhouse.sources.catalog import ITEMS, ORDERS, PAYMENTS
from tillhouse.sources.raw import RawData

_SLICE_BITS = 12


def item_reconciliation(raw: RawData) -> DataFrame:
    """Return the outcome of each raw item row in a full load, and the row loaded for its fact key.

    ``fate`` is ``no_order``, ``quarantined``, ``set_aside``, ``superseded`` or ``loaded``.
    """
    # Salt the join key by row id range so that a very large order does not become a hot key.
    salted_items = raw.rows(ITEMS).withColumn(
        "slice", F.shiftright("row_id", _SLICE_BITS)
    )
    join_keys = ["order_id", "slice"]
    order_ids = (
        clean_valid_rows(raw, ORDERS)
        .select("order_id", F.lit(True).alias("has_order"))
        .distinct()
    )
    salted_orders = (
        salted_items.select(join_keys).distinct().join(order_ids, "order_id")
    )
    rejection_reason = (
        F.when(F.isnull("has_order"), "no_order")
        .when(F.isnotnull(REASON_COLUMN), "quarantined")
        .when(unusable_column().isNotNull(), "set_aside")
    )
    key = fact_key(F.col("order_id"), F.col("order_item_id"))
    cleaned_items = clean(
        add_quarantine_reason(salted_items, ITEMS), ITEMS, leave=("order_id",)
    )
    items = materialize(
        join_lookup(cleaned_items, salted_orders, join_keys, "left").select(
            "batch_no", "row_id", rejection_reason.alias("fate"), key.alias("fact_key")
        )
    )
    eligible_items = items.filter(F.isnull("fate"))
    latest_items = latest(eligible_items, "fact_key").select(
        "fact_key", F.col("row_id").alias("winner_row_id")
    )
    outcome = F.when(F.col("row_id") == F.col("winner_row_id"), "loaded").otherwise(
        "superseded"
    )
    return (
        join_lookup(eligible_items, latest_items, "fact_key")
        .select("row_id", outcome.alias("fate"), "fact_key", "winner_row_id")
        .unionByName(items.select("row_id", "fate").dropna(), allowMissingColumns=True)
    )


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order's amount due, including freight, with the amount paid.

    Args:
        orders: Order totals from the star schema.
        payments: Cleaned payments. Duplicates count once, and payments with a null amount are ignored.
    """
    amount_due = (F.col("revenue") + F.col("freight")).cast(MONEY_TOTAL_TYPE)
    payment_totals = (
        payments.select(*PAYMENTS.columns)
        .distinct()
        .groupBy("order_id")
        .agg(
            F.sum("payment_value").alias("amount_paid"),
            F.count("payment_value").alias("payments"),
        )
        .filter(F.col("payments") > 0)
    )
    outcome = (
        F.when(F.isnull("amount_due"), "no_items")
        .when(F.isnull("amount_paid"), "no_payment")
        .when(F.col("amount_paid") == F.col("amount_due"), "matched")
        .when(F.col("amount_paid") > F.col("amount_due"), "overpaid")
        .otherwise("underpaid")
    )
    return (
        orders.select("order_id", amount_due.alias("amount_due"))
        .join(payment_totals, "order_id", "full")
        .select(
            "order_id",
            "amount_due",
            "amount_paid",
            F.zeroifnull("payments").alias("payment_count"),
            outcome.alias("outcome"),
        )
    )
