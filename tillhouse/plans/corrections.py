"""Apply late-arriving changes missed by incremental loads, without a full reload or advancing the watermark."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money, sum_where
from tillhouse.functions.times import month_key, timestamp_ntz_literal
from tillhouse.operators.cleaning import clean_valid_rows
from tillhouse.operators.incremental import filter_by_orders
from tillhouse.operators.sifting import (
    fingerprint,
    filter_by_fingerprints,
    find_new_fingerprints,
    bloom_prefilter,
)
from tillhouse.operators.star import DELIVERED, build_facts
from tillhouse.operators.versions import latest
from tillhouse.plans.load import load_dates
from tillhouse.runtime import cached, materialize
from tillhouse.sources.catalog import ITEMS, ORDERS, Source
from tillhouse.sources.raw import RawData, union_all
from tillhouse.storage.schema import FACT_ORDERS
from tillhouse.storage.warehouse import Warehouse


def apply_corrections(
    raw: RawData, warehouse: Warehouse, after_export: int, order_source: Source = ORDERS
) -> None:
    """Rebuild facts for every order with a valid order or item row in an export later than ``after_export``."""
    affected_order_ids = union_all(
        clean_valid_rows(raw, source)
        .filter(F.col("batch_no") > after_export)
        .select("order_id")
        for source in (order_source, ITEMS)
    )
    candidates = bloom_prefilter(
        clean_valid_rows(raw, order_source), affected_order_ids, "order_id"
    )
    rebuild_facts(
        raw,
        warehouse,
        latest(filter_by_orders(candidates, affected_order_ids), "order_id"),
    )


def backfill(
    raw: RawData,
    warehouse: Warehouse,
    start: date,
    end: date,
    order_source: Source = ORDERS,
) -> None:
    """Rebuild facts for orders whose latest version has a purchase timestamp between ``start`` and ``end``.

    ``start`` is inclusive and ``end`` is exclusive. ``order_source`` defines how order rows are read.
    """
    purchase_ts = F.col("order_purchase_timestamp")
    in_period = (purchase_ts >= timestamp_ntz_literal(start)) & (
        purchase_ts < timestamp_ntz_literal(end)
    )
    versions = clean_valid_rows(raw, order_source)
    # The prefilter keeps all versions of an order or none, so deduplication still picks the latest.
    candidates = bloom_prefilter(versions, versions.filter(in_period), "order_id")
    rebuild_facts(raw, warehouse, latest(candidates, "order_id").filter(in_period))


def rebuild_facts(raw: RawData, warehouse: Warehouse, orders: DataFrame) -> None:
    """Upsert the date dimension and then the facts for cleaned orders (one row per order)."""
    with cached(orders):
        load_dates(warehouse, orders)
        facts = build_facts(
            filter_by_orders(
                bloom_prefilter(raw.rows(ITEMS), orders, "order_id"), orders
            ),
            orders,
        )
        warehouse.table(FACT_ORDERS).create().upsert(facts)


def changed_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the facts added or changed between two snapshots of the fact table."""
    report_cols = {"date_key": "date_key", "status": "order_status", "price": "price"}
    after = after.select(*FACT_ORDERS.columns)
    changed_rows = materialize(
        filter_by_fingerprints(after, materialize(find_new_fingerprints(after, before)))
    )
    return _join_old_and_new(
        bloom_prefilter(before, changed_rows, "fact_key"),
        changed_rows,
        *report_cols.values(),
    ).select(
        "fact_key",
        F.when(F.isnull("old"), "added").otherwise("changed").alias("change"),
        *(
            F.col(f"{snapshot}.{column}").alias(f"{snapshot}_{label}")
            for label, column in report_cols.items()
            for snapshot in ("old", "new")
        ),
    )


def monthly_movements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Reconcile the fact table snapshots before and after a merge, by purchase month."""

    def get_purchase_month(snapshot: str) -> Column:
        return F.when(
            F.isnotnull(snapshot),
            month_key(F.col(f"{snapshot}.order_purchase_timestamp")),
        )

    transitions = (
        _join_old_and_new(before, after, "order_purchase_timestamp", "price")
        .groupBy(
            get_purchase_month("old").alias("old_month"),
            get_purchase_month("new").alias("new_month"),
        )
        .agg(
            F.count("*").alias("facts"),
            F.count_if(~F.col("new").eqNullSafe(F.col("old"))).alias("different"),
            F.sum("new.price").alias("price"),
        )
    )
    months = F.array_distinct(F.array_compact(F.array("old_month", "new_month")))
    was_in_month = F.col("old_month").eqNullSafe(F.col("purchase_month"))
    is_in_month = F.col("new_month").eqNullSafe(F.col("purchase_month"))
    is_new = F.isnull("old_month")
    return (
        transitions.withColumn("purchase_month", F.explode(months))
        .groupBy("purchase_month")
        .agg(
            sum_where(was_in_month, "facts").alias("rows_before"),
            sum_where(is_new, "facts").alias("inserted"),
            sum_where(was_in_month & is_in_month, "different").alias("changed"),
            sum_where(~was_in_month & ~is_new, "facts").alias("moved_in"),
            sum_where(~is_in_month, "facts").alias("moved_out"),
            sum_where(is_in_month, "facts").alias("rows_after"),
            sum_money(F.when(is_in_month, F.col("price"))).alias("price_after"),
        )
    )


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Return fact count, delivered count and total price per purchase month; null timestamps map to month 0."""
    return facts.groupBy(
        month_key(F.col("order_purchase_timestamp")).alias("purchase_month")
    ).agg(
        F.count("*").alias("fact_rows"),
        F.count_if(F.col("order_status") == DELIVERED).alias("delivered_rows"),
        sum_money("price").alias("price_total"),
    )


def _join_old_and_new(before: DataFrame, after: DataFrame, *columns: str) -> DataFrame:
    """Join snapshots on ``fact_key`` into ``old`` and ``new`` structs of ``columns`` plus a full-row fingerprint."""
    row_struct = F.struct(
        *columns, *fingerprint(after.select(*FACT_ORDERS.columns).schema)
    )
    old_facts = before.select("fact_key", row_struct.alias("old"))
    return after.select("fact_key", row_struct.alias("new")).join(
        old_facts, "fact_key", "left"
    )
