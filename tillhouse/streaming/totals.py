"""Running totals over a stream of orders.

Each micro-batch applies its delta to a small aggregate table. That table records which
micro-batch it has committed, so a batch replayed after a restart is not counted twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from tillhouse.operators import star
from tillhouse.operators.cleaning import clean, filter_cleaned
from tillhouse.operators.incremental import filter_by_orders
from tillhouse.operators.validation import valid_rows
from tillhouse.operators.versions import arrival_order, latest
from tillhouse.runtime import staged
from tillhouse.sources.catalog import ARRIVAL_COLUMNS, ITEMS, ORDERS
from tillhouse.sources.raw import RawData
from tillhouse.storage.schema import TableSpec
from tillhouse.storage.table import BatchId
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import StreamJob, get_or_create_static_lookup

MONTHLY_REVENUE = TableSpec(
    name="monthly_revenue",
    columns={
        "year": "int",
        "month": "int",
        "monthly_revenue": MONEY_TOTAL_TYPE,
        "delivered_orders": "bigint",
    },
    key=("year", "month"),
)

DAILY_ORDERS = TableSpec(
    name="daily_orders",
    columns={
        "purchase_date": "date",
        "order_count": "bigint",
        "first_purchase": "timestamp_ntz",
        "last_purchase": "timestamp_ntz",
    },
    key=("purchase_date",),
)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# The contribution of each order's current version to the totals; revenue is null if it contributes nothing.
_REVENUE_BOOKINGS = TableSpec(
    name="stream_state/revenue_bookings",
    columns={
        "order_id": "string",
        "year": "int",
        "month": "int",
        "revenue": MONEY_TOTAL_TYPE,
    },
    key=("order_id",),
    traced=True,
)


def monthly_revenue(
    raw_orders: DataFrame,
    raw: RawData,
    warehouse: Warehouse,
    items_complete: bool = False,
) -> StreamJob:
    """Build the job that maintains ``monthly_revenue``, reversing revenue for canceled or rebooked orders.

    Args:
        raw_orders: Streaming DataFrame of raw orders.
        raw: Source of the order items. Items must arrive before their order.
        warehouse: Stores the totals and each order's contribution to them.
        items_complete: If true, no more items will arrive, so they are aggregated once instead of per micro-batch.
    """
    totals = warehouse.table(MONTHLY_REVENUE).create()
    bookings = warehouse.table(_REVENUE_BOOKINGS).create()
    if items_complete:
        revenue_lookup = get_or_create_static_lookup(
            warehouse, "order_revenue", _order_revenue(raw.rows(ITEMS))
        )

    def get_revenue(orders: DataFrame) -> DataFrame:
        if items_complete:
            return filter_by_orders(revenue_lookup, orders)
        return _order_revenue(filter_by_orders(raw.rows(ITEMS), orders))

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        with staged(_compute_bookings(batch, get_revenue(batch))) as incoming:
            existing = bookings.read_stored().join(incoming, "order_id", "left_semi")
            # Write the totals first: the deltas are only correct before the bookings are upserted.
            totals.overwrite(
                _aggregate_by_month(
                    totals.read().unionByName(
                        _compute_booking_deltas(existing, incoming)
                    )
                ),
                batch_id,
            )
            bookings.upsert(incoming, keep_newer=True)

    orders = clean(valid_rows(raw_orders, ORDERS), ORDERS)
    projected_orders = orders.select(
        "order_id", "order_status", "order_purchase_timestamp", *ARRIVAL_COLUMNS
    )
    return StreamJob(
        projected_orders, write_batch, warehouse.checkpoint(MONTHLY_REVENUE)
    )


def daily_orders(raw_orders: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build the job that maintains ``daily_orders``: distinct order count and first and last purchase per day.

    State for each order and day is retained for the lifetime of the stream, because late rows are always
    counted. Deduplication uses an aggregation rather than ``dropDuplicates`` so that duplicates of an order
    are combined before the shuffle. State is stored on disk in RocksDB unless the session sets another provider.
    """
    totals = warehouse.table(DAILY_ORDERS).create()

    def write_batch(batch: DataFrame, batch_id: BatchId) -> None:
        if totals.has_taken(batch_id):
            # A replayed batch must still be consumed, because consuming it commits its state.
            batch.write.format("noop").mode("append").save()
        else:
            totals.overwrite(
                _aggregate_by_day(totals.read().unionByName(batch.drop("order_id"))),
                batch_id,
            )

    purchase_ts = F.col("order_purchase_timestamp")
    # All rows in a micro-batch get the same current_timestamp, even on replay. An order is
    # therefore new for its purchase date if and only if it has been seen at just one batch timestamp.
    is_new = F.min("seen") == F.max("seen")
    order_updates = (
        filter_cleaned(
            clean(valid_rows(raw_orders, ORDERS), ORDERS), purchase_ts.isNotNull()
        )
        .withColumn("seen", F.current_timestamp())
        .groupBy(purchase_ts.cast("date").alias("purchase_date"), "order_id")
        .agg(
            is_new.cast("bigint").alias("order_count"),
            F.min(purchase_ts).alias("first_purchase"),
            F.max(purchase_ts).alias("last_purchase"),
        )
    )
    return StreamJob(
        order_updates,
        write_batch,
        warehouse.checkpoint(DAILY_ORDERS),
        "update",
        _ROCKSDB_STATE_SETTINGS,
    )


def _aggregate_by_month(amounts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("monthly_revenue", "delivered_orders"))
    return (
        amounts.groupBy("year", "month")
        .agg(*sums)
        .filter(F.col("delivered_orders") > 0)
    )


def _aggregate_by_day(counts: DataFrame) -> DataFrame:
    return counts.groupBy("purchase_date").agg(
        F.sum("order_count").alias("order_count"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )


def _order_revenue(raw_items: DataFrame) -> DataFrame:
    items = latest(star.loadable_items(raw_items), *star.ITEM_KEY)
    return items.groupBy("order_id").agg(sum_money("price").alias("revenue"))


def _compute_bookings(orders: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return each order's contribution to the totals, based on its latest version in ``orders``."""
    purchase_ts = F.col("order_purchase_timestamp")
    earns_revenue = (F.col("order_status") == star.DELIVERED) & purchase_ts.isNotNull()
    booking_columns = {
        "year": F.year(purchase_ts),
        "month": F.month(purchase_ts),
        "revenue": F.when(earns_revenue, F.col("revenue")),
    }
    orders_with_revenue = latest(orders, "order_id").join(revenue, "order_id", "left")
    return orders_with_revenue.withColumns(booking_columns).select(
        *_REVENUE_BOOKINGS.stored_columns
    )


def _compute_booking_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return deltas to the totals: add each new or newer incoming booking and reverse the one it replaces."""

    def build_delta(sign: int) -> Column:
        return F.struct(
            "year",
            "month",
            (F.col("revenue") * sign).alias("monthly_revenue"),
            F.lit(sign).cast("bigint").alias("delivered_orders"),
        )

    reversals = existing.select(
        "order_id",
        arrival_order().alias("old_arrival"),
        build_delta(-1).alias("reversal"),
    )
    return (
        incoming.join(reversals, "order_id", "left")
        .filter(F.isnull("old_arrival") | (arrival_order() > F.col("old_arrival")))
        .select(F.inline(F.array(build_delta(1), "reversal")))
        .filter(F.isnotnull("monthly_revenue"))
    )
