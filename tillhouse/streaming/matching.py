"""Match orders and items from two streams, regardless of arrival order or delay.

A stream-stream join is not sufficient: it neither replaces old versions nor emits unmatched rows
before their state expires. Instead, both sides are persisted in state tables, and each micro-batch
recomputes the orders it affects.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TYPE, MONEY_TOTAL_TYPE, sum_money
from tillhouse.operators.cleaning import clean
from tillhouse.operators.incremental import filter_by_orders
from tillhouse.operators.star import ITEM_KEY, loadable_items
from tillhouse.operators.validation import valid_rows
from tillhouse.operators.versions import latest
from tillhouse.runtime import cached, run_concurrently
from tillhouse.sources.catalog import ORDERS
from tillhouse.storage.schema import TableSpec
from tillhouse.storage.table import BatchId, Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import StreamJob

ORDER_MATCHES = TableSpec(
    name="order_matches",
    columns={
        "order_id": "string",
        "state": "string",
        "order_status": "string",
        "item_count": "bigint",
        "price_total": MONEY_TOTAL_TYPE,
    },
    key=("order_id",),
)

_SEEN_ORDERS = TableSpec(
    name="stream_state/seen_orders",
    columns={"order_id": "string", "order_status": "string"},
    key=("order_id",),
    traced=True,
)

_SEEN_ITEMS = TableSpec(
    name="stream_state/seen_items",
    columns={"order_id": "string", "order_item_id": "int", "price": MONEY_TYPE},
    key=ITEM_KEY,
    traced=True,
)


def order_matching(
    raw_orders: DataFrame, raw_items: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that marks each order in ``order_matches`` as complete, awaiting items or awaiting its order row."""
    matches, seen_orders, seen_items = (
        warehouse.table(spec).create()
        for spec in (ORDER_MATCHES, _SEEN_ORDERS, _SEEN_ITEMS)
    )
    orders = clean(valid_rows(raw_orders, ORDERS), ORDERS).select(
        *_SEEN_ORDERS.stored_columns
    )
    items = loadable_items(raw_items).select(*_SEEN_ITEMS.stored_columns)

    def upsert_state(table: Table, df: DataFrame) -> None:
        table.upsert(latest(df, *table.spec.key), keep_newer=True)

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    upsert_state,
                    seen_orders,
                    batch_df.filter(F.isnull("order_item_id")),
                ),
                partial(
                    upsert_state,
                    seen_items,
                    batch_df.filter(F.isnotnull("order_item_id")),
                ),
            )
            state_df = seen_orders.read().unionByName(
                seen_items.read(), allowMissingColumns=True
            )
            matches.upsert(
                _match_orders_and_items(filter_by_orders(state_df, batch_df))
            )

    combined_stream = orders.unionByName(items, allowMissingColumns=True)
    return StreamJob(
        combined_stream, process_batch, warehouse.checkpoint(ORDER_MATCHES)
    )


def _match_orders_and_items(orders_and_items: DataFrame) -> DataFrame:
    match_state = (
        F.when(F.isnull("order_status"), "awaiting_order")
        .when(F.col("item_count") == 0, "awaiting_items")
        .otherwise("complete")
    )
    return (
        orders_and_items.groupBy("order_id")
        .agg(
            F.max("order_status").alias("order_status"),
            F.count("order_item_id").alias("item_count"),
            sum_money("price").alias("price_total"),
        )
        .withColumn("state", match_state)
    )
