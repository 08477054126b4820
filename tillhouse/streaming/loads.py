"""Load the warehouse from streams.

No mark applies and no row is dropped for being late. The version that comes last in its source
wins whenever it arrives, so results do not depend on how a stream is cut, ordered or restarted.
"""

from functools import partial

from pyspark.sql import DataFrame, Row

from tillhouse.operators import star
from tillhouse.operators.cleaning import get_rejected_rows, validate_and_clean
from tillhouse.operators.sifting import bloom_prefilter
from tillhouse.operators.validation import filter_accepted, record_counts
from tillhouse.operators.versions import latest
from tillhouse.plans.load import load_dates, utc_now
from tillhouse.runtime import cached, run_concurrently
from tillhouse.sources.catalog import ITEMS, ORDERS, Source
from tillhouse.sources.raw import RawData
from tillhouse.storage.schema import ACCEPTED_ITEMS, DIMENSION_BY_SOURCE, FACT_ORDERS
from tillhouse.storage.table import BatchId
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import StreamJob, get_or_create_static_lookup


def build_order_load_job(
    raw_orders: DataFrame,
    raw_data: RawData,
    warehouse: Warehouse,
    items_complete: bool = False,
) -> StreamJob:
    """Build a job that updates the fact table and date dimension from a stream of orders.

    Args:
        raw_orders: A stream of raw orders.
        raw_data: Source of the items, which must be available before their order arrives.
        warehouse: Target for facts, dates, deduplicated rejected rows and audit counts per micro-batch.
        items_complete: Set if no more items will arrive, to validate them once instead of per micro-batch.
    """
    fact_table = warehouse.create().table(FACT_ORDERS)
    if items_complete:
        lookup = get_or_create_static_lookup(
            warehouse,
            "screened_items",
            star.validate_and_clean_items(raw_data.rows(ITEMS)),
        )

    def get_order_items(orders: DataFrame) -> DataFrame:
        candidates = bloom_prefilter(
            lookup if items_complete else raw_data.rows(ITEMS),
            filter_accepted(orders),
            "order_id",
        )
        items = star.join_latest_orders(candidates, orders)
        return items if items_complete else star.validate_and_clean_items(items)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        started_at = utc_now()
        with cached(batch_df) as orders:
            order_counts = orders.agg(*record_counts()).first()
            item_counts, _ = run_concurrently(
                batch_df.sparkSession,
                partial(load_facts, orders),
                partial(
                    warehouse.quarantine(ORDERS).append_unseen,
                    get_rejected_rows(orders),
                ),
            )
        warehouse.record_run(
            started_at, {ORDERS.name: order_counts, ITEMS.name: item_counts}, batch_id
        )

    def load_facts(orders: DataFrame) -> Row:
        with cached(get_order_items(orders)) as items:
            item_counts, _ = run_concurrently(
                warehouse.spark,
                items.agg(*record_counts()).first,
                partial(load_dates, warehouse, filter_accepted(orders)),
            )
            run_concurrently(
                warehouse.spark,
                lambda: fact_table.upsert(
                    star.build_validated_facts(items), keep_newer=True
                ),
                lambda: warehouse.quarantine(ITEMS).append_unseen(
                    get_rejected_rows(items)
                ),
                lambda: warehouse.set_aside().append_unseen(
                    get_rejected_rows(items, star.UNUSABLE_COLUMN)
                ),
            )
        return item_counts

    return StreamJob(
        star.validate_and_clean_orders(raw_orders),
        process_batch,
        warehouse.checkpoint(FACT_ORDERS),
    )


def build_dimension_load_job(
    raw_rows: DataFrame, source: Source, warehouse: Warehouse
) -> StreamJob:
    """Build a job that upserts a stream into the customer, product or seller dimension."""
    dimension = warehouse.table(DIMENSION_BY_SOURCE[source]).create()

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df) as validated:
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    warehouse.quarantine(source).append_unseen,
                    get_rejected_rows(validated),
                ),
                partial(
                    dimension.upsert,
                    latest(filter_accepted(validated), source.key),
                    keep_newer=True,
                ),
            )

    return StreamJob(
        validate_and_clean(raw_rows, source),
        process_batch,
        warehouse.checkpoint(dimension.spec),
    )


def build_item_validation_job(raw_items: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that writes each streamed item exactly once: cleaned if valid, quarantined otherwise."""
    accepted_items = warehouse.table(ACCEPTED_ITEMS).create()

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        with cached(batch_df) as validated:
            run_concurrently(
                batch_df.sparkSession,
                partial(accepted_items.append_unseen, filter_accepted(validated)),
                partial(
                    warehouse.quarantine(ITEMS).append_unseen,
                    get_rejected_rows(validated),
                ),
            )

    return StreamJob(
        validate_and_clean(raw_items, ITEMS),
        process_batch,
        warehouse.checkpoint(ACCEPTED_ITEMS),
    )
