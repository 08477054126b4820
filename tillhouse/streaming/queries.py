"""Run the streaming jobs against the archive in ``data_dir``, writing to a temporary warehouse.

The archive is replayed in three groups of exports. Each job is started and stopped once per group,
so it must resume using only its checkpoint and persisted tables.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.validation import REASON_COLUMN, outcome
from tillhouse.runtime import scratch_folder, run_concurrently
from tillhouse.sources.archive import Archive
from tillhouse.sources.catalog import CUSTOMERS, ITEMS, ORDERS, Source
from tillhouse.storage.schema import ACCEPTED_ITEMS, DIM_CUSTOMER
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import loads, matching, totals
from tillhouse.streaming.runner import Inbox, StreamJob

# The last export in each of the first two replay groups.
EXPORT_CUTOFFS = (8, 16)


def micro_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of orders in micro-batches and return the resulting facts."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _replay_as_stream(
        archive,
        lambda orders: loads.build_order_load_job(
            orders, archive, warehouse, items_complete=True
        ),
        ORDERS,
    )
    return warehouse.facts


def stream_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of customers and return the dimension with its lineage columns."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _replay_as_stream(
        archive,
        lambda df: loads.build_dimension_load_job(df, CUSTOMERS, warehouse),
        CUSTOMERS,
    )
    return warehouse.table(DIM_CUSTOMER).read_stored()


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of items and count accepted and quarantined rows by export and outcome."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _replay_as_stream(
        archive, lambda items: loads.build_item_validation_job(items, warehouse), ITEMS
    )
    quarantined = warehouse.quarantine(ITEMS).read().select("batch_no", REASON_COLUMN)
    return (
        warehouse.table(ACCEPTED_ITEMS)
        .read()
        .unionByName(quarantined, allowMissingColumns=True)
        .groupBy("batch_no", outcome())
        .agg(F.count("*").alias("record_count"))
    )


def stream_orders_and_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's match state across both streams: complete, awaiting items or awaiting its order row."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _replay_as_stream(
        archive, partial(matching.order_matching, warehouse=warehouse), ORDERS, ITEMS
    )
    return warehouse.table(matching.ORDER_MATCHES).read()


def stream_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue for delivered orders, updated incrementally from the order stream."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _replay_as_stream(
        archive,
        lambda orders: totals.monthly_revenue(
            orders, archive, warehouse, items_complete=True
        ),
        ORDERS,
    )
    return warehouse.table(totals.MONTHLY_REVENUE).read()


def stream_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per purchase date from a stream with duplicate and late-arriving rows."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _replay_as_stream(
        archive, lambda orders: totals.daily_orders(orders, warehouse), ORDERS
    )
    return warehouse.table(totals.DAILY_ORDERS).read()


def _replay_as_stream(
    archive: Archive, job_factory: Callable[..., StreamJob], *sources: Source
) -> None:
    with scratch_folder(archive.spark, "inbox") as folder:
        inbox = Inbox(archive.spark, folder.path)
        for previous_cutoff, cutoff in pairwise([None, *EXPORT_CUTOFFS, None]):
            exports = archive.after(previous_cutoff).up_to(cutoff)
            write_tasks = (
                partial(inbox.deliver, exports.delivered(source), source)
                for source in sources
            )
            run_concurrently(archive.spark, *write_tasks)
            job_factory(*map(inbox.stream, sources)).catch_up()
