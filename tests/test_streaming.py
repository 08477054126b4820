"""Streaming jobs match the batch result regardless of arrival order or point of failure."""

import os
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import RawRows, assert_matches_sql, item, order, values
from tillhouse.operators.sql import CLEAN_ITEMS, statement
from tillhouse.sources.archive import Archive
from tillhouse.sources.catalog import CUSTOMERS, ITEMS, ORDERS
from tillhouse.storage.journal import Journal
from tillhouse.storage.schema import ACCEPTED_ITEMS, DIM_CUSTOMER
from tillhouse.streaming import loads, matching, sql, totals
from tillhouse.streaming.runner import Inbox


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"), "csv")


@pytest.fixture
def archive(spark, odd_archive):
    return Archive(spark, odd_archive)


@pytest.fixture
def rough_ride(archive, inbox, monkeypatch):
    """Run a job on two overlapping, out-of-order batches, with a failure and restart during the second.

    The second batch's file modification times are backdated by 30 days.
    """
    original_write = Journal.write

    def run_with_restart(make_job, sources, stop_at: str) -> None:
        def write_or_fail(journal, *args) -> None:
            if stop_at in journal.folder.path.rpartition("warehouse")[2]:
                raise InterruptedError
            original_write(journal, *args)

        def deliver_buckets(*buckets: int) -> None:
            for source in sources:
                in_buckets = F.pmod(F.hash("row_id"), F.lit(3)).isin(*buckets)
                inbox.deliver(archive.delivered(source).filter(in_buckets), source)

        def run_job() -> None:
            make_job(*map(inbox.stream, sources)).catch_up()

        deliver_buckets(0, 1)
        run_job()
        first_batch_files = set(Path(inbox.folder).rglob("part-*"))
        deliver_buckets(1, 2)
        for file in set(Path(inbox.folder).rglob("part-*")) - first_batch_files:
            os.utime(file, (time.time() - 30 * 86_400,) * 2)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Journal, "write", write_or_fail)
            run_job()
        run_job()

    return run_with_restart


def assert_quarantined_once(warehouse, archive, source) -> None:
    rejected_sql = statement(
        f"FROM judged_{source.name} WHERE quarantine_reason IS NOT NULL"
    )
    assert_matches_sql(
        warehouse.quarantine(source).read(), archive.folder, rejected_sql
    )


def test_order_load(archive, warehouse, rough_ride):
    rough_ride(
        lambda orders: loads.build_order_load_job(orders, archive, warehouse),
        [ORDERS],
        "run_audit",
    )
    assert_matches_sql(warehouse.facts, archive.folder, sql.MICRO_BATCH_LOAD)
    assert_matches_sql(warehouse.dates, archive.folder, statement("FROM dim_date"))
    assert_quarantined_once(warehouse, archive, ORDERS)
    assert set(
        Counter(values(warehouse.quarantine(ITEMS).read(), "row_id")).values()
    ) == {1}
    assert values(warehouse.audit().read(), "run_no") == [1, 1, 2, 2]


def test_dimension_load(archive, warehouse, rough_ride):
    rough_ride(
        lambda df: loads.build_dimension_load_job(df, CUSTOMERS, warehouse),
        [CUSTOMERS],
        "dim_customer",
    )
    stored_df = warehouse.table(DIM_CUSTOMER).read_stored()
    assert_matches_sql(stored_df, archive.folder, sql.STREAM_DIMENSION_UPSERT)
    assert_quarantined_once(warehouse, archive, CUSTOMERS)


def test_item_validation(archive, warehouse, rough_ride):
    rough_ride(
        lambda items: loads.build_item_validation_job(items, warehouse),
        [ITEMS],
        "quarantine",
    )
    assert_matches_sql(
        warehouse.table(ACCEPTED_ITEMS).read(), archive.folder, CLEAN_ITEMS
    )
    assert_quarantined_once(warehouse, archive, ITEMS)


def test_order_matching(archive, warehouse, rough_ride):
    rough_ride(
        lambda *streams: matching.order_matching(*streams, warehouse),
        [ORDERS, ITEMS],
        "order_matches",
    )
    stored_df = warehouse.table(matching.ORDER_MATCHES).read()
    assert_matches_sql(stored_df, archive.folder, sql.STREAM_ORDERS_AND_ITEMS)


@pytest.mark.parametrize("stop_at", ["monthly_revenue", "revenue_bookings"])
def test_monthly_revenue(archive, warehouse, rough_ride, stop_at):
    rough_ride(
        lambda orders: totals.monthly_revenue(orders, archive, warehouse),
        [ORDERS],
        stop_at,
    )
    stored_df = warehouse.table(totals.MONTHLY_REVENUE).read()
    assert_matches_sql(stored_df, archive.folder, sql.STREAM_REVENUE_BY_MONTH)


def test_daily_orders(archive, warehouse, rough_ride):
    rough_ride(
        lambda orders: totals.daily_orders(orders, warehouse), [ORDERS], "daily_orders"
    )
    assert_matches_sql(
        warehouse.table(totals.DAILY_ORDERS).read(),
        archive.folder,
        sql.STREAM_ORDERS_PER_DAY,
    )
    assert (
        "RocksDB"
        in Path(
            warehouse.checkpoint(totals.DAILY_ORDERS).path, "offsets", "0"
        ).read_text()
    )
    assert (
        warehouse.spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_replayed_batch_is_not_double_counted(spark, inbox, warehouse):
    def store_then_fail(*args) -> None:
        job.store(*args)
        raise InterruptedError

    inbox.deliver(
        RawRows(spark, orders=[order("a"), order("b")]).delivered(ORDERS), ORDERS
    )
    job = totals.daily_orders(inbox.stream(ORDERS), warehouse)
    with pytest.raises(StreamingQueryException):
        replace(job, store=store_then_fail).catch_up()
    inbox.deliver(
        RawRows(spark, orders=[order("b"), order("c")]).delivered(ORDERS), ORDERS
    )
    job.catch_up()
    assert values(warehouse.table(totals.DAILY_ORDERS).read(), "order_count") == [3]


def test_revenue_is_current_after_every_batch(spark, inbox, warehouse):
    raw = RawRows(spark, items=[item(price="30")])
    for order_version, expected in [
        (order(row_id=1), [(2024, 1, 30, 1)]),
        (order(bought="2024-03-01", row_id=2), [(2024, 3, 30, 1)]),
        (order(status="canceled", row_id=3), []),
    ]:
        inbox.deliver(RawRows(spark, orders=[order_version]).delivered(ORDERS), ORDERS)
        totals.monthly_revenue(inbox.stream(ORDERS), raw, warehouse).catch_up()
        assert values(warehouse.table(totals.MONTHLY_REVENUE).read()) == expected
