"""Tests for the shuffle and write volume of loads. Long synthetic IDs give each row a known size."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    RawRows,
    customer,
    create_df,
    item,
    noise,
    order,
    measure_shuffle_bytes,
    values,
)
from tillhouse.operators import sifting, star
from tillhouse.plans import corrections
from tillhouse.plans.load import load, load_dimension
from tillhouse.plans.replay import restore_exports
from tillhouse.sources.catalog import CUSTOMERS, ITEMS, ORDERS
from tillhouse.sources.csv_exports import CsvExports
from tillhouse.storage import table as storage
from tillhouse.storage.constraints import enforce_constraints
from tillhouse.storage.schema import TableSpec
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.loads import build_order_load_job

NUM_ROWS = 1000
# Bytes required to shuffle every row once.
TOTAL_PAYLOAD_BYTES = NUM_ROWS * len(noise(0))
NOTES = TableSpec(
    "notes", {"id": "int", "front": "string", "back": "string"}, key=("id",)
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create a warehouse with auto-broadcast disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Warehouse(session, str(tmp_path / "warehouse"))


def notes(warehouse, rows):
    return create_df(warehouse.spark, "id int, front string, back string", rows)


def make_large_notes() -> list[tuple]:
    return [(note_id, noise(note_id), None) for note_id in range(NUM_ROWS)]


def make_large_customers(warehouse) -> RawRows:
    customers = [
        *(customer(f"c{n}", noise(n)) for n in range(NUM_ROWS)),
        customer("c0", "last"),
    ]
    return RawRows(warehouse.spark, customers=customers)


def sales(warehouse, *later_orders: dict) -> RawRows:
    """Build small order rows for a single day, each with one large item row, followed by ``later_orders``."""
    orders = [*(order(f"o{n}") for n in range(NUM_ROWS)), *later_orders]
    return RawRows(
        warehouse.spark,
        orders=orders,
        items=[item(f"o{n}", product_id=noise(n)) for n in range(NUM_ROWS)],
    )


def test_upsert_does_not_shuffle_unchanged_source_or_target_rows(warehouse):
    table = warehouse.table(NOTES).create()
    table.upsert(notes(warehouse, make_large_notes()))
    source_rows = [
        (0, None, noise(0)),
        *make_large_notes()[1:],
        (NUM_ROWS, "new", None),
    ]
    assert (
        measure_shuffle_bytes(
            warehouse.spark, lambda: table.upsert(notes(warehouse, source_rows))
        )
        < TOTAL_PAYLOAD_BYTES / 3
    )
    assert values(table.read()) == source_rows
    assert sorted(entry.name for entry in Path(table.folder.path).iterdir()) == [
        "_commits",
        "data",
    ]


@pytest.mark.parametrize(
    ("file_format", "broadcast_places"), [("parquet", 0), ("csv", 10)]
)
def test_upsert_replaces_rows_without_broadcast_or_row_indexes(
    warehouse, monkeypatch, file_format, broadcast_places
):
    monkeypatch.setattr(storage, "_BROADCAST_PLACES", broadcast_places)
    monkeypatch.setattr(storage, "_MANY_ROWS", 1)
    table = warehouse.table(replace(NOTES, file_format=file_format)).create()
    table.upsert(
        notes(
            warehouse, [(1, "ab", "c"), (2, "kept", None), (3, "same", None)]
        ).coalesce(1)
    )
    table.upsert(
        notes(warehouse, [(1, "a", "bc"), (3, "same", None), (4, "new", None)])
    )
    assert values(table.read()) == [
        (1, "a", "bc"),
        (2, "kept", None),
        (3, "same", None),
        (4, "new", None),
    ]


def test_saturated_fingerprint_filter_does_not_drop_new_rows(spark, monkeypatch):
    monkeypatch.setattr(sifting, "_SIEVE_WORDS", 4)
    df = spark.range(1000)
    fingerprints = sifting.find_new_fingerprints(df, spark.range(100, 1000))
    assert values(sifting.filter_by_fingerprints(df, fingerprints), "id") == list(
        range(100)
    )


def test_change_detection_does_not_shuffle_unchanged_facts(warehouse):
    load(sales(warehouse), warehouse, dimensions=())
    before_df = warehouse.facts.filter("order_id != 'o1'")
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        warehouse.spark,
        lambda: actual.extend(
            values(
                corrections.changed_facts(before_df, warehouse.facts),
                "fact_key",
                "change",
            )
        ),
    )
    assert shuffle_bytes < TOTAL_PAYLOAD_BYTES / 3
    assert actual == [("o1_1", "added")]


def test_upsert_deduplication_shuffles_only_duplicate_keys(warehouse):
    table = warehouse.table(NOTES).create()
    table.upsert(notes(warehouse, make_large_notes()))
    source_df = notes(
        warehouse, [(0, "last", "z"), *make_large_notes(), (0, "earlier", "a")]
    )
    assert (
        measure_shuffle_bytes(
            warehouse.spark, lambda: table.upsert(source_df, last_by=["back"])
        )
        < TOTAL_PAYLOAD_BYTES / 3
    )
    assert values(table.read()) == [(0, "last", "z"), *make_large_notes()[1:]]


def test_items_of_orders_before_watermark_are_not_shuffled(warehouse):
    warehouse.advance_mark(datetime(2024, 2, 1))
    raw = sales(warehouse, order("o7", "2024-03-01"))
    assert (
        measure_shuffle_bytes(
            warehouse.spark, lambda: load(raw, warehouse, dimensions=())
        )
        < TOTAL_PAYLOAD_BYTES / 3
    )
    assert values(warehouse.facts, "fact_key", "product_id") == [("o7_1", noise(7))]


def test_dimension_reload_shuffles_only_duplicate_keys(warehouse):
    customers_df = make_large_customers(warehouse).rows(CUSTOMERS)
    load_dimension(warehouse, CUSTOMERS, customers_df)
    assert (
        measure_shuffle_bytes(
            warehouse.spark, lambda: load_dimension(warehouse, CUSTOMERS, customers_df)
        )
        < TOTAL_PAYLOAD_BYTES / 3
    )
    assert values(warehouse.customers, "customer_unique_id") == sorted(
        ["last", *map(noise, range(1, NUM_ROWS))]
    )


def test_stored_ids_are_compressed(warehouse):
    table = warehouse.table(NOTES).create()
    table.upsert(notes(warehouse, make_large_notes()))
    assert (
        sum(Path(file).stat().st_size for file in table.data_files())
        < 0.7 * TOTAL_PAYLOAD_BYTES
    )


def test_restored_exports_are_compressed_and_round_trip(warehouse, tmp_path):
    raw = make_large_customers(warehouse)
    exports = CsvExports(warehouse.spark, str(tmp_path))
    restore_exports(raw, exports, [CUSTOMERS])
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*"))
        < 0.7 * TOTAL_PAYLOAD_BYTES
    )
    assert values(exports.rows(CUSTOMERS)) == values(raw.rows(CUSTOMERS))


def test_orders_are_shuffled_once_when_joined_to_items(warehouse):
    orders = [
        *(order(f"o{n}", customer_id=noise(n)) for n in range(NUM_ROWS)),
        order("o0", customer_id="last"),
    ]
    raw = RawRows(warehouse.spark, orders=orders, items=[item("o0"), item("o1")])
    actual = []
    joined_df = star.join_latest_orders(
        raw.rows(ITEMS), star.validate_and_clean_orders(raw.rows(ORDERS))
    )
    assert (
        measure_shuffle_bytes(
            warehouse.spark,
            lambda: actual.extend(values(joined_df, "order_id", "customer_id")),
        )
        < 1.5 * TOTAL_PAYLOAD_BYTES
    )
    assert actual == [("o0", "last"), ("o1", noise(1))]


def test_uniqueness_check_does_not_shuffle_keys(warehouse):
    df = notes(warehouse, make_large_notes())
    spec = replace(NOTES, key=("front",))
    counts = []
    assert (
        measure_shuffle_bytes(
            warehouse.spark, lambda: counts.append(enforce_constraints(df, spec))
        )
        < TOTAL_PAYLOAD_BYTES / 3
    )
    assert counts == [NUM_ROWS]


def test_correction_and_report_shuffle_only_facts_of_affected_orders(warehouse):
    load(sales(warehouse), warehouse, dimensions=())
    before_df, actual = warehouse.facts, []

    def correct_and_report() -> None:
        raw = sales(
            warehouse,
            order("o7", "2024-03-01", batch_no=2),
            order("o8", customer_id="c2", batch_no=2),
        )
        corrections.apply_corrections(raw, warehouse, after_export=1)
        movements_df = corrections.monthly_movements(before_df, warehouse.facts)
        actual.extend(
            values(
                movements_df,
                "purchase_month",
                "changed",
                "moved_in",
                "moved_out",
                "rows_after",
            )
        )

    assert (
        measure_shuffle_bytes(warehouse.spark, correct_and_report)
        < TOTAL_PAYLOAD_BYTES / 3
    )
    assert actual == [(202401, 1, 0, 1, NUM_ROWS - 1), (202403, 0, 1, 0, 1)]


@pytest.mark.parametrize("items_complete", [True, False])
def test_micro_batch_shuffles_only_items_of_its_orders(warehouse, items_complete):
    orders_df = RawRows(warehouse.spark, orders=[order("o7")]).rows(ORDERS)
    job = build_order_load_job(orders_df, sales(warehouse), warehouse, items_complete)
    assert (
        measure_shuffle_bytes(
            warehouse.spark, lambda: job.store(job.rows, storage.BatchId("orders", 0))
        )
        < TOTAL_PAYLOAD_BYTES / 3
    )
    assert values(warehouse.facts, "fact_key", "product_id") == [("o7_1", noise(7))]


def test_backfill_shuffles_only_orders_with_any_version_in_date_range(warehouse):
    january_orders = (order(f"o{n}", customer_id=noise(n)) for n in range(NUM_ROWS))
    orders = [order("o1", "2024-03-01"), *january_orders, order("o2", "2024-03-02")]
    raw = RawRows(
        warehouse.spark, orders=orders, items=[item("o1"), item("o2"), item("o3")]
    )
    march = date(2024, 3, 1), date(2024, 4, 1)
    assert (
        measure_shuffle_bytes(
            warehouse.spark, lambda: corrections.backfill(raw, warehouse, *march)
        )
        < TOTAL_PAYLOAD_BYTES / 3
    )
    assert values(warehouse.facts, "fact_key", "date_key") == [("o2_1", 20240302)]


def test_initial_load_does_not_shuffle_large_dimension(warehouse, monkeypatch):
    monkeypatch.setattr(storage, "_MANY_ROWS", NUM_ROWS)
    customers_df = make_large_customers(warehouse).rows(CUSTOMERS)
    assert (
        measure_shuffle_bytes(
            warehouse.spark, lambda: load_dimension(warehouse, CUSTOMERS, customers_df)
        )
        < TOTAL_PAYLOAD_BYTES / 3
    )
    assert warehouse.customers.count() == NUM_ROWS
