from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    RawRows,
    assert_matches_sql,
    customer,
    item,
    order,
    product,
    seller,
    values,
)
from tillhouse.operators.star import DerivedStarSchema
from tillhouse.plans import queries, sql
from tillhouse.plans.corrections import apply_corrections, backfill, changed_facts
from tillhouse.plans.export import export_wide_facts
from tillhouse.plans.load import LoadStep, load, run_load
from tillhouse.plans.payments import extract_new_payments
from tillhouse.sources.catalog import CUSTOMERS, ITEMS, PAYMENTS
from tillhouse.storage.constraints import ConstraintViolation
from tillhouse.storage.schema import STAR_TABLES
from tillhouse.storage.table import Table

MARK = datetime(2024, 1, 10, 10)


def load_sales(warehouse, orders, items, **options):
    raw = RawRows(warehouse.spark, orders=orders, items=items)
    return load(raw, warehouse, dimensions=(), **options)


def test_load_writes_star_schema_and_rerun_only_appends_to_logs(spark, warehouse):
    raw = RawRows(
        spark,
        customers=[customer(), customer("c2", city=' "Padded" ', state="S")],
        products=[product(category=None)],
        sellers=[seller()],
        orders=[
            order(
                bought="2026-06-24 10:00:00",
                status="DELIVERED",
                arrived="2026-06-26 12:00:00",
            )
        ],
        items=[item(price="100", freight="15"), item("unknown order", price="junk")],
    )
    load(raw, warehouse)
    load(raw, warehouse)

    purchased_at = datetime(2026, 6, 24, 10)
    delivered_at = datetime(2026, 6, 26, 12)
    assert values(warehouse.facts) == [
        (
            "o1_1",
            "o1",
            1,
            "c1",
            "p1",
            "s1",
            20260624,
            "delivered",
            purchased_at,
            delivered_at,
            100,
            15,
            Decimal("2.08"),
        )
    ]
    assert values(warehouse.customers) == [("c1", "u1", 1234, "Porto Novo", "SP")]
    assert values(warehouse.products, "product_category_name") == ["Unknown"]
    assert values(warehouse.dates) == [
        (20260624, date(2026, 6, 24), 2026, 6, 24, 2, 3, "Wednesday", 0)
    ]
    assert warehouse.read_mark() == purchased_at
    assert [warehouse.table(spec).version() for spec in STAR_TABLES] == [1] * 5

    assert (
        values(warehouse.quarantine(CUSTOMERS).read(), "customer_city")
        == [' "Padded" '] * 2
    )
    header = (
        Path(warehouse.quarantine(CUSTOMERS).data_files()[0])
        .read_text()
        .splitlines()[0]
    )
    assert header.split(",") == [*CUSTOMERS.schema.names, "quarantine_reason"]
    assert values(warehouse.quarantine(ITEMS).read()) == []
    assert values(warehouse.audit().read(), "source_table", "run_no", "total_records")[
        :6
    ] == [
        ("customers", 1, 2),
        ("customers", 2, 2),
        ("items", 1, 1),
        ("items", 2, 0),
        ("orders", 1, 1),
        ("orders", 2, 0),
    ]


def test_loads_only_orders_strictly_after_watermark(warehouse):
    initial_orders = [order("first"), order("undated", bought="junk")]
    new_orders = [
        order("at", "2024-01-10 10:00:00"),
        order("after", "2024-01-10 10:00:01"),
    ]
    items = [
        item(order_id)
        for order_id in ("first", "undated", "at", "after", "undated too")
    ]
    load_sales(warehouse, initial_orders, items)
    result = load_sales(
        warehouse,
        [*initial_orders, *new_orders, order("undated too", bought="junk")],
        items,
    )
    assert values(warehouse.facts, "order_id") == ["after", "first", "undated"]
    assert result.mark == warehouse.read_mark() == datetime(2024, 1, 10, 10, 0, 1)
    assert result.extractions == {"orders": (5, 1, 2), "items": (5, 1, 0)}


def test_lookback_loads_late_orders_within_window(warehouse):
    warehouse.advance_mark(MARK)
    orders = [order("recent", "2024-01-04"), order("old", "2024-01-03")]
    result = load_sales(
        warehouse, orders, [item("recent"), item("old")], lookback=timedelta(days=7)
    )
    assert (values(warehouse.facts, "order_id"), result.mark) == (["recent"], MARK)


def test_lookback_does_not_restore_superseded_version(warehouse):
    orders = [order(status="processing"), order(" o1", bought="2023-06-01")]
    for days in (0, 7):
        load_sales(warehouse, orders, [item()], lookback=timedelta(days=days))
        assert values(warehouse.facts, "order_status", "date_key") == [
            ("delivered", 20230601)
        ]


def test_watermark_advances_for_orders_without_items_and_never_regresses(warehouse):
    assert (
        load_sales(
            warehouse, [order(), order("bad", "2030-01-01", status=None)], []
        ).mark
        == MARK
    )
    assert (
        load_sales(warehouse, [order(bought="2020-01-01")], [], ignore_mark=True).mark
        == MARK
    )


@pytest.mark.parametrize(
    "content", ["{cut off", "[]", '{"last_processed_timestamp": "soon"}']
)
def test_unreadable_watermark_is_treated_as_missing(warehouse, caplog, content):
    warehouse.advance_mark(MARK)
    # The content is corrupt on purpose.
    warehouse.marks.entry(1).publish(content)
    assert warehouse.read_mark() is None
    assert "unreadable mark" in caplog.text


def test_load_after_corrupt_watermark_picks_up_late_orders_and_updates(warehouse):
    load_sales(warehouse, [order(status="shipped")], [item()])
    before_df = warehouse.facts
    # Overwrite the file with arbitrary bytes so that its checksum no longer matches.
    Path(warehouse.marks.entry(0).path).write_bytes(b"\xff\xfe")
    orders = [order(status="shipped"), order(), order("late", "2024-01-01")]
    load_sales(warehouse, orders, [item(), item("late")])
    changes = values(
        changed_facts(before_df, warehouse.facts), "fact_key", "change", "old_status"
    )
    assert changes == [("late_1", "added", None), ("o1_1", "changed", "shipped")]
    assert warehouse.read_mark() == MARK


def test_unusable_items_are_rejected_and_do_not_supersede_valid_items(warehouse):
    result = load_sales(
        warehouse, [order()], [item(price="5"), item(freight="free"), item(number="A1")]
    )
    assert values(warehouse.facts, "price") == [5]
    assert result.items_set_aside == 2
    assert values(warehouse.set_aside().read(), "unusable_column", "freight_value") == [
        ("freight_value", "free"),
        ("order_item_id", "1.00"),
    ]


def test_strict_load_fails_before_writing_facts(warehouse):
    load_sales(warehouse, [order()], [item()], strict=True)
    items = [item("o2"), item("o2", "2", freight=None), item("o2", "3", price="-1")]
    with pytest.raises(ConstraintViolation, match=r"fact_orders\.freight_value"):
        load_sales(warehouse, [order("o2", "2024-02-01")], items, strict=True)
    status = warehouse.status().first()
    assert (status.fact_rows, status.date_rows, status.audit_rows, status.mark) == (
        1,
        2,
        2,
        MARK,
    )
    assert values(warehouse.quarantine(ITEMS).read(), "price") == ["-1"]


@pytest.mark.parametrize(
    "last_step", [LoadStep.DIMENSIONS, LoadStep.FACTS, LoadStep.MARK]
)
def test_interrupted_load_is_safe_to_rerun(warehouse, last_step):
    def interrupt_load(step: LoadStep) -> None:
        if step is last_step:
            raise InterruptedError

    items = [item(), item(number="2", freight="free")]
    with pytest.raises(InterruptedError):
        load_sales(warehouse, [order()], items, on_step=interrupt_load)
    assert load_sales(warehouse, [order()], items).mark == MARK
    assert values(warehouse.facts, "fact_key") == ["o1_1"]
    assert values(warehouse.set_aside().read(), "freight_value") == ["free"]
    audit_df = warehouse.audit().read().filter("total_records > 0")
    assert values(audit_df, "source_table", "total_records") == [
        ("items", 2),
        ("orders", 1),
    ]


@pytest.mark.parametrize("failing", ["quarantine/items", "run_audit"])
def test_log_write_error_fails_load(warehouse, monkeypatch, failing):
    def fake_append(table: Table, *_) -> None:
        if table.spec.name == failing:
            raise OSError("no space left")

    monkeypatch.setattr(Table, "append", fake_append)
    with pytest.raises(OSError, match="no space left"):
        load_sales(warehouse, [order()], [item(price="-1")])


def test_missing_source_fails_load_before_any_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_load(spark, str(tmp_path), str(tmp_path / "warehouse"))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("archive", ["sample_archive", "odd_archive"])
def test_audit_counts_rows_that_reach_validation(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    audit_df = queries.run_audit(spark, data_dir)
    assert_matches_sql(audit_df.drop("run_timestamp"), data_dir, sql.RUN_AUDIT_COUNTS)
    assert [
        run_no
        for _, run_no in values(audit_df.select("run_timestamp", "run_no").distinct())
    ] == [1, 2, 3]


def test_backfills_and_corrections_are_idempotent_and_preserve_watermark(
    spark, warehouse
):
    orders = [
        order(),
        order("june", "2023-06-30 23:59:59"),
        order("july", "2023-07-01", batch_no=2),
    ]
    items = [item(), item("june"), item("july"), item(price="7", batch_no=2)]
    raw = RawRows(spark, orders=orders, items=items)
    load_sales(warehouse, orders[:1], [item()])
    for _ in range(2):
        backfill(raw, warehouse, date(2023, 6, 1), date(2023, 7, 1))
    assert values(warehouse.facts, "order_id", "price") == [("june", 10), ("o1", 10)]
    for _ in range(2):
        apply_corrections(raw, warehouse, after_export=1)
    assert values(warehouse.facts) == values(DerivedStarSchema(raw).facts)
    assert values(warehouse.dates, "date_key") == [20230630, 20230701, 20240110]
    assert warehouse.read_mark() == MARK


def test_repeated_export_overwrites_wide_table(spark, tmp_path):
    for name in ("first", "second"):
        star = DerivedStarSchema(
            RawRows(spark, orders=[order(name)], items=[item(name)], sellers=[seller()])
        )
        export_wide_facts(star, str(tmp_path / "wide"))
    exported = values(
        spark.read.parquet(str(tmp_path / "wide")),
        "fact_key",
        "seller_state",
        "product_category_name",
    )
    assert exported == [("second_1", "RJ", None)]
    assert len(list((tmp_path / "wide").rglob("*.parquet"))) == 1
    with pytest.raises(FileExistsError, match="neither empty nor an earlier export"):
        export_wide_facts(star, str(tmp_path))


def test_only_payments_of_new_orders_are_quarantined(spark, warehouse):
    payments = [
        {"order_id": order_id, "payment_value": value}
        for order_id in ("o1", "o2")
        for value in ("1", "-1")
    ]
    raw = RawRows(spark, orders=[order(), order("o2", "2024-02-01")], payments=payments)
    assert values(
        extract_new_payments(raw, warehouse, MARK), "order_id", "payment_value"
    ) == [("o2", 1)]
    assert values(
        warehouse.quarantine(PAYMENTS).read(), "order_id", "payment_value"
    ) == [("o2", "-1")]
