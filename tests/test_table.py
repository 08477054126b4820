from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, values
from tillhouse.storage.constraints import ConstraintViolation
from tillhouse.storage.journal import Journal
from tillhouse.storage.schema import TableSpec
from tillhouse.storage.table import BatchId, MissingTableError, Table

STOCK = TableSpec(
    name="stock",
    columns={"sku": "string", "shelf": "int", "note": "string"},
    key=("sku",),
    traced=True,
    partitions={"aisle": "shelf div 10"},
)


@pytest.fixture
def table(warehouse):
    return warehouse.table(STOCK).create()


@pytest.fixture
def log(warehouse):
    return warehouse.table(replace(STOCK, name="movements", key=())).create()


@pytest.fixture
def stock(spark):
    def build_df(*rows, row_id=1):
        schema = "sku string, shelf int, note string, batch_no int, row_id long"
        return create_df(
            spark,
            schema,
            [(*row, 1, row_id + offset) for offset, row in enumerate(rows)],
        )

    return build_df


def test_create_is_required_and_idempotent(warehouse, stock):
    with pytest.raises(MissingTableError):
        warehouse.table(STOCK).read()
    table = warehouse.table(STOCK).create()
    assert (table.read().dtypes, values(table.read())) == (
        list(STOCK.columns.items()),
        [],
    )
    table.upsert(stock(("a", 1, "x")))
    assert values(table.create().read()) == [("a", 1, "x")]


def test_upsert_replaces_whole_rows_and_keeps_other_keys(table, stock):
    table.upsert(stock(("a", 1, "old"), ("b", 2, "kept")))
    for _ in range(2):
        table.upsert(stock(("a", 3, "dropped"), ("c", 4, "dropped")).drop("note"))
    table.upsert(stock())
    assert values(table.read()) == [("a", 3, None), ("b", 2, "kept"), ("c", 4, None)]


def test_partition_change_leaves_no_duplicate(table, stock):
    table.upsert(stock(("a", 11, "x")))
    table.upsert(stock(("a", 25, "x")))
    assert values(table.read_stored(), "sku", "aisle") == [("a", 2)]


def test_keep_newer_ignores_stale_updates(table, stock):
    table.upsert(
        stock(("a", 1, "middle"), ("b", 1, "middle"), row_id=20), keep_newer=True
    )
    table.upsert(stock(("a", 1, "older"), row_id=10), keep_newer=True)
    table.upsert(stock(("b", 1, "newer"), row_id=30), keep_newer=True)
    assert values(table.read(), "note") == ["middle", "newer"]


def test_only_files_with_a_changed_row_are_rewritten(table, stock):
    table.upsert(stock(("a", 10, "x"), ("b", 20, "x"), ("c", 30, "x")))
    table.upsert(stock(("a", 10, "x"), ("b", 20, "y"), ("d", 30, "y")))
    (retired_file,) = table.retired_files()
    assert "aisle=2" in retired_file
    assert len(table.data_files()) == 4

    table.compact()
    assert len(table.data_files()) == 3
    assert values(table.read(), "note") == ["x", "x", "y", "y"]


def test_upsert_reads_only_key_columns_from_unmatched_files(table, stock):
    table.upsert(stock(("a", 10, "x"), ("b", 20, "x")))
    (file,) = (Path(path) for path in table.data_files() if "aisle=1" in path)
    # Deliberately give the column the wrong type, so Spark fails if it reads it from this file.
    arrow_table = pq.ParquetFile(file).read()
    pq.write_table(
        arrow_table.set_column(
            arrow_table.column_names.index("note"), "note", pa.array([0.5])
        ),
        file,
    )
    file.with_name(f".{file.name}.crc").unlink()

    table.upsert(stock(("b", 20, "y"), ("c", 30, "y")))
    assert values(table.read_stored().filter("aisle > 1"), "sku", "note") == [
        ("b", "y"),
        ("c", "y"),
    ]
    with pytest.raises(Exception, match="note"):
        table.read().collect()


def test_failed_write_leaves_table_unchanged(table, stock):
    table.upsert(stock(("a", 1, "old")))
    with pytest.raises(Exception, match="disk on fire"):
        table.upsert(
            stock(("a", 1, "new")).withColumn("note", F.raise_error("disk on fire"))
        )
    assert values(table.read()) == [("a", 1, "old")]


def test_uncommitted_files_are_never_visible(table, stock, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    table.upsert(stock(("a", 1, "old")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "write", fail_commit)
        table.upsert(stock(("a", 1, "lost"), ("b", 1, "lost")))
    table.upsert(stock(("c", 1, "later")))
    assert values(table.read(), "note") == ["later", "old"]


def test_read_snapshot_is_isolated_from_later_writes(table, stock):
    table.upsert(stock(("a", 1, "old")))
    snapshot_df = table.read()
    table.overwrite(stock(("b", 1, "new")))
    assert (values(snapshot_df, "note"), values(table.read(), "note")) == (
        ["old"],
        ["new"],
    )


def test_upsert_of_empty_or_unchanged_input_is_noop(table, stock):
    table.upsert(stock())
    assert (table.version(), table.retired_files()) == (0, [])
    for _ in range(2):
        table.upsert(stock(("a", 1, None), ("b", 2, "x")))
    assert (table.version(), table.retired_files()) == (1, [])


@pytest.mark.parametrize(
    ("row", "fault"),
    [
        ((None, 1, "x"), "NOT NULL.*stock.sku"),
        (("c", 1, None), "NOT NULL.*stock.note"),
        (("b", 2, "y"), "UNIQUE.*stock.sku"),
    ],
)
def test_constraint_violation_rejects_entire_write(warehouse, stock, row, fault):
    table = warehouse.table(replace(STOCK, not_null=("note",))).create()
    for write in (table.upsert, table.overwrite):
        with pytest.raises(ConstraintViolation, match=fault):
            write(stock(("b", 1, "fine"), row))
    assert table.version() == 0


def test_upsert_replaces_row_on_unique_column_conflict(warehouse, stock):
    table = warehouse.table(replace(STOCK, unique=("note",))).create()
    table.upsert(stock(("a", 10, "taken"), ("b", 10, "kept")))
    table.upsert(stock(("c", 20, "first"), ("c", 20, "taken")), last_by=["row_id"])
    assert values(table.read()) == [("b", 10, "kept"), ("c", 20, "taken")]


def test_append_to_keyed_table_raises(table, stock):
    with pytest.raises(TypeError, match="use upsert"):
        table.append(stock(("a", 1, "x")))


def test_glob_characters_in_table_path_are_literal(warehouse, stock):
    table = Table(warehouse.folder / "w[1]{a}*", STOCK).create()
    for note in ("old", "new"):
        table.upsert(stock(("a", 1, note)))
    assert values(table.read()) == [("a", 1, "new")]


def test_micro_batch_append_is_idempotent_per_stream(log, stock):
    for batch_id in (
        BatchId("one", 0),
        BatchId("one", 0),
        BatchId("two", 0),
        BatchId("one", 1),
    ):
        log.append(stock((batch_id.stream, batch_id.number, "x")), batch_id)
    assert values(log.read(), "sku", "shelf") == [("one", 0), ("one", 1), ("two", 0)]


def test_append_unseen_deduplicates_source_rows(log, stock):
    first_batch_df = stock(("a", 1, "x"), ("a", 1, "x"))
    log.append_unseen(first_batch_df.union(first_batch_df))
    log.append_unseen(stock(("a", 1, "x"), ("b", 1, "x"), row_id=2))
    assert values(log.read_stored(), "row_id") == [1, 2, 3]


def test_second_commit_of_same_version_fails(warehouse):
    journal = Journal(warehouse.folder / "journal")
    journal.write(0, "first")
    with pytest.raises(FileExistsError):
        journal.write(0, "second")
    assert (journal.last_number(), journal.read(0)) == (0, "first")
