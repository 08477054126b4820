"""Helpers to build small raw tables and to compare Spark results with plain SQL."""

import importlib
import inspect
import random
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tillhouse.sources.catalog import SOURCES, Source
from tillhouse.sources.raw import conform

_LINES_SCHEMA = pa.schema(
    {"row_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
)
_SQL_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, using Arrow so that no Python worker is needed."""
    struct = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_raw_table(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table of raw source rows, defaulting to a sequential ``row_id`` and ``batch_no`` 1."""
    records = [
        {"row_id": row_id, "batch_no": 1, **row}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(source.schema))


class RawRows:
    """In-memory raw data, keyed by source name."""

    def __init__(self, spark: SparkSession, **rows: Iterable[Mapping]):
        self.spark = spark
        self._rows = rows

    def delivered(self, source: Source) -> DataFrame:
        table = create_raw_table(source, self._rows.get(source.name, ()))
        return self.spark.createDataFrame(table, source.schema)

    def rows(self, source: Source) -> DataFrame:
        return conform(self.delivered(source), source)


def write_archive(
    output_dir: Path,
    customer_files: Mapping[str, Sequence[str]] | None = None,
    **rows: Iterable[Mapping],
) -> str:
    """Write raw rows (keyed by source name) and customer file lines to a Parquet archive."""
    for source in SOURCES:
        table = create_raw_table(source, rows.get(source.name, ()))
        pq.write_table(table, output_dir / f"{source.archive_table}.parquet")
    lines = [
        (name, line)
        for name, content in (customer_files or {}).items()
        for line in content
    ]
    records = [
        {"row_id": row_id, "file_name": name, "line_text": line}
        for row_id, (name, line) in enumerate(lines, start=1)
    ]
    table = pa.Table.from_pylist(records[::-1], _LINES_SCHEMA)
    pq.write_table(table, output_dir / "customer_file_lines.parquet")
    return str(output_dir)


def customer(
    customer_id="c1", customer_unique_id="u1", state="SP", city="porto novo", **more
) -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": customer_unique_id,
        "customer_zip_code_prefix": "01234",
        "customer_city": city,
        "customer_state": state,
        **more,
    }


def product(product_id="p1", category="garden_tools", **more) -> dict:
    return {"product_id": product_id, "product_category_name": category, **more}


def seller(seller_id="s1", state="RJ", city="vila alta", **more) -> dict:
    return {"seller_id": seller_id, "seller_city": city, "seller_state": state, **more}


def order(
    order_id="o1",
    bought="2024-01-10 10:00:00",
    status="delivered",
    customer_id="c1",
    arrived=None,
    promised=None,
    **more,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": bought,
        "order_delivered_customer_date": arrived,
        "order_estimated_delivery_date": promised,
        **more,
    }


def item(order_id="o1", number="1", price="10.00", freight="1.00", **more) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": number,
        "product_id": "p1",
        "seller_id": "s1",
        "price": price,
        "freight_value": freight,
        **more,
    }


def make_payment(order_id="o1", value="11.00", **more) -> dict:
    return {
        "order_id": order_id,
        "payment_sequential": "1",
        "payment_value": value,
        **more,
    }


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars if exactly one column is requested."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in a local session and return the total size of the shuffle files it writes."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    job()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def noise(seed: object, length: int = 1000) -> str:
    """Generate a seeded random hex string that resists shuffle compression."""
    return random.Random(str(seed)).randbytes(length // 2).hex()


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB statement and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as connection:
        for table in (
            *(source.archive_table for source in SOURCES),
            "customer_file_lines",
        ):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(statement)
        types = [str(sql_type).lower() for sql_type in result.types]
        spark_types = [_SQL_TYPES.get(name, name) for name in types]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the schema and rows match the SQL result, comparing doubles to 12 significant digits."""

    def to_multiset(rows: Iterable[Sequence]) -> Counter:
        return Counter(
            tuple(
                f"{value:.12g}" if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    columns, rows = run_sql(data_dir, statement)
    assert actual_df.dtypes == columns
    actual = to_multiset(actual_df.collect())
    expected = to_multiset(rows)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, lacking {missing[:3]}"


def find_queries_with_sql(package: str) -> dict[str, tuple[Callable, str]]:
    """Map query names to (function, SQL) pairs for the package's queries with a matching SQL statement."""
    queries = importlib.import_module(f"tillhouse.{package}.queries")
    statements = vars(importlib.import_module(f"tillhouse.{package}.sql"))
    return {
        name: (function, statements[name.upper()])
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and name.upper() in statements
    }
