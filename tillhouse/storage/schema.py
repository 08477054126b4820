"""The tables of the warehouse: columns, keys and constraints.

Rows that come from a source are stored with its ``batch_no`` and ``row_id``. They trace a stored
row to its origin, and let a stream tell whether an arriving version is newer than the stored one.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.sources.catalog import (
    CUSTOMERS,
    PRODUCT_NUMERIC_COLUMNS,
    PRODUCTS,
    SELLERS,
    Source,
)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The definition of a stored table.

    Attributes:
        name: Table directory within the warehouse.
        columns: SQL types by column name.
        key: Primary key columns. A table without a key is a log and has no constraints.
        not_null: Non-key columns with a NOT NULL constraint.
        unique: Non-key columns with a UNIQUE constraint.
        traced: Whether the table also stores the ``batch_no`` and ``row_id`` lineage columns.
        partitions: Integer SQL expressions to partition by, keyed by partition column name.
        file_format: ``parquet``, or ``csv`` for tables meant for manual inspection.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    traced: bool = False
    partitions: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"

    @property
    def stored_columns(self) -> dict[str, str]:
        """The columns written to data files, including any lineage columns."""
        lineage_columns = {"batch_no": "int", "row_id": "bigint"} if self.traced else {}
        return {**self.columns, **lineage_columns}

    @property
    def required(self) -> tuple[str, ...]:
        """All non-nullable columns."""
        return tuple(dict.fromkeys((*self.key, *self.unique, *self.not_null)))

    @property
    def identifiers(self) -> list[list[str]]:
        """The column sets that must be unique: the primary key and each unique column."""
        return [list(self.key), *([name] for name in self.unique)]


DIM_CUSTOMER = TableSpec(
    name="dim_customer",
    columns={
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
    },
    key=("customer_id",),
    not_null=("customer_unique_id",),
    traced=True,
)

DIM_PRODUCT = TableSpec(
    name="dim_product",
    columns={
        "product_id": "string",
        "product_category_name": "string",
        **dict.fromkeys(PRODUCT_NUMERIC_COLUMNS, "int"),
    },
    key=("product_id",),
    traced=True,
)

DIM_SELLER = TableSpec(
    name="dim_seller",
    columns={
        "seller_id": "string",
        "seller_zip_code_prefix": "int",
        "seller_city": "string",
        "seller_state": "string",
    },
    key=("seller_id",),
    traced=True,
)

DIM_DATE = TableSpec(
    name="dim_date",
    columns={
        "date_key": "int",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "quarter": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "int",
    },
    key=("date_key",),
    not_null=(
        "date",
        "year",
        "month",
        "day",
        "quarter",
        "day_of_week",
        "day_name",
        "is_weekend",
    ),
    unique=("date",),
)

# One row per order item. Lineage columns refer to the order version the row was built from.
FACT_ORDERS = TableSpec(
    name="fact_orders",
    columns={
        "fact_key": "string",
        "order_id": "string",
        "order_item_id": "int",
        "customer_id": "string",
        "product_id": "string",
        "seller_id": "string",
        "date_key": "int",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
        "delivery_time_days": "decimal(10,2)",
    },
    key=("fact_key",),
    not_null=("order_id", "order_item_id", "price", "freight_value"),
    traced=True,
    partitions={"purchase_month": "coalesce(date_key div 100, 0)"},
)

STAR_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_DATE, FACT_ORDERS)

# Dimensions loaded directly from a dedicated source.
DIMENSION_BY_SOURCE = {
    CUSTOMERS: DIM_CUSTOMER,
    PRODUCTS: DIM_PRODUCT,
    SELLERS: DIM_SELLER,
}

# All valid, cleaned item rows ingested by a stream, including those with no matching order.
ACCEPTED_ITEMS = TableSpec(
    name="accepted_items",
    columns={
        "row_id": "bigint",
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "price": MONEY_TYPE,
        "freight_value": MONEY_TYPE,
        "batch_no": "int",
    },
)

RUN_AUDIT = TableSpec(
    name="run_audit",
    columns={
        "run_no": "int",
        "source_table": "string",
        "run_timestamp": "timestamp_ntz",
        "total_records": "bigint",
        "valid_records": "bigint",
        "invalid_records": "bigint",
    },
)


def rejected_table_spec(
    parent_dir: str, source: Source, reason_column: str
) -> TableSpec:
    """A CSV table for rows that were kept out of the warehouse: raw columns, then the reason."""
    raw_columns = {
        column.name: column.dataType.simpleString() for column in source.schema
    }
    columns = {**raw_columns, reason_column: "string"}
    return TableSpec(f"{parent_dir}/{source.name}", columns, file_format="csv")
