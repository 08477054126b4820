"""Definitions of the seven raw sources: columns, validation rules and cleaning expressions.

Readers, validation and cleaning are all driven by these definitions. To add a rule or a column,
change the source here, or pass ``dataclasses.replace(source, ...)`` to the operators.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillhouse.functions.numbers import is_at_least, to_integer, to_money
from tillhouse.functions.text import (
    MISSING_TOKENS,
    category_label,
    city_name,
    lower_code,
    trim,
    upper_code,
)
from tillhouse.functions.times import make_timestamp_parser, to_time

Cleaner = Callable[[Column], Column]

# Arrival order within a source: export batch first, then row position.
ARRIVAL_COLUMNS = ("batch_no", "row_id")


@dataclass(frozen=True)
class Rule:
    """A validation rule on one raw column. A row fails if ``passes`` evaluates to false or null."""

    column: str
    passes: Callable[[Column], Column]
    reason: str


def is_present(column: str) -> Rule:
    """Build a rule requiring a non-null value. Whitespace-only values pass."""
    return Rule(column, F.isnotnull, f"Missing required column: {column}")


def state_length(column: str, length: int = 2) -> Rule:
    """Build a rule requiring the trimmed state to have exactly ``length`` code points."""
    reason = f"Invalid state length (must be {length})"
    return Rule(column, lambda state: F.length(trim(state)) == length, reason)


def at_least(column: str, label: str, minimum: float = 0.0) -> Rule:
    """Build a rule requiring a numeric value of at least ``minimum``, compared before rounding."""
    reason = f"{label} less than {minimum} or invalid"
    return Rule(column, lambda amount: is_at_least(amount, minimum), reason)


@dataclass(frozen=True, eq=False)
class Source:
    """The definition of a raw source.

    Attributes:
        name: Source name used in file names, audits and reports.
        archive_table: Table name in the Parquet archive.
        columns: Mapping of each string column to its cleaning function.
        required: Columns that must be non-null, in validation order.
        checks: Additional rules, applied after the required-column checks.
        key: Deduplication key, for sources in which a later row replaces an earlier one.
        numbered: Whether rows have a ``row_id``. All rows have a ``batch_no``.
        missing_tokens: Strings to treat as null.
    """

    name: str
    archive_table: str
    columns: Mapping[str, Cleaner]
    required: tuple[str, ...] = ()
    checks: tuple[Rule, ...] = ()
    key: str | None = None
    numbered: bool = True
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    @property
    def rules(self) -> tuple[Rule, ...]:
        """All validation rules, in evaluation order."""
        return (*map(is_present, self.required), *self.checks)

    def with_time_format(self, time_format: str | None) -> "Source":
        """Return this source with timestamps parsed as ``time_format``, not ISO; see ``make_timestamp_parser``."""
        if time_format is None:
            return self
        parse_time = make_timestamp_parser(time_format)
        columns = {
            name: parse_time if cleaner is to_time else cleaner
            for name, cleaner in self.columns.items()
        }
        return replace(self, columns=columns)

    @cached_property
    def schema(self) -> StructType:
        """The schema of the raw rows."""
        row_id_fields = [StructField("row_id", LongType())] if self.numbered else []
        string_fields = [StructField(name, StringType()) for name in self.columns]
        return StructType(
            [*row_id_fields, *string_fields, StructField("batch_no", IntegerType())]
        )


CUSTOMERS = Source(
    name="customers",
    archive_table="raw_customers",
    columns={
        "customer_id": trim,
        "customer_unique_id": trim,
        "customer_zip_code_prefix": to_integer,
        "customer_city": city_name,
        "customer_state": upper_code,
    },
    required=("customer_id", "customer_unique_id", "customer_state"),
    checks=(state_length("customer_state"),),
    key="customer_id",
)

PRODUCT_NUMERIC_COLUMNS = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

PRODUCTS = Source(
    name="products",
    archive_table="raw_products",
    columns={
        "product_id": trim,
        "product_category_name": category_label,
        **dict.fromkeys(PRODUCT_NUMERIC_COLUMNS, to_integer),
    },
    required=("product_id",),
    key="product_id",
)

SELLERS = Source(
    name="sellers",
    archive_table="raw_sellers",
    columns={
        "seller_id": trim,
        "seller_zip_code_prefix": to_integer,
        "seller_city": city_name,
        "seller_state": upper_code,
    },
    required=("seller_id", "seller_state"),
    checks=(state_length("seller_state"),),
    key="seller_id",
)

ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

ORDERS = Source(
    name="orders",
    archive_table="raw_orders",
    columns={
        "order_id": trim,
        "customer_id": trim,
        "order_status": lower_code,
        **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, to_time),
    },
    required=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    key="order_id",
)

ITEMS = Source(
    name="items",
    archive_table="raw_order_items",
    columns={
        "order_id": trim,
        "order_item_id": to_integer,
        "product_id": trim,
        "seller_id": trim,
        "shipping_limit_date": trim,
        "price": to_money,
        "freight_value": to_money,
    },
    required=("order_id", "order_item_id", "product_id", "seller_id", "price"),
    checks=(at_least("price", "Price"),),
)

PAYMENTS = Source(
    name="payments",
    archive_table="raw_payments",
    columns={
        "order_id": trim,
        "payment_sequential": to_integer,
        "payment_type": lower_code,
        "payment_installments": to_integer,
        "payment_value": to_money,
    },
    required=("order_id", "payment_value"),
    checks=(at_least("payment_value", "Payment value"),),
    numbered=False,
)

REVIEWS = Source(
    name="reviews",
    archive_table="raw_reviews",
    columns={
        "review_id": trim,
        "order_id": trim,
        "review_score": to_integer,
        "review_comment": trim,
        "review_created_at": to_time,
    },
    numbered=False,
)

SOURCES = (CUSTOMERS, PRODUCTS, SELLERS, ORDERS, ITEMS, PAYMENTS, REVIEWS)
WAREHOUSE_SOURCES = (CUSTOMERS, PRODUCTS, SELLERS, ORDERS, ITEMS)
KEYED_SOURCES = tuple(source for source in SOURCES if source.key)


def get_source(name: str) -> Source:
    """Look up a source by name.

    Raises:
        ValueError: If the name is unknown.
    """
    for source in SOURCES:
        if source.name == name:
            return source
    known_names = ", ".join(source.name for source in SOURCES)
    raise ValueError(f"Unknown source {name!r}; expected one of {known_names}")
