"""Build the star schema from raw rows: entity dimensions, the date dimension and order-item facts."""

from functools import cache, cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.numbers import round_money
from tillhouse.operators.cleaning import (
    RAW_ROW,
    clean,
    clean_valid_rows,
    raw_row,
    validate_and_clean,
    filter_cleaned,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.validation import (
    REASON_COLUMN,
    filter_accepted,
    add_quarantine_reason,
    valid_rows,
)
from tillhouse.operators.versions import drop_superseded, latest
from tillhouse.sources.archive import Archive
from tillhouse.sources.catalog import (
    ARRIVAL_COLUMNS,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Source,
)
from tillhouse.sources.raw import RawData
from tillhouse.storage.schema import FACT_ORDERS

DELIVERED = "delivered"
DEFAULT_DATE_KEY = 19700101
ITEM_KEY = ("order_id", "order_item_id")

# Item columns required by the fact table that can pass validation yet be null after cleaning.
FACT_NUMERIC_COLUMNS = ("order_item_id", "price", "freight_value")

# Holds the name of the first of those columns that is null for a valid item.
UNUSABLE_COLUMN = "unusable_column"

_ORDER_COLUMNS = (
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
)


class StarSchema(Protocol):
    """The five tables of the star schema, whether stored or derived on the fly."""

    facts: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    dates: DataFrame

    def order_totals(self, *group_cols: str) -> DataFrame:
        """Aggregate facts by order and, optionally, by the item columns in ``group_cols``.

        Each row has the order columns, ``item_count``, ``revenue`` and ``freight``. Pre-aggregating reduces
        shuffle volume in joins, removes skew from very large orders, and replaces a distinct count of orders
        with a row count.
        """


def fact_key(order_id: Column, item_number: Column) -> Column:
    """Build the key ``<order_id>_<item_number>``, which is null if either input is null."""
    return F.concat(order_id, F.lit("_"), item_number.cast("string"))


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per distinct purchase date in the cleaned orders."""
    dates = orders.select(
        F.col("order_purchase_timestamp").cast("date").alias("date")
    ).distinct()
    attributes = times.calendar_attributes(F.col("date"))
    return dates.dropna().select(
        *(expr.alias(name) for name, expr in attributes.items())
    )


@cache
def unusable_column() -> Column:
    """Return the name of the first required numeric column that is null in a cleaned item, if any."""
    return F.coalesce(*(F.when(F.isnull(name), name) for name in FACT_NUMERIC_COLUMNS))


def loadable_items(raw_items: DataFrame) -> DataFrame:
    """Return cleaned, valid items that have every numeric value the fact table requires.

    ``order_id`` is not cleaned: an item joins to an order only if its raw ID matches exactly.
    """
    cleaned = clean(valid_rows(raw_items, ITEMS), ITEMS, leave=("order_id",))
    return filter_cleaned(cleaned, unusable_column().isNull())


def join_orders(items: DataFrame, orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Enrich items with the order columns needed for facts, dropping unmatched items.

    Args:
        items: Raw or cleaned items.
        orders: Cleaned orders, one row per ``order_id``.
        extra_cols: Additional order columns to include.
    """
    order_lookup = orders.select(
        "order_id",
        *_ORDER_COLUMNS,
        F.col("batch_no").alias("order_batch_no"),
        F.col("row_id").alias("order_row_id"),
        *extra_cols,
    )
    return join_lookup(items, order_lookup, "order_id")


def validate_and_clean_orders(
    raw_orders: DataFrame, source: Source = ORDERS
) -> DataFrame:
    """Validate and clean raw orders, selecting only the columns a load needs."""
    return validate_and_clean(raw_orders, source).select(
        "order_id", *_ORDER_COLUMNS, *ARRIVAL_COLUMNS, REASON_COLUMN, RAW_ROW
    )


def join_latest_orders(items: DataFrame, validated_orders: DataFrame) -> DataFrame:
    """Join items to the latest valid version of their order. ``validated_orders`` should be cached."""
    return join_orders(
        items, drop_superseded(filter_accepted(validated_orders), "order_id")
    )


def validate_and_clean_items(raw_items: DataFrame) -> DataFrame:
    """Validate and clean raw items. Valid but unloadable items get an ``unusable_column`` and keep their raw row."""
    validated = add_quarantine_reason(raw_items, ITEMS).withColumn(
        RAW_ROW, raw_row(ITEMS)
    )
    failure_reason = F.coalesce(REASON_COLUMN, unusable_column())
    error_cols = {
        UNUSABLE_COLUMN: F.when(F.isnull(REASON_COLUMN), failure_reason),
        RAW_ROW: F.when(failure_reason.isNotNull(), F.col(RAW_ROW)),
    }
    return (
        clean(validated, ITEMS, leave=("order_id",))
        .withColumns(error_cols)
        .drop("shipping_limit_date")
    )


def build_validated_facts(items: DataFrame) -> DataFrame:
    """Build facts from validated, cleaned items, with lineage to the source order version.

    Cache ``items`` first to avoid another shuffle, unless a skewed order had to be split.
    """
    loadable = items.filter(F.isnull(REASON_COLUMN) & F.isnull(UNUSABLE_COLUMN))
    return latest(loadable, *ITEM_KEY).select(*fact_columns())


def build_facts(raw_items: DataFrame, orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Build facts for cleaned orders (one row per order), including the order columns in ``extra_cols``."""
    items = latest(loadable_items(raw_items), *ITEM_KEY)
    return join_orders(items, orders, *extra_cols).select(*fact_columns(), *extra_cols)


@cache
def fact_columns() -> tuple[Column, ...]:
    """Return the stored fact columns as expressions over cleaned items joined to their orders."""
    derived_cols = {
        **_derived_order_columns(),
        "fact_key": fact_key(F.col("order_id"), F.col("order_item_id")),
        "batch_no": F.col("order_batch_no"),
        "row_id": F.col("order_row_id"),
    }
    return tuple(
        derived_cols.get(name, F.col(name)).alias(name)
        for name in FACT_ORDERS.stored_columns
    )


def roll_up_facts(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``StarSchema.order_totals`` from existing fact rows."""
    order_cols = (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        *_derived_order_columns(),
    )
    # Use aggregates rather than grouping keys so Spark can prune the columns a report does not use.
    order_aggs = (F.max(name).alias(name) for name in order_cols)
    return facts.groupBy("order_id", "customer_id", "order_status", *group_cols).agg(
        *_item_totals(), *order_aggs
    )


def _derived_order_columns() -> dict[str, Column]:
    purchase_ts = F.col("order_purchase_timestamp")
    delivery_ts = F.col("order_delivered_customer_date")
    return {
        "date_key": times.date_key(purchase_ts),
        "delivery_time_days": times.days_between(purchase_ts, delivery_ts),
    }


def _item_totals() -> list[Column]:
    return [
        F.count("*").alias("item_count"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    ]


def build_all_version_facts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build fact rows by joining every version of a cleaned item to every version of its cleaned order.

    This preview skips the warehouse rules: nothing is deduplicated or quarantined, an unparseable
    purchase timestamp gets ``DEFAULT_DATE_KEY``, and delivery days are rounded with ``round_money``.
    """
    purchase_ts = F.col("order_purchase_timestamp")
    delivery_ts = F.col("order_delivered_customer_date")
    delivery_days = (
        times.seconds_between(purchase_ts, delivery_ts) / times.SECONDS_PER_DAY
    )
    derived_cols = {
        "fact_key": fact_key(F.col("order_id"), F.col("order_item_id")),
        "date_key": times.date_key(purchase_ts, DEFAULT_DATE_KEY),
        "delivery_time_days": round_money(delivery_days),
    }
    return (
        items.withColumnRenamed("row_id", "item_row_id")
        .join(orders.withColumnRenamed("row_id", "order_row_id"), "order_id")
        .withColumns(derived_cols)
        .select("item_row_id", "order_row_id", *FACT_ORDERS.columns)
    )


class DerivedStarSchema:
    """The star schema that a full load would write, as lazy DataFrames over the raw data."""

    def __init__(self, raw: RawData):
        self.raw = raw

    @cached_property
    def orders(self) -> DataFrame:
        """The latest valid version of each order, with all five timestamps."""
        return self._current(ORDERS)

    @cached_property
    def facts(self) -> DataFrame:
        """The rows of ``fact_orders``."""
        return build_facts(self.raw.rows(ITEMS), self.orders).select(
            *FACT_ORDERS.columns
        )

    @cached_property
    def promised_facts(self) -> DataFrame:
        """The fact rows plus ``order_estimated_delivery_date``, which the warehouse does not store."""
        return build_facts(
            self.raw.rows(ITEMS), self.orders, "order_estimated_delivery_date"
        )

    @cached_property
    def customers(self) -> DataFrame:
        """The rows of ``dim_customer``."""
        return self._current(CUSTOMERS).select(*CUSTOMERS.columns)

    @cached_property
    def products(self) -> DataFrame:
        """The rows of ``dim_product``."""
        return self._current(PRODUCTS).select(*PRODUCTS.columns)

    @cached_property
    def sellers(self) -> DataFrame:
        """The rows of ``dim_seller``."""
        return self._current(SELLERS).select(*SELLERS.columns)

    @cached_property
    def dates(self) -> DataFrame:
        """The rows of ``dim_date``."""
        return build_date_dimension(clean_valid_rows(self.raw, ORDERS))

    def order_totals(self, *group_cols: str) -> DataFrame:
        """See ``StarSchema.order_totals``. Items are aggregated before the join to orders."""
        items = latest(loadable_items(self.raw.rows(ITEMS)), *ITEM_KEY)
        totals = items.groupBy("order_id", *group_cols).agg(*_item_totals())
        orders = self.orders.drop(*ARRIVAL_COLUMNS).withColumns(
            _derived_order_columns()
        )
        # Without group_cols the join is one-to-one: both sides are co-partitioned and no key can be skewed.
        return (
            join_lookup(totals, orders, "order_id")
            if group_cols
            else totals.join(orders, "order_id")
        )

    def _current(self, source: Source) -> DataFrame:
        return latest(clean_valid_rows(self.raw, source), source.key)


def build_archive_star(spark: SparkSession, data_dir: str) -> DerivedStarSchema:
    """Build the star schema from a Parquet archive."""
    return DerivedStarSchema(Archive(spark, data_dir))
