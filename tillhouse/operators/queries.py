"""Standalone queries that run each load step on full tables of the archive in ``data_dir``.

Each shows the effect of one rule or transformation on real rows, alongside the raw value where useful.
Use them to debug an unexpected value or to preview a rule change.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import numbers, text, times
from tillhouse.operators import star
from tillhouse.operators.cleaning import clean_valid_rows, cleaned_column
from tillhouse.operators.incremental import (
    bought_after,
    compute_watermark,
    filter_by_orders,
)
from tillhouse.operators.validation import REASON_COLUMN, add_quarantine_reason, split
from tillhouse.operators.versions import latest
from tillhouse.sources.archive import FIRST_LOAD_EXPORT, Archive
from tillhouse.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    WAREHOUSE_SOURCES,
    Source,
)
from tillhouse.sources.raw import ABSENT_COLUMN, union_source_reports


def split_valid_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and first failed rule for every raw row of the five loaded sources."""
    archive = Archive(spark, data_dir)
    result_cols = ("row_id", F.isnull(REASON_COLUMN).alias("is_valid"), REASON_COLUMN)
    return union_source_reports(
        WAREHOUSE_SOURCES,
        lambda source: add_quarantine_reason(archive.rows(source), source).select(
            *result_cols
        ),
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a missing value in a required column."""
    archive = Archive(spark, data_dir)
    return union_source_reports(
        WAREHOUSE_SOURCES, lambda source: _get_failing_rows(archive, source, checks=())
    )


def check_state_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and sellers whose state is not two characters long, ignoring other rules."""
    archive = Archive(spark, data_dir)
    return union_source_reports(
        (CUSTOMERS, SELLERS),
        lambda source: _get_failing_rows(archive, source, required=()),
    )


def check_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose price is missing, non-numeric or negative, ignoring other rules."""
    return _get_failing_rows(Archive(spark, data_dir), ITEMS, required=())


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order rows with trimmed strings, a lowercase status and five parsed timestamps."""
    return clean_valid_rows(Archive(spark, data_dir), ORDERS)


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid item rows with trimmed IDs, an integer item number and amounts rounded to cents."""
    return clean_valid_rows(Archive(spark, data_dir), ITEMS).drop("shipping_limit_date")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payment rows with trimmed strings, a lowercase type and the amount rounded to cents."""
    return clean_valid_rows(Archive(spark, data_dir), PAYMENTS)


def dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, keeping the latest valid version of each."""
    return latest(clean_orders(spark, data_dir), "order_id")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact rows of a full load without writing them."""
    return star.build_archive_star(spark, data_dir).facts


def fact_orders_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows by joining every version of an item to every version of its order."""
    return star.build_all_version_facts(
        clean_items(spark, data_dir), clean_orders(spark, data_dir)
    )


def watermark_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order rows selected for the second load by the first load's watermark."""
    return _second_load_orders(Archive(spark, data_dir)).drop(ABSENT_COLUMN)


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark before and after the second load, and that load's valid order row count."""
    archive = Archive(spark, data_dir)
    watermark = compute_watermark(archive, FIRST_LOAD_EXPORT)
    purchase_ts = cleaned_column(ORDERS, "order_purchase_timestamp")
    return split(bought_after(archive.rows(ORDERS), watermark), ORDERS).valid.agg(
        times.timestamp_ntz_literal(watermark).alias("old_mark"),
        F.greatest(F.max(purchase_ts), times.timestamp_ntz_literal(watermark)).alias(
            "new_mark"
        ),
        F.count("*").alias("taken_rows"),
    )


def semi_join_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw item rows that belong to valid orders in the second load."""
    archive = Archive(spark, data_dir)
    valid_orders = split(_second_load_orders(archive), ORDERS).valid
    order_ids = valid_orders.select(
        cleaned_column(ORDERS, "order_id").alias("order_id")
    )
    return filter_by_orders(archive.rows(ITEMS), order_ids).select(*ITEMS.schema.names)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from every string column of the raw customers."""
    trimmed_cols = (text.trim(F.col(name)).alias(name) for name in CUSTOMERS.columns)
    return Archive(spark, data_dir).rows(CUSTOMERS).select("row_id", *trimmed_cols)


def normalize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw state, order status and payment type with its normalized code and row count."""
    archive = Archive(spark, data_dir)
    code_cols = {
        CUSTOMERS: "customer_state",
        SELLERS: "seller_state",
        ORDERS: "order_status",
        PAYMENTS: "payment_type",
    }

    def count_raw_values(source: Source) -> DataFrame:
        name = code_cols[source]
        value_counts = (
            archive.rows(source).groupBy(name).agg(F.count("*").alias("row_count"))
        )
        code = cleaned_column(source, name)
        return value_counts.select(
            F.col(name).alias("raw_value"), code.alias("code"), "row_count"
        )

    return union_source_reports(code_cols, count_raw_values)


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer city with its trimmed, title-cased form."""
    city = text.city_name(F.col("customer_city")).alias("city_name")
    return (
        Archive(spark, data_dir).rows(CUSTOMERS).select("row_id", "customer_city", city)
    )


def impute_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing product categories with ``unknown`` and flag the imputed rows."""
    category = F.col("product_category_name")
    columns = (
        text.impute_category(category).alias("category"),
        category.isNull().alias("imputed"),
    )
    return Archive(spark, data_dir).rows(PRODUCTS).select("row_id", *columns)


def category_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw product category with its display label."""
    category = F.col("product_category_name")
    label = text.category_label(category).alias("label")
    return Archive(spark, data_dir).rows(PRODUCTS).select("row_id", category, label)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five timestamps of every raw order row; unparseable values become null."""
    parsed_cols = (
        times.to_time(F.col(name)).alias(name) for name in ORDER_TIMESTAMP_COLUMNS
    )
    return Archive(spark, data_dir).rows(ORDERS).select("row_id", *parsed_cols)


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each raw order row's five timestamps as uniform strings, for systems without a timestamp type."""
    formatted_cols = {
        name: times.format_timestamp(F.col(name)) for name in ORDER_TIMESTAMP_COLUMNS
    }
    return parse_timestamps(spark, data_dir).withColumns(formatted_cols)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``YYYYMMDD`` purchase date key of every raw order row, with and without a default."""
    purchase_ts = F.col("order_purchase_timestamp")
    return parse_timestamps(spark, data_dir).select(
        "row_id",
        times.date_key(purchase_ts).alias("date_key"),
        times.date_key(purchase_ts, star.DEFAULT_DATE_KEY).alias("date_key_or_default"),
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar attributes from the purchase date of every raw order row."""
    attributes = times.calendar_attributes(
        F.col("order_purchase_timestamp").cast("date")
    )
    return (
        parse_timestamps(spark, data_dir)
        .withColumns(attributes)
        .select("row_id", *attributes)
    )


def delivery_time_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from purchase to delivery for every raw order row."""
    days = times.days_between(
        F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    )
    return parse_timestamps(spark, data_dir).select(
        "row_id", days.alias("delivery_time_days")
    )


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the price and freight of every raw item row to cents; non-numeric values become null."""
    amounts = (
        numbers.to_money(F.col(name)).alias(name) for name in ("price", "freight_value")
    )
    return Archive(spark, data_dir).rows(ITEMS).select("row_id", *amounts)


def fact_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact key of every valid item row, or null if its item number is not an integer."""
    key = star.fact_key(F.col("order_id"), F.col("order_item_id"))
    return clean_items(spark, data_dir).select("row_id", key.alias("fact_key"))


def _get_failing_rows(
    archive: Archive, source: Source, **rule_overrides: tuple
) -> DataFrame:
    return split(
        archive.rows(source), replace(source, **rule_overrides)
    ).rejected.select("row_id", REASON_COLUMN)


def _second_load_orders(archive: Archive) -> DataFrame:
    return bought_after(
        archive.rows(ORDERS), compute_watermark(archive, FIRST_LOAD_EXPORT)
    )
