"""Data quality reports, computed from the archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import clean_valid_rows
from tillhouse.operators.star import build_archive_star
from tillhouse.operators.versions import build_version_history
from tillhouse.quality import (
    cities,
    constraints,
    exports,
    late_data,
    plausibility,
    reconciliation,
)
from tillhouse.sources.archive import FIRST_LOAD_EXPORT, Archive
from tillhouse.sources.catalog import CUSTOMERS, PAYMENTS


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count PRIMARY KEY, UNIQUE and NOT NULL violations in each warehouse table's candidate rows."""
    return constraints.check_tables(
        constraints.build_candidate_rows(Archive(spark, data_dir))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table, with the revenue affected and the cause."""
    star = build_archive_star(spark, data_dir)
    return constraints.orphaned_keys(star.facts, star.raw)


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid rows per source and export, with the most frequent quarantine reason."""
    return exports.validation_counts(Archive(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear more than once, as exact duplicates or as conflicting versions."""
    return exports.repeated_keys(Archive(spark, data_dir))


def open_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quarantined rows a later export has repaired and which are still unresolved."""
    return exports.open_quarantine(Archive(spark, data_dir))


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that pass validation but are coerced to null in cleaning, per typed column."""
    return exports.coercion_losses(Archive(spark, data_dir))


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's change history, which the SCD Type 1 dimension overwrites."""
    tracked_columns = [name for name in CUSTOMERS.columns if name != CUSTOMERS.key]
    return build_version_history(
        clean_valid_rows(Archive(spark, data_dir), CUSTOMERS),
        CUSTOMERS.key,
        tracked_columns,
    )


def watermark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermarks and the loaded and skipped row counts, assuming one load per export."""
    return late_data.watermark_history(Archive(spark, data_dir))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid order rows that the first load's watermark excludes from the second load."""
    return late_data.late_orders(Archive(spark, data_dir), FIRST_LOAD_EXPORT)


def mark_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late order rows that the second load would recover with each watermark lookback."""
    return late_data.evaluate_watermark_lookbacks(
        Archive(spark, data_dir), FIRST_LOAD_EXPORT
    )


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose latest version has timestamps that are out of sequence or contradict the status."""
    return plausibility.order_timeline_faults(
        build_archive_star(spark, data_dir).orders
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows priced far above or below their product's median."""
    return plausibility.price_outliers(build_archive_star(spark, data_dir))


def item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each raw item row in a full load."""
    return reconciliation.item_reconciliation(Archive(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's amount due with the amount paid."""
    star = build_archive_star(spark, data_dir)
    return reconciliation.payment_reconciliation(
        star.order_totals(), clean_valid_rows(star.raw, PAYMENTS)
    )


def city_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer and seller city spelling to a canonical name."""
    return cities.merge_city_spellings(build_archive_star(spark, data_dir))
