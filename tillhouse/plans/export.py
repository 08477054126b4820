"""Publish the star schema as one wide table for reporting tools."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.files import Location
from tillhouse.functions.times import month_key
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.star import StarSchema
from tillhouse.storage import schema

_EXPORT_COLUMNS = {
    schema.FACT_ORDERS: (
        "fact_key",
        "order_status",
        "price",
        "freight_value",
        "delivery_time_days",
    ),
    schema.DIM_CUSTOMER: ("customer_unique_id", "customer_city", "customer_state"),
    schema.DIM_PRODUCT: ("product_category_name", "product_weight_g"),
    schema.DIM_SELLER: ("seller_city", "seller_state"),
    schema.DIM_DATE: ("date", "quarter", "is_weekend"),
}

# Marker file that distinguishes a previous export from an unrelated folder. Parquet readers ignore it.
_EXPORT_MARKER = "_WIDE_FACTS"


def wide_facts(star: StarSchema) -> DataFrame:
    """Left join the facts to all four dimensions, leaving dimension columns null for unmatched keys."""
    dimensions = {
        schema.DIM_SELLER: star.sellers,
        schema.DIM_PRODUCT: star.products,
        schema.DIM_CUSTOMER: star.customers,
        # Safe to broadcast at any fact volume: there is at most one row per day, and years have 4 digits.
        schema.DIM_DATE: star.dates.hint("broadcast"),
    }
    wide_df = star.facts
    for spec, dimension_df in dimensions.items():
        wide_df = join_lookup(
            wide_df,
            dimension_df.select(*spec.key, *_EXPORT_COLUMNS[spec]),
            spec.key,
            "left",
        )
    return wide_df.select(
        *(column for columns in _EXPORT_COLUMNS.values() for column in columns)
    )


def export_wide_facts(star: StarSchema, output_dir: str) -> DataFrame:
    """Write the wide table as plain Parquet, partitioned by ``purchase_month``, and read it back.

    The table is written to a sibling staging directory and then renamed into place, so a rerun replaces
    the previous export and a failed write leaves it intact. The previous export is kept as
    ``<output_dir>.replaced-<id>`` for a retention job to clean up.

    Raises:
        FileExistsError: If the output path contains anything other than a previous export.
    """
    wide_df, run_id = wide_facts(star), uuid4().hex
    target = Location(wide_df.sparkSession, output_dir)
    staging, backup = (
        Location(target.spark, f"{target.path}.{suffix}-{run_id}")
        for suffix in ("draft", "replaced")
    )
    has_content = any(target.children()) if target.is_folder() else target.exists()
    if has_content and not (target / _EXPORT_MARKER).exists():
        raise FileExistsError(f"{target.path} is neither empty nor an earlier export")
    output_df = wide_df.withColumn("purchase_month", month_key(F.col("date"))).hint(
        "rebalance", "purchase_month"
    )
    output_df.write.partitionBy("purchase_month").parquet(staging.path)
    (staging / _EXPORT_MARKER).publish(run_id)
    if target.exists():
        target.rename(backup)
    staging.rename(target)
    return (
        target.spark.read.schema(output_df.schema)
        .parquet(target.pattern)
        .drop("purchase_month")
    )
