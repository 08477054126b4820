"""Check the constraints that the warehouse declares, which plain files cannot enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_money
from tillhouse.operators.cleaning import clean, clean_valid_rows, cleaned_column
from tillhouse.operators.incremental import filter_by_orders
from tillhouse.operators.star import build_date_dimension, fact_key
from tillhouse.operators.validation import (
    REASON_COLUMN,
    add_quarantine_reason,
    valid_rows,
)
from tillhouse.sources.catalog import ITEMS, ORDERS
from tillhouse.sources.raw import RawData, union_all
from tillhouse.storage.schema import (
    DIM_DATE,
    DIMENSION_BY_SOURCE,
    FACT_ORDERS,
    TableSpec,
)


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per table constraint, with the number of rows in ``df`` that violate it.

    For primary key and unique constraints, each null and each duplicate counts as a violation.
    """
    constraints = [
        (", ".join(spec.key), "primary_key", F.count_distinct(*spec.key)),
        *((name, "unique", F.count_distinct(name)) for name in spec.unique),
        *((name, "not_null", F.count(name)) for name in spec.not_null),
    ]
    results = (
        F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(constraint_type).alias("constraint_type"),
            F.count("*").alias("rows_checked"),
            (F.count("*") - valid_count).alias("violations"),
        )
        for column, constraint_type, valid_count in constraints
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def check_tables(dfs_by_table: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Combine the constraint violations of several tables into one report."""
    return union_all(
        constraint_violations(df, spec) for spec, df in dfs_by_table.items()
    )


def build_candidate_rows(raw: RawData) -> dict[TableSpec, DataFrame]:
    """Build each table's candidate rows for a full load, before deduplication or removal of unusable items."""
    orders = clean_valid_rows(raw, ORDERS)
    items = clean(valid_rows(filter_by_orders(raw.rows(ITEMS), orders), ITEMS), ITEMS)
    return {
        **{
            spec: clean_valid_rows(raw, source)
            for source, spec in DIMENSION_BY_SOURCE.items()
        },
        DIM_DATE: build_date_dimension(orders),
        FACT_ORDERS: items.withColumn(
            "fact_key", fact_key(F.col("order_id"), F.col("order_item_id"))
        ),
    }


def orphaned_keys(facts: DataFrame, raw: RawData) -> DataFrame:
    """Find foreign keys in ``facts`` that are missing from the dimensions of ``raw``, with the revenue affected.

    ``cause`` is ``quarantined`` if the id appears only in rejected rows of the dimension's source, and
    ``absent`` if it never appears. The facts and each dimension source are read once.
    """
    join_keys = ["foreign_key", "key_value"]
    source_keys = [
        add_quarantine_reason(raw.rows(source), source).select(
            F.lit(source.key),
            cleaned_column(source, source.key),
            F.isnull(REASON_COLUMN),
        )
        for source in DIMENSION_BY_SOURCE
    ]
    date_keys = build_date_dimension(clean_valid_rows(raw, ORDERS)).select(
        F.lit("date_key"), F.col("date_key").cast("string"), F.lit(True)
    )
    dimension_keys = (
        union_all(df.toDF(*join_keys, "valid") for df in (*source_keys, date_keys))
        .groupBy(*join_keys)
        .agg(F.bool_or("valid").alias("loaded"))
    )
    cause = F.when(F.isnull("loaded"), "absent").when(~F.col("loaded"), "quarantined")
    return (
        facts.withColumn("date_key", F.col("date_key").cast("string"))
        .unpivot(
            "price",
            [*(source.key for source in DIMENSION_BY_SOURCE), "date_key"],
            *join_keys
        )
        .groupBy(*join_keys)
        .agg(
            F.count("key_value").alias("fact_rows"),
            sum_money("price").alias("price_total"),
        )
        .filter(F.col("fact_rows") > 0)
        .join(dimension_keys, join_keys, "left")
        .select(*join_keys, "fact_rows", "price_total", cause.alias("cause"))
        .filter(F.isnotnull("cause"))
    )
