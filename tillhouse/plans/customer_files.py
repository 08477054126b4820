"""Ingest customer files from affiliated shops, where each file has its own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import cleaned_column
from tillhouse.operators.validation import (
    add_quarantine_reason,
    outcome,
    rejected,
    valid_rows,
)
from tillhouse.plans.load import load_dimension
from tillhouse.sources.catalog import CUSTOMERS
from tillhouse.sources.file_lines import parse_file_lines
from tillhouse.storage.warehouse import Warehouse


def check_customer_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine invalid records and return record counts by file and validation outcome."""
    validated = add_quarantine_reason(parse_file_lines(lines, CUSTOMERS), CUSTOMERS)
    warehouse.quarantine(CUSTOMERS).append(rejected(validated))
    return validated.groupBy("file_name", outcome()).agg(
        F.count("*").alias("record_count")
    )


def merge_customer_files(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert valid records into the customer dimension and quarantine the rest.

    Returns:
        The updated dimension, with each row's ``action``: ``inserted``, ``replaced`` or ``kept``.
    """
    records = parse_file_lines(lines, CUSTOMERS)
    existing_keys = warehouse.customers.select(
        "customer_id", F.lit(True).alias("known")
    )
    load_dimension(warehouse, CUSTOMERS, records)

    cleaned_id = cleaned_column(CUSTOMERS, "customer_id").alias("customer_id")
    incoming_keys = (
        valid_rows(records, CUSTOMERS)
        .select(cleaned_id, F.lit(True).alias("sent"))
        .distinct()
    )
    action = (
        F.when(F.isnull("sent"), "kept")
        .when(F.col("known"), "replaced")
        .otherwise("inserted")
    )
    return warehouse.customers.join(
        incoming_keys.join(existing_keys, "customer_id", "left"), "customer_id", "left"
    ).select(*CUSTOMERS.columns, action.alias("action"))
