"""Validate, quarantine and clean payments for other teams. The star schema has no payments table."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import clean
from tillhouse.operators.incremental import bought_after, filter_by_orders
from tillhouse.operators.validation import split, valid_rows
from tillhouse.runtime import materialize
from tillhouse.sources.catalog import ORDERS, PAYMENTS
from tillhouse.sources.raw import RawData
from tillhouse.storage.warehouse import Warehouse


def validate_and_clean_payments(
    warehouse: Warehouse, raw_payments: DataFrame
) -> DataFrame:
    """Quarantine invalid payments and return the cleaned valid ones."""
    valid_payments, rejected_payments = split(raw_payments, PAYMENTS)
    warehouse.quarantine(PAYMENTS).append(rejected_payments)
    return clean(valid_payments, PAYMENTS)


def extract_new_payments(
    raw_data: RawData, warehouse: Warehouse, watermark: datetime | None
) -> DataFrame:
    """Return cleaned payments for valid orders purchased after the watermark, quarantining invalid payments."""
    new_orders = clean(
        valid_rows(bought_after(raw_data.rows(ORDERS), watermark), ORDERS), ORDERS
    )
    return validate_and_clean_payments(
        warehouse, materialize(filter_by_orders(raw_data.rows(PAYMENTS), new_orders))
    )
