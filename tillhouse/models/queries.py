"""Queries that train each model on the archive in ``data_dir`` and apply it to the held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.buyers import buyer_value
from tillhouse.models.categories import suggest_categories
from tillhouse.models.delivery import (
    predict_delivery_days,
    predict_late_risk,
    predict_open_order_risk,
)
from tillhouse.models.forecast import forecast_revenue
from tillhouse.models.segments import segment_buyers
from tillhouse.operators.star import build_archive_star

TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_START = date(2024, 10, 1)


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual delivery days of the items bought from July 2024 on."""
    return predict_delivery_days(build_archive_star(spark, data_dir), TRAINING_CUTOFF)


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-delivery probability and actual outcome for orders purchased from July 2024 onwards."""
    return predict_late_risk(build_archive_star(spark, data_dir), TRAINING_CUTOFF)


def open_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-delivery probability for every open order."""
    return predict_open_order_risk(build_archive_star(spark, data_dir))


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product from its size and listing attributes."""
    return suggest_categories(build_archive_star(spark, data_dir).products)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per customer state for four weeks from October 2024."""
    return forecast_revenue(build_archive_star(spark, data_dir), FORECAST_START)


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and revenue."""
    return segment_buyers(buyer_value(build_archive_star(spark, data_dir)))
