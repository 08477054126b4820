"""Queries that run the source readers against the archive in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.archive import Archive
from tillhouse.sources.catalog import CUSTOMERS
from tillhouse.sources.file_lines import parse_file_lines


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the shops' customer files into raw records, mapping columns by header name."""
    records_df = parse_file_lines(
        Archive(spark, data_dir).customer_file_lines(), CUSTOMERS
    )
    return records_df.select("row_id", "file_name", *CUSTOMERS.columns)
