"""Parquet archive of all raw export rows, stored as strings with their batch number."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import Location
from tillhouse.runtime import apply_job_settings
from tillhouse.sources.catalog import Source
from tillhouse.sources.raw import conform, repartition_small_scan

# Last batch of the initial load, for queries that inspect the warehouse between two loads.
FIRST_LOAD_EXPORT = 21


@dataclass(frozen=True)
class Archive:
    """Reader for ``<folder>/<archive_table>.parquet`` tables, optionally filtered to a batch range."""

    spark: SparkSession
    folder: str
    after_export: int | None = None
    last_export: int | None = None

    def __post_init__(self) -> None:
        apply_job_settings(self.spark)

    def up_to(self, batch_no: int | None) -> "Archive":
        """Return a view of the archive limited to batches up to and including ``batch_no``."""
        return replace(self, last_export=batch_no)

    def after(self, batch_no: int | None) -> "Archive":
        """Return a view of the archive limited to batches after ``batch_no``."""
        return replace(self, after_export=batch_no)

    def delivered(self, source: Source) -> DataFrame:
        """Read the source's raw rows unmodified, including missing-value tokens."""
        df = self.spark.read.schema(source.schema).parquet(
            self._path(source.archive_table)
        )
        if self.after_export is not None:
            df = df.filter(F.col("batch_no") > self.after_export)
        if self.last_export is not None:
            df = df.filter(F.col("batch_no") <= self.last_export)
        return df

    def rows(self, source: Source) -> DataFrame:
        """Read the source's rows and conform them to its schema for validation."""
        return conform(
            repartition_small_scan(self.delivered(source), Location.row_groups), source
        )

    def customer_file_lines(self) -> DataFrame:
        """Read the unparsed lines of the customer files sent by affiliated shops."""
        schema = "row_id bigint, file_name string, line_text string"
        return self.spark.read.schema(schema).parquet(self._path("customer_file_lines"))

    def _path(self, table: str) -> str:
        return (Location(self.spark, self.folder) / f"{table}.parquet").pattern
