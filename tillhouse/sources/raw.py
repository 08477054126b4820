"""Conform raw rows from any reader to a common schema."""

from collections.abc import Callable, Iterable
from functools import cache, reduce
from itertools import accumulate
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.files import Location
from tillhouse.functions.text import null_if_missing
from tillhouse.runtime import scanned_bytes
from tillhouse.sources.catalog import Source

# Holds the name of the first required column missing from a row's file, or null if none is missing.
ABSENT_COLUMN = "absent_column"

_MIN_PARTITION_BYTES = 512 * 1024


class RawData(Protocol):
    """Interface for raw source readers."""

    def rows(self, source: Source) -> DataFrame:
        """Return the source's rows with the schema produced by :func:`conform`."""


def conform(df: DataFrame, source: Source) -> DataFrame:
    """Map input columns to the source schema by exact name.

    Unknown columns are dropped; missing columns and missing-value tokens become null. All other
    strings are unchanged. The result also has an ``absent_column``, which lets validation
    distinguish a required column missing from the file from a null value in a row.
    """
    return df.select(*_conformed_columns(source, frozenset(df.columns)))


@cache
def _conformed_columns(source: Source, delivered: frozenset[str]) -> tuple[Column, ...]:
    columns = []
    for field in source.schema:
        value = (
            F.col(field.name) if field.name in delivered else F.lit(None)
        ).try_cast(field.dataType)
        if field.name in source.columns:
            value = null_if_missing(value, source.missing_tokens)
        columns.append(value.alias(field.name))
    missing_column = next(
        (name for name in source.required if name not in delivered), None
    )
    return (*columns, F.lit(missing_column).cast("string").alias(ABSENT_COLUMN))


def repartition_small_scan(
    df: DataFrame,
    count_splits: Callable[[Location], int] = lambda file: 1,
    scan: DataFrame | None = None,
) -> DataFrame:
    """Repartition a scan that would otherwise leave most cores idle.

    Cleaning rows costs several times as much as shuffling them, so repartitioning pays off when
    parallelism is low. Scans with many splits or very little data are returned unchanged.

    Args:
        df: DataFrame read from files.
        count_splits: Returns the number of tasks that can read a file in parallel.
        scan: The underlying file scan, if ``df`` has further transformations applied.
    """
    spark, scan = df.sparkSession, df if scan is None else scan
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        scanned_bytes(scan) // _MIN_PARTITION_BYTES,
    )
    if num_partitions <= 2:
        return df
    cumulative_splits = accumulate(
        count_splits(Location(spark, unquote(file))) for file in scan.inputFiles()
    )
    if any(2 * num_splits >= num_partitions for num_splits in cumulative_splits):
        return df
    return (
        df.repartition(num_partitions, "row_id")
        if "row_id" in df.columns
        else df.repartition(num_partitions)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_source_reports(
    sources: Iterable[Source], build_report: Callable[[Source], DataFrame]
) -> DataFrame:
    """Build a report for each source and union the results, adding a ``source_table`` column."""
    return union_all(
        build_report(source).select(F.lit(source.name).alias("source_table"), "*")
        for source in sources
    )
