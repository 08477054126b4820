"""Deduplicate records by key and build their version history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sifting import split_by_hashes
from tillhouse.sources.catalog import ARRIVAL_COLUMNS


def arrival_order() -> Column:
    """Return a sort key that orders a source's rows by arrival."""
    return F.struct(*ARRIVAL_COLUMNS)


def top_per_group(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans a filter on ``row_number`` as a group limit before the shuffle, so each input
    partition shuffles at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def latest(df: DataFrame, *key: str) -> DataFrame:
    """Return the latest row per key by arrival order. All values come from that row, including nulls."""
    newest_first = [F.desc(name) for name in ARRIVAL_COLUMNS]
    return top_per_group(df, key, newest_first, 1, "_age").drop("_age")


def drop_superseded(
    df: DataFrame, *key: str, last_by: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Deduplicate like :func:`latest`, optimized for cached or stored data with mostly unique keys.

    Scans the input three times, but shuffles only key hashes and rows with potentially duplicate keys.
    """
    duplicate_hashes = (
        df.groupBy(F.xxhash64(*key)).count().filter(F.col("count") > 1).drop("count")
    )
    possible_duplicates, unique_rows = split_by_hashes(df, duplicate_hashes, key)
    deduplicated = top_per_group(
        possible_duplicates, key, [F.desc(name) for name in last_by], 1, "_age"
    )
    return unique_rows.unionByName(deduplicated.drop("_age"))


def build_version_history(
    df: DataFrame, key: str, tracked_cols: Sequence[str], slice_size: int = 250_000
) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of each key, with its effective batch range.

    A version starts at a key's first row and whenever a tracked column differs from the previous row.

    A single window per key would send all rows of a skewed key to one task. Instead, the source is
    split into slices of at most ``slice_size`` rows, and consecutive rows are compared within each.
    A second window, over one summary row per key and slice, merges versions across slice boundaries.
    """
    partition_cols = [key, "batch_no", "slice"]
    slice_window = Window.partitionBy(*partition_cols).orderBy("row_id")
    version_starts = (
        df.select(
            key,
            *ARRIVAL_COLUMNS,
            F.floor(F.col("row_id") / slice_size).alias("slice"),
            F.struct(*tracked_cols).alias("content"),
        )
        .withColumn(
            "repeats", F.lag("content").over(slice_window).eqNullSafe(F.col("content"))
        )
        .filter(~F.col("repeats"))
        .withColumn("place", F.row_number().over(slice_window))
    )

    key_window = Window.partitionBy(key).orderBy("batch_no", "slice")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    continues_previous_version = (
        F.lag("closing").over(key_window).eqNullSafe(F.col("opening")).cast("int")
    )
    slice_summaries = (
        version_starts.groupBy(*partition_cols)
        .agg(
            F.min_by("content", "place").alias("opening"),
            F.max_by("content", "place").alias("closing"),
            F.count("*").alias("places"),
        )
        .withColumn("carried_over", continues_previous_version)
        .filter(F.col("places") > F.col("carried_over"))
        .select(
            *partition_cols,
            "places",
            "carried_over",
            F.sum(F.col("places") - F.col("carried_over"))
            .over(cumulative_window)
            .alias("last_version"),
            F.lead("batch_no").over(key_window).alias("next_batch_no"),
        )
    )

    offset_from_end = F.col("places") - F.col("place")
    to_batch_no = F.when(offset_from_end > 0, F.col("batch_no")).otherwise(
        F.col("next_batch_no")
    )
    return (
        version_starts.join(slice_summaries, partition_cols)
        .filter(F.col("place") > F.col("carried_over"))
        .select(
            key,
            (F.col("last_version") - offset_from_end).cast("int").alias("version_no"),
            "content.*",
            F.col("batch_no").alias("from_batch_no"),
            to_batch_no.alias("to_batch_no"),
        )
    )
