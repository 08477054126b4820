"""Report validation failures, duplicate keys and type coercion losses in the raw exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_ratio, sum_where, to_integer, to_money
from tillhouse.functions.times import to_time
from tillhouse.operators.cleaning import clean_valid_rows, cleaned_column
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.validation import (
    REASON_COLUMN,
    filter_accepted,
    add_quarantine_reason,
    rejected,
)
from tillhouse.operators.versions import arrival_order
from tillhouse.runtime import materialize
from tillhouse.sources.catalog import KEYED_SOURCES, PAYMENTS, WAREHOUSE_SOURCES, Source
from tillhouse.sources.raw import RawData, union_source_reports

_TYPE_CONVERTERS = (to_integer, to_money, to_time)


def validation_counts(raw: RawData) -> DataFrame:
    """Count valid and invalid rows per source and export, with the most frequent quarantine reason."""
    reasons = union_source_reports(
        (*WAREHOUSE_SOURCES, PAYMENTS),
        lambda source: add_quarantine_reason(raw.rows(source), source).select(
            "batch_no", REASON_COLUMN
        ),
    )
    is_invalid = F.isnotnull(REASON_COLUMN)
    reason_sort_key = F.when(is_invalid, F.struct(-F.col("count"), REASON_COLUMN))
    return (
        reasons.groupBy("source_table", "batch_no", REASON_COLUMN)
        .count()
        .groupBy("source_table", "batch_no")
        .agg(
            F.sum("count").alias("total_records"),
            sum_where(~is_invalid, "count").alias("valid_records"),
            sum_where(is_invalid, "count").alias("invalid_records"),
            F.min_by(REASON_COLUMN, reason_sort_key).alias("top_reason"),
        )
        .select(
            "source_table",
            "batch_no",
            "total_records",
            "valid_records",
            "invalid_records",
            safe_ratio(F.col("invalid_records"), F.col("total_records")).alias(
                "invalid_share"
            ),
            "top_reason",
        )
    )


def repeated_keys(raw: RawData) -> DataFrame:
    """Find keys that appear in multiple valid rows, with their distinct version count and latest row."""

    def find_duplicate_keys(source: Source) -> DataFrame:
        attributes = F.struct(*(name for name in source.columns if name != source.key))
        return (
            clean_valid_rows(raw, source)
            .groupBy(F.col(source.key).alias("key_value"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(attributes).alias("version_count"),
                F.max_by("row_id", arrival_order()).alias("winner_row_id"),
                F.min("batch_no").alias("first_batch_no"),
                F.max("batch_no").alias("last_batch_no"),
            )
            .filter(F.col("row_count") > 1)
        )

    return union_source_reports(KEYED_SOURCES, find_duplicate_keys)


def open_quarantine(raw: RawData) -> DataFrame:
    """Return the resolution state of each quarantined row.

    ``state`` is ``repaired`` if a valid row with the same key arrived later, ``stale`` if valid rows
    only arrived earlier, ``open`` if there are none, and ``no_key`` if the key is null.
    """
    validated = union_source_reports(
        KEYED_SOURCES,
        lambda source: add_quarantine_reason(raw.rows(source), source).select(
            "batch_no",
            "row_id",
            cleaned_column(source, source.key).alias("key_value"),
            REASON_COLUMN,
        ),
    )
    # Valid and rejected rows share this materialized projection, so each source is read and validated once.
    validated = materialize(validated)
    join_keys = ["source_table", "key_value"]
    last_valid = (
        filter_accepted(validated)
        .groupBy(*join_keys)
        .agg(F.max(arrival_order()).alias("last_valid"))
    )
    state = (
        F.when(F.isnull("key_value"), "no_key")
        .when(F.isnull("last_valid"), "open")
        .when(F.col("last_valid") > arrival_order(), "repaired")
        .otherwise("stale")
    )
    return join_lookup(rejected(validated), last_valid, join_keys, "left").select(
        "source_table", "row_id", "key_value", REASON_COLUMN, state.alias("state")
    )


def coercion_losses(raw: RawData) -> DataFrame:
    """Count the values in valid rows that cleaning silently coerces to null, per typed column."""

    def summarize_losses(source: Source) -> DataFrame:
        typed_columns = [
            name
            for name, cleaner in source.columns.items()
            if cleaner in _TYPE_CONVERTERS
        ]
        loss_flags = {
            f"{name}_lost": F.isnotnull(name) & cleaned_column(source, name).isNull()
            for name in typed_columns
        }
        summaries = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(F.isnull(name)).alias("missing_count"),
                F.count_if(flag).alias("lost_count"),
                (F.count(name) - F.count_if(flag)).alias("kept_count"),
                F.min_by(name, F.when(F.col(flag), F.col("row_id"))).alias(
                    "first_lost_value"
                ),
            )
            for name, flag in zip(typed_columns, loss_flags, strict=True)
        )
        valid_df = filter_accepted(
            add_quarantine_reason(raw.rows(source), source)
        ).withColumns(loss_flags)
        return valid_df.agg(F.array(*summaries).alias("columns")).select(
            F.inline("columns")
        )

    return union_source_reports(WAREHOUSE_SOURCES, summarize_losses)
