"""Validate raw rows against their source's rules. Validation runs before cleaning."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.catalog import Source
from tillhouse.sources.raw import ABSENT_COLUMN

REASON_COLUMN = "quarantine_reason"
VALID = "valid"


class ValidationSplit(NamedTuple):
    """Raw rows split by validation result. Rejected rows include a ``quarantine_reason``."""

    valid: DataFrame
    rejected: DataFrame


@cache
def first_failed_rule(source: Source) -> Column:
    """Return the reason for a raw row's first validation failure, or null if it is valid.

    A required column missing from the source file's schema takes precedence over all other reasons.
    """
    missing_column_reason = F.concat(
        F.lit("Missing column from schema: "), ABSENT_COLUMN
    )
    failure_reasons = (
        F.when(rule.passes(F.col(rule.column)), None).otherwise(rule.reason)
        for rule in source.rules
    )
    return F.coalesce(missing_column_reason, *failure_reasons)


def add_quarantine_reason(raw_df: DataFrame, source: Source) -> DataFrame:
    """Add ``quarantine_reason`` to raw rows; it is null for valid rows."""
    return raw_df.withColumn(REASON_COLUMN, first_failed_rule(source)).drop(
        ABSENT_COLUMN
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(F.isnull(REASON_COLUMN)).drop(REASON_COLUMN)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their quarantine reason."""
    return validated_df.filter(F.isnotnull(REASON_COLUMN))


def valid_rows(raw_df: DataFrame, source: Source) -> DataFrame:
    """Validate raw rows and return those that pass, without cleaning them."""
    return raw_df.filter(first_failed_rule(source).isNull()).drop(ABSENT_COLUMN)


def split(raw_df: DataFrame, source: Source) -> ValidationSplit:
    """Split raw rows into valid and rejected DataFrames, without cleaning either."""
    return ValidationSplit(
        valid_rows(raw_df, source), rejected(add_quarantine_reason(raw_df, source))
    )


def outcome() -> Column:
    """Return a validated row's quarantine reason, or ``valid`` if it has none."""
    return F.coalesce(REASON_COLUMN, F.lit(VALID)).alias("outcome")


def record_counts() -> list[Column]:
    """Return aggregate expressions that count total, valid and invalid records after validation."""
    return [
        F.count("*").alias("total_records"),
        F.count_if(F.isnull(REASON_COLUMN)).alias("valid_records"),
        F.count(REASON_COLUMN).alias("invalid_records"),
    ]
