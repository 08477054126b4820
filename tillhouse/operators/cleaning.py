"""Standardise raw rows with the cleaning functions declared by their source."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.validation import (
    REASON_COLUMN,
    add_quarantine_reason,
    valid_rows,
)
from tillhouse.sources.catalog import Source
from tillhouse.sources.raw import RawData

RAW_ROW = "raw_row"


@cache
def cleaned_column(source: Source, name: str) -> Column:
    """Return the cleaning expression for a raw column."""
    return source.columns[name](F.col(name))


def clean(df: DataFrame, source: Source, leave: tuple[str, ...] = ()) -> DataFrame:
    """Clean the source's columns, except those in ``leave``. Other columns pass through unchanged."""
    col_names = (name for name in source.columns if name not in leave)
    return df.withColumns({name: cleaned_column(source, name) for name in col_names})


def filter_cleaned(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on cleaned columns without evaluating the cleaning expressions twice.

    The optimizer pushes a plain ``where`` below the projection and inlines the cleaning expressions.
    Conditionally exploding a one-element array filters the same rows but avoids predicate pushdown.
    """
    return df.withColumn(
        "_keep", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_keep")


def clean_valid_rows(raw: RawData, source: Source) -> DataFrame:
    """Clean the source's rows that pass validation, without deduplicating them."""
    return clean(valid_rows(raw.rows(source), source), source)


def validate_and_clean(raw_df: DataFrame, source: Source) -> DataFrame:
    """Validate and clean raw rows in one pass, for loads that write both valid and rejected rows.

    Every row is cleaned and gets a ``quarantine_reason``. Only rejected rows also keep their raw
    values, so the result is small enough to cache.
    """
    validated_df = add_quarantine_reason(raw_df, source).withColumn(
        RAW_ROW, F.when(F.isnotnull(REASON_COLUMN), raw_row(source))
    )
    return clean(validated_df, source)


@cache
def raw_row(source: Source) -> Column:
    """Return a struct of all the source's columns."""
    return F.struct(*source.schema.names)


def get_rejected_rows(
    validated_df: DataFrame, reason_col: str = REASON_COLUMN
) -> DataFrame:
    """Return the raw values of rejected rows, followed by the rejection reason."""
    return validated_df.filter(F.isnotnull(reason_col)).select(
        f"{RAW_ROW}.*", reason_col
    )
