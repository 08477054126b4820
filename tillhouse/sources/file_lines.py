"""Parse CSV files stored as a table of lines, where each file has its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import null_if_missing
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize
from tillhouse.sources.catalog import Source
from tillhouse.sources.raw import ABSENT_COLUMN

_FIELD_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def parse_file_lines(lines_df: DataFrame, source: Source) -> DataFrame:
    """Parse ``(row_id, file_name, line_text)`` lines into raw rows of a source.

    Blank lines are skipped, and each file's first non-blank line is its header. Columns are mapped by
    exact header name: unknown columns are dropped, and those missing from a header or a short line are
    null. Headers are extracted by aggregation and joined back to avoid processing a file in one task.
    They are materialized first, so if they are small enough to broadcast, the lines are not shuffled.
    """
    lines_df = lines_df.filter(F.trim("line_text") != "")
    headers_df = materialize(
        lines_df.groupBy("file_name")
        .agg(
            F.min("row_id").alias("header_row_id"),
            F.min_by("line_text", "row_id").alias("text"),
        )
        .withColumn(
            "names",
            F.transform(
                _split_fields(F.regexp_replace("text", "^\ufeff", "")), _unquote
            ),
        )
        .select(
            "file_name",
            "header_row_id",
            *(_header_position(name).alias(f"{name}_place") for name in source.columns),
        )
    )
    missing_column_exprs = [
        F.when(F.isnull(f"{name}_place"), name) for name in source.required
    ]
    # Inlining the record keeps later filters from being pushed down and splitting the line again.
    record = F.struct(
        *(F.try_element_at("fields", f"{c}_place").alias(c) for c in source.columns)
    )
    return (
        join_lookup(lines_df, headers_df, "file_name")
        .filter(F.col("row_id") > F.col("header_row_id"))
        .withColumn("fields", _split_fields(F.col("line_text")))
        .select("*", F.inline(F.array(record)))
        .select(
            "row_id",
            "file_name",
            *(
                null_if_missing(_unquote(F.col(c)), source.missing_tokens).alias(c)
                for c in source.columns
            ),
            F.lit(None).cast("int").alias("batch_no"),
            F.coalesce(*missing_column_exprs, F.lit(None).cast("string")).alias(
                ABSENT_COLUMN
            ),
        )
    )


def _split_fields(line: Column) -> Column:
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _header_position(name: str) -> Column:
    return F.nullifzero(F.array_position("names", name).cast("int"))
