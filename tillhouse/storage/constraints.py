"""Constraint checks that reject writes violating a table's definition."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.schema import TableSpec


class ConstraintViolation(ValueError):
    """The entire write was rejected because ``breaking_rows`` rows violate a constraint."""

    def __init__(
        self,
        constraint: str,
        table: str,
        violations_by_column: Mapping[str, int],
        breaking_rows: int,
    ):
        self.breaking_rows = breaking_rows
        details = (
            f"{table}.{name} ({count} rows)"
            for name, count in violations_by_column.items()
            if count
        )
        super().__init__(f"{constraint} constraint failed: {', '.join(details)}")


def is_missing_required_value(spec: TableSpec) -> Column:
    """Return a predicate matching rows with a null in a key, unique or NOT NULL column."""
    return F.array_contains(F.array(*map(F.isnull, spec.required)), True)


def require_values(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintViolation`` if any required column contains nulls."""
    null_counts = F.struct(
        *(F.count_if(F.isnull(name)).alias(name) for name in spec.required)
    )
    stats = df.agg(
        F.count_if(is_missing_required_value(spec)).alias("breaking"),
        null_counts.alias("nulls"),
    ).first()
    if stats.breaking:
        raise ConstraintViolation(
            "NOT NULL", spec.name, stats.nulls.asDict(), stats.breaking
        )


def enforce_constraints(df: DataFrame, spec: TableSpec) -> int:
    """Enforce a keyed table's NOT NULL and UNIQUE constraints within ``df`` and return its row count."""
    hash_aggs = F.array(
        *(F.count_distinct(F.xxhash64(*cols)) for cols in spec.identifiers)
    )
    # Aggregates alongside a distinct count are shuffled with every key, so only count nulls if any exist.
    row_count, has_nulls, hash_counts = df.agg(
        F.count("*"), F.bool_or(is_missing_required_value(spec)), hash_aggs
    ).first()
    if has_nulls:
        require_values(df, spec)
    # Distinct hashes imply distinct keys. Equal hashes may be collisions, so check the actual keys.
    if min(hash_counts) < row_count:
        key_counts = df.agg(
            *(
                F.count_distinct(*cols).alias("+".join(cols))
                for cols in spec.identifiers
            )
        ).first()
        duplicate_counts = {
            name: row_count - distinct_count
            for name, distinct_count in key_counts.asDict().items()
        }
        if any(duplicate_counts.values()):
            raise ConstraintViolation(
                "UNIQUE", spec.name, duplicate_counts, max(duplicate_counts.values())
            )
    return row_count
