"""Feature preparation shared by the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_of_positive(value: Column) -> Column:
    """Return the natural logarithm, or null if the value is zero, negative or null."""
    return F.when(value > 0, F.ln(value.cast("double")))


def fit_mean_centring(
    train_df: DataFrame, col_names: Sequence[str]
) -> tuple[int, dict[str, Column]]:
    """Return the training row count and each column centred on its training mean, with nulls set to 0."""
    row_count, *means = train_df.agg(F.count("*"), *map(F.avg, col_names)).first()
    centred_cols = {
        name: F.lit(0.0) if mean is None else F.coalesce(F.col(name) - mean, F.lit(0.0))
        for name, mean in zip(col_names, means, strict=True)
    }
    return row_count, centred_cols
