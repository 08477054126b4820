"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each quantile ``q`` per group as the value at ascending rank ``ceil(q * n)``.

    Values are bucketed by their square root. Running totals over the buckets locate the one that
    contains the target rank, and running totals within that bucket locate the value. Each window's
    row count is at most about twice the square root of the largest value, regardless of group size.

    Args:
        histogram_df: The grouping columns, a non-negative integer ``value``, and its ``weight``. It is
            read twice.
        group_cols: The grouping columns.
        quantiles: A mapping from output column name to a fraction in (0, 1].

    Returns:
        The grouping columns, the group's ``total`` weight, and one column per quantile.
    """
    bucket_keys = [*group_cols, "bucket"]
    bucketed_df = histogram_df.withColumn("bucket", F.floor(F.sqrt("value")))

    group_window = Window.partitionBy(*group_cols)
    bucket_totals_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum("weight").alias("size"))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("bucket")) - F.col("size")
        )
    )
    offsets = F.array(
        *(
            F.expr(
                f"(total * {q.numerator} + {q.denominator - 1}) div {q.denominator} - before"
            )
            for q in quantiles.values()
        )
    )
    target_buckets_df = bucket_totals_df.withColumn("offsets", offsets).filter(
        F.exists("offsets", lambda offset: offset.between(1, F.col("size")))
    )

    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*bucket_keys).orderBy("value")
    )
    first_rank = F.col("reached") - F.col("weight") + 1
    quantile_exprs = (
        F.min(
            F.when(
                F.col("offsets")[index].between(first_rank, F.col("reached")),
                F.col("value"),
            )
        ).alias(name)
        for index, name in enumerate(quantiles)
    )
    ranked_df = bucketed_df.join(target_buckets_df, bucket_keys).withColumn(
        "reached", cumulative_weight
    )
    return ranked_df.groupBy(*group_cols, "total").agg(*quantile_exprs)
