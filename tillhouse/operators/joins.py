"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution broadcasts ``lookup_df`` if its runtime size is small, and otherwise
    splits a skewed partition of ``df`` across several tasks. It can only do that if both sides come
    directly from a shuffle. But ``lookup_df`` has usually just been deduplicated or aggregated by
    the join key, and a plain join would reuse that partitioning instead.
    """
    key_cols = [join_key] if isinstance(join_key, str) else list(join_key)
    return df.join(reset_partitioning(lookup_df, *key_cols), key_cols, how)


def reset_partitioning(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the same rows, but make the next aggregation or join on ``key_cols`` plan its own shuffle.

    Unlike ``repartition``, that shuffle can be preceded by a map-side aggregation, be split where it
    is skewed, or be replaced by a broadcast.
    """
    return df.withColumns({name: F.greatest(name, name) for name in key_cols})
