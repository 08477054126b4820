"""Exact co-occurrence counts for frequent item pairs, without a full self-join of huge baskets.

Three optimisations make this much cheaper than enumerating all pairs in every basket:

* An item in fewer than ``min_support`` baskets cannot be in a frequent pair, and is pruned.
* Each item defers its ``min_support - 1`` biggest large baskets. Every frequent pair is still a
  candidate, because its smallest shared basket is deferred by neither item. The deferred baskets
  are then checked only for the candidate pairs. This is the prefix filter of
  Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins" (2006).
* The remaining items of a large basket are paired in blocks, which are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.versions import top_per_group
from tillhouse.runtime import materialize


def frequent_pairs(
    basket_items_df: DataFrame,
    min_support: int,
    large_basket_threshold: int = 16,
    block_size: int = 1024,
) -> DataFrame:
    """Return the pairs of distinct items that co-occur in at least ``min_support`` baskets.

    Args:
        basket_items_df: Distinct ``(basket, item)`` rows. They are read several times.
        min_support: The minimum number of shared baskets.
        large_basket_threshold: The size above which a basket may be deferred. It does not affect the result.
        block_size: The approximate number of basket items per block. It does not affect the result.

    Returns:
        ``item_a`` and ``item_b``, where ``item_a < item_b``, their co-occurrence count ``shared``,
        and each item's basket count as ``baskets_a`` and ``baskets_b``.
    """
    basket_sizes_df = (
        basket_items_df.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    with_size_df = join_lookup(basket_items_df, basket_sizes_df, "basket")
    large_baskets_df = with_size_df.filter(F.col("size") > large_basket_threshold)

    deferred_df = (
        top_per_group(
            large_baskets_df,
            ["item"],
            [F.desc("size"), F.desc("basket")],
            min_support - 1,
        )
        .groupBy("item")
        .agg(F.collect_list("basket").alias("held"))
    )
    frequent_items_df = materialize(
        basket_items_df.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
        .join(deferred_df, "item", "left")
        .withColumn("held", F.coalesce("held", F.array()))
    )

    prefix_df = join_lookup(with_size_df, frequent_items_df, "item").filter(
        ~F.array_contains("held", F.col("basket"))
    )
    candidates_df = (
        _pairs_by_block(prefix_df, block_size).groupBy("item_a", "item_b").count()
    )
    for side in "ab":
        candidates_df = join_lookup(
            candidates_df,
            frequent_items_df.toDF(*(f"{c}_{side}" for c in frequent_items_df.columns)),
            f"item_{side}",
        )

    # A pair's uncounted shared baskets are all deferred by the same item, which bounds its support.
    support_upper_bound = F.col("count") + F.greatest(
        F.size("held_a"), F.size("held_b")
    )
    deferred_keys = F.concat(
        _basket_item_structs(F.col("held_a"), "item_b"),
        _basket_item_structs(F.array_except("held_b", "held_a"), "item_a"),
    )
    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b", "count"]
    return (
        candidates_df.filter(support_upper_bound >= min_support)
        .select(*pair_cols, F.inline_outer(deferred_keys))
        .join(large_baskets_df, ["basket", "item"], "left")
        .groupBy(*pair_cols)
        .agg((F.col("count") + F.count("size")).alias("shared"))
        .filter(F.col("shared") >= min_support)
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )


def _basket_item_structs(baskets: Column, item_col: str) -> Column:
    return F.transform(
        baskets,
        lambda basket: F.struct(basket.alias("basket"), F.col(item_col).alias("item")),
    )


def _pairs_by_block(basket_items_df: DataFrame, block_size: int) -> DataFrame:
    """Generate each basket's item pairs with a blocked self-join, using one join key per pair of blocks."""
    num_blocks = F.ceil(F.col("size") / block_size)
    join_keys = ["basket", "low_block", "high_block"]
    replicated_df = (
        basket_items_df.withColumn("block", F.pmod(F.xxhash64("item"), num_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            "basket",
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
            "block",
            "item",
        )
    )
    matches_block_pair = (F.col("block_a") != F.col("block_b")) | (
        F.col("low_block") == F.col("high_block")
    )
    return (
        replicated_df.toDF(*join_keys, "block_a", "item_a")
        .join(
            replicated_df.toDF(*join_keys, "block_b", "item_b").hint("merge"), join_keys
        )
        .filter((F.col("item_a") < F.col("item_b")) & matches_block_pair)
    )
