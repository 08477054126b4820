"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink by a
constant factor per iteration, and the number of edges never grows. Neighbours are only aggregated
and joined, never collected into a list, so high-degree nodes need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component.

    Args:
        input_edges_df: Undirected edges as two node columns. Duplicates are allowed.

    Returns:
        ``(node, root)`` for every connected node except the root (minimum) of each component.
    """
    endpoint_cols = input_edges_df.columns
    edges_df = materialize(
        input_edges_df.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbour(edges_df: DataFrame, node_alias: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges_df, _min_neighbour(edges_df, "low"), "low", "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_lookup(edges_df, _min_neighbour(edges_df, "high"), "high")
    return joined_df.select(
        source_node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges_df.select(F.posexplode(F.array("low", "high")).alias("has_lower", "node"))
        .groupBy("node")
        .agg(F.max("has_lower").alias("has_lower"), F.count("*").alias("neighbours"))
        .filter((F.col("has_lower") == 1) & (F.col("neighbours") > 1))
        .isEmpty()
    )
