"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). No step increases the edge count
or collects a node's adjacency list: minima are aggregated map-side, and each join adds one value per edge,
so adaptive query execution can split partitions skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.scratch import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``component``.

    Edges are given by the ``left`` and ``right`` columns. Nodes with only self-loops are omitted.
    """
    oriented = pairs.select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    edges = checkpoint(oriented.filter(F.col("high") != F.col("low")))
    while True:
        adjacency = edges.select(
            F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "other")
        )
        node_stats = checkpoint(
            adjacency.groupBy("node").agg(
                F.min("other").alias("least"), F.max("other").alias("most")
            )
        )
        roots = node_stats.select("node", F.least("node", "least").alias("component"))
        # Converged when the graph is a star forest: any node with a smaller neighbour has no other neighbours.
        if not node_stats.filter(
            (F.col("least") < F.col("node")) & (F.col("least") != F.col("most"))
        ).count():
            return roots
        large_stars = edges.join(roots.toDF("low", "root"), "low").select(
            "high", F.col("root").alias("low")
        )
        edges = checkpoint(_small_stars(checkpoint(large_stars)))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = checkpoint(edges.groupBy("high").agg(F.min("low").alias("lowest")))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )
