"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and each iteration halves the length of a path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tidemark.operators.layout import skew_aware_join
from tidemark.sources.scratch import materialize


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, component)`` rows, where the component ID is its minimum node.

    The minimum nodes themselves and isolated nodes are omitted.
    """
    edges = df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_aware_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    is_min = col("low") == col("least")
    return skew_aware_join(edges, _min_neighbours(edges), ["high"]).select(
        when(is_min, col("high")).otherwise(col("low")).alias("high"),
        col("least").alias("low"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return nodes.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()
