"""Distributed connected components for graphs too large for one machine.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
a node's neighbours are only aggregated to their minimum, so the cost of a high-degree node is linear in its degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import join_aggregate
from tallyshelf.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has the same two columns, with `root` as the smaller endpoint. Self-loops and nulls are ignored.
    """
    current_edges = materialize(edges.filter(F.col("node") > F.col("root")).distinct())
    while not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return join_aggregate(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(
        edges, edges.groupBy("node").agg(F.min("root").alias("lowest")), "node"
    )
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return degrees.filter("is_upper = 1 AND degree > 1").count() == 0
