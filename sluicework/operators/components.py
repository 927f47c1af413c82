"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge
count never increases, and the number of iterations grows only logarithmically even on a long chain. Each step
is an aggregation and a join, so a high-degree node's neighbours are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from sluicework.operators.skew import join_lookup
from sluicework.storage import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component``, identified by its smallest node.

    Use a self-loop to include a node that may have no other edges.
    """
    canonical_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    canonical_edges = materialize(canonical_edges.distinct(), "edges")

    links = canonical_edges.filter(col("high") != col("low"))
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")

    nodes = canonical_edges.select(explode(array("high", "low")).alias("node"))
    candidates = nodes.select("node", col("node").alias("low")).union(
        links.select("high", "low")
    )
    return candidates.groupBy("node").agg(F.min("low").alias("component"))


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(links).withColumnRenamed("high", "low")
    joined = join_lookup(links, min_neighbours, "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    leaf_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = join_lookup(links, _smallest_neighbours(links), "high")
    return joined.select(
        leaf_node.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
