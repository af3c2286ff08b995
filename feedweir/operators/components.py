"""Connected components by alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (2014). No step increases the edge count, and the number of iterations is logarithmic
in the component size, even for a long chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from feedweir.operators.skew import salted_join
from feedweir.scratch import materialize_as_parquet


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return (node, root) for every node connected, directly or transitively, to a smaller one.

    The root is the smallest node in the component. Roots and isolated nodes are omitted.
    """
    oriented = edges.select(greatest(src_col, dst_col), least(src_col, dst_col)).toDF(
        "high", "low"
    )
    current_edges = materialize_as_parquet(
        oriented.where("high > low").distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize_as_parquet(_large_star(current_edges), "links")
        current_edges = materialize_as_parquet(_small_star(current_edges), "links")
    return current_edges.selectExpr("high AS node", "low AS root")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy(col("high").alias("node"))
        .agg(F.min("low"))
        .toDF(node_col, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _get_min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node either is a root or has exactly one edge, to a root."""
    endpoints = edges.selectExpr(
        "inline(array((high AS node, 1 AS down), (low AS node, 0 AS down)))"
    )
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("down").alias("down")
    )
    return nodes.where("down = 1 AND links > 1").isEmpty()
