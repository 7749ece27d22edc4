"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A chain of n nodes needs
about log n iterations, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from gaugespark.scaling.joins import with_group_aggregates
from gaugespark.scaling.lineage import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to the smallest node in its component, as ``root``.

    Roots and nodes that have only self-loops are omitted from the result.
    """
    src, dst = (col(name) for name in edges.columns)
    directed_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_edges = materialize_as_table(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_as_table(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        edges, ["root"], {"lowest": F.min("below")}, also=edges.toDF("root", "below")
    )
    return edges_with_min.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(edges, ["node"], {"lowest": F.min("root")})
    return edges_with_min.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, outgoing)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("links")
    )
    return degrees.filter("outgoing > 0 AND links > 1").isEmpty()
