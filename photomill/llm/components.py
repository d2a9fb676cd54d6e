"""Compute connected components using only DataFrame operations.

Large-star and small-star steps alternate (Kiveris et al., 2014, "Connected Components in MapReduce
and Beyond"). Neither increases the edge count, and even a long chain converges in about
log2(length) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from photomill.llm.skew import with_group_aggregates
from photomill.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for an edge list, where the root is the component's smallest node.

    Roots have no row of their own.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_edges = stage(directed_edges.filter("node != root").distinct(), "links")
    while not _is_star_forest(directed_edges):
        directed_edges = stage(_small_star(_large_star(directed_edges)), "links")
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour = F.min("neighbour").alias("smallest")
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["centre"], min_neighbour, spread_by="neighbour"
    )
    larger_neighbours = neighbours.filter("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(smallest, centre) AS root"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, ["node"], F.min("root").alias("smallest"), spread_by="root"
    )
    rewired_edges = neighbours.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return rewired_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    is_unconverged = (F.min("neighbour") < col("centre")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("centre").agg(is_unconverged.alias("tangled"))
    )
    return nodes.filter("tangled").count() == 0
