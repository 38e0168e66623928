"""Distributed connected components using iterative joins and min aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphline.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of a two-column edge list. ``root`` is its component's smallest node.

    Each iteration links a node's smaller neighbours to the smallest of them, then applies one round of pointer
    jumping, which halves path lengths. Edges always point from the larger node to the smaller, which limits skew: the
    centre of a star is never a grouping key, and adaptive query execution can split the join that looks it up.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node != root")
    edges = materialize(edges.distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_compress_paths(_link_to_min_neighbour(edges)).distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.join(_min_neighbours(edges), "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    next_hops = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(next_hops, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, leaves)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("leaves").alias("leaving"), F.count("*").alias("all")
    )
    return degrees.filter("leaving > 0 AND all > 1").count() == 0
