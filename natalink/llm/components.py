"""Connected components of a graph with numeric node ids, using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.llm.frames import salted_join, stored
from natalink.runtime.scratch import release_materialized


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node id in its component.

    Input edges (``node``, ``other``) are directed toward the smaller id. Each iteration replaces a
    node's minimum parent with that parent's minimum parent, halving path lengths, and hooks the
    node's other parents to the minimum one. The edge count never grows, and joins are salted to
    handle skew from high-degree nodes.
    """
    directed_edges = input_edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("parent"),
    )
    edges = stored(directed_edges.distinct(), "component-links")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = stored(_hook_and_jump(edges), "component-links")
        release_materialized(previous_edges)
    return edges.withColumnRenamed("parent", "root")


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    hooks = salted_join(edges, min_parents, ["node"], "parent").filter(
        "parent != least"
    )
    tree = min_parents.toDF("node", "parent")
    jumps = salted_join(
        tree, min_parents.toDF("parent", "grandparent"), ["parent"], "node", "left"
    )
    jumps = jumps.select("node", F.coalesce("grandparent", "parent").alias("parent"))
    return jumps.union(hooks.select("parent", "least")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.expr("max(is_child) = 1 AND count(*) > 1 AS is_inner")
    )
    return degrees.filter("is_inner").count() == 0
