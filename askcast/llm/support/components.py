"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from askcast.sources.folders import Workspace


def _canonical_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Deduplicate edges, directing each from the larger ``node`` to the smaller ``parent``."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    return (
        edges.where(src != dst).groupBy(*endpoints).agg(bool_or(changed).alias("moved"))
    )


def component_roots(input_edges: DataFrame, work: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has columns ``one`` and ``other``. Roots have no output row of their own. Each
    iteration redirects a node's edge to its smallest neighbour to that neighbour's smallest
    neighbour (pointer jumping), and moves both endpoints of its other edges to their parents (Liu
    and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). The edge
    count never grows, and long paths shrink geometrically. Both sides of each join are
    materialized, so adaptive query execution can split the skewed partition of a high-degree root.
    """
    edges = work.table(
        _canonical_edges(input_edges, col("one"), col("other"), lit(True))
    )
    while not edges.where("moved").isEmpty():
        min_parents = work.table(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "above"), "parent", "left"
        )
        is_min_parent = col("parent") == col("least")
        src = when(is_min_parent, col("node")).otherwise(col("least"))
        changed = ~is_min_parent | col("above").isNotNull()
        edges = work.table(
            _canonical_edges(joined, src, coalesce("above", "parent"), changed)
        )
    return edges.select("node", col("parent").alias("root"))
