"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakshot.llm.shared import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    In every round each node points to its smallest neighbour, pointers are
    followed to their roots, and edges are redrawn between the roots.  At least
    half of all roots merge, and edges within a merged group disappear, so a dense
    group costs its edges once.  Each step is saved: joins read plain tables,
    whose hot nodes adaptive execution splits, and a lost executor costs one step.
    """
    edges = saved(_between(edges, F.col("a"), F.col("b")))
    labels = None
    while labels is None or not edges.isEmpty():
        hooks = saved(
            edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
            .select("node", F.least("node", "least").alias("root"))
        )
        while True:
            onward = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = saved(hooks.join(onward, "root").select("node", F.col("root").alias("old"), F.col("next").alias("root")))
            hooks = moved.select("node", "root")
            if moved.filter("old <> root").isEmpty():
                break
        if labels is None:
            labels = hooks.select("node", F.col("root").alias("component"))
        else:
            onward = hooks.select(F.col("node").alias("component"), "root")
            labels = saved(labels.join(onward, "component", "left").select("node", F.coalesce("root", "component").alias("component")))
        ends = [hooks.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab"]
        edges = saved(_between(edges.join(ends[0], "a").join(ends[1], "b"), F.col("root_a"), F.col("root_b")))
    return labels


def _between(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Distinct edges between different nodes, the smaller one first."""
    return edges.filter(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
