"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node, as (node, component): the smallest node in it.

    ``links`` has long columns ``a`` and ``b``.  Each round hangs every node under the
    smallest node it knows, then halves the paths; only the links between different trees
    go into the next round, so long chains take a logarithmic number of rounds.  Nodes
    without links are absent.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.filter("a != b").distinct(), "component-links")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not edges.isEmpty():
        # a root takes its smallest neighbour if that is smaller than itself
        parents = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent"))
        roots = stored(parents, "component-parents")
        for _ in range(3):
            above = roots.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
            roots = roots.join(above, "parent").select("node", F.col("next").alias("parent"))
        roots = stored(roots, "component-parents")
        up = roots.select(F.col("node").alias("component"), F.col("parent").alias("next"))
        labels = stored(labels.join(up, "component", "left").select("node", F.coalesce("next", "component").alias("component")), "component-labels")
        a = roots.select(F.col("node").alias("a"), F.col("parent").alias("root_a"))
        b = roots.select(F.col("node").alias("b"), F.col("parent").alias("root_b"))
        moved = edges.join(a, "a").join(b, "b").filter("root_a != root_b")
        edges = stored(moved.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "component-links")
    return labels
