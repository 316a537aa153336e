"""Connected components of a graph given as pairs of numbered nodes.

Two steps alternate. The first links each node's larger neighbours to its
smallest one, the second links its smaller neighbours to the smallest of them.
Both keep the components as they are and shorten every path, so the number of
rounds grows with the logarithm of the graph's diameter. In the end each node
is linked to the smallest node of its component, and a round changes nothing.

A node with very many neighbours is no single task's work: its smallest
neighbour is found by partial aggregates, and adaptive execution splits its
rows in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracetick.session import checkpoint_root


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select("b", "least").toDF("a", "b").distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    # Here every edge leads from its larger node to its smaller one.
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("least")).select("b", "least")
    return moved.union(least).toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in the first two columns, both of type long.

    The component is named by its smallest node. Repeated and reversed pairs
    count once; pairs with a NULL are left out; a pair of equal nodes is a
    component by itself unless other pairs link it.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.toDF("a", "b").dropna().select(F.col("a").cast("long"), F.col("b").cast("long"))
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    links, before = edges.where("a != b"), None
    while True:
        links = _link_smaller(_link_larger(links)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(links.toDF("node", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
