"""Connected components of a graph held as an edge table, by distributed star contraction.

Every round hangs each node's larger neighbours, then each node's smaller
neighbours, below the smallest node it sees, until every component is a star
around its smallest node. Rounds grow with the logarithm of the component
size. Minima are pre-aggregated before the shuffle and joined back, so a node
with very many neighbours is never gathered in one task. Only a count reaches
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.shared_tables import written


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (node, parent) after one large-star or small-star step."""
    if larger:
        seen = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    else:
        seen = edges
    least = seen.groupBy("node").agg(F.min("parent").alias("m"))
    least = least.select("node", F.least("node", "m").alias("least"))
    moved = seen.join(least, "node")
    if larger:
        below = moved.where("parent > node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    else:
        below = moved.where("parent <> least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        below = below.unionByName(least.select("node", F.col("least").alias("parent")))
    return below.where("node <> parent").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has an edge to another node.

    Returns ``node`` and ``component``, the smallest node reachable. Edges
    are undirected; loops, repeated edges and edges with a NULL end say
    nothing and are ignored. No edges give no rows.
    """
    known = edges.where(F.col(a) != F.col(b))  # NULL ends drop out here
    pairs = known.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    stars = written(pairs.distinct(), "edges")
    while True:
        # a forest of stars: every node has one parent, and no parent has a parent
        parents = stars.select(F.col("parent").alias("node"), F.lit(0).alias("up"))
        per_node = stars.select("node", F.lit(1).alias("up")).unionByName(parents.distinct()).groupBy("node")
        broken = per_node.agg(F.count("*").alias("n")).where("n > 1")
        if broken.isEmpty():
            break
        stars = written(_contract(_contract(stars, True), False), "edges")
    roots = stars.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return stars.select("node", F.col("parent").alias("component")).unionByName(roots)
