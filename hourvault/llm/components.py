"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourvault.session import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link nodes to the smallest node around their centre instead of to the centre.

    ``larger`` moves each centre's larger neighbours, otherwise its smaller ones and itself.
    The minimum is combined before the shuffle, and the join lets Spark split a centre with
    very many neighbours.
    """
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
    around = edges.join(least, "a")
    if larger:
        moved = around.where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
    else:
        moved = around.where("b != hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        moved = moved.union(least.select("a", F.col("hub").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node with a link; ``root`` is the smallest node it can reach.

    ``links`` holds pairs of comparable, non-null nodes in any order; repeated links and links
    from a node to itself are fine, and a node linked only to itself is left out. Alternating
    star contractions leave every component as one star after about log(n) rounds; each round
    is written to the shared folder.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    edges = stored(edges, "links")
    seen = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(nodes.select(F.col("root").alias("node"), "root").distinct())
