"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from snapstats.llm.tables import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link nodes to the smallest neighbour of the node between them.

    ``links`` hold each pair as (node, parent) with parent < node. With ``larger_only``,
    every node sends its larger neighbours to its smallest one; otherwise its smaller ones.
    """
    both = links
    if larger_only:
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.min("parent").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    moved = both.join(least, "node")
    if larger_only:
        moved = moved.where("parent > node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    else:
        moved = moved.select(F.col("parent").alias("node"), F.col("least").alias("parent")).unionByName(
            least.select("node", F.col("least").alias("parent"))
        )
    return moved.where("node > parent").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: ``root`` is the smallest node it is connected to.

    ``links`` has two columns of comparable values, in any direction, repeats and loops
    included; a node without links to others has no row. Each round is written to shared
    storage; their number grows with the logarithm of the longest chain. No node's
    neighbours are gathered in one place.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
        .where("node > parent").distinct()
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent") % 2**31)).first()
        if now == mark or not now[0]:
            return edges.select("node", F.col("parent").alias("root"))
        mark = now
        edges = stored(_towards_smallest(_towards_smallest(edges, True), False))
