"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); ``root`` is its component's smallest node.

    Alternates two steps: link each node's larger neighbours to its smallest
    one, then its smaller neighbours.  Every step keeps components whole, never
    adds edges and ends in one star per component.  Minima are aggregated
    before they are shuffled, so a node with very many edges is no hot spot.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    mark = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _to_smallest(both, F.col("v") > F.col("u"))
        links = _to_smallest(links, F.lit(True)).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(roots.select("root", "root")).distinct()


def _to_smallest(links: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours of each ``u``, and ``u`` itself, to the smallest node around it."""
    least = links.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("m"))
    moved = links.where(which).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
