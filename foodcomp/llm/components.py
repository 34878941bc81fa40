"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodcomp.llm.common import stored


def forest(links: list[tuple[int, int]]) -> dict[int, int]:
    """Each node's smallest reachable node, for links that fit one task."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := up.setdefault(x, x)) != x:
            up[x] = x = up[y] if y in up else y
        return x

    for a, b in links:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {x: top(x) for x in up}


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b): the smallest node that links reach from it.

    Each round hangs a node's larger neighbours on its smallest one, and then its smaller
    neighbours too, until every component is a star. Sums over a node's neighbours are
    formed before the shuffle, and joins on a node with many neighbours can be split."""
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while (now := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())) != seen:
        seen = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        least = far.groupBy("a").agg(F.min("b").alias("low"))
        near = far.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(near.union(least.select("a", "low")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
