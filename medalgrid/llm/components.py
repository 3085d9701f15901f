"""Connected components of an undirected graph by alternating stars.

Each round links every node's larger neighbours to its smallest one (large
star), then its smaller neighbours too (small star), until nothing changes. A
component of n nodes takes about log(n) rounds, whatever its diameter. Smallest
neighbours come from an aggregation that starts in every task, so a node with very
many neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalgrid.session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star step on links (a, b) with a > b."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))) if large else links
    smallest = both.groupBy("a").agg(F.min("b").alias("low"))
    low = F.least("a", "low")
    joined = both.join(smallest, "a")
    if large:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), low.alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of links (a, b)."""
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = cut_lineage(links)
    before = None
    while True:
        links = cut_lineage(_star(_star(links, large=True), large=False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
