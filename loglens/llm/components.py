"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _relink(links: DataFrame, toward: DataFrame) -> DataFrame:
    """Links every ``b`` of ``toward`` to the least node that its ``a`` sees, itself included."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = toward.join(least, "a").select(F.col("least").alias("a"), "b")
    return moved.union(least.select(F.col("least").alias("a"), F.col("a").alias("b"))).where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node, component: the least node that each linked node reaches.

    ``links`` has long columns a and b.  Alternates two steps until nothing changes: every node
    hands its larger neighbours to the least node it sees, then its smaller ones.  The number of
    steps grows with the logarithm of the graph, and each keeps at most as many links as before.
    Each step is checkpointed, so a lost executor costs one step.  Null ends and self-links are
    ignored; an empty table gives no rows.
    """
    now = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    now = now.checkpoint()
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
        before = mark
        larger = _relink(_both_ways(now), _both_ways(now).where("b > a"))
        smaller = larger.select(F.col("b").alias("a"), F.col("a").alias("b"))
        now = _relink(smaller, smaller).checkpoint()
