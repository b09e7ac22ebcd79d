"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import checkpointed


def smallest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def fingerprint(links: DataFrame) -> tuple:
    """Number of links and a sum of their hashes, equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with a link.

    ``links`` has columns ``a`` and ``b``.  Each round points every node at the
    smallest neighbour seen so far, its larger neighbours included, until all
    point straight at the smallest node of their component.  Rounds grow with the
    logarithm of the longest path.  Minima are taken on each partition first and
    the joins carry two nodes a row, so a node with very many links is no burden.
    """
    links = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, before = fingerprint(links), None
    while state != before:
        # A task for every 500,000 links: late rounds have few, and each task leaves files behind.
        tasks = 1 + state[0] // 500_000
        links = links.coalesce(tasks)
        # Large star: link every larger neighbour of a node, and the node, to the smallest of them all.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest_neighbours(both).withColumn("least", F.least("least", "a"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.where("a <> least")))
        # Small star: link every smaller neighbour of a node to the smallest one.
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        least = smallest_neighbours(large)
        small = (large.join(least, "a").where("b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
        links = checkpointed(small.where("a <> b").coalesce(tasks).distinct().coalesce(tasks))
        state, before = fingerprint(links), state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
