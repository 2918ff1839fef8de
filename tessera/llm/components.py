"""Connected components of a graph of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.store import materialized


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link in ``a``, ``b``.

    Each step hangs every neighbour on the smallest node around it; steps go on until nothing moves, which takes
    about the logarithm of the longest chain. Each step is a written table, so a lost executor repeats only one.
    """
    links = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = materialized(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialized(large.distinct(), "links")
        small = large.join(_smallest(large), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = materialized(small.where(F.col("a") != F.col("b")).distinct(), "links")
