"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.llm.steps import finished


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's links, given as (u, v) from either end, moved to the smallest node around it."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return links.join(least.hint("merge"), "u")


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node (``component``) of every linked ``node``; ``links`` has the columns ``a`` and ``b``.

    Large-star and small-star steps alternate until all links lead straight to
    the smallest node of their component.  Links stay a table throughout.
    """
    ordered = lambda df: df.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = finished(ordered(links.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = ordered(_to_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        near = _to_smallest(large)
        small = near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(near.select("u", F.col("m").alias("v")))
        edges = finished(ordered(small))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
