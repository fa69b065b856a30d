"""Connected components by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``least``, the smallest of u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("near"))
    return edges.join(least, "u").select("u", "v", F.least("u", "near").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the
    links ``a``, ``b`` that has a smaller one in its component.

    In turn every node hands its smallest neighbour to its larger ones, then to
    its smaller ones, until each node is linked to the smallest of all. The
    rounds needed grow with the logarithm of the longest path. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    turned = lambda df, a, b: df.select(F.col(a).alias("u"), F.col(b).alias("v"))
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = turned(stars, "u", "v").union(turned(stars, "v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _with_least(large)
        small = turned(small, "v", "least").union(turned(small, "u", "least")).where("u <> v").distinct()
        stars = small.checkpoint()
        before, state = state, stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
