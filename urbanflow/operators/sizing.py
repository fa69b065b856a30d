"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; otherwise
    leave the join to the planner (a shuffle join, with adaptive skew
    handling). Meant for side tables: the table is cached while it is
    counted so the join reuses it instead of computing it again; a table
    over the limit is released and joined uncached."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    cached.unpersist()
    return df
