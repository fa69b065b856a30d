"""Order over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_count(df: DataFrame) -> int:
    """Partitions for a range shuffle of ``df``: as many as other shuffles have."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def before(parts: DataFrame, part: str, amount: str) -> DataFrame:
    """For each range partition, what the partitions before it hold in total.
    ``parts`` has one row per partition, so its window is small."""
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    total: Column = F.coalesce(F.sum(amount).over(earlier), F.lit(0)).cast("long")
    return parts.select(part, total.alias("before"))
