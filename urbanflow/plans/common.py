"""Writing job outputs under the session's output root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflow.session import output_path


def write_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Replace table ``name`` with ``df`` (Parquet) and return it as stored.

    Reading the stored copy back cuts the lineage, so later steps and retries
    after a lost executor start from the written files, not from the raw feed.
    ``cluster_by`` hash-partitions the rows so each key lands in one file;
    ``sort_by`` orders rows within each file.
    """
    path = output_path(spark, name)
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
