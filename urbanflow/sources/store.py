"""Loading stored tables by name from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanflow.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
