"""Feeds that arrive as Parquet files, merged into a store as they come.

The stream's checkpoint records which files each micro-batch read; the store
records the last merged batch, so after a stop and restart a replayed batch is
skipped and no row is lost or counted twice. Late rows correct earlier results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from urbanflow.plans.incremental import EntityStore


def start_feed_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    prepare: Callable[[DataFrame], DataFrame],
    store: EntityStore,
    checkpoint: str,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """``prepare`` makes the store's typed rows of raw ones."""
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge(prepare(batch), batch_id)

    return raw.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).start()
