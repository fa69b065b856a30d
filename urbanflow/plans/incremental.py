"""Tables kept current as batches of a feed arrive.

Taxi segments depend only on one taxi's own rows, so a batch can change only the
taxis in it. ``EntityStore.merge`` appends the batch to the stored feed and
derives anew the parts of the table whose entities the batch touches, over all
their rows, late ones included. Where one stored row per entity is enough to go
on from, ``tracks`` reads no old rows.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators import taxi

MERGES = "number long, batch long, version string, kind string, part string"
PART = "_part"
#: Listed with every merge, so that a table without rows still has its columns.
NO_PART = ""


class EntityStore:
    """A feed's rows and what ``derive`` makes of them, under ``root``.

    Entities, named by ``keys``, are dealt by hash into ``parts`` parts, a
    number that stays the same for a store's life. A merge writes new files
    only, for the parts that it touches, and then lists them in ``merges`` by
    one appended file; a merge that stops before has no effect. With
    ``summarise``, a table of totals per ``bucket`` is kept as well: the days in
    which any derived row changed are summed up again.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: list[str],
        derive: Callable[[DataFrame], DataFrame],
        summarise: Callable[[DataFrame], DataFrame] | None = None,
        parts: int = 64,
    ):
        self.spark, self.root, self.keys, self.parts = spark, root.rstrip("/"), keys, parts
        self.derive, self.summarise = derive, summarise
        self.number, self.last_batch = 0, -1
        self.listed: defaultdict[str, dict[str, str]] = defaultdict(dict)
        self._read_merges()

    def _read_merges(self) -> None:
        """The newest version of each part. Only a store that was never written
        is empty; any other trouble with reading is an error."""
        try:
            merges = self.spark.read.schema(MERGES).parquet(f"{self.root}/merges")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        newest = merges.groupBy("kind", "part").agg(
            F.max_by("version", "number").alias("version"), F.max("number").alias("number"), F.max("batch").alias("batch")
        )
        for row in newest.collect():
            self.listed[row.kind][row.part] = row.version
            self.number, self.last_batch = max(self.number, row.number), max(self.last_batch, row.batch)

    def _list_merge(self, batch: int, version: str, written: dict[str, Iterable[str]]) -> None:
        entries = [(self.number + 1, batch, version, kind, part) for kind, parts in written.items() for part in parts]
        self.spark.createDataFrame(entries, MERGES).coalesce(1).write.mode("append").parquet(f"{self.root}/merges")
        self.number, self.last_batch = self.number + 1, batch
        for kind, parts in written.items():
            self.listed[kind] |= dict.fromkeys(parts, version)

    def _write(self, rows: DataFrame, part: Column, kind: str, version: str) -> DataFrame:
        path = f"{self.root}/{kind}/{version}"
        rows.withColumn(PART, part).hint("rebalance", PART).sortWithinPartitions(PART).write.parquet(path)
        return self.spark.read.parquet(path)

    def _read(self, kind: str, versions: dict[str, str]) -> DataFrame | None:
        """Rows of the parts in ``versions``, each from its own version."""
        parts = defaultdict(list)
        for part, version in versions.items():
            parts[version].append(part)
        tables = [self.spark.read.parquet(f"{self.root}/{kind}/{v}").where(F.col(PART).isin(p)) for v, p in parts.items()]
        return reduce(DataFrame.unionByName, tables) if tables else None

    def rows(self) -> DataFrame | None:
        """The derived table; None before the first merge."""
        rows = self._read("rows", self.listed["rows"])
        return rows and rows.drop(PART)

    def totals(self) -> DataFrame | None:
        """The table of totals; None before the first merge."""
        totals = self._read("totals", self.listed["totals"])
        return totals and totals.drop(PART)

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge a batch of typed rows; return the derived table. A
        ``batch_id`` at or below the last merged one is skipped, so a replayed
        micro-batch is never counted twice."""
        if batch_id is not None and batch_id <= self.last_batch:
            return self.rows()
        version = f"{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("string")
        arrived = self._write(batch, part, "feed", version)
        touched = [r[0] for r in arrived.select(PART).distinct().collect()]
        feed = self.spark.read.parquet(*(f"{self.root}/feed/{v}" for v in [*self.listed["feed"], version]))
        derived = self._write(self.derive(feed.where(F.col(PART).isin(touched)).drop(PART)), part, "rows", version)
        written = {"feed": [version], "rows": [*touched, NO_PART]}
        if self.summarise:
            day = F.to_date("bucket").cast("string")
            replaced = {p: v for p, v in self.listed["rows"].items() if p in touched}
            days = self._changed(self._read("rows", replaced), derived, day)
            current = self._read("rows", self.listed["rows"] | dict.fromkeys(written["rows"], version))
            self._write(self.summarise(current.where(day.isin(days)).drop(PART)), day, "totals", version)
            written["totals"] = [*days, NO_PART]
        self._list_merge(self.last_batch + 1 if batch_id is None else batch_id, version, written)
        return self.rows()

    @staticmethod
    def _changed(before: DataFrame | None, after: DataFrame, day: Column) -> list[str]:
        """Days with a row that only one of the tables has, or has more often.
        A day's rows are compared by their number and sums of 96 bits of hashes
        of each, so no row is moved or kept."""
        signed = after.withColumn("_n", F.lit(1))
        if before is not None:
            signed = signed.unionByName(before.withColumn("_n", F.lit(-1)))
        long = F.xxhash64(*after.columns)
        # halves, as a sum of whole hashes would leave the range of a long
        hashes = [F.hash(*after.columns), F.shiftright(long, 32), long.bitwiseAND(F.lit(0xFFFFFFFF))]
        sums = [F.sum(F.col("_n") * h).alias(f"h{i}") for i, h in enumerate(hashes)]
        differing = signed.groupBy(day.alias("day")).agg(F.sum("_n").alias("n"), *sums)
        return [r.day for r in differing.where("n <> 0 or h0 <> 0 or h1 <> 0 or h2 <> 0").collect()]


def taxi_grid_store(spark: SparkSession, root: str) -> EntityStore:
    """Taxi segments, and cell statistics as totals, from typed pings
    (``read_taxi_pings``)."""
    return EntityStore(spark, root, taxi.TAXI, taxi.taxi_segments, taxi.stored_cell_stats)
