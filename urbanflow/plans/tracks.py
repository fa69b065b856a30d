"""Tables kept current by continuing each entity's track where it stopped.

A card's next trip depends on its last tap only, and a bus's next run on its
last departure. ``TrackStore`` keeps that one row per entity. A batch of newer
rows is joined to it and read alone; stored rows of the feed are read again only
for entities whose rows arrive late.

What a merge changes is written as rows added and rows withdrawn. Totals follow
from the same changes: they are counted with their sign and added up, so a merge
touches only the totals that change.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.timefmt import floor_minutes
from urbanflow.operators import bus, metro
from urbanflow.plans.incremental import PART, EntityStore
from urbanflow.plans.metro import MetroNetwork
from urbanflow.sources.feeds import METRO_MODE, valid_fare

#: Lists of changed totals are added up into one when there are this many.
MOST_CHANGES = 64


@dataclass(frozen=True)
class Totals:
    """``count`` gives counters per ``keys`` of some derived rows; ``finish``
    makes the table of totals from the counters that are left."""

    keys: list[str]
    count: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


class TrackStore(EntityStore):
    """A feed, what ``derive`` makes of it and where each entity's track stands.

    ``order`` is a total order of an entity's rows, but for copies. ``carries``
    marks the rows that later ones may depend on; of these only the last one
    before a row may matter to ``derive``, and alone it must give nothing. Rows
    for which ``relevant`` does not hold are left out.

    A merge reads one row per entity of the parts that the batch touches. It
    writes new files only and lists them at its end (see ``EntityStore``).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: list[str],
        order: list[str],
        derive: Callable[[DataFrame], DataFrame],
        carries: Column,
        relevant: Column | None = None,
        totals: Totals | None = None,
        parts: int = 64,
    ):
        self.order, self.carries, self.relevant, self.counted = order, carries, relevant, totals
        super().__init__(spark, root, keys, derive, parts=parts)

    def _versions(self, kind: str) -> list[str]:
        return sorted(set(self.listed[kind].values()))

    def _all(self, kind: str) -> DataFrame | None:
        paths = [f"{self.root}/{kind}/{version}" for version in self._versions(kind)]
        return self.spark.read.parquet(*paths).drop(PART) if paths else None

    def rows(self) -> DataFrame | None:
        """The derived table; None before the first merge."""
        added, withdrawn = self._all("added"), self._all("withdrawn")
        if withdrawn is None:
            return added
        return _difference(added, withdrawn).where("_n > 0").withColumn(
            "_n", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))
        ).drop("_n")

    def totals(self) -> DataFrame | None:
        """The table of totals; None before the first merge."""
        changes = self._all("totals")
        return None if changes is None else self.counted.finish(self._sum(changes))

    def _sum(self, changes: DataFrame) -> DataFrame:
        counters = [c for c in changes.columns if c not in self.counted.keys]
        summed = changes.groupBy(*self.counted.keys).agg(*[F.sum(c).cast("long").alias(c) for c in counters])
        return summed.where(reduce(Column.__or__, [F.col(c) != 0 for c in counters]))

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge a batch of typed rows; return the derived table. A ``batch_id``
        at or below the last merged one is skipped."""
        if batch_id is not None and batch_id <= self.last_batch:
            return self.rows()
        version = f"{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        part = F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("string")
        relevant = batch if self.relevant is None else batch.where(self.relevant)
        arrived = self._write(relevant, part, "feed", version)
        touched = [r[0] for r in arrived.select(PART).distinct().collect()]
        place = F.struct(*self.order)
        fields = [c for c in arrived.columns if c != PART]
        stands = arrived.groupBy(*self.keys).agg(
            F.min(place).alias("first"), F.max(place).alias("seen"),
            F.max_by(F.struct(*fields), F.when(self.carries, place)).alias("tail"),
        )
        before = self._read("state", {p: v for p, v in self.listed["state"].items() if p in touched})
        added, withdrawn = arrived.drop(PART), None
        if before is None:
            added = self.derive(added)
            state = stands.drop("first")
        else:
            before = before.drop(PART)
            state = before.unionByName(stands.drop("first")).groupBy(*self.keys).agg(
                F.max("seen").alias("seen"),
                F.max_by("tail", F.when(F.col("tail").isNotNull(), F.struct(*[f"tail.{c}" for c in self.order]))).alias("tail"),
            )
            here = before.join(stands.select(*self.keys, "first"), self.keys)
            late = here.where("first <= seen").select(*self.keys, part.alias(PART)).checkpoint()
            tails = here.where("first > seen").where("tail is not null").select("tail.*")
            added = self.derive(added.join(late.drop(PART), self.keys, "left_anti").unionByName(tails.select(*fields)))
            again = [r[0] for r in late.select(PART).distinct().collect()]
            if again:
                stored = self.spark.read.parquet(*(f"{self.root}/feed/{v}" for v in self._versions("feed")))
                known = stored.where(F.col(PART).isin(again)).drop(PART).join(late.drop(PART), self.keys, "left_semi")
                newer = arrived.drop(PART).join(late.drop(PART), self.keys, "left_semi")
                changed = _difference(self.derive(known.unionByName(newer)), self.derive(known)).where("_n <> 0").checkpoint()
                copies = F.explode(F.sequence(F.lit(1), F.abs("_n").cast("int")))
                added = added.unionByName(changed.where("_n > 0").withColumn("_n", copies).drop("_n"))
                withdrawn = changed.where("_n < 0").withColumn("_n", copies).drop("_n")
        written = {"feed": [version], "state": touched, "added": [version]}
        added = self._write(added, part, "added", version).drop(PART)
        if withdrawn is not None:
            withdrawn = self._write(withdrawn, part, "withdrawn", version).drop(PART)
            written["withdrawn"] = [version]
        self._write(state, part, "state", version)
        if self.counted:
            changes = self.counted.count(added)
            if withdrawn is not None:
                counters = [c for c in changes.columns if c not in self.counted.keys]
                less = self.counted.count(withdrawn)
                changes = changes.unionByName(less.select(*self.counted.keys, *[(-F.col(c)).alias(c) for c in counters]))
            lists = len(self._versions("totals"))
            if lists < MOST_CHANGES:
                written["totals"] = [str(lists)]
            else:
                written["totals"] = list(self.listed["totals"])
                changes = changes.unionByName(self._all("totals"))
            self._sum(changes).write.parquet(f"{self.root}/totals/{version}")
        self._list_merge(self.last_batch + 1 if batch_id is None else batch_id, version, written)
        return self.rows()


def _difference(more: DataFrame, less: DataFrame) -> DataFrame:
    """Distinct rows of both tables; ``_n`` is how often ``more`` has a row
    beyond ``less``."""
    signed = more.withColumn("_n", F.lit(1)).unionByName(less.withColumn("_n", F.lit(-1)))
    return signed.groupBy(*more.columns).agg(F.sum("_n").alias("_n"))


def trips_store(spark: SparkSession, root: str, totals: Totals | None = None) -> TrackStore:
    """Metro trips from typed taps (``read_card_taps``)."""
    kept = (F.col("mode") == METRO_MODE) & valid_fare(F.col("fare"))
    return TrackStore(spark, root, ["card_id"], ["ts", "tap_id"], metro.pair_trips, F.lit(True), kept, totals)


def bus_runs_store(spark: SparkSession, root: str) -> TrackStore:
    """Bus runs from typed events with stop numbers (``attach_stop_seq``)."""
    return TrackStore(spark, root, bus.VEHICLE, bus.ORDER, bus.bus_run_times, ~F.col("is_arrival"))


def throughput_totals(spark: SparkSession, network_dir: str) -> Totals:
    """Station entries and exits per 5 minutes as totals of a trips store.
    Counters are kept per display name, as the greatest name in use is shown."""

    def count(trips: DataFrame) -> DataFrame:
        net = MetroNetwork(spark, network_dir)
        events = metro.gate_events(metro.resolved_trips(trips, net.stations, net.paths))
        return events.groupBy("station_id", floor_minutes(F.col("ts")).alias("bucket"), "station_name").agg(
            F.count_if(F.col("kind") == "in").alias("entries"), F.count_if(F.col("kind") == "out").alias("exits")
        )

    def finish(counters: DataFrame) -> DataFrame:
        return counters.groupBy("station_id", "bucket").agg(
            F.max("station_name").alias("station_name"), F.sum("entries").alias("entries"), F.sum("exits").alias("exits"),
            F.sum(F.col("entries") + F.col("exits")).alias("total"),
        )

    return Totals(["station_id", "bucket", "station_name"], count, finish)
