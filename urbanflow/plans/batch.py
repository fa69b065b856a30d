"""Daily batch entry points and shard-wise load computation.

Each batch job takes an input folder, an output folder and a run date,
writes its tables under ``<output>/<run date>/<table>`` (a rerun with the
same arguments replaces them) and returns one row per table with its row
count. Run from the command line::

    python -m urbanflow.plans.batch metro --input DIR --output DIR --date 2026-03-05

The process exits with a non-zero status if any step fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.operators import metro as m
from urbanflow.operators import taxi as t
from urbanflow.plans import bus, metro, taxi
from urbanflow.session import output_path
from urbanflow.sources import reports as r

LOAD_SHARDS = 18


def _write(spark, df, out_dir, name, written):
    path = f"{out_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    written.append((name, back.count()))
    return back


def _summary(spark, written) -> DataFrame:
    return spark.createDataFrame(written, "table string, rows long")


def run_metro_batch(spark: SparkSession, input_dir: str, out_dir: str, run_date: str) -> DataFrame:
    """Trips, throughput, timelines and load; trips are written once and the
    later tables read the written copy."""
    base = f"{out_dir.rstrip('/')}/{run_date}"
    written = []
    trips = _write(spark, metro.compute_trips(spark, input_dir), base, "metro_trips", written)
    _write(spark, metro.compute_throughput(spark, input_dir, trips=trips), base, "metro_throughput", written)
    timeline = _write(spark, metro.compute_timelines(spark, input_dir, trips=trips), base, "metro_timelines", written)
    _write(spark, m.station_load(timeline), base, "metro_load", written)
    return _summary(spark, written)


def run_bus_batch(spark: SparkSession, input_dir: str, out_dir: str, run_date: str) -> DataFrame:
    base = f"{out_dir.rstrip('/')}/{run_date}"
    written = []
    judged = bus.judged_events(spark, input_dir)
    judged.where("reason is null").drop("reason").write.mode("overwrite").parquet(f"{base}/bus_events_valid")
    _write(spark, judged.where("reason is not null"), base, "bus_events_quarantine", written)
    from urbanflow.operators.bus import order_runs

    _write(spark, order_runs(bus.compute_runs(spark, input_dir)), base, "bus_runs", written)
    return _summary(spark, written)


def run_taxi_batch(spark: SparkSession, input_dir: str, out_dir: str, run_date: str) -> DataFrame:
    """Tracks and segments are separate passes over the raw pings; the grid
    reads the written segments."""
    base = f"{out_dir.rstrip('/')}/{run_date}"
    written = []
    _write(spark, taxi.ordered_tracks(spark, input_dir), base, "taxi_trajectories", written)
    segments = _write(spark, taxi.compute_segments(spark, input_dir), base, "taxi_segments", written)
    _write(spark, t.stored_cell_stats(segments), base, "taxi_grid", written)
    return _summary(spark, written)


BATCH_DATE = "2026-03-05"


def metro_daily_batch(spark, data_dir):
    return run_metro_batch(spark, data_dir, output_path(spark, "metro_daily_batch"), BATCH_DATE)


def bus_daily_batch(spark, data_dir):
    return run_bus_batch(spark, data_dir, output_path(spark, "bus_daily_batch"), BATCH_DATE)


def taxi_daily_batch(spark, data_dir):
    return run_taxi_batch(spark, data_dir, output_path(spark, "taxi_daily_batch"), BATCH_DATE)


# ------------------------------------------------------------ load shards


def shard_of(col, shards: int = LOAD_SHARDS):
    return F.pmod(F.xxhash64(col), F.lit(shards))


def metro_load_from_itineraries(spark, data_dir, shards: int = LOAD_SHARDS) -> DataFrame:
    """Load rebuilt from itinerary text: lines ``card<TAB>itinerary`` are
    written, read back, split into shards, parsed into rows, counted per
    shard, and the shard counts are added up."""
    items = m.timeline_arrays(metro.boarded_trips(spark, data_dir))
    lines = m.itineraries(items).select(F.concat_ws("\t", "card_id", "itinerary").alias("line"))
    path = output_path(spark, "metro_itineraries_text")
    text = r.write_report(spark, lines, path)
    parsed = text.select(
        F.substring_index("line", "\t", 1).alias("card_id"),
        F.expr("substring(line, instr(line, '\t') + 1)").alias("itinerary"),
    ).withColumn("shard", shard_of(F.col("itinerary"), shards))
    rows = _explode_with_shard(parsed)
    per_shard = m.station_load(rows, extra_keys=["shard"])
    return m.merge_station_load(per_shard.drop("shard"))


def _explode_with_shard(parsed):
    items = parsed.select("shard", F.explode(F.split("itinerary", "->")).alias("item"))
    f = F.split("item", ",")
    return items.where(F.size(f) == 5).select(
        "shard",
        F.concat_ws(" ", F.get(f, 0), F.get(f, 1)).try_cast("timestamp_ntz").alias("bucket"),
        F.get(f, 2).alias("station_id"),
        F.get(f, 3).alias("label"),
        F.get(f, 4).try_cast("int").alias("state"),
    )


class ShardedLoad:
    """Station load computed shard by shard into ``out_dir``.

    Each shard's counts are written to ``shard=<k>`` and then a marker file
    ``_done/<k>`` is written; a restart skips shards with a marker and
    overwrites the folder of any shard without one (a stopped shard's
    partial output is discarded). ``merge`` adds the finished shards up.
    """

    def __init__(self, spark: SparkSession, out_dir: str, shards: int = LOAD_SHARDS):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.shards = shards

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.out_dir)
        return path.getFileSystem(conf), jvm

    def done(self, k: int) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.out_dir}/_done/{k}"))

    def _mark(self, k: int) -> None:
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.out_dir}/_done/{k}"), True).close()

    def run_shard(self, timeline: DataFrame, k: int) -> None:
        rows = timeline.where(shard_of(F.col("trip_id"), self.shards) == k)
        m.station_load(rows).write.mode("overwrite").parquet(f"{self.out_dir}/shard={k}")
        self._mark(k)

    def run(self, timeline: DataFrame, shards=None) -> list[int]:
        """Run the unfinished shards among ``shards`` (default: all)."""
        ran = []
        for k in shards if shards is not None else range(self.shards):
            if not self.done(k):
                self.run_shard(timeline, k)
                ran.append(k)
        return ran

    def merge(self) -> DataFrame:
        missing = [k for k in range(self.shards) if not self.done(k)]
        if missing:
            raise RuntimeError(f"shards not finished: {missing}")
        parts = [self.spark.read.parquet(f"{self.out_dir}/shard={k}") for k in range(self.shards)]
        return m.merge_station_load(*parts)


def metro_load_resume(spark, data_dir) -> DataFrame:
    """Sharded load with a stop and a restart: the first attempt finishes
    shards 0-7 and leaves shard 8 half written (no marker); the restart
    skips 0-7, redoes 8-17 and merges."""
    import uuid

    timeline = metro.compute_timelines(spark, data_dir)
    timeline_path = output_path(spark, "metro_load_resume_timeline")
    timeline.write.mode("overwrite").parquet(timeline_path)
    timeline = spark.read.parquet(timeline_path)
    job = ShardedLoad(spark, output_path(spark, f"metro_load_resume/{uuid.uuid4().hex[:8]}"))
    job.run(timeline, shards=range(8))
    partial = timeline.where(shard_of(F.col("trip_id")) == 8).limit(10)
    m.station_load(partial).write.mode("overwrite").parquet(f"{job.out_dir}/shard=8")
    job.run(timeline)
    return job.merge()


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="urbanflow.plans.batch")
    parser.add_argument("feed", choices=["metro", "bus", "taxi"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--date", required=True)
    args = parser.parse_args(argv)
    from urbanflow.session import build_session

    spark = build_session(app=f"urbanflow-{args.feed}-batch")
    try:
        run = {"metro": run_metro_batch, "bus": run_bus_batch, "taxi": run_taxi_batch}[args.feed]
        for row in run(spark, args.input, args.output, args.date).collect():
            print(f"{row['table']}\t{row['rows']}")
        return 0
    except Exception as exc:  # report and fail the process
        print(f"batch failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
