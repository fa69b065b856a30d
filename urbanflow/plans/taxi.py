"""Taxi jobs: tracks, segments, the cell grid and their analyses."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.operators import taxi as t
from urbanflow.operators.sequence import DEFAULT_POLICY
from urbanflow.plans.common import write_table
from urbanflow.sources import feeds
from urbanflow.sources.store import load


def raw_pings(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "taxi_pings")


def pings(spark, data_dir) -> DataFrame:
    return feeds.read_taxi_pings(raw_pings(spark, data_dir))


def read_taxi_pings(spark, data_dir):
    return pings(spark, data_dir)


def ordered_tracks(spark, data_dir) -> DataFrame:
    """Each taxi's ordered track, range-partitioned on (taxi, seq) so files are
    in taxi and time order and a busy taxi spans several files. A larger table
    has more partitions, not larger ones, so that each is sorted in memory."""
    raw = raw_pings(spark, data_dir)
    tasks = math.ceil(raw.count() / DEFAULT_POLICY.target_rows)
    number = [tasks] if tasks > spark.sparkContext.defaultParallelism else []
    ordered = t.trajectories(raw).repartitionByRange(*number, "taxi_id", "seq")
    return ordered.sortWithinPartitions("taxi_id", "seq")


def taxi_trajectories(spark, data_dir):
    return write_table(spark, ordered_tracks(spark, data_dir), "taxi_trajectories")


def flags(spark, data_dir, **kw) -> DataFrame:
    return t.ping_flags(pings(spark, data_dir), **kw)


def taxi_idle_pings(spark, data_dir):
    return t.idle_report(flags(spark, data_dir))


def compute_segments(spark, data_dir, **options):
    return t.taxi_segments(raw_pings(spark, data_dir), read=feeds.read_taxi_pings, **options)


def taxi_segments(spark, data_dir):
    """Segments of every track; writes the segments table."""
    return write_table(spark, compute_segments(spark, data_dir), "taxi_segments")


def taxi_segments_previous_anchor(spark, data_dir):
    return compute_segments(spark, data_dir, idle_anchor="previous")


def taxi_segments_absolute_slots(spark, data_dir):
    return compute_segments(spark, data_dir, absolute_slots=True)


def taxi_segments_flushed(spark, data_dir):
    return compute_segments(spark, data_dir, flush=True)


def compute_grid(spark, data_dir):
    return t.cell_stats(compute_segments(spark, data_dir, by_cell=True), by_cell=True)


def taxi_grid(spark, data_dir):
    """Cell statistics per 5 minutes; writes the cell table."""
    return write_table(spark, compute_grid(spark, data_dir), "taxi_grid")


def approx_distinct_taxis_per_cell(spark, data_dir):
    return t.approx_cell_taxis(compute_segments(spark, data_dir))


def taxi_cell_hour_speed(spark, data_dir):
    return t.cell_hour_speed(compute_grid(spark, data_dir))


def taxi_top_pickup_cells(spark, data_dir):
    return t.top_pickup_cells(compute_grid(spark, data_dir))


def taxi_fleet_vacancy(spark, data_dir):
    return t.fleet_vacancy(pings(spark, data_dir))


def taxi_shifts(spark, data_dir):
    return t.shifts(pings(spark, data_dir))


def taxi_parking_sessions(spark, data_dir):
    return t.parking_sessions(pings(spark, data_dir))


def compute_hired_trips(spark, data_dir):
    return t.hired_trips(pings(spark, data_dir))


def taxi_hired_trips(spark, data_dir):
    return compute_hired_trips(spark, data_dir)


def taxi_trip_od_matrix(spark, data_dir):
    return t.trip_od_matrix(compute_hired_trips(spark, data_dir))


def taxi_pings_quarantine(spark, data_dir):
    """Usable pings to one table, rejected rows with the first reason to the
    quarantine table."""
    raw = raw_pings(spark, data_dir)
    judged = raw.withColumn("reason", feeds.taxi_ping_reason(raw))
    write_table(spark, judged.where(F.col("reason").isNull()).drop("reason"), "taxi_pings_usable")
    return write_table(spark, judged.where(F.col("reason").isNotNull()), "taxi_pings_quarantine")
