"""Bus jobs: validated events, stop numbers, runs and their analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.operators import bus as b
from urbanflow.operators.sizing import broadcast_if_small
from urbanflow.plans.common import write_table
from urbanflow.session import output_path
from urbanflow.sources import feeds, network
from urbanflow.sources.store import load


def raw_events(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "bus_stop_events")


def route_stops(spark, data_dir) -> DataFrame:
    return network.read_route_stops(load(spark, data_dir, "bus_routes"))


def events_with_seq(spark, data_dir, routes=None) -> DataFrame:
    valid = feeds.read_bus_events(raw_events(spark, data_dir))
    return b.attach_stop_seq(valid, route_stops(spark, data_dir), routes)


def read_bus_events(spark, data_dir):
    return feeds.read_bus_events(raw_events(spark, data_dir))


def read_route_stops(spark, data_dir):
    return route_stops(spark, data_dir)


def filter_bus_routes(spark, data_dir, routes=None):
    """Raw events of chosen routes; by default the routes on the first and
    third lines of the route file."""
    if routes is None:
        chosen = load(spark, data_dir, "bus_routes").where(F.col("line_no").isin(1, 3))
        keep = F.broadcast(chosen.select("route_id").distinct())
        return raw_events(spark, data_dir).join(keep, "route_id", "left_semi").select(
            *raw_events(spark, data_dir).columns
        )
    return feeds.filter_routes(raw_events(spark, data_dir), routes)


def compute_runs(spark, data_dir, routes=None, first_arrival_only=False) -> DataFrame:
    return b.bus_run_times(events_with_seq(spark, data_dir, routes), first_arrival_only=first_arrival_only)


def bus_runs(spark, data_dir):
    """Every stop-to-stop run; writes the runs table in report order."""
    runs = compute_runs(spark, data_dir)
    return write_table(spark, b.order_runs(runs), "bus_runs")


def bus_runs_first_arrival(spark, data_dir):
    return compute_runs(spark, data_dir, first_arrival_only=True)


def judged_events(spark, data_dir) -> DataFrame:
    """Raw events with the first ``reason`` that keeps them out of the runs, or null."""
    raw = raw_events(spark, data_dir)
    stops = route_stops(spark, data_dir).select("route_id", F.col("direction").alias("_dir"), "stop", "seq")
    dir_code = F.when(F.col("direction") == feeds.BUS_UP, 1).when(F.col("direction") == feeds.BUS_DOWN, 2)
    numbered = raw.withColumn("_dir", dir_code).join(
        broadcast_if_small(stops, b.ROUTE_STOPS_BROADCAST_ROWS), ["route_id", "_dir", "stop"], "left"
    )
    reason = F.coalesce(feeds.bus_event_reason(raw), F.when(F.col("seq").isNull(), F.lit("unknown_stop")))
    return numbered.withColumn("reason", reason).select(*raw.columns, "reason")


def bus_events_quarantine(spark, data_dir):
    """Valid events to one table, rejected rows with the first reason to the
    quarantine table."""
    judged = judged_events(spark, data_dir)
    write_table(spark, judged.where(F.col("reason").isNull()).drop("reason"), "bus_events_valid")
    return write_table(spark, judged.where(F.col("reason").isNotNull()), "bus_events_quarantine")


def bus_link_time_stats(spark, data_dir):
    runs = compute_runs(spark, data_dir)
    return runs.groupBy(
        "route_id", "direction", "from_seq", "link", F.hour("depart_ts").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("seconds").alias("min_s"),
        F.max("seconds").alias("max_s"),
        F.avg("seconds").alias("mean_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long").alias("median_s"),
    )


def approx_bus_run_quantiles(spark, data_dir, accuracy: int = 10000):
    runs = compute_runs(spark, data_dir)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        runs.groupBy("route_id", "direction", "link")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
        .select(
            "route_id",
            "direction",
            "link",
            "runs",
            *[F.get("_q", i).cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
        )
    )


def bus_dwell_times(spark, data_dir):
    return b.dwell_times(events_with_seq(spark, data_dir))


def bus_observed_headways(spark, data_dir):
    return b.observed_headways(events_with_seq(spark, data_dir))


def bus_journeys(spark, data_dir):
    return b.journeys(events_with_seq(spark, data_dir))
