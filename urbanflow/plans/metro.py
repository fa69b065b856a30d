"""Metro jobs: trips, throughput, timelines, load and their analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanflow.functions import stations as st
from urbanflow.functions.timefmt import floor_hour, seconds_between
from urbanflow.operators import metro as m
from urbanflow.plans.common import write_table
from urbanflow.sources import feeds, network
from urbanflow.sources.store import load


class MetroNetwork:
    """The metro side tables of one data folder, read once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache = {}

    def _get(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def stations(self) -> DataFrame:
        return self._get("stations", lambda: network.read_stations(load(self.spark, self.data_dir, "metro_stations")))

    @property
    def paths(self) -> DataFrame:
        return self._get("paths", lambda: network.read_paths(load(self.spark, self.data_dir, "metro_paths")))

    @property
    def links(self) -> DataFrame:
        return self._get("links", lambda: network.read_link_times(load(self.spark, self.data_dir, "metro_links")))

    @property
    def raw_sections(self) -> DataFrame:
        return load(self.spark, self.data_dir, "metro_sections")

    @property
    def headways(self) -> DataFrame:
        return self._get(
            "headways",
            lambda: network.read_headways(load(self.spark, self.data_dir, "headway_rows"), self.raw_sections),
        )

    @property
    def sections(self) -> DataFrame:
        return self._get("sections", lambda: network.station_sections(self.stations, self.raw_sections))

    @property
    def waits(self) -> DataFrame:
        return self._get("waits", lambda: network.station_boarding_waits(self.sections, self.headways))

    def plan(self, repeat_cost: bool = True) -> DataFrame:
        return self._get(
            ("plan", repeat_cost),
            lambda: m.path_plan(self.paths, self.stations, self.links, repeat_cost=repeat_cost),
        )


def card_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_card_taps(load(spark, data_dir, "card_taps"))


def compute_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.pair_trips(card_taps(spark, data_dir))


# ------------------------------------------------------------ side tables


def read_stations(spark, data_dir):
    return MetroNetwork(spark, data_dir).stations


def read_paths(spark, data_dir):
    return MetroNetwork(spark, data_dir).paths


def read_link_times(spark, data_dir):
    return MetroNetwork(spark, data_dir).links


def read_headways(spark, data_dir):
    return MetroNetwork(spark, data_dir).headways


def station_sections(spark, data_dir):
    return MetroNetwork(spark, data_dir).sections


def station_boarding_waits(spark, data_dir):
    return MetroNetwork(spark, data_dir).waits


# ------------------------------------------------------------------ trips


def read_card_taps(spark, data_dir):
    return card_taps(spark, data_dir)


def metro_trips(spark, data_dir):
    """Pair taps into trips and write the trips table."""
    return write_table(spark, compute_trips(spark, data_dir), "metro_trips")


def card_taps_quarantine(spark, data_dir):
    """Clean taps go to the trip job's input table; rejected rows, with the
    first reason, to the quarantine table."""
    net = MetroNetwork(spark, data_dir)
    judged = feeds.card_tap_reason(load(spark, data_dir, "card_taps"), net.stations)
    write_table(spark, judged.where(F.col("reason").isNull()).drop("reason"), "card_taps_clean")
    return write_table(spark, judged.where(F.col("reason").isNotNull()), "card_taps_quarantine")


# ------------------------------------------------------------- throughput


def _gate_events(spark, data_dir, trips=None):
    net = MetroNetwork(spark, data_dir)
    trips = trips if trips is not None else compute_trips(spark, data_dir)
    return m.gate_events(m.resolved_trips(trips, net.stations, net.paths))


def gate_events(spark, data_dir):
    return _gate_events(spark, data_dir)


def compute_throughput(spark, data_dir, trips=None):
    return m.station_throughput(_gate_events(spark, data_dir, trips))


def metro_throughput(spark, data_dir):
    """Station entries and exits per 5 minutes; writes the throughput table."""
    return write_table(spark, compute_throughput(spark, data_dir), "metro_throughput")


def station_peak_buckets(spark, data_dir, top: int = 10):
    """The ``top`` busiest buckets of each station by total gate count."""
    tp = compute_throughput(spark, data_dir)
    w = Window.partitionBy("station_id").orderBy(F.desc("total"), F.asc("bucket"))
    return (
        tp.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("station_id", "rank", "bucket", "total", "entries", "exits")
    )


def approx_distinct_cards_per_station(spark, data_dir, rsd: float = 0.01):
    """Entries and an estimate of distinct cards per entry station and day."""
    trips = compute_trips(spark, data_dir)
    ev = _gate_events(spark, data_dir, trips).where(F.col("kind") == "in")
    cards = ev.join(trips.select("trip_id", "card_id"), "trip_id")
    return cards.groupBy("station_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("card_id", rsd).alias("cards_approx"),
    )


# -------------------------------------------------------------- timelines


def planned_trips(spark, data_dir, repeat_cost=True, trips=None):
    net = MetroNetwork(spark, data_dir)
    trips = trips if trips is not None else compute_trips(spark, data_dir)
    return net, m.timeline_trips(trips, net.stations, net.plan(repeat_cost))


def boarded_trips(spark, data_dir, repeat_cost=True, trips=None):
    net, planned = planned_trips(spark, data_dir, repeat_cost, trips)
    return m.boarded_trips(planned, net.waits)


def path_legs(spark, data_dir):
    return m.path_legs(planned_trips(spark, data_dir)[1])


def compute_timelines(spark, data_dir, repeat_cost=True, trips=None):
    return m.timelines(boarded_trips(spark, data_dir, repeat_cost, trips))


def metro_timelines(spark, data_dir):
    return compute_timelines(spark, data_dir)


def metro_timelines_no_repeat_cost(spark, data_dir):
    """Timelines where a closing or second change of line costs the transfer
    time instead of repeating the previous step's cost."""
    return compute_timelines(spark, data_dir, repeat_cost=False)


def waiting_rows(spark, data_dir):
    return m.waiting_rows(compute_timelines(spark, data_dir))


def metro_itineraries(spark, data_dir):
    return m.itineraries(m.timeline_arrays(boarded_trips(spark, data_dir)))


def compute_load(spark, data_dir, trips=None):
    return m.station_load(compute_timelines(spark, data_dir, trips=trips))


def metro_load(spark, data_dir):
    """Riding and waiting counts per station, label and 5 minutes; writes the load table."""
    return write_table(spark, compute_load(spark, data_dir), "metro_load")


def merge_station_load(spark, data_dir):
    """Station load merged from per-day partial tables (one per entry date)."""
    trips = compute_trips(spark, data_dir)
    tl = compute_timelines(spark, data_dir, trips=trips)
    with_day = tl.join(trips.select("trip_id", F.to_date("enter_ts").alias("_day")), "trip_id")
    partial = m.station_load(with_day, extra_keys=["_day"]).drop("_day")
    return m.merge_station_load(partial)


def metro_transfer_counts(spark, data_dir):
    """Passengers changing line per interchange, line pair and 5 minutes."""
    return (
        m.transfer_rows(boarded_trips(spark, data_dir))
        .groupBy("station_name", "from_line", "to_line", "bucket")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def metro_line_ridership(spark, data_dir):
    load_ = compute_load(spark, data_dir)
    return load_.groupBy(st.code_line(F.col("station_id")).alias("line"), "bucket").agg(
        *[F.sum(c).cast("long").alias(c) for c in m.LOAD_COUNTERS]
    )


# -------------------------------------------------------- trip analyses


def _labelled_trips(spark, data_dir):
    t = compute_trips(spark, data_dir)
    return t.select(
        "*",
        st.station_label(F.col("origin")).alias("origin_label"),
        st.station_label(F.col("destination")).alias("destination_label"),
        seconds_between(F.col("enter_ts"), F.col("exit_ts")).alias("duration_s"),
    )


def card_daily_trips(spark, data_dir):
    t = compute_trips(spark, data_dir)
    return t.groupBy("card_id", F.to_date("enter_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("enter_ts").alias("first_enter"),
        F.max("exit_ts").alias("last_exit"),
        F.count_distinct("origin").alias("distinct_origins"),
    )


def metro_od_matrix(spark, data_dir):
    t = _labelled_trips(spark, data_dir)
    return t.groupBy(
        F.to_date("enter_ts").alias("day"),
        F.hour("enter_ts").alias("hour"),
        "origin_label",
        "destination_label",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("duration_s") / 60.0).alias("mean_minutes"),
    )


def metro_trip_durations(spark, data_dir):
    t = _labelled_trips(spark, data_dir)
    return t.groupBy("origin_label", "destination_label").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("duration_s").alias("min_s"),
        F.max("duration_s").alias("max_s"),
        F.avg("duration_s").alias("mean_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_s)").cast("long").alias("median_s"),
    )


def approx_trip_duration_quantiles(spark, data_dir, accuracy: int = 10000):
    t = _labelled_trips(spark, data_dir)
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return (
        t.groupBy("origin_label", "destination_label")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select(
            "origin_label",
            "destination_label",
            "trips",
            F.get("_q", 0).cast("long").alias("p50"),
            F.get("_q", 1).cast("long").alias("p90"),
        )
    )
