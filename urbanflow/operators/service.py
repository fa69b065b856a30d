"""How well the metro serves its passengers: late arrivals, full trains and
changes from and to other modes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.stations import station_label
from urbanflow.functions.timefmt import (
    add_minutes,
    day_type,
    floor_hour,
    floor_minutes,
    half_hour_slot,
    seconds_between,
)
from urbanflow.operators.metro import BUCKET_MINUTES, SIDE_BROADCAST_ROWS, riding_steps
from urbanflow.operators.sequence import DEFAULT_POLICY, HotKeyPolicy, Prev, carry, split_run
from urbanflow.operators.sizing import broadcast_if_small
from urbanflow.sources.feeds import METRO_MODE, valid_fare

TRANSFER_GAP_MINUTES = 60


def arrival_delays(boarded: DataFrame) -> DataFrame:
    """Median delay of arrivals per destination label and hour, next to what is
    usual at that label.

    The timetable implies an arrival at the last station of the path; the delay
    is the time from then to the exit tap, negative if the tap came first.
    Medians come from counts per whole second of delay, which are added up
    before they move, so a busy station fills no task.
    """
    last = F.element_at("steps", -1)
    expected = add_minutes(F.col("_start"), F.col("_board") + last["cum"])
    counts = (
        boarded.select(station_label(F.col("destination")).alias("label"), expected.alias("expected"), "exit_ts")
        .groupBy("label", floor_hour(F.col("expected")).alias("hour"), seconds_between(F.col("expected"), F.col("exit_ts")).alias("delay"))
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    median = F.percentile("delay", F.lit(0.5), F.col("n")) / 60
    usual = counts.groupBy("label").agg(median.alias("usual_delay"))
    hours = counts.groupBy("label", "hour").agg(F.sum("n").alias("trips"), median.alias("median_delay"))
    return hours.join(usual, "label").select(
        "label", "hour", "trips", "median_delay", "usual_delay",
        (F.col("median_delay") - F.col("usual_delay")).alias("excess"),
    )


def train_crowding(boarded: DataFrame, waits: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Passengers riding from a station to the next one in each bucket, and the
    mean load of one train at the headway that holds when they leave."""
    leaving = riding_steps(boarded, minutes, keep=["steps"]).where("rides_on").select(
        "station_id", F.get("steps", F.col("step"))["station_id"].alias("next_station_id"), "direction", "bucket"
    )
    edges = leaving.groupBy("station_id", "next_station_id", "direction", "bucket").agg(F.count("*").alias("passengers"))
    headways = broadcast_if_small(
        waits.select("station_id", "direction", "day_type", "slot", "headway"), SIDE_BROADCAST_ROWS
    )
    timed = edges.withColumn("day_type", day_type(F.col("bucket"))).withColumn("slot", half_hour_slot(F.col("bucket")))
    return timed.join(headways, ["station_id", "direction", "day_type", "slot"], "left").select(
        "station_id", "next_station_id", "direction", "bucket", "passengers", "headway",
        (F.col("passengers") * F.col("headway") / minutes).alias("per_train"),
    )


def intermodal_transfers(
    taps: DataFrame,
    stations: DataFrame,
    max_gap_minutes: int = TRANSFER_GAP_MINUTES,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """Changes between the metro and other modes per metro station.

    Two consecutive taps of a card make one if they are at most
    ``max_gap_minutes`` apart and lead from another mode to a metro entry, or
    from a metro exit to another mode. Copies of a tap lie next to it in this
    order and have its mode, so they add nothing.
    """

    def walk(rows: DataFrame, chunked: bool) -> DataFrame:
        previous = [Prev(f"prev_{c}", F.col(c)) for c in ("ts", "mode", "fare", "station")]
        return carry(rows, ["card_id"], ["ts", "tap_id"], previous, chunked).select(
            "card_id", "ts", "mode", "fare", "station", *[p.name for p in previous]
        )

    pairs = split_run(taps.where(valid_fare(F.col("fare"))), ["card_id"], ["ts", "tap_id"], walk, policy)
    metro, was_metro = F.col("mode") == METRO_MODE, F.col("prev_mode") == METRO_MODE
    entering = metro & ~was_metro & (F.col("fare") == 0)
    leaving = ~metro & was_metro & (F.col("prev_fare") > 0)
    gap = seconds_between(F.col("prev_ts"), F.col("ts"))
    transfers = pairs.where((entering | leaving) & (gap <= 60 * max_gap_minutes)).select(
        station_label(F.when(metro, F.col("station")).otherwise(F.col("prev_station"))).alias("label"),
        F.when(metro, F.col("prev_mode")).otherwise(F.col("mode")).alias("mode"),
        metro.alias("to_metro"), "card_id", gap.alias("gap"),
    )
    known = broadcast_if_small(stations.select("label").distinct(), SIDE_BROADCAST_ROWS)
    return transfers.join(known, "label", "left_semi").groupBy("label", "mode", "to_metro").agg(
        F.count("*").alias("transfers"),
        F.count_distinct("card_id").alias("cards"),
        (F.avg("gap") / 60).alias("mean_minutes"),
    )
