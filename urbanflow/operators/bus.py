"""Bus operators: stop numbers, stop-to-stop runs, dwell times, headways
and journeys.

All per-vehicle logic is a window over (route, vehicle) in time order, with
hot vehicles split into chunks (see ``sequence``). The run matcher is an
as-of join written as a running "last departure seen" value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.timefmt import seconds_between
from urbanflow.operators.sequence import (
    DEFAULT_POLICY,
    HotKeyPolicy,
    IsFirst,
    LastSeen,
    Prev,
    RunningSum,
    carry,
    split_run,
)
from urbanflow.operators.sizing import broadcast_if_small

VEHICLE = ["route_id", "vehicle_id"]
ORDER = ["ts", "event_id"]
ROUTE_STOPS_BROADCAST_ROWS = 2_000_000
JOURNEY_GAP_S = 3600

RUN_COLUMNS = [
    "route_id",
    "vehicle_id",
    "direction",
    "from_seq",
    "to_seq",
    "from_stop",
    "to_stop",
    "link",
    "depart_ts",
    "arrive_ts",
    "seconds",
    "arrive_event_id",
]


def attach_stop_seq(events: DataFrame, route_stops: DataFrame, routes=None) -> DataFrame:
    """Add each event's stop number by route, direction and stop; events of
    unknown stops (and, given ``routes``, of other routes) vanish."""
    if routes is not None:
        events = events.where(F.col("route_id").isin(list(routes)))
    rs = broadcast_if_small(route_stops, ROUTE_STOPS_BROADCAST_ROWS)
    return events.join(rs, ["route_id", "direction", "stop"], "inner")


def bus_run_times(
    events_with_seq: DataFrame,
    first_arrival_only: bool = False,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """Match each arrival to the vehicle's latest earlier departure on the
    route (any stop or direction) and emit a run when that departure has the
    arrival's direction and a stop number other than 0, one below the
    arrival's. A departure is never used up, so repeated arrivals each emit a
    run; with ``first_arrival_only`` only the first arrival after a departure
    counts."""
    dep = F.when(
        ~F.col("is_arrival"),
        F.struct(
            F.col("ts").alias("ts"),
            F.col("event_id").alias("event_id"),
            F.col("direction").alias("direction"),
            F.col("seq").alias("seq"),
            F.col("stop").alias("stop"),
        ),
    )
    arr = F.when(F.col("is_arrival"), F.struct(F.col("ts").alias("ts"), F.col("event_id").alias("event_id")))
    d = F.col("dep")
    ok = (
        F.col("is_arrival")
        & d.isNotNull()
        & (d["direction"] == F.col("direction"))
        & (d["seq"] != 0)
        & (d["seq"] == F.col("seq") - 1)
    )
    if first_arrival_only:
        # no other arrival between the departure and this one
        prev_arr = F.col("prev_arr")
        ok = ok & (prev_arr.isNull() | (F.struct(prev_arr["ts"], prev_arr["event_id"]) < F.struct(d["ts"], d["event_id"])))

    def walk(rows, chunked):
        walked = carry(
            rows,
            VEHICLE,
            ORDER,
            [LastSeen("dep", dep, inclusive=False), LastSeen("prev_arr", arr, inclusive=False)],
            chunked,
        )
        return walked.where(ok).select(*run_columns)

    run_columns = [
        "route_id",
        "vehicle_id",
        "direction",
        d["seq"].alias("from_seq"),
        (d["seq"] + 1).alias("to_seq"),
        d["stop"].alias("from_stop"),
        F.col("stop").alias("to_stop"),
        F.concat_ws("-", d["stop"], F.col("stop")).alias("link"),
        d["ts"].alias("depart_ts"),
        F.col("ts").alias("arrive_ts"),
        seconds_between(d["ts"], F.col("ts")).alias("seconds"),
        F.col("event_id").alias("arrive_event_id"),
    ]
    return split_run(events_with_seq, VEHICLE, ORDER, walk, policy)


def order_runs(runs: DataFrame) -> DataFrame:
    """Runs in report order: route as text, direction, from_seq, departure."""
    return runs.orderBy(
        F.col("route_id").cast("string"), "direction", "from_seq", "depart_ts", "arrive_event_id"
    )


def dwell_times(events_with_seq: DataFrame, policy: HotKeyPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Departures whose immediately preceding event of the vehicle is an
    arrival at the same stop and direction, with the standing time."""
    ok = (~F.col("is_arrival")) & F.col("p_arr") & (F.col("p_stop") == F.col("stop")) & (
        F.col("p_dir") == F.col("direction")
    )
    specs = [
        Prev("p_arr", F.col("is_arrival")),
        Prev("p_stop", F.col("stop")),
        Prev("p_dir", F.col("direction")),
        Prev("p_ts", F.col("ts")),
    ]
    return split_run(
        events_with_seq,
        VEHICLE,
        ORDER,
        lambda rows, chunked: carry(rows, VEHICLE, ORDER, specs, chunked).where(ok).select(*_dwell_columns()),
        policy,
    )


def _dwell_columns():
    return [
        "route_id",
        "vehicle_id",
        "direction",
        "stop",
        "seq",
        F.col("p_ts").alias("arrive_ts"),
        F.col("ts").alias("depart_ts"),
        seconds_between(F.col("p_ts"), F.col("ts")).alias("dwell_s"),
        F.col("event_id").alias("depart_event_id"),
]


def observed_headways(events_with_seq: DataFrame, policy: HotKeyPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Gaps between consecutive departures at each stop of a route and
    direction (any vehicle). Repeated rows count once."""
    deps = events_with_seq.where(~F.col("is_arrival")).dropDuplicates(["event_id"])
    keys = ["route_id", "direction", "stop"]
    specs = [Prev("p_ts", F.col("ts")), Prev("p_vehicle", F.col("vehicle_id")), IsFirst("first")]

    def walk(rows, chunked):
        return carry(rows, keys, ORDER, specs, chunked).where(~F.col("first")).select(*_headway_columns())

    return split_run(deps, keys, ORDER, walk, policy)


def _headway_columns():
    return [
        "route_id",
        "direction",
        "stop",
        F.col("ts").alias("depart_ts"),
        F.col("p_vehicle").alias("prev_vehicle_id"),
        "vehicle_id",
        seconds_between(F.col("p_ts"), F.col("ts")).alias("headway_s"),
        "event_id",
    ]


def journeys(
    events_with_seq: DataFrame,
    max_gap_s: int = JOURNEY_GAP_S,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
) -> DataFrame:
    """Maximal runs of a vehicle's consecutive events in one direction with
    no gap over ``max_gap_s``. Repeated rows count once."""
    ev = events_with_seq.dropDuplicates(["event_id"])

    def walk(rows, chunked):
        walked = carry(
            rows, VEHICLE, ORDER, [Prev("p_dir", F.col("direction")), Prev("p_ts", F.col("ts"))], chunked
        )
        starts = (
            F.col("p_ts").isNull()
            | (F.col("p_dir") != F.col("direction"))
            | (seconds_between(F.col("p_ts"), F.col("ts")) > max_gap_s)
        )
        numbered = carry(
            walked.withColumn("_start", starts.cast("long")),
            VEHICLE,
            ORDER,
            [RunningSum("journey", F.col("_start"))],
            chunked,
        )
        first = F.struct(*[F.col(c) for c in ORDER])
        return numbered.groupBy(*VEHICLE, "journey").agg(
            F.first("direction").alias("direction"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.min_by("seq", first).alias("first_seq"),
            F.max_by("seq", first).alias("last_seq"),
            F.count_distinct("stop").alias("stops"),
            F.count(F.lit(1)).alias("events"),
        )

    return split_run(ev, VEHICLE, ORDER, walk, policy).select(
        "route_id", "vehicle_id", "direction", "start_ts", "end_ts", "first_seq", "last_seq", "stops", "events"
    )
