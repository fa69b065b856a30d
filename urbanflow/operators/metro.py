"""Metro operators: taps to trips, gates, throughput, timelines and load.

Trips are paired per card with a skew-safe sequential scan. Everything after
pairing is per trip and needs no shuffle: the stored path of each origin and
destination pair is turned once into a *path plan* (stations, lines, heads,
directions and cumulative run minutes), the plan is broadcast when its size
allows, and each trip's timeline is generated from it in place. The only
shuffles left are the final aggregates (throughput, load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.functions import stations as st
from urbanflow.functions.timefmt import (
    add_minutes,
    cut_to_minute,
    day_type,
    floor_minutes,
    format_ts,
    half_hour_slot,
)
from urbanflow.operators.sequence import DEFAULT_POLICY, HotKeyPolicy, Prev, carry, split_run
from urbanflow.operators.sizing import broadcast_if_small
from urbanflow.sources.feeds import filter_mode, valid_fare

TRANSFER_MINUTES = 3
RING = ("0401", "0426")  # the ring line's first and last station
BUCKET_MINUTES = 5
PLAN_BROADCAST_ROWS = 200_000
SIDE_BROADCAST_ROWS = 1_000_000

STATE_RIDING_UP, STATE_RIDING_DOWN, STATE_WAITING_UP, STATE_WAITING_DOWN = 0, 1, 2, 3

LOAD_COUNTERS = ["riding_up", "riding_down", "waiting_up", "waiting_down"]


# ------------------------------------------------------------------ trips


def pair_trips(taps: DataFrame, policy: HotKeyPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Pair each card's metro taps into journeys.

    ``taps`` are typed taps (``read_card_taps``). Metro taps with a fare that
    is not NULL, NaN or negative are ordered per card by time then tap_id;
    fare 0 is an entry, fare > 0 an exit, and an exit whose immediately
    preceding kept tap is an entry closes a trip. trip_id is the entry's
    tap_id. Superseded entries and orphan exits make nothing.
    """
    kept = filter_mode(taps).where(valid_fare(F.col("fare")))

    def walk(rows, chunked):
        walked = carry(
            rows,
            ["card_id"],
            ["ts", "tap_id"],
            [
                Prev("prev_fare", F.col("fare")),
                Prev("prev_ts", F.col("ts")),
                Prev("prev_station", F.col("station")),
                Prev("prev_tap_id", F.col("tap_id")),
            ],
            chunked,
        )
        return walked.where((F.col("fare") > 0) & (F.col("prev_fare") == 0)).select(
            F.col("prev_tap_id").alias("trip_id"),
            "card_id",
            F.col("prev_ts").alias("enter_ts"),
            F.col("ts").alias("exit_ts"),
            F.col("prev_station").alias("origin"),
            F.col("station").alias("destination"),
        )

    return split_run(kept, ["card_id"], ["ts", "tap_id"], walk, policy)


def normalize_stations(trips: DataFrame) -> DataFrame:
    """Add labels (``1号线 A`` -> ``1A``) and bare names of both ends."""
    return (
        trips.withColumn("origin_label", st.station_label(F.col("origin")))
        .withColumn("destination_label", st.station_label(F.col("destination")))
        .withColumn("origin_bare", st.bare_name(F.col("origin_label")))
        .withColumn("destination_bare", st.bare_name(F.col("destination_label")))
    )


def drop_same_station(trips: DataFrame, by: str = "label") -> DataFrame:
    """Drop trips that end where they began, compared by ``label`` (the
    throughput job) or by ``bare`` name (the timeline job)."""
    return trips.where(F.col(f"origin_{by}") != F.col(f"destination_{by}"))


def keep_known_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Both labels must be station labels."""
    labels = broadcast_if_small(stations.select("label").distinct(), SIDE_BROADCAST_ROWS)
    o = labels.withColumnRenamed("label", "origin_label")
    d = labels.withColumnRenamed("label", "destination_label")
    return trips.join(o, "origin_label", "left_semi").join(d, "destination_label", "left_semi")


def attach_paths(trips: DataFrame, paths: DataFrame) -> DataFrame:
    """Look up the stored path of the ordered label pair (no reverse fallback)."""
    p = broadcast_if_small(
        paths.select(
            F.col("origin").alias("origin_label"),
            F.col("destination").alias("destination_label"),
            "path",
        ),
        SIDE_BROADCAST_ROWS,
    )
    return trips.join(p, ["origin_label", "destination_label"], "inner")


def resolve_gates(trips_with_paths: DataFrame) -> DataFrame:
    """Entry gate = first path station. Exit gate = last path station, or the
    one before it when the last hop changes line. Display names join the gate's
    line with the tapped bare name."""
    last = F.element_at("path", -1)
    before_last = F.try_element_at("path", F.lit(-2))
    changes_line = before_last.isNotNull() & (st.code_line(before_last) != st.code_line(last))
    exit_id = F.when(changes_line, before_last).otherwise(last)
    entry_id = F.get("path", 0)
    return (
        trips_with_paths.where(F.size("path") > 0)
        .withColumn("entry_id", entry_id)
        .withColumn("exit_id", exit_id)
        .withColumn(
            "entry_name", st.display_name(st.code_line(F.col("entry_id")), F.col("origin_bare"))
        )
        .withColumn(
            "exit_name", st.display_name(st.code_line(F.col("exit_id")), F.col("destination_bare"))
        )
    )


def resolved_trips(trips: DataFrame, stations: DataFrame, paths: DataFrame) -> DataFrame:
    """Trips of the throughput job: distinct labels, known stations, a path."""
    t = drop_same_station(normalize_stations(trips), "label")
    return resolve_gates(attach_paths(keep_known_stations(t, stations), paths))


def gate_events(resolved: DataFrame) -> DataFrame:
    """One entry row and one exit row per trip, each at its own time: a union
    done in one scan."""
    return resolved.select(
        "trip_id",
        F.inline(
            F.array(
                F.struct(
                    F.lit("in").alias("kind"),
                    F.col("entry_id").alias("station_id"),
                    F.col("enter_ts").alias("ts"),
                    F.col("entry_name").alias("station_name"),
                ),
                F.struct(
                    F.lit("out").alias("kind"),
                    F.col("exit_id").alias("station_id"),
                    F.col("exit_ts").alias("ts"),
                    F.col("exit_name").alias("station_name"),
                ),
            )
        ),
    )


def station_throughput(events: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Entries, exits and total per station and time bucket, with the
    greatest display name seen."""
    return (
        events.withColumn("bucket", floor_minutes(F.col("ts"), minutes))
        .groupBy("station_id", "bucket")
        .agg(
            F.max("station_name").alias("station_name"),
            F.count_if(F.col("kind") == "in").alias("entries"),
            F.count_if(F.col("kind") == "out").alias("exits"),
            F.count(F.lit(1)).alias("total"),
        )
    )


# ------------------------------------------------------------- path plans


def path_plan(
    paths: DataFrame,
    stations: DataFrame,
    links: DataFrame,
    transfer_minutes: int = TRANSFER_MINUTES,
    repeat_cost: bool = True,
    ring=RING,
) -> DataFrame:
    """Per stored path (of at least two known stations): an ordered array of
    steps with station, line, label, head and ride-on flags, direction and the
    cumulative run minutes *excluding* the boarding wait, which depends on the
    trip's entry time.

    Cost of step i: step 1 waits to board (added per trip) if it rides on,
    else 0; a non-head step costs the link minutes from the previous bare name
    (0 if unknown); a later head that rides on costs the transfer time; a later
    head that does not ride on repeats the previous step's cost (or, with
    ``repeat_cost=False``, costs the transfer time). Direction: a head that
    rides on takes it from its next hop (rising id is up, 0; on the ring line
    the last-to-first hop is up and first-to-last down); step 1 without a ride
    has 0; other steps keep the previous direction.
    """
    ring_a, ring_b = ring
    steps = paths.where(F.size("path") >= 2).select(
        "origin",
        "destination",
        F.size("path").alias("n"),
        F.posexplode("path").alias("pos", "station_id"),
    )
    s = broadcast_if_small(
        stations.select("station_id", "line", F.col("name").alias("bare"), "label"),
        SIDE_BROADCAST_ROWS,
    )
    steps = steps.join(s, "station_id", "left").withColumn("step", F.col("pos") + 1)
    by_path = Window.partitionBy("origin", "destination")
    steps = steps.withColumn(
        "unknown", F.max(F.col("line").isNull().cast("int")).over(by_path)
    ).where(F.col("unknown") == 0)
    w = by_path.orderBy("step")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (
        steps.withColumn("prev_line", F.lag("line").over(w))
        .withColumn("prev_bare", F.lag("bare").over(w))
        .withColumn("next_line", F.lead("line").over(w))
        .withColumn("next_id", F.lead("station_id").over(w))
    )
    lk = broadcast_if_small(
        links.select(
            F.col("from_name").alias("prev_bare"), F.col("to_name").alias("bare"), "minutes"
        ),
        SIDE_BROADCAST_ROWS,
    )
    steps = steps.join(lk, ["prev_bare", "bare"], "left")
    is_head = (F.col("step") == 1) | (F.col("line") != F.col("prev_line"))
    rides_on = F.coalesce(F.col("next_line") == F.col("line"), F.lit(False))
    hop_dir = (
        F.when((F.col("station_id") == ring_a) & (F.col("next_id") == ring_b), 1)
        .when((F.col("station_id") == ring_b) & (F.col("next_id") == ring_a), 0)
        .when(F.col("next_id") > F.col("station_id"), 0)
        .otherwise(1)
    )
    later_head_no_ride = F.lit(transfer_minutes) if not repeat_cost else F.lit(None)
    base_cost = (
        F.when(F.col("step") == 1, F.lit(0))
        .when(~F.col("is_head"), F.coalesce(F.col("minutes"), F.lit(0)))
        .when(F.col("rides_on"), F.lit(transfer_minutes))
        .otherwise(later_head_no_ride)
    )
    steps = (
        steps.withColumn("is_head", is_head)
        .withColumn("rides_on", rides_on)
        .withColumn(
            "dir_set",
            F.when(F.col("is_head") & F.col("rides_on"), hop_dir).when(F.col("step") == 1, 0),
        )
        .withColumn("direction", F.last("dir_set", ignorenulls=True).over(upto))
        .withColumn("base_cost", base_cost)
        .withColumn("cost", F.last("base_cost", ignorenulls=True).over(upto))
        .withColumn("cum", F.sum("cost").over(upto).cast("int"))
    )
    item = F.struct(
        "step",
        "station_id",
        "line",
        "label",
        "bare",
        "prev_line",
        "is_head",
        "rides_on",
        F.col("direction").cast("int").alias("direction"),
        "cum",
    )
    plan = steps.groupBy("origin", "destination").agg(F.sort_array(F.collect_list(item)).alias("steps"))
    first = F.get("steps", 0)
    return plan.select(
        F.col("origin").alias("origin_label"),
        F.col("destination").alias("destination_label"),
        "steps",
        first["station_id"].alias("first_station"),
        first["rides_on"].alias("first_rides_on"),
        first["direction"].alias("first_direction"),
        first["label"].alias("first_label"),
    )


def timeline_trips(trips: DataFrame, stations: DataFrame, plan: DataFrame) -> DataFrame:
    """Trips of the timeline job joined to their path plan: bare names differ,
    both labels are stations, and the path has at least two known stations."""
    t = drop_same_station(normalize_stations(trips), "bare")
    t = keep_known_stations(t, stations)
    return t.join(broadcast_if_small(plan, PLAN_BROADCAST_ROWS), ["origin_label", "destination_label"])


def path_legs(planned: DataFrame) -> DataFrame:
    """One row per trip and path station: line, head and ride-on flags, direction."""
    return planned.select("trip_id", "card_id", F.inline("steps")).select(
        "trip_id", "card_id", "step", "station_id", "line", "is_head", "rides_on", "direction"
    )


def boarded_trips(planned: DataFrame, waits: DataFrame) -> DataFrame:
    """Planned trips with their boarding: ``_start`` is the entry time cut to
    the minute and ``_board`` the boarding wait (0 when the path opens with a
    change of line). Trips that need a wait the timetable lacks are dropped."""
    w = broadcast_if_small(
        waits.select(
            F.col("station_id").alias("first_station"),
            F.col("direction").alias("first_direction"),
            "day_type",
            "slot",
            "wait",
        ),
        SIDE_BROADCAST_ROWS,
    )
    t = planned.withColumn("day_type", day_type(F.col("enter_ts"))).withColumn(
        "slot", half_hour_slot(F.col("enter_ts"))
    )
    t = t.join(w, ["first_station", "first_direction", "day_type", "slot"], "left").where(
        ~F.col("first_rides_on") | F.col("wait").isNotNull()
    )
    return t.withColumn("_start", cut_to_minute(F.col("enter_ts"))).withColumn(
        "_board", F.when(F.col("first_rides_on"), F.col("wait")).otherwise(F.lit(0))
    )


def riding_steps(boarded: DataFrame, minutes: int = BUCKET_MINUTES, keep=()) -> DataFrame:
    """One riding row per trip and path station: time = entry minute + boarding
    wait + cumulative run minutes; state = direction. Keeps the step's line
    fields, and the trip's columns named in ``keep``."""
    rows = boarded.select("trip_id", "card_id", "_start", "_board", *keep, F.inline("steps"))
    ts = add_minutes(F.col("_start"), F.col("_board") + F.col("cum"))
    return (
        rows.withColumn("ts", ts)
        .withColumn("bucket", floor_minutes(F.col("ts"), minutes))
        .withColumn("state", F.col("direction"))
    )


TIMELINE_COLUMNS = ["trip_id", "card_id", "step", "ts", "bucket", "station_id", "label", "state"]


def timelines(boarded: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Waiting and riding rows of every trip, generated in one pass.

    Trips whose first station rides on wait there: one row per bucket from the
    entry bucket up to, excluding, the bucket of step 1's riding row, with
    state = direction + 2, numbered -m .. -1 in time order.
    """
    entered = floor_minutes(F.col("enter_ts"), minutes)
    boards = floor_minutes(add_minutes(F.col("_start"), F.col("_board")), minutes)
    buckets = F.when(F.col("first_rides_on"), F.timestamp_diff("MINUTE", entered, boards) / minutes).otherwise(0)
    trips = boarded.select(
        "trip_id", "card_id", "_start", "_board", "steps", entered.alias("_entered"), buckets.cast("int").alias("_waits")
    )
    first = F.get("steps", 0)
    waiting = F.transform(F.sequence(-F.col("_waits"), F.lit(-1)), lambda step: first.withField("step", step))
    rows = trips.select("*", F.inline(F.when(F.col("_waits") > 0, F.concat(waiting, "steps")).otherwise(F.col("steps"))))
    waits = F.col("step") < 0
    ts = F.when(waits, add_minutes(F.col("_entered"), minutes * (F.col("step") + F.col("_waits")))).otherwise(
        add_minutes(F.col("_start"), F.col("_board") + F.col("cum"))
    )
    return (
        rows.withColumn("ts", ts)
        .withColumn("bucket", floor_minutes(F.col("ts"), minutes))
        .withColumn("state", F.when(waits, F.col("direction") + 2).otherwise(F.col("direction")))
        .select(*TIMELINE_COLUMNS)
    )


def timeline_arrays(boarded: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Per trip, the ordered array of its timeline rows (waiting rows first),
    built in place without grouping."""

    def riding(s):
        ts = add_minutes(F.col("_start"), F.col("_board") + s["cum"])
        return F.struct(
            s["step"].alias("step"),
            floor_minutes(ts, minutes).alias("bucket"),
            s["station_id"].alias("station_id"),
            s["label"].alias("label"),
            s["direction"].alias("state"),
        )

    b0 = floor_minutes(F.col("enter_ts"), minutes)
    b1 = floor_minutes(add_minutes(F.col("_start"), F.col("_board")), minutes)
    span = F.when(
        F.col("first_rides_on") & (b0 < b1),
        F.sequence(b0, F.timestamp_add("MINUTE", F.lit(-minutes), b1), F.expr(f"INTERVAL {minutes} MINUTES")),
    ).otherwise(F.array().cast("array<timestamp_ntz>"))
    t = boarded.select(
        "trip_id",
        "card_id",
        "steps",
        "_start",
        "_board",
        "first_station",
        "first_label",
        "first_direction",
        span.alias("_buckets"),
    )

    def waiting(b, i):
        return F.struct(
            (i - F.size("_buckets")).cast("int").alias("step"),
            b.alias("bucket"),
            F.col("first_station").alias("station_id"),
            F.col("first_label").alias("label"),
            (F.col("first_direction") + 2).alias("state"),
        )

    items = F.concat(F.transform("_buckets", waiting), F.transform("steps", riding))
    return t.select("trip_id", "card_id", items.alias("items"))


def waiting_rows(timeline: DataFrame) -> DataFrame:
    return timeline.where(F.col("state") >= STATE_WAITING_UP).select(
        "trip_id", "card_id", "bucket", "station_id", "state"
    )


def item_text(item) -> "F.Column":
    return F.concat_ws(
        ",",
        F.date_format(item["bucket"], "yyyy-MM-dd"),
        F.date_format(item["bucket"], "HH:mm:ss"),
        item["station_id"],
        item["label"],
        item["state"].cast("string"),
    )


def itineraries(items: DataFrame) -> DataFrame:
    """One text line per trip: its timeline rows in step order as
    ``date,time,station_id,label,state`` joined by ``->``."""
    return items.select(
        "trip_id", "card_id", F.array_join(F.transform("items", item_text), "->").alias("itinerary")
    )


def collect_routes(timeline: DataFrame) -> DataFrame:
    """Itineraries from timeline rows (when the rows come from elsewhere):
    groups are single trips, so each holds only that trip's few rows."""
    items = timeline.groupBy("trip_id", "card_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "bucket", "station_id", "label", "state"))).alias(
            "items"
        )
    )
    return itineraries(items)


def explode_routes(lines: DataFrame) -> DataFrame:
    """Itinerary text back to rows: items split on ``->``, fields on ``,``;
    items without five fields are skipped."""
    items = lines.select("card_id", F.posexplode(F.split("itinerary", "->")).alias("pos", "item"))
    f = F.split("item", ",")
    return items.where(F.size(f) == 5).select(
        "card_id",
        "pos",
        F.concat_ws(" ", F.get(f, 0), F.get(f, 1)).try_cast("timestamp_ntz").alias("bucket"),
        F.get(f, 2).alias("station_id"),
        F.get(f, 3).alias("label"),
        F.get(f, 4).try_cast("int").alias("state"),
    )


def station_load(timeline: DataFrame, extra_keys=()) -> DataFrame:
    """Timeline rows per station, label and bucket in each of the four states
    (visits, not distinct cards)."""
    s = F.col("state")
    return timeline.groupBy(*extra_keys, "station_id", "label", "bucket").agg(
        F.count_if(s == STATE_RIDING_UP).alias("riding_up"),
        F.count_if(s == STATE_RIDING_DOWN).alias("riding_down"),
        F.count_if(s == STATE_WAITING_UP).alias("waiting_up"),
        F.count_if(s == STATE_WAITING_DOWN).alias("waiting_down"),
    )


def merge_station_load(*partials: DataFrame) -> DataFrame:
    """Union partial load tables and add their counters per key."""
    if not partials:
        raise ValueError("merge_station_load needs at least one partial table")
    u = partials[0]
    for p in partials[1:]:
        u = u.unionByName(p)
    return u.groupBy("station_id", "label", "bucket").agg(
        *[F.sum(c).cast("long").alias(c) for c in LOAD_COUNTERS]
    )


def transfer_rows(boarded: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Changes of line: steps after the first whose line differs from the
    previous step's, with the bucket of their riding row."""
    return riding_steps(boarded, minutes).where((F.col("step") > 1) & F.col("is_head")).select(
        F.col("bare").alias("station_name"),
        F.col("prev_line").alias("from_line"),
        F.col("line").alias("to_line"),
        "bucket",
    )
