"""Taxi operators: tracks, ping flags, segments, the cell grid and analyses.

Per taxi, in time order (``ts`` then ``ping_id``), each ping is compared with
the previous one. A parked vacant taxi stops producing segments after a run
of idle pings; a segment is cut whenever the 5-minute slot, the grid cell or
the vacancy flag changes. All of it is expressed as running values per taxi
(previous row, running sums, last value seen), evaluated with hot taxis split
into chunks, so the placeholder id shared by unregistered devices does
not end up in one task. Segment speeds come from differences of running sums
at cut rows, so segmentation needs no grouping shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.functions import grid
from urbanflow.functions.timefmt import floor_hour, floor_minutes, seconds_between
from urbanflow.operators.sequence import (
    DEFAULT_POLICY,
    FirstValue,
    HasNext,
    HotKeyPolicy,
    IsFirst,
    LastSeen,
    Prev,
    RunningSum,
    carry,
    split_run,
    spread,
)
from urbanflow.functions.timefmt import parse_wallclock

TAXI = ["taxi_id"]
ORDER = ["ts", "ping_id"]
MAX_GAP_S = 3600
IDLE_SPEED = 10
IDLE_PINGS = 720
MAX_SPEED = 250
BUCKET_MINUTES = 5
PARKING_MIN_S = 600
#: Speeds are summed as decimals: exact however long a track is and however it is split.
SPEED_SUM = "decimal(20, 10)"


def with_cells(pings: DataFrame) -> DataFrame:
    return pings.withColumn("lon_index", grid.lon_index(F.col("lon"))).withColumn(
        "lat_index", grid.lat_index(F.col("lat"))
    )


# ------------------------------------------------------------ trajectories


def trajectories(raw: DataFrame, policy: HotKeyPolicy | None = DEFAULT_POLICY) -> DataFrame:
    """Each taxi's pings in time order, numbered 1, 2, ... (``seq``), keeping
    repeated pings and the stored value fields. Any parseable time counts,
    including those without the hour's leading zero."""
    parsed = raw.withColumn("ts", parse_wallclock(F.col("ts"))).where(F.col("ts").isNotNull())
    cols = ["taxi_id", "seq", "ts", "vacant", "lon", "lat", "speed", "heading", "ping_id"]

    def walk(rows, chunked):
        return carry(rows, TAXI, ORDER, [RunningSum("seq", F.lit(1).cast("long"))], chunked).select(*cols)

    return split_run(parsed, TAXI, ORDER, walk, policy)


# -------------------------------------------------------------- ping flags


def flag_pings(
    rows: DataFrame,
    chunked: bool,
    idle_pings: int = IDLE_PINGS,
    idle_speed: float = IDLE_SPEED,
    max_gap_s: int = MAX_GAP_S,
    idle_anchor: str = "first",
) -> DataFrame:
    """Flag each typed ping (``read_taxi_pings``, then ``with_cells``) as live,
    idle and active; ``rows`` and ``chunked`` come from ``split_run``.

    live: a previous ping exists less than ``max_gap_s`` earlier. idle: live,
    in the previous ping's cell, the previous ping vacant, speed below
    ``idle_speed`` and the anchor speed below it too: the taxi's *first* speed
    (``idle_anchor="first"``) or the previous ping's (``"previous"``).
    idle_count: idle pings since the last live non-idle ping (the first ping
    starts it at 1 when vacant and slow; pings after a gap leave it alone).
    active: live and not idle for ``idle_pings`` pings or more.
    """
    if idle_anchor not in ("first", "previous"):
        raise ValueError("idle_anchor must be 'first' or 'previous'")
    p = carry(
        rows,
        TAXI,
        ORDER,
        [
            IsFirst("is_first"),
            Prev("p_ts", F.col("ts")),
            Prev("p_lon", F.col("lon_index")),
            Prev("p_lat", F.col("lat_index")),
            Prev("p_vacant", F.col("vacant")),
            Prev("p_speed", F.col("speed")),
            Prev("p_ping", F.col("ping_id")),
            FirstValue("f_speed", F.col("speed")),
            FirstValue("f_vacant", F.col("vacant")),
        ],
        chunked,
    )
    live = F.col("p_ts").isNotNull() & (seconds_between(F.col("p_ts"), F.col("ts")) < max_gap_s)
    same_cell = (F.col("lon_index") == F.col("p_lon")) & (F.col("lat_index") == F.col("p_lat"))
    anchor = F.col("f_speed") if idle_anchor == "first" else F.col("p_speed")
    idle = live & same_cell & (F.col("p_vacant") == 1) & (F.col("speed") < idle_speed) & (anchor < idle_speed)
    init = F.when((F.col("f_vacant") == 1) & (F.col("f_speed") < idle_speed), 1).otherwise(0)
    p = p.withColumns({"live": live, "idle": F.coalesce(idle, F.lit(False)), "_init": init})
    # chunks are stored between passes with all their columns
    p = p.drop("f_speed", "f_vacant", "p_speed")
    p = carry(
        p,
        TAXI,
        ORDER,
        [RunningSum("seq", F.lit(1).cast("long")), RunningSum("idle_cum", F.col("idle").cast("long"))],
        chunked,
    )
    reset = F.col("live") & ~F.col("idle")
    p = carry(p, TAXI, ORDER, [LastSeen("at_reset", F.when(reset, F.col("idle_cum")))], chunked)
    idle_count = F.when(F.col("at_reset").isNull(), F.col("_init") + F.col("idle_cum")).otherwise(
        F.col("idle_cum") - F.col("at_reset")
    )
    return p.withColumn("idle_count", idle_count.cast("long")).drop("_init").withColumn(
        "active", F.col("live") & ~(F.col("idle") & (F.col("idle_count") >= idle_pings))
    )


def ping_flags(pings: DataFrame, policy: HotKeyPolicy | None = DEFAULT_POLICY, **options) -> DataFrame:
    """``flag_pings`` over all taxis, hot ones split into chunks."""
    return split_run(with_cells(pings), TAXI, ORDER, lambda rows, chunked: flag_pings(rows, chunked, **options), policy)


def idle_report(flags: DataFrame) -> DataFrame:
    return flags.select(
        "taxi_id", "seq", "ping_id", "lon_index", "lat_index", "live", "idle", "idle_count", "active"
    )


# ---------------------------------------------------------------- segments


#: What segments don't need once the rows that open and end them are known.
JUDGED = ["speed", "seq", "is_first", "live", "idle", "idle_cum", "at_reset", "idle_count", "active"]


def segment_flags(
    flags: DataFrame,
    chunked: bool,
    absolute_slots: bool = False,
    flush: bool = False,
    max_speed: float = MAX_SPEED,
    minutes: int = BUCKET_MINUTES,
) -> DataFrame:
    """Cut each track into segments (see ``ping_flags`` for the flags).

    A ping cuts when it is active and the slot (minute of the hour div 5, or
    with ``absolute_slots`` the whole 5-minute bucket), the cell or the flag
    differs from the previous ping. The cut emits the previous ping's bucket,
    flag and cell, the pick-up (flag fell) or drop-off (flag rose), the move
    direction (8 on a slot change, else the compass code) and the mean of the
    speed samples since the previous cut. Samples: the taxi's first ping and
    active pings up to ``max_speed``; a cutting ping's sample opens the next
    segment. With ``flush``, the open segment is also emitted before a gap and
    at the end of the track, and samples start afresh after a flush.
    """
    if absolute_slots:
        slot_change = floor_minutes(F.col("p_ts"), minutes) != floor_minutes(F.col("ts"), minutes)
    else:
        slot_change = F.floor(F.minute("p_ts") / minutes) != F.floor(F.minute("ts") / minutes)
    moved = (F.col("lon_index") != F.col("p_lon")) | (F.col("lat_index") != F.col("p_lat"))
    flag_change = F.col("vacant") != F.col("p_vacant")
    f = (
        flags.withColumn("slot_change", F.coalesce(slot_change, F.lit(False)))
        .withColumn(
            "cut",
            F.col("active") & (F.col("slot_change") | F.coalesce(moved | flag_change, F.lit(False))),
        )
        .withColumn(
            "sample",
            F.when(F.col("is_first"), F.col("speed")).when(
                F.col("active") & (F.col("speed") <= max_speed), F.col("speed")
            ).cast(SPEED_SUM),
        )
        .withColumn("gap_row", F.col("p_ts").isNotNull() & ~F.col("live"))
    )
    start = F.col("is_first") | F.col("cut")
    if flush:
        start = start | F.col("gap_row")
    specs = [
        RunningSum("s_excl", F.coalesce(F.col("sample"), F.lit(0)), inclusive=False),
        RunningSum("c_excl", F.col("sample").isNotNull().cast("long"), inclusive=False),
    ]
    if flush:
        specs.append(HasNext("has_next"))
    f = f.withColumn("is_start", start).drop(*JUDGED)
    f = carry(f, TAXI, ORDER, specs, chunked)
    # the other rows neither open a segment nor end one
    ends = F.col("is_start") | ~F.col("has_next") if flush else F.col("is_start")
    f = carry(
        f.where(ends),
        TAXI,
        ORDER,
        [LastSeen("open", F.when(F.col("is_start"), F.struct("s_excl", "c_excl")), inclusive=False)],
        chunked,
    )

    def mean(s_end, c_end, opened):
        n = c_end - opened["c_excl"]
        return F.when(n > 0, (s_end - opened["s_excl"]).cast("double") / n)

    cut_rows = f.where(F.col("cut")).select(
        "taxi_id",
        "ping_id",
        floor_minutes(F.col("p_ts"), minutes).alias("bucket"),
        F.col("p_vacant").cast("int").alias("vacant"),
        (F.col("vacant") < F.col("p_vacant")).cast("int").alias("pickups"),
        (F.col("vacant") > F.col("p_vacant")).cast("int").alias("dropoffs"),
        F.col("p_lon").alias("lon_index"),
        F.col("p_lat").alias("lat_index"),
        F.when(F.col("slot_change"), F.lit(grid.SLOT_CHANGE_CODE))
        .otherwise(grid.compass(F.col("lon_index") - F.col("p_lon"), F.col("lat_index") - F.col("p_lat")))
        .cast("int")
        .alias("move_dir"),
        mean(F.col("s_excl"), F.col("c_excl"), F.col("open")).alias("mean_speed"),
    )
    if not flush:
        return cut_rows
    cut_rows = cut_rows.withColumn("flushed", F.lit(False))
    before_gap = f.where(F.col("gap_row")).select(
        "taxi_id",
        F.col("p_ping").alias("ping_id"),
        floor_minutes(F.col("p_ts"), minutes).alias("bucket"),
        F.col("p_vacant").cast("int").alias("vacant"),
        F.lit(0).alias("pickups"),
        F.lit(0).alias("dropoffs"),
        F.col("p_lon").alias("lon_index"),
        F.col("p_lat").alias("lat_index"),
        F.lit(None).cast("int").alias("move_dir"),
        mean(F.col("s_excl"), F.col("c_excl"), F.col("open")).alias("mean_speed"),
        F.lit(True).alias("flushed"),
    )
    own_open = F.when(F.col("is_start"), F.struct("s_excl", "c_excl")).otherwise(F.col("open"))
    s_incl = F.col("s_excl") + F.coalesce(F.col("sample"), F.lit(0))
    c_incl = F.col("c_excl") + F.col("sample").isNotNull().cast("long")
    at_end = f.where(~F.col("has_next")).select(
        "taxi_id",
        "ping_id",
        floor_minutes(F.col("ts"), minutes).alias("bucket"),
        F.col("vacant").cast("int").alias("vacant"),
        F.lit(0).alias("pickups"),
        F.lit(0).alias("dropoffs"),
        "lon_index",
        "lat_index",
        F.lit(None).cast("int").alias("move_dir"),
        mean(s_incl, c_incl, own_open).alias("mean_speed"),
        F.lit(True).alias("flushed"),
    )
    return cut_rows.unionByName(before_gap).unionByName(at_end)


def taxi_segments(
    pings: DataFrame,
    idle_anchor: str = "first",
    absolute_slots: bool = False,
    flush: bool = False,
    idle_pings: int = IDLE_PINGS,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
    by_cell: bool = False,
    read=lambda pings: pings,
) -> DataFrame:
    """Segments of every track (``flag_pings`` then ``segment_flags``), hot
    taxis split into chunks. ``read`` makes typed pings of ``pings``. With ``by_cell``, their ``taxi_cells`` instead: they
    are counted by the task that walks the taxi, without moving the segments."""

    def walk(rows, chunked):
        flags = flag_pings(rows, chunked, idle_pings=idle_pings, idle_anchor=idle_anchor)
        segments = segment_flags(flags, chunked, absolute_slots=absolute_slots, flush=flush)
        return taxi_cells(segments) if by_cell else segments

    def placed(rows):
        return with_cells(read(rows)).select("taxi_id", "ping_id", "ts", "vacant", "speed", "lon_index", "lat_index")

    return split_run(pings, TAXI, ORDER, walk, policy, placed)


# -------------------------------------------------------------------- grid


CELL_BUCKET = ["lon_index", "lat_index", "bucket"]
COUNTERS = ["vacant_segments", "pickups", "dropoffs", *(f"dir_{k}" for k in range(9))]


def taxi_cells(segments: DataFrame) -> DataFrame:
    """What each taxi adds to the statistics of a cell and bucket."""
    return segments.groupBy("taxi_id", *CELL_BUCKET).agg(
        F.sum("vacant").alias("vacant_segments"),
        F.sum("pickups").alias("pickups"),
        F.sum("dropoffs").alias("dropoffs"),
        F.sum("mean_speed").alias("speed_sum"),
        F.count("mean_speed").alias("speeds"),
        *[F.count_if(F.col("move_dir") == k).alias(f"dir_{k}") for k in range(9)],
    )


def cell_stats(segments: DataFrame, by_cell: bool = False) -> DataFrame:
    """Per cell and bucket: distinct taxis, vacant segments, pick-ups,
    drop-offs, the unweighted mean of segment mean speeds and the number of
    segments per move direction (0-8). With ``by_cell`` the rows are
    ``taxi_cells`` already."""
    agg = (segments if by_cell else taxi_cells(segments)).groupBy(*CELL_BUCKET).agg(
        F.count("taxi_id").alias("taxis"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        *[F.sum(c).alias(c) for c in COUNTERS],
    )
    return agg.select(
        "lon_index",
        "lat_index",
        "bucket",
        grid.cell_centre(F.col("lon_index"), grid.LON_ORIGIN).alias("cell_lon"),
        grid.cell_centre(F.col("lat_index"), grid.LAT_ORIGIN).alias("cell_lat"),
        "taxis",
        "vacant_segments",
        "pickups",
        "dropoffs",
        "mean_speed",
        *[f"dir_{k}" for k in range(9)],
    )


def stored_cell_stats(segments: DataFrame, policy: HotKeyPolicy = DEFAULT_POLICY) -> DataFrame:
    """``cell_stats`` of stored segments, which are counted first: a task gets
    the cells of a bounded number of them, however many there are."""
    return cell_stats(spread(segments, CELL_BUCKET, segments.count(), policy))


def approx_cell_taxis(segments: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Segments per cell and bucket and an estimate of distinct taxis
    (HyperLogLog++), never above the segment count."""
    agg = segments.groupBy("lon_index", "lat_index", "bucket").agg(
        F.count(F.lit(1)).alias("segments"),
        F.approx_count_distinct("taxi_id", rsd).alias("_approx"),
    )
    return agg.select(
        "lon_index", "lat_index", "bucket", "segments", F.least("_approx", "segments").alias("taxis_approx")
    )


def cell_hour_speed(cells: DataFrame) -> DataFrame:
    segs = sum(F.col(f"dir_{k}") for k in range(9))
    return cells.groupBy("lon_index", "lat_index", floor_hour(F.col("bucket")).alias("hour")).agg(
        F.sum(segs).cast("long").alias("segments"),
        F.sum("pickups").cast("long").alias("pickups"),
        F.sum("dropoffs").cast("long").alias("dropoffs"),
        F.sum("dir_8").cast("long").alias("dir_8"),
        F.avg("mean_speed").alias("mean_speed"),
        F.max("taxis").alias("max_taxis"),
    )


def top_pickup_cells(cells: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` cells by pick-ups in each hour (ties: lower indexes first).
    A window per hour holds one row per active cell of that hour."""
    hourly = (
        cells.groupBy(floor_hour(F.col("bucket")).alias("hour"), "lon_index", "lat_index")
        .agg(F.sum("pickups").cast("long").alias("pickups"))
        .where(F.col("pickups") >= 1)
    )
    w = Window.partitionBy("hour").orderBy(F.desc("pickups"), "lon_index", "lat_index")
    return (
        hourly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("hour", "rank", "lon_index", "lat_index", "pickups")
    )


# --------------------------------------------------------------- analyses


def _distinct_pings(pings: DataFrame) -> DataFrame:
    return pings.dropDuplicates(["ping_id"])


def fleet_vacancy(pings: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Taxis reporting vacant, hired or other per bucket, each taxi judged by
    its latest ping in the bucket."""
    per_taxi = pings.groupBy("taxi_id", floor_minutes(F.col("ts"), minutes).alias("bucket")).agg(
        F.max_by("vacant", F.struct("ts", "ping_id")).alias("state")
    )
    return per_taxi.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("taxis"),
        F.count_if(F.col("state") == 1).alias("vacant_taxis"),
        F.count_if(F.col("state") == 0).alias("hired_taxis"),
        F.count_if(~F.col("state").isin(0, 1)).alias("other_taxis"),
    )


def shifts(pings: DataFrame, max_gap_s: int = MAX_GAP_S, policy=DEFAULT_POLICY) -> DataFrame:
    """Shifts: a new one at the first ping and after every gap of
    ``max_gap_s`` or more."""
    def walk(rows, chunked):
        p = carry(rows, TAXI, ORDER, [Prev("p_ts", F.col("ts"))], chunked)
        start = F.col("p_ts").isNull() | (seconds_between(F.col("p_ts"), F.col("ts")) >= max_gap_s)
        p = carry(
            p.withColumn("_start", start.cast("long")), TAXI, ORDER, [RunningSum("shift", F.col("_start"))], chunked
        )
        return p.groupBy("taxi_id", "shift").agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("pings"),
            F.count_if(F.col("vacant") == 0).alias("hired_pings"),
            F.count_if(F.col("vacant") == 1).alias("vacant_pings"),
        ).drop("shift")

    return split_run(_distinct_pings(pings), TAXI, ORDER, walk, policy)


def parking_sessions(
    pings: DataFrame,
    min_s: int = PARKING_MIN_S,
    idle_speed: float = IDLE_SPEED,
    max_gap_s: int = MAX_GAP_S,
    policy=DEFAULT_POLICY,
) -> DataFrame:
    """Runs of consecutive vacant, slow pings in one cell with no gap of
    ``max_gap_s`` or more, lasting at least ``min_s`` seconds."""
    p = with_cells(_distinct_pings(pings))
    p = p.withColumn("parked", (F.col("vacant") == 1) & (F.col("speed") < idle_speed))
    specs = [
        Prev("p_parked", F.col("parked")),
        Prev("p_lon", F.col("lon_index")),
        Prev("p_lat", F.col("lat_index")),
        Prev("p_ts", F.col("ts")),
    ]
    continues = (
        F.col("p_parked")
        & (F.col("p_lon") == F.col("lon_index"))
        & (F.col("p_lat") == F.col("lat_index"))
        & (seconds_between(F.col("p_ts"), F.col("ts")) < max_gap_s)
    )
    start = F.col("parked") & ~F.coalesce(continues, F.lit(False))

    def walk(rows, chunked):
        q = carry(rows, TAXI, ORDER, specs, chunked).withColumn("_start", start.cast("long"))
        q = carry(q, TAXI, ORDER, [RunningSum("session", F.col("_start"))], chunked)
        return q.where(F.col("parked")).groupBy("taxi_id", "session").agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("pings"),
            F.first("lon_index").alias("lon_index"),
            F.first("lat_index").alias("lat_index"),
        )

    sessions = split_run(p, TAXI, ORDER, walk, policy)
    return sessions.where(seconds_between(F.col("start_ts"), F.col("end_ts")) >= min_s).drop("session")


def hired_trips(pings: DataFrame, max_gap_s: int = MAX_GAP_S, policy=DEFAULT_POLICY) -> DataFrame:
    """Passenger trips: from a hired ping that follows a vacant one to the
    last hired ping before the next vacant one. Trips with a gap of
    ``max_gap_s`` or more inside, or still open when the track ends, are
    dropped."""
    p = with_cells(_distinct_pings(pings.where(F.col("vacant").isin(0, 1))))
    specs = [
        Prev("p_vacant", F.col("vacant")),
        Prev("p_ts", F.col("ts")),
        RunningSum("vacant_seen", (F.col("vacant") == 1).cast("long")),
        HasNext("has_next"),
    ]
    in_trip = (F.col("vacant") == 0) & (F.col("vacant_seen") > 0)
    inner_gap = F.when(F.col("p_vacant") == 0, seconds_between(F.col("p_ts"), F.col("ts")))
    rank = F.struct("ts", "ping_id")

    def walk(rows, chunked):
        q = carry(rows, TAXI, ORDER, specs, chunked)
        return q.where(in_trip).groupBy("taxi_id", "vacant_seen").agg(*trip_aggs)

    trip_aggs = [
        F.min_by("ping_id", rank).alias("start_ping_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("pings"),
        F.max(inner_gap).alias("_max_gap"),
        F.max_by("has_next", rank).alias("_ended"),
        F.min_by("lon_index", rank).alias("start_lon_index"),
        F.min_by("lat_index", rank).alias("start_lat_index"),
        F.max_by("lon_index", rank).alias("end_lon_index"),
        F.max_by("lat_index", rank).alias("end_lat_index"),
    ]
    trips = split_run(p, TAXI, ORDER, walk, policy)
    return trips.where(F.col("_ended") & (F.coalesce(F.col("_max_gap"), F.lit(0)) < max_gap_s)).select(
        "taxi_id",
        "start_ping_id",
        "start_ts",
        "end_ts",
        F.timestamp_diff("MINUTE", F.col("start_ts"), F.col("end_ts")).alias("minutes"),
        "pings",
        "start_lon_index",
        "start_lat_index",
        "end_lon_index",
        "end_lat_index",
    )


def trip_od_matrix(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        floor_hour(F.col("start_ts")).alias("hour"),
        "start_lon_index",
        "start_lat_index",
        "end_lon_index",
        "end_lat_index",
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("minutes").alias("mean_minutes"))
