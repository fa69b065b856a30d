"""Typed views of the three raw feeds.

Feeds keep the text the devices send; these readers parse times, flags and
directions, and drop (or, in the quarantine variants, label) rows that no job
can use. Repeated rows stay repeated: the output is a bag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.stations import station_label
from urbanflow.functions.timefmt import parse_date_and_time, parse_wallclock

# Values of the card feed's mode field and the bus feed's event and
# direction fields, as the devices write them.
METRO_MODE = "地铁"
BUS_ARRIVE = "进站"
BUS_DEPART = "出站"
BUS_UP = "上行"
BUS_DOWN = "下行"


# ---------------------------------------------------------------- card taps


def tap_time(raw: DataFrame) -> Column:
    return parse_date_and_time(raw["tap_date"], raw["tap_time"])


def read_card_taps(raw: DataFrame) -> DataFrame:
    """Typed taps with one wall-clock time; rows whose time does not parse
    are dropped. Fare is kept as stored (it may be NULL or NaN)."""
    return (
        raw.withColumn("ts", tap_time(raw))
        .where(F.col("ts").isNotNull())
        .select("tap_id", "card_id", "ts", "station", "mode", "fare")
    )


def valid_fare(fare: Column) -> Column:
    return fare.isNotNull() & ~F.isnan(fare) & (fare >= 0)


def filter_mode(taps: DataFrame, mode: str = METRO_MODE) -> DataFrame:
    """Keep taps of one transport mode (metro by default), before pairing."""
    return taps.where(F.col("mode") == mode)


def card_tap_reason(raw: DataFrame, station_labels: DataFrame) -> DataFrame:
    """Every raw tap with the first reason it cannot feed the trip job, or
    NULL. ``station_labels`` has one column ``label`` of known stations."""
    known = station_labels.select(F.col("label").alias("_known")).distinct()
    with_label = raw.withColumn("_label", station_label(F.col("station")))
    joined = with_label.join(
        F.broadcast(known), with_label["_label"] == known["_known"], "left"
    )
    reason = (
        F.when(tap_time(raw).isNull(), F.lit("bad_time"))
        .when(~(F.col("mode") == METRO_MODE) | F.col("mode").isNull(), F.lit("not_metro"))
        .when(~valid_fare(F.col("fare")), F.lit("bad_fare"))
        .when(F.col("_known").isNull(), F.lit("unknown_station"))
    )
    return joined.withColumn("reason", reason).drop("_label", "_known")


# --------------------------------------------------------------- bus events


def bus_event_reason(raw: DataFrame) -> Column:
    """First reason a raw bus event is invalid, or NULL. No trimming."""
    return (
        F.when(~F.coalesce(F.col("route_id").rlike("^[0-9]"), F.lit(False)), F.lit("bad_route"))
        .when(F.col("stop").isNull(), F.lit("no_stop"))
        .when(~F.coalesce(F.col("event").isin(BUS_ARRIVE, BUS_DEPART), F.lit(False)), F.lit("bad_event"))
        .when(~F.coalesce(F.col("direction").isin(BUS_UP, BUS_DOWN), F.lit(False)), F.lit("bad_direction"))
        .when(parse_wallclock(F.col("event_time")).isNull(), F.lit("bad_time"))
    )


def read_bus_events(raw: DataFrame) -> DataFrame:
    """Valid arrivals and departures: direction 1 up, 2 down."""
    return raw.where(bus_event_reason(raw).isNull()).select(
        "event_id",
        "vehicle_id",
        "route_id",
        "stop",
        (F.col("event") == BUS_ARRIVE).alias("is_arrival"),
        F.when(F.col("direction") == BUS_UP, 1).otherwise(2).alias("direction"),
        parse_wallclock(F.col("event_time")).alias("ts"),
    )


def filter_routes(raw: DataFrame, routes) -> DataFrame:
    """Keep raw events of the given routes (exact text), before validation."""
    return raw.where(F.col("route_id").isin(list(routes)))


# -------------------------------------------------------------- taxi pings

TS_FULL_LENGTH = 19


def vacancy_flag(text: Column) -> Column:
    """Integer value of a flag written as digits with an optional sign, else 0."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), F.coalesce(text.try_cast("int"), F.lit(0))).otherwise(
        F.lit(0)
    )


def read_taxi_pings(raw: DataFrame, min_ts_len: int = TS_FULL_LENGTH) -> DataFrame:
    """Pings the grid job can use: a parseable time of at least ``min_ts_len``
    characters and a position and speed. The vacancy flag becomes an integer."""
    usable = raw.where(
        (F.length("ts") >= min_ts_len)
        & F.col("lon").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("speed").isNotNull()
    )
    # exploded, so that a time is parsed once and not again for the condition on it
    parsed = usable.select("*", F.explode(F.array(parse_wallclock(F.col("ts")))).alias("_ts"))
    return parsed.where(F.col("_ts").isNotNull()).select(
        "ping_id",
        "taxi_id",
        F.col("_ts").alias("ts"),
        vacancy_flag(F.col("vacant")).alias("vacant"),
        "lon",
        "lat",
        "speed",
        "heading",
    )


def taxi_ping_reason(raw: DataFrame, min_ts_len: int = TS_FULL_LENGTH) -> Column:
    ts = parse_wallclock(F.col("ts"))
    return (
        F.when(ts.isNull(), F.lit("bad_time"))
        .when(F.length("ts") < min_ts_len, F.lit("short_time"))
        .when(
            F.col("lon").isNull() | F.col("lat").isNull() | F.col("speed").isNull(),
            F.lit("no_position"),
        )
        .when((F.col("lon") == 0) & (F.col("lat") == 0), F.lit("zero_position"))
        .when(~F.coalesce(F.col("vacant").isin("0", "1"), F.lit(False)), F.lit("bad_flag"))
        .when(F.col("speed") > 250, F.lit("too_fast"))
    )
