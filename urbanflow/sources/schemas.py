"""Explicit schemas of the stored feeds and side tables. Nothing is inferred."""

from pyspark.sql import types as T

CARD_TAPS = T.StructType(
    [
        T.StructField("tap_id", T.LongType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("tap_date", T.StringType()),
        T.StructField("tap_time", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("terminal", T.StringType()),
    ]
)

BUS_STOP_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("stop", T.StringType()),
        T.StructField("memo", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("event_time", T.StringType()),
    ]
)

TAXI_PINGS = T.StructType(
    [
        T.StructField("ping_id", T.LongType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("vacant", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("lon", T.FloatType()),
        T.StructField("lat", T.FloatType()),
        T.StructField("speed", T.FloatType()),
        T.StructField("heading", T.IntegerType()),
    ]
)

METRO_STATIONS = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("station_name", T.StringType()),
    ]
)

METRO_LINKS = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line_name", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

METRO_PATHS = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("station_ids", T.ArrayType(T.StringType())),
    ]
)

METRO_SECTIONS = T.StructType(
    [
        T.StructField("line", T.IntegerType()),
        T.StructField("station_lo", T.StringType()),
        T.StructField("station_hi", T.StringType()),
        T.StructField("section_up", T.IntegerType()),
        T.StructField("section_down", T.IntegerType()),
    ]
)

HEADWAY_ROWS = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("slot", T.StringType()),
        T.StructField("minutes", T.ArrayType(T.IntegerType())),
    ]
)

BUS_ROUTES = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("stops", T.ArrayType(T.StringType())),
    ]
)

TABLES = {
    "card_taps": CARD_TAPS,
    "bus_stop_events": BUS_STOP_EVENTS,
    "taxi_pings": TAXI_PINGS,
    "metro_stations": METRO_STATIONS,
    "metro_links": METRO_LINKS,
    "metro_paths": METRO_PATHS,
    "metro_sections": METRO_SECTIONS,
    "headway_rows": HEADWAY_ROWS,
    "bus_routes": BUS_ROUTES,
}
