"""The metro and bus networks: stations, paths, link times, timetable
sections, headways and bus stop lists.

These side tables are small and fixed in size (they describe the network,
not the traffic). Where a key is listed more than once the row with the
larger ``line_no`` (the later file line) wins. Malformed rows fail the whole
job through ``raise_error`` rather than being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.stations import code_line, pad_code


def _fail_unless(ok, message):
    return F.when(~F.coalesce(ok, F.lit(False)), F.raise_error(message))


def read_stations(raw: DataFrame) -> DataFrame:
    """One row per padded 4-digit station id: line, bare name and label
    (line number without leading zero + name)."""
    code = F.col("station_code")
    checked = raw.select(
        "line_no",
        "station_name",
        F.coalesce(
            _fail_unless(
                code.rlike(r"^[0-9]{3,4}$"),
                F.concat(F.lit("malformed station code: "), F.coalesce(code, F.lit("NULL"))),
            ).cast("string"),
            pad_code(code),
        ).alias("station_id"),
    )
    latest = checked.groupBy("station_id").agg(
        F.max_by("station_name", "line_no").alias("name")
    )
    line = code_line(F.col("station_id"))
    return latest.select(
        "station_id",
        line.alias("line"),
        "name",
        F.concat(line.cast("string"), F.col("name")).alias("label"),
    )


def read_paths(raw: DataFrame) -> DataFrame:
    """One padded station-id array per ordered (origin, destination) label pair."""
    latest = raw.groupBy("origin", "destination").agg(
        F.max_by("station_ids", "line_no").alias("ids")
    )
    return latest.select(
        "origin",
        "destination",
        F.transform("ids", lambda c: pad_code(c)).alias("path"),
        (F.size("ids") - 1).alias("hops"),
    )


def read_link_times(raw: DataFrame) -> DataFrame:
    """Run minutes between adjacent stations by bare name, in both directions.
    A pair given again (in either order) on a later line, or later in the same
    line, replaces the earlier minutes."""
    cells = raw.select("line_no", F.posexplode("cells").alias("pos", "cell"))
    parts = F.split("cell", "#")
    ok = (F.size(parts) == 3) & F.get(parts, 2).rlike(r"^-?[0-9]+$")
    parsed = cells.select(
        "line_no",
        "pos",
        F.get(parts, 0).alias("a"),
        F.get(parts, 1).alias("b"),
        F.coalesce(
            _fail_unless(ok, F.concat(F.lit("malformed link cell: "), F.coalesce("cell", F.lit("NULL")))).cast("int"),
            F.get(parts, 2).cast("int"),
        ).alias("minutes"),
    )
    both = parsed.select(
        F.struct("line_no", "pos").alias("rank"),
        F.inline(
            F.array(
                F.struct(F.col("a").alias("from_name"), F.col("b").alias("to_name"), "minutes"),
                F.struct(F.col("b").alias("from_name"), F.col("a").alias("to_name"), "minutes"),
            )
        ),
    )
    return both.groupBy("from_name", "to_name").agg(
        F.max_by("minutes", "rank").alias("minutes")
    )


def section_codes(raw_sections: DataFrame) -> DataFrame:
    """Distinct section codes with their 1-based rank in ascending order and
    the number of codes: the column order of the headway matrix."""
    codes = raw_sections.select(
        F.explode(F.array("section_up", "section_down")).alias("code")
    ).agg(F.sort_array(F.collect_set("code")).alias("codes"))
    return codes.select(
        F.size("codes").alias("n_codes"), F.posexplode("codes").alias("k", "section")
    ).select((F.col("k") + 1).alias("k"), "section", "n_codes")


def headway_day_type(line_no):
    return F.when(line_no <= 38, 1).when(line_no <= 76, 5).otherwise(6)


def read_headways(raw_headways: DataFrame, raw_sections: DataFrame) -> DataFrame:
    """Unpivot the headway matrix to (day_type, slot, section) -> minutes.
    Rows 1-38 are Monday-Thursday (1), 39-76 Friday (5), later rows weekends
    (6); element k belongs to the k-th smallest section code."""
    cells = raw_headways.select(
        "line_no",
        "slot",
        F.size("minutes").alias("n"),
        F.posexplode_outer("minutes").alias("k", "minutes"),
    ).withColumn("k", F.col("k") + 1)
    codes = section_codes(raw_sections)
    joined = cells.join(F.broadcast(codes), "k", "left")
    malformed = F.concat(F.lit("malformed headway row: "), F.col("line_no").cast("string"))
    # as a filter the check holds whichever columns are read
    checked = joined.where(_fail_unless(F.col("n") == F.col("n_codes"), malformed).isNull())
    return checked.select(headway_day_type(F.col("line_no")).alias("day_type"), "slot", "section", "minutes")


def station_sections(stations: DataFrame, raw_sections: DataFrame) -> DataFrame:
    """Timetable section of each station and direction (0 up: towards higher
    ids, 1 down): the section row of its line whose id range holds it."""
    sections = raw_sections.distinct()
    joined = stations.join(
        F.broadcast(sections),
        (stations["line"] == sections["line"])
        & (stations["station_id"] >= sections["station_lo"])
        & (stations["station_id"] <= sections["station_hi"]),
        "inner",
    )
    return joined.select(
        "station_id",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("direction"), F.col("section_up").alias("section")),
                F.struct(F.lit(1).alias("direction"), F.col("section_down").alias("section")),
            )
        ),
    )


def station_boarding_waits(sections_by_station: DataFrame, headways: DataFrame) -> DataFrame:
    """Headway and boarding wait (half the headway, rounded up) for every
    station, direction, day type and half-hour slot."""
    return sections_by_station.join(F.broadcast(headways), "section").select(
        "station_id",
        "direction",
        "day_type",
        "slot",
        "section",
        F.col("minutes").alias("headway"),
        ((F.col("minutes") + 1) / 2).cast("int").alias("wait"),
    )


def read_route_stops(raw_routes: DataFrame) -> DataFrame:
    """Stop numbers of each bus route and direction. A counter walks the list:
    a new stop adds 1 and takes the counter, a repeated stop subtracts 1 and
    keeps its first number (P,Q,P,R numbers P 1, Q 2, R 2)."""
    from pyspark.sql import Window

    latest = raw_routes.groupBy("route_id", "direction").agg(
        F.max_by("stops", "line_no").alias("stops")
    )
    stops = latest.select("route_id", "direction", F.posexplode("stops").alias("pos", "stop"))
    first_seen = Window.partitionBy("route_id", "direction", "stop").orderBy("pos")
    walk = Window.partitionBy("route_id", "direction").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = stops.withColumn("occurrence", F.row_number().over(first_seen)).withColumn(
        "counter",
        F.sum(F.when(F.col("occurrence") == 1, 1).otherwise(-1)).over(walk),
    )
    return numbered.where(F.col("occurrence") == 1).select(
        "route_id", "direction", "stop", F.col("counter").cast("int").alias("seq")
    )
