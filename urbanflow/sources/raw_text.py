"""Raw text files of the three feeds and the network, as operators deliver them.

No field is quoted or trimmed: quote marks, leading zeros and outer spaces are
data, and every comma separates. Each parser gives one row per line with the
columns of the stored table, the ``line`` itself and the ``problem`` that keeps
it out of the table (null if there is none).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.functions.timefmt import parse_date_and_time
from urbanflow.sources import schemas

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
FARE = NUMBER + r"|^(NaN|[+-]?(Infinity|inf))\z"
BUS_FIELDS = 7
LEAST_TAXI_FIELDS = 12


@contextmanager
def _all_charsets(spark: SparkSession) -> Iterator[None]:
    """Expressions built inside decode any charset that Java knows, and turn
    malformed bytes into U+FFFD instead of failing the job."""
    names = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "true")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8", numbered: bool = False) -> DataFrame:
    """The text lines under ``path`` as column ``line``.

    With ``numbered``, also ``line_no``, counted from 1 in each file, which is
    then read as one value: for side files, whose later lines replace earlier
    ones. Feeds are split and read in parallel.
    """
    raw = spark.read.text(path, wholetext=numbered)
    with _all_charsets(spark):
        text = raw.select(F.decode(F.col("value").cast("binary"), encoding).alias("line"))
    if not numbered:
        return text
    lines = F.split(F.regexp_replace("line", r"\r?\n\z", ""), r"\r?\n")
    return text.select(F.posexplode(lines).alias("place", "line")).select(
        (F.col("place") + 1).alias("line_no"), "line"
    )


def _fields(column: str = "line") -> Column:
    return F.split(column, ",", -1)


def _with_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``fields``, split once. As a plain column the split
    would move into every condition on a field and run for each of them."""
    return lines.select("line", F.explode(F.array(_fields())).alias("fields"))


def _stored(table: str, **columns: Column) -> list[Column]:
    return [columns[f.name].cast(f.dataType).alias(f.name) for f in schemas.TABLES[table].fields]


def parse_card_taps(lines: DataFrame) -> DataFrame:
    """``card_id,date,time,station,mode,fare,tap_id,terminal``. A time must parse
    and a fare must be a number, NaN, infinite or empty, which means null. Lines
    without a whole-number serial get a null one."""
    f = [F.get("fields", i) for i in range(8)]
    problem = F.when(parse_date_and_time(f[1], f[2]).isNull(), "bad_time").when(
        ~F.coalesce(f[5].rlike(FARE) | (f[5] == ""), F.lit(False)), "bad_fare"
    )
    return _with_fields(lines).select(
        *_stored(
            "card_taps", card_id=f[0], tap_date=f[1], tap_time=f[2], station=f[3], mode=f[4],
            fare=F.when(f[5].rlike(FARE), f[5].try_cast("double")), tap_id=f[6].try_cast("long"), terminal=f[7],
        ),
        "line",
        problem.alias("problem"),
    )


def parse_bus_events(lines: DataFrame) -> DataFrame:
    """``vehicle,route,stop,memo,event,direction,time``, seven fields exactly.

    These lines carry no serial. A hash of the whole line stands in for it, so
    a line that is sent again keeps its number, as does a file imported again.
    """
    f = [F.get("fields", i) for i in range(BUS_FIELDS)]
    return _with_fields(lines).select(
        *_stored(
            "bus_stop_events", event_id=F.xxhash64("line"), vehicle_id=f[0], route_id=f[1], stop=f[2], memo=f[3],
            event=f[4], direction=f[5], event_time=f[6],
        ),
        "line",
        F.when(F.size("fields") != BUS_FIELDS, "field_count").alias("problem"),
    )


def parse_taxi_pings(lines: DataFrame) -> DataFrame:
    """``taxi,company,vacant,…,time,lon,lat,speed,heading`` with the time in the
    eighth field; later fields are ignored. Empty numbers are null. Serials are
    made as for bus events."""
    f = [F.get("fields", i) for i in range(LEAST_TAXI_FIELDS)]
    numbers = [F.when(x.rlike(NUMBER), x.try_cast("float")) for x in f[8:11]] + [f[11].try_cast("int")]
    wrong = F.lit(False)
    for text, number in zip(f[8:], numbers):
        wrong = wrong | ((text != "") & number.isNull())
    return _with_fields(lines).select(
        *_stored(
            "taxi_pings", ping_id=F.xxhash64("line"), taxi_id=f[0], company=f[1], vacant=f[2], ts=f[7],
            **dict(zip(("lon", "lat", "speed", "heading"), numbers)),
        ),
        "line",
        F.when(F.size("fields") < LEAST_TAXI_FIELDS, "field_count").when(wrong, "bad_number").alias("problem"),
    )


def parse_stations(lines: DataFrame) -> DataFrame:
    """``code,name`` below one header line."""
    code, name = (F.get(_fields(), i) for i in range(2))
    return lines.where("line_no > 1").select(
        *_stored("metro_stations", line_no=F.col("line_no"), station_code=code, station_name=name),
        "line",
        F.when(name.isNull(), "field_count").when(~code.rlike(r"^[0-9]{3,4}\z"), "bad_code").alias("problem"),
    )


def parse_links(lines: DataFrame) -> DataFrame:
    """``line,name#name#minutes,…`` below one header line."""
    cells = F.slice(_fields(), 2, F.greatest(F.size(_fields()) - 1, F.lit(0)))
    cells = F.filter(cells, lambda c: c != "")
    sound = F.forall(cells, lambda c: c.rlike(r"^[^#]*#[^#]*#-?[0-9]+\z"))
    return lines.where("line_no > 1").select(
        *_stored("metro_links", line_no=F.col("line_no"), line_name=F.get(_fields(), 0), cells=cells),
        "line",
        F.when(~sound, "bad_cell").alias("problem"),
    )


def parse_headways(lines: DataFrame) -> DataFrame:
    """``HHmm,minutes,minutes,…``, one number for each timetable section."""
    minutes = F.transform(F.slice(_fields(), 2, F.greatest(F.size(_fields()) - 1, F.lit(0))), lambda m: m.try_cast("int"))
    return lines.select(
        *_stored("headway_rows", line_no=F.col("line_no"), slot=F.get(_fields(), 0), minutes=minutes),
        "line",
        F.when(F.exists(minutes, lambda m: m.isNull()), "bad_number").alias("problem"),
    )


def parse_paths(lines: DataFrame) -> DataFrame:
    """``origin-destination:code,code,…``."""
    ends, codes = F.split("line", ":", 2)[0], F.get(F.split("line", ":", 2), 1)
    return lines.select(
        *_stored(
            "metro_paths", line_no=F.col("line_no"), origin=F.split(ends, "-", 2)[0],
            destination=F.get(F.split(ends, "-", 2), 1), station_ids=F.split(codes, ","),
        ),
        "line",
        F.when(~F.col("line").rlike(r"^[^-]*-[^:]*:[0-9]+(,[0-9]+)*\z"), "bad_path").alias("problem"),
    )


def parse_routes(lines: DataFrame) -> DataFrame:
    """``route,direction:stop,stop,…``; stop names keep their spaces."""
    head, stops = F.split("line", ":", 2)[0], F.get(F.split("line", ":", 2), 1)
    return lines.select(
        *_stored(
            "bus_routes", line_no=F.col("line_no"), route_id=F.split(head, ",")[0],
            direction=F.get(F.split(head, ","), 1).try_cast("int"), stops=F.split(stops, ",", -1),
        ),
        "line",
        F.when(~F.col("line").rlike(r"^[^,:]*,[0-9]+:"), "bad_route").alias("problem"),
    )


#: Stored table, encoding, whether lines are numbered (side files), parser.
RAW_FILES: dict[str, tuple[str, bool, Callable[[DataFrame], DataFrame]]] = {
    "card_taps": ("GBK", False, parse_card_taps),
    "bus_stop_events": ("UTF-8", False, parse_bus_events),
    "taxi_pings": ("UTF-8", False, parse_taxi_pings),
    "metro_stations": ("GBK", True, parse_stations),
    "metro_links": ("GBK", True, parse_links),
    "headway_rows": ("GBK", True, parse_headways),
    "metro_paths": ("UTF-8", True, parse_paths),
    "bus_routes": ("UTF-8", True, parse_routes),
}
