"""Raw text files to stored tables. All lines are made up for these tests."""

import pytest

from urbanflow.plans.imports import import_raw_feeds
from urbanflow.sources import raw_text
from urbanflow.sources.store import load

FILES = {
    "card_taps": (
        "gbk",
        [
            '0012,2026-03-05,8:03:20, 1号线"X" ,地铁,0.0,7,t1',
            '0012,2026-03-05,8:03:20, 1号线"X" ,地铁,0.0,7,t1',
            "0013,2026-03-05,08:04:00,,公交,,8,",
            "0014,2026-03-05,08:05:00,1号线A,地铁,NaN,9,t1,more,fields",
            "0015,2026-03-05,08:06:00,1号线A,地铁,-1.5E1,10",
            "0016,2026-03-05,24:00:00,1号线A,地铁,1,11,t",
            "0017,2026-03-05,08:07:00,1号线A,B,地铁,1,12,t",
            "0018,2026-03-05,08:07:00,1号线A,地铁",
            "not a tap",
            "",
            "0019,2026-03-05,08:08:00,1号线?,地铁,Infinity,x,t",
        ],
    ),
    "bus_stop_events": ("utf-8", ["v1,010450, P ,x,出站,上行,2026-03-05 08:00:30", "v1,010450,P,出站,上行,2026-03-05 08:00:30"]),
    "taxi_pings": (
        "utf-8",
        ["000001,c,1,,,,,2026-03-05 08:00:10,121.415,31.215,20,90,later", "t,c,1,,,,,2026-03-05 08:00:10,,31.2,20,",
         "t,c,1,,,,,2026-03-05 08:00:10,east,31.2,20,1", "t,c,1"],
    ),
    "metro_stations": ("gbk", ["code,name", "111,甲", "0112,乙", "x,丙"]),
    "metro_links": ("gbk", ["line,cells", "L1,甲#乙#2,乙#丙#3", "L2", "L3,甲#乙"]),
    "headway_rows": ("gbk", ["0500,7,8", "0530,7,x"]),
    "metro_paths": ("utf-8", ["1甲-1乙:111,0112", "1甲:111"]),
    "bus_routes": ("utf-8", ["010450,1:P, Q ,P", "010450"]),
}


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    for name, (encoding, lines) in FILES.items():
        end = "\r\n" if name == "metro_stations" else "\n"
        (root / name).write_bytes("".join(line + end for line in lines).encode(encoding))
    # bytes that are no GBK text
    with open(root / "card_taps", "ab") as file:
        file.write(b"0020,2026-03-05,08:09:00,1\xff\xff,\xb5\xd8\xcc\xfa,2,13,t\n")
    settings = spark.conf.get("spark.sql.legacy.javaCharsets"), spark.conf.get("spark.sql.legacy.codingErrorAction")
    for _ in range(2):  # the second time replaces the first
        taps = import_raw_feeds(spark, str(root), str(root / "stored"))
    assert settings == (spark.conf.get("spark.sql.legacy.javaCharsets"), spark.conf.get("spark.sql.legacy.codingErrorAction"))
    return taps, str(root / "stored")


def test_taps_keep_their_text(imported):
    taps, _ = imported
    rows = [(r.tap_id, r.card_id, str(r.ts)[11:], r.station, r.mode, str(r.fare)) for r in taps.collect()]
    first = (7, "0012", "08:03:20", ' 1号线"X" ', "地铁", "0.0")
    assert sorted(rows, key=str) == sorted(
        [first, first, (8, "0013", "08:04:00", "", "公交", "None"), (9, "0014", "08:05:00", "1号线A", "地铁", "nan"),
         (10, "0015", "08:06:00", "1号线A", "地铁", "-15.0"), (None, "0019", "08:08:00", "1号线?", "地铁", "inf"),
         (13, "0020", "08:09:00", "1��", "地铁", "2.0")],
        key=str,
    )


def test_bad_lines_are_kept_with_their_problem(spark, imported):
    def rejected(table):
        rows = spark.read.parquet(f"{imported[1]}/{table}_quarantine.parquet").collect()
        return sorted((FILES[table][1].index(r.line), r.problem) for r in rows)

    assert rejected("card_taps") == [(5, "bad_time"), (6, "bad_fare"), (7, "bad_fare"), (8, "bad_time"), (9, "bad_time")]
    assert rejected("bus_stop_events") == [(1, "field_count")]
    assert rejected("taxi_pings") == [(2, "bad_number"), (3, "field_count")]
    assert [rejected(t) for t in ("metro_stations", "metro_links", "headway_rows", "metro_paths", "bus_routes")] == [
        [(3, "bad_code")], [(3, "bad_cell")], [(1, "bad_number")], [(1, "bad_path")], [(1, "bad_route")]
    ]


def test_other_tables(spark, imported):
    def rows(table, *columns):
        return [tuple(r) for r in load(spark, imported[1], table).select(*columns).collect()]

    assert rows("bus_stop_events", "vehicle_id", "route_id", "stop", "event") == [("v1", "010450", " P ", "出站")]
    assert sorted(rows("taxi_pings", "taxi_id", "vacant", "lon", "heading"), key=str) == [
        ("000001", "1", pytest.approx(121.415), 90), ("t", "1", None, None)
    ]
    assert rows("metro_stations", "line_no", "station_code", "station_name") == [(2, "111", "甲"), (3, "0112", "乙")]
    assert rows("metro_links", "line_no", "line_name", "cells") == [(2, "L1", ["甲#乙#2", "乙#丙#3"]), (3, "L2", [])]
    assert rows("headway_rows", "line_no", "slot", "minutes") == [(1, "0500", [7, 8])]
    assert rows("metro_paths", "origin", "destination", "station_ids") == [("1甲", "1乙", ["111", "0112"])]
    assert rows("bus_routes", "route_id", "direction", "stops") == [("010450", 1, ["P", " Q ", "P"])]


def test_each_line_is_split_once(spark):
    """Conditions on a field must not split the line again: feeds are long."""
    lines = spark.range(1).selectExpr("cast(id as string) line")
    for parse in (raw_text.parse_card_taps, raw_text.parse_bus_events, raw_text.parse_taxi_pings):
        sound = parse(lines).where("problem is null")
        assert sound._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
