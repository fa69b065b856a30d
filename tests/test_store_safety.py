"""The trips store after interrupted merges, and checks that no column choice skips."""

import datetime
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from urbanflow.operators import bus, metro, taxi
from urbanflow.operators.sequence import HotKeyPolicy
from urbanflow.plans import metro as plans
from urbanflow.plans import tracks
from urbanflow.plans.incremental import EntityStore, taxi_grid_store
from urbanflow.plans.tracks import bus_runs_store, throughput_totals, trips_store
from urbanflow.sources.network import read_headways

T0 = datetime.datetime(2026, 3, 5, 8)
TAPS = "tap_id long, card_id string, ts timestamp_ntz, station string, mode string, fare double"


def taps(spark, *rows):
    """Made-up taps: (id, card, minute, station, fare)."""
    day = datetime.datetime(2026, 3, 5, 8)
    return spark.createDataFrame(
        [(i, c, day + datetime.timedelta(minutes=m), s, "地铁", f) for i, c, m, s, f in rows], TAPS
    )


def test_merge_interrupted_before_it_is_listed_loses_nothing(spark, tmp_path, monkeypatch):
    store = trips_store(spark, str(tmp_path / "store"))
    store.merge(taps(spark, (1, "a", 0, "1号线甲", 0.0), (2, "a", 9, "1号线乙", 3.0)))
    later = taps(spark, (3, "b", 1, "1号线甲", 0.0), (4, "b", 7, "1号线乙", 3.0))

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(EntityStore, "_list_merge", stop)
        with pytest.raises(RuntimeError):
            store.merge(later)
    again = trips_store(spark, str(tmp_path / "store"))
    assert [r.card_id for r in again.rows().collect()] == ["a"]
    assert sorted(r.card_id for r in again.merge(later).collect()) == ["a", "b"]


def test_small_batch_rewrites_only_its_parts_and_replays_count_once(spark, tmp_path):
    store = EntityStore(spark, str(tmp_path / "store"), ["card_id"], metro.pair_trips)
    store.merge(taps(spark, *((i, f"card {i // 2}", i, "1号线甲", float(i % 2)) for i in range(200))), 0)
    first = dict(store.listed["rows"])
    late = taps(spark, (900, "card 3", 6, "1号线丙", 0.0))
    for _ in range(2):
        assert store.merge(late, 1).count() == 100
    changed = [p for p, v in store.listed["rows"].items() if first.get(p) != v]
    assert len(changed) == 2 and "" in changed
    assert store.rows().where("card_id = 'card 3'").first().trip_id == 900
    assert store.merge(late.limit(0), 2).count() == 100


def test_cells_follow_late_pings(spark, tmp_path):
    def pings(*rows):
        """Made-up pings: (id, minute, vacant)."""
        day = datetime.datetime(2026, 3, 5, 8)
        return spark.createDataFrame(
            [(i, "7", day + datetime.timedelta(minutes=m), v, 121.5, 31.2, 20.0, 0) for i, m, v in rows],
            "ping_id long, taxi_id string, ts timestamp_ntz, vacant int, lon float, lat float, speed float, heading int",
        )

    everything = [(1, 0, 1), (2, 3, 1), (3, 7, 1), (4, 1447, 1), (5, 1453, 0), (6, 4, 0)]
    store = taxi_grid_store(spark, str(tmp_path / "store"))
    for rows in (everything[:3], everything[3:5], everything[5:]):
        store.merge(pings(*rows))
    expected = taxi.cell_stats(taxi.taxi_segments(pings(*everything)))
    assert expected.count() == 2
    assert sorted(store.totals().collect()) == sorted(expected.collect())


def test_malformed_headway_row_fails_even_a_count(spark):
    sections = spark.createDataFrame([(1, 2)], "section_up int, section_down int")
    good = spark.createDataFrame([(1, "0500", [3, 4])], "line_no int, slot string, minutes array<int>")
    assert read_headways(good, sections).count() == 2
    bad = spark.createDataFrame([(1, "0500", [3])], "line_no int, slot string, minutes array<int>")
    with pytest.raises(PySparkException):
        read_headways(bad, sections).count()


def test_tracks_go_on_without_old_rows(spark, tmp_path):
    """Old rows of the feed are out of reach, so a merge that read them would fail."""
    store = trips_store(spark, str(tmp_path / "store"))
    store.merge(taps(spark, (1, "a", 0, "甲", 0.0), (2, "b", 0, "甲", 0.0), (3, "b", 5, "乙", 2.0), (4, "c", 5, "乙", 0.0)))
    (tmp_path / "store" / "feed").rename(tmp_path / "store" / "feed away")
    again = trips_store(spark, str(tmp_path / "store"))
    found = again.merge(taps(spark, (5, "a", 9, "乙", 3.0), (6, "b", 9, "乙", 3.0), (7, "d", 1, "甲", 0.0)))
    assert sorted((r.trip_id, r.card_id) for r in found.collect()) == [(1, "a"), (2, "b")]


def test_tracks_in_any_batches_equal_one_pass(spark, tmp_path):
    """Made-up taps and stop events come in random batches: late, repeated and empty ones too."""
    rng = random.Random(6)
    rows = [(i, f"card {rng.randrange(9)}", rng.randrange(300), "甲", rng.choice([0.0, 0.0, 3.0, -1.0])) for i in range(240)]
    rows += rng.sample(rows, 20)
    events = spark.createDataFrame(
        [(i, f"v{rng.randrange(4)}", "7", rng.random() < 0.5, 1, rng.randrange(1, 5), "s", T0 + datetime.timedelta(minutes=rng.randrange(200)))
         for i in range(240)],
        "event_id long, vehicle_id string, route_id string, is_arrival boolean, direction int, seq int, stop string, ts timestamp_ntz",
    )
    trips, runs = trips_store(spark, str(tmp_path / "trips")), bus_runs_store(spark, str(tmp_path / "runs"))
    for start, end in ((0, 130), (130, 130), (130, 180), (180, 260)):
        trips.merge(taps(spark, *rows[start:end]))
        runs.merge(events.where(F.col("event_id").between(start, end - 1)))
    expected = metro.pair_trips(taps(spark, *rows))
    assert expected.count() > 20 and sorted(trips.rows().collect()) == sorted(expected.collect())
    expected = bus.bus_run_times(events)
    assert expected.count() > 10 and sorted(runs.rows().collect()) == sorted(expected.collect())


def test_totals_follow_added_and_withdrawn_trips(spark, tmp_path, sf001, monkeypatch):
    monkeypatch.setattr(tracks, "MOST_CHANGES", 2)
    typed = plans.card_taps(spark, sf001).where("card_id < '3' and card_id <> '0000000000'").orderBy("tap_id").limit(3000).toPandas()
    store = trips_store(spark, str(tmp_path / "store"), throughput_totals(spark, sf001))
    batches = [typed[typed.tap_id % 7 != 0], *(typed[typed.tap_id % 14 == i] for i in (0, 7)), typed[:0]]
    for batch in batches:
        store.merge(spark.createDataFrame(batch, TAPS))
    expected = plans.compute_throughput(spark, sf001, trips=metro.pair_trips(spark.createDataFrame(typed, TAPS)))
    found = store.totals().select(*expected.columns)
    assert expected.count() > 50 and sorted(found.collect()) == sorted(expected.collect())
    assert len(set(store.listed["totals"].values())) <= 2


def test_days_that_changed_are_found_without_moving_rows(spark):
    """Made-up rows: one day has a row more often, one another value, one the same rows in another order."""
    def rows(*some):
        return spark.createDataFrame([(T0 + datetime.timedelta(days=d), v) for d, v in some], "bucket timestamp_ntz, v double")

    day = F.to_date("bucket").cast("string")
    before, after = rows((0, 1.0), (1, 1.0), (2, 1.0), (2, None)), rows((0, 1.0), (0, 1.0), (1, 2.0), (2, None), (2, 1.0))
    assert sorted(EntityStore._changed(before, after, day)) == ["2026-03-05", "2026-03-06"]
    assert len(EntityStore._changed(None, after, day)) == 3 and EntityStore._changed(after, after, day) == []


def test_more_stored_segments_are_counted_in_more_tasks(spark):
    """Made-up segments, one for each taxi and cell."""
    segments = spark.range(500).selectExpr(
        "cast(id as string) taxi_id", "cast(id % 50 as int) lon_index", "cast(id % 2 as int) lat_index",
        "timestamp_ntz'2026-03-05 08:00:00' + make_dt_interval(0, cast(id % 5 as int)) bucket",
        "1 vacant", "0 pickups", "0 dropoffs", "8 move_dir", "20.0D mean_speed",
    )
    cells = taxi.stored_cell_stats(segments, HotKeyPolicy(target_rows=20))
    assert cells.rdd.getNumPartitions() == 25
    assert sorted(cells.collect()) == sorted(taxi.cell_stats(segments).collect())
