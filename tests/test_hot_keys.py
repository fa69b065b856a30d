"""Splitting busy entities into chunks must not change any result.

A policy with tiny chunks forces the chunked path on the busiest cards,
vehicles and taxis; every result must equal the plain per-entity windows.
"""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from urbanflow.operators import bus as b
from urbanflow.operators import metro as m
from urbanflow.operators import taxi as t
from urbanflow.operators.sequence import HotKeyPolicy, RunningSum, carry, find_hot_keys, split_run
from urbanflow.plans import bus, metro, taxi
from urbanflow.sources.feeds import read_taxi_pings

FORCED = HotKeyPolicy(sample_fraction=0.5, target_rows=400)
FEW_ROWS = HotKeyPolicy(sample_fraction=0.5, target_rows=100)


def _rows(df):
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_forced_policy_finds_hot_keys(spark, data_dir):
    pings = taxi.pings(spark, data_dir)
    hot = find_hot_keys(pings, ["taxi_id"], FORCED)
    assert hot.count() >= 1


def test_an_entity_of_600_000_rows_is_split_by_default(spark):
    """Unsplit, its rows fill one task's memory several times over."""
    rows = spark.range(700_000).selectExpr("if(id < 600000, 'busy', cast(id as string)) taxi_id")
    assert [r["_key_0"] for r in find_hot_keys(rows, ["taxi_id"]).collect()] == ["busy"]


def test_a_task_holds_no_more_rows_of_a_larger_table(spark):
    """Ordinary entities are spread over more tasks and busy ones over more chunks."""
    policy = HotKeyPolicy(sample_fraction=0.5, target_rows=1000)
    spec = [RunningSum("n", F.lit(1).cast("long"))]
    most = []
    for size in (40_000, 160_000):
        rows = spark.range(size).selectExpr("if(id % 4 = 0, 'busy', cast(id % (id div 40000 * 97 + 997) as string)) k", "id")
        walked = split_run(rows, ["k"], ["id"], lambda part, chunked: carry(part, ["k"], ["id"], spec, chunked), policy)
        tasks = walked.groupBy(F.spark_partition_id(), F.col("k") == "busy").count()
        assert walked.agg(F.max("n")).first()[0] == size // 4
        most.append(tasks.agg(F.max("count")).first()[0])
    assert max(most) < 3000


def test_more_tracks_are_sorted_in_more_partitions(spark, sf0001, monkeypatch):
    monkeypatch.setattr(taxi, "DEFAULT_POLICY", HotKeyPolicy(target_rows=100))
    assert taxi.ordered_tracks(spark, sf0001).rdd.getNumPartitions() > 8
    rows = taxi.ordered_tracks(spark, sf0001).select("taxi_id", "seq").collect()
    assert len(rows) > 800 and rows == sorted(rows)


def test_trips_same_when_split(spark, data_dir):
    taps = metro.card_taps(spark, data_dir)
    assert_same_rows(m.pair_trips(taps, policy=FEW_ROWS), _rows(m.pair_trips(taps, policy=None)))


def test_bus_runs_same_when_split(spark, data_dir):
    ev = bus.events_with_seq(spark, data_dir)
    for first in (False, True):
        split = b.bus_run_times(ev, first_arrival_only=first, policy=FEW_ROWS)
        assert_same_rows(split, _rows(b.bus_run_times(ev, first_arrival_only=first, policy=None)))


@pytest.mark.parametrize("options", [{}, {"flush": True}, {"idle_anchor": "previous", "idle_pings": 3}])
def test_taxi_segments_same_when_split(spark, data_dir, options):
    pings = taxi.pings(spark, data_dir)
    split = t.taxi_segments(pings, policy=FORCED, **options)
    assert_same_rows(split, _rows(t.taxi_segments(pings, policy=None, **options)))


def test_taxi_flags_same_when_split(spark, data_dir):
    pings = taxi.pings(spark, data_dir)
    cols = ["taxi_id", "seq", "ping_id", "live", "idle", "idle_count", "active"]
    split = t.ping_flags(pings, policy=FORCED, idle_pings=3).select(*cols)
    plain = t.ping_flags(pings, policy=None, idle_pings=3).select(*cols)
    assert_same_rows(split, _rows(plain))


def test_taxi_analyses_same_when_split(spark, data_dir):
    pings = taxi.pings(spark, data_dir)
    for op in (t.shifts, t.parking_sessions, t.hired_trips):
        assert_same_rows(op(pings, policy=FORCED), _rows(op(pings, policy=None)))


def test_long_tracks_keep_exact_mean_speeds(spark):
    """Segments late in a long track have the mean of their own speeds."""
    pings = spark.range(200_000).select(
        F.col("id").alias("ping_id"),
        F.lit("7").alias("taxi_id"),
        F.expr("timestamp_ntz'2026-03-05 00:00:00' + make_dt_interval(0, 0, 0, id * 10)").alias("ts"),
        F.lit(0).alias("vacant"),
        F.lit(121.5).cast("float").alias("lon"),
        F.lit(31.2).cast("float").alias("lat"),
        F.when(F.col("id") < 100_000, 249.9).otherwise(0.1).cast("float").alias("speed"),
        F.lit(0).alias("heading"),
    )
    late = t.taxi_segments(pings).where("ping_id > 100100").agg(F.min("mean_speed"), F.max("mean_speed")).first()
    assert late[0] == late[1] == pytest.approx(0.1, abs=1e-8)


def test_cells_are_counted_where_taxis_are_walked(spark, sf0001):
    """Pings move once by taxi and counters once by cell; segments don't move."""
    pings = taxi.pings(spark, sf0001)
    cells = t.cell_stats(t.taxi_segments(pings, policy=None, by_cell=True), by_cell=True)
    assert cells._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert cells.count() > 100
    assert_same_rows(cells, _rows(t.cell_stats(t.taxi_segments(pings, policy=None))))
    split = t.taxi_segments(pings, policy=FORCED, by_cell=True)
    assert_same_rows(t.cell_stats(split, by_cell=True), _rows(cells))


def test_feed_is_split_before_it_is_parsed(spark, data_dir):
    """Hot taxis are looked for in the feed as it is, and the segments stay the same."""
    raw = taxi.raw_pings(spark, data_dir)
    seen = []

    def read(rows):
        seen.append(rows)
        return read_taxi_pings(rows)

    split = t.taxi_segments(raw, policy=FORCED, read=read)
    plans = [rows._jdf.queryExecution().optimizedPlan().toString() for rows in seen]
    assert ["LeftSemi" in p for p in plans] == [True, False] and "LeftAnti" in plans[1]
    assert_same_rows(split, _rows(t.taxi_segments(taxi.pings(spark, data_dir), policy=None)))
