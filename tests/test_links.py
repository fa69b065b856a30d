"""Link operators on a small made-up network, against plain searches."""

import datetime
import heapq
import random

import numpy as np

from urbanflow.operators.links import (
    estimate_link_minutes,
    link_criticality,
    non_negative_least_squares,
    travelled_paths,
)


def dijkstra(edges, start):
    best, queue = {}, [(0, start)]
    while queue:
        minutes, at = heapq.heappop(queue)
        if at not in best:
            best[at] = minutes
            for a, b, w in edges:
                if a == at and b not in best:
                    heapq.heappush(queue, (minutes + w, b))
    return best


def test_link_criticality(spark):
    rng = random.Random(4)
    stations = [f"{i:04d}" for i in range(14)]
    line = [(a, b, rng.randint(1, 6)) for a, b in zip(stations, stations[1:9])]  # a branch without a way round
    line += [(stations[0], stations[9], 2), *((a, b, 3) for a, b in zip(stations[9:12], stations[10:13])), (stations[12], stations[4], 2), (stations[1], stations[7], 50)]
    line += [(b, a, w) for a, b, w in line]
    transfers = [(stations[2], stations[10], 3), (stations[10], stations[2], 3)]
    edges = line + transfers
    trips = [(rng.choice(stations), rng.choice(stations)) for _ in range(400)]  # some end at station 13, which has no edge
    expected = set()
    for a, b in {tuple(sorted(e[:2])) for e in line}:
        closed = [e for e in edges if {e[0], e[1]} != {a, b}]
        delayed = minutes = cut = 0
        for start, end in trips:
            before, after = dijkstra(edges, start).get(end), dijkstra(closed, start).get(end)
            if before is not None and after is None:
                cut += 1
            elif before is not None and after > before:
                delayed, minutes = delayed + 1, minutes + after - before
        expected.add((a, b, delayed, minutes, cut))
    schema = "a string, b string, w long"
    found = link_criticality(
        spark.createDataFrame(trips, "from_station string, to_station string"),
        spark.createDataFrame(line, schema), spark.createDataFrame(edges, schema),
    )
    assert {tuple(r) for r in found.collect()} == expected
    assert any(e[2:] == (0, 0, 0) for e in expected) and any(e[4] for e in expected) and any(e[2] for e in expected)


def journeys(spark, noise):
    """Trips on two lines that cross at C; every fifth passenger lingers for hours."""
    minutes = {("A", "B"): 4, ("B", "C"): 2, ("C", "D"): 5, ("E", "C"): 3, ("C", "F"): 6, ("F", "G"): 1}
    lines = [["A", "B", "C", "D"], ["E", "C", "F", "G"]]
    rng, rows = random.Random(2), []
    for n in range(6000):
        one, two = rng.sample([0, 1], 2)
        start, end = rng.randrange(4), rng.randrange(4)
        if rng.random() < 0.5:
            path = [(one, s) for s in lines[one][min(start, end) : max(start, end) + 1]]
        else:
            here, there = lines[one].index("C"), lines[two].index("C")
            a = lines[one][start : here + 1] if start <= here else lines[one][here : start + 1][::-1]
            b = lines[two][there : end + 1] if end >= there else lines[two][end : there + 1][::-1]
            path = [(one, s) for s in a] + [(two, s) for s in b]
        if len(path) < 2:
            continue
        ride = 7.0
        steps = [(path[0][1], True)]
        for (line, a), (other, b) in zip(path, path[1:]):
            ride += 3 if line != other else minutes.get((a, b)) or minutes[(b, a)]
            steps.append((b, line != other))
        ride += noise * rng.gauss(0, 1) + (noise and n % 5 == 0) * rng.uniform(60, 300)
        enter = datetime.datetime(2026, 3, 5, 8)
        ends = [f"{path[i][0]}{path[i][1]}" for i in (0, -1)]
        rows.append((*ends, enter, enter + datetime.timedelta(seconds=round(60 * ride)), steps))
    schema = "origin_label string, destination_label string, enter_ts timestamp_ntz, exit_ts timestamp_ntz, steps array<struct<bare:string,is_head:boolean>>"
    return minutes, spark.createDataFrame(rows, schema)


def test_known_link_minutes_are_recovered(spark):
    for noise, tolerance in ((0, 0.02), (1.0, 0.3)):
        minutes, trips = journeys(spark, noise)
        rows = estimate_link_minutes(trips).collect()
        assert {(r.from_name, r.to_name) for r in rows} == {tuple(sorted(k)) for k in minutes}
        for r in rows:
            known = minutes.get((r.from_name, r.to_name)) or minutes[(r.to_name, r.from_name)]
            assert abs(r.minutes - known) < tolerance and r.trips > 0
            assert abs(r.change_minutes - 3) < tolerance and abs(r.trip_minutes - 7) < 2 * tolerance
    assert estimate_link_minutes(trips.limit(0)).count() == 0


def test_paths_are_found_without_sorting_trips(spark):
    _, trips = journeys(spark, 0)
    paths = travelled_paths(trips)
    assert paths.count() == trips.select("origin_label", "destination_label").distinct().count()
    assert "Sort" not in paths._jdf.queryExecution().executedPlan().toString()


def test_no_time_below_zero():
    rows = np.array([[1.0, 0], [1, 1], [1, 1]])
    found = non_negative_least_squares(rows.T @ rows, rows.T @ np.array([5.0, 3, 4]), np.ones(2))
    assert np.allclose(found, [4, 0])
