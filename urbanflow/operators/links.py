"""Metro links: what closing one would cost passengers, and how long trains take
between two stations as passengers' own journeys show it.

Both work on trips counted per pair of ends or per path, so their cost after one
aggregation follows the network, not the traffic.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.functions.timefmt import seconds_between
from urbanflow.operators.sizing import broadcast_if_small

#: More stations than any metro has; least minutes between all pairs are held in memory.
MOST_STATIONS = 5_000
PAIR_BROADCAST_ROWS = 1_000_000
NEVER = np.iinfo(np.int64).max // 4

FIT_ROUNDS = 5
#: Journeys this many minutes off the fit count half as much as exact ones.
USUAL_MISS = 3.0


def relax(minutes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Lowers a table of minutes (start, station) until no edge (from, to,
    minutes) leads anywhere sooner. Entries may be too high, never too low."""
    edges = edges[np.argsort(edges[:, 1], kind="stable")]
    ends, first = np.unique(edges[:, 1], return_index=True)
    while len(edges) and len(minutes):
        sooner = np.minimum.reduceat(minutes[:, edges[:, 0]] + edges[:, 2], first, axis=1)
        if not (sooner < minutes[:, ends]).any():
            break
        minutes[:, ends] = np.minimum(minutes[:, ends], sooner)
    return minutes


def link_criticality(trips: DataFrame, line_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """For each line edge, closed both ways: trips that take longer, by how many
    minutes in all, and trips that are cut off.

    ``trips`` has ``from_station`` and ``to_station``; only these matter, as
    passengers take the quickest route. ``edges`` are all directed edges of the
    open network (``a``, ``b``, ``w``), ``line_edges`` those that may close. A
    closure is worked out only for pairs whose quickest route may use the edge.
    """
    network = edges.limit(MOST_STATIONS * 20 + 1).toPandas()
    names = np.unique(network[["a", "b"]].to_numpy().astype(str))
    if len(names) > MOST_STATIONS:
        raise ValueError(f"the network has more than {MOST_STATIONS} stations")
    number = {name: i for i, name in enumerate(names)}
    table = np.column_stack([network.a.map(number), network.b.map(number), network.w]).astype(np.int64).reshape(-1, 3)
    closable = line_edges.select(
        F.least("a", "b").alias("from_id"), F.greatest("a", "b").alias("to_id")
    ).distinct()

    def close(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = np.full((len(names), len(names)), NEVER)
        np.fill_diagonal(start, 0)
        open_minutes = relax(start, table)
        for frame in frames:
            for from_id, to_id in zip(frame.from_id, frame.to_id):
                a, b = number[from_id], number[to_id]
                closed = ((table[:, 0] == a) & (table[:, 1] == b)) | ((table[:, 0] == b) & (table[:, 1] == a))
                affected = np.zeros_like(open_minutes, bool)
                for x, y, w in table[closed]:
                    affected |= open_minutes[:, [x]] + w + open_minutes[[y]] == open_minutes
                affected &= open_minutes < NEVER
                starts = np.flatnonzero(affected.any(axis=1))
                minutes = relax(np.where(affected, NEVER, open_minutes)[starts], table[~closed])
                row, end = np.nonzero(affected[starts] & (minutes > open_minutes[starts]))
                later = minutes[row, end]
                more = pd.Series(later - open_minutes[starts[row], end], dtype="Int64")
                yield pd.DataFrame(
                    {"from_id": from_id, "to_id": to_id, "from_station": names[starts[row]], "to_station": names[end],
                     "more": more.mask(later >= NEVER)}
                )

    spread = closable.repartition(edges.sparkSession.sparkContext.defaultParallelism, "from_id", "to_id")
    rises = spread.mapInPandas(close, "from_id string, to_id string, from_station string, to_station string, more long")
    pairs = trips.groupBy("from_station", "to_station").agg(F.count("*").alias("n"))
    hit = rises.join(broadcast_if_small(pairs, PAIR_BROADCAST_ROWS), ["from_station", "to_station"])
    costs = hit.groupBy("from_id", "to_id").agg(
        F.sum(F.when(F.col("more").isNotNull(), F.col("n")).otherwise(0)).alias("delayed_trips"),
        F.sum(F.coalesce(F.col("more") * F.col("n"), F.lit(0))).alias("extra_minutes"),
        F.sum(F.when(F.col("more").isNull(), F.col("n")).otherwise(0)).alias("cut_trips"),
    )
    return closable.join(costs, ["from_id", "to_id"], "left").fillna(0)


def non_negative_least_squares(gram: np.ndarray, target: np.ndarray, start: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises x'Gx - 2 t'x, by descent along one entry at a time."""
    x = start.copy()
    for _ in range(20_000):
        moved = 0.0
        for i in range(len(x)):
            new = max(0.0, x[i] + (target[i] - gram[i] @ x) / gram[i, i])
            moved, x[i] = max(moved, abs(new - x[i])), new
        if moved < 1e-7:
            break
    return x


def travelled_paths(trips: DataFrame) -> DataFrame:
    """``steps`` once for each pair of ends, which determine them. Repeats are
    dropped by hash: to take the first of each pair would sort all trips with
    their long steps."""
    return trips.select("origin_label", "destination_label", "steps").distinct()


def estimate_link_minutes(trips: DataFrame, rounds: int = FIT_ROUNDS, usual_miss: float = USUAL_MISS) -> DataFrame:
    """Run minutes between neighbouring stations, from journeys along known paths.

    ``trips`` has ``enter_ts``, ``exit_ts`` and ``steps`` (of a path plan), and
    ``origin_label`` and ``destination_label``, which determine the steps. A
    journey is taken as the sum of its links' minutes, a time for each change of
    line and a time for each trip (gates and waiting). Least squares finds the
    times that fit best, none below zero. Each further round gives journeys
    that missed the last fit by far less weight, so that people who linger or
    share a card do not shift it.

    Returns ``from_name`` < ``to_name``, the ``minutes`` and the number of
    ``trips`` over the link; the time for a change of line and the time for a
    trip are repeated in ``change_minutes`` and ``trip_minutes``. Links that
    always occur together are told apart only by their sum.
    """
    ends = ["origin_label", "destination_label"]
    minutes = (seconds_between(F.col("enter_ts"), F.col("exit_ts")) / 60).alias("minutes")
    journeys = trips.select(*ends, minutes).groupBy(*ends, "minutes").agg(F.count("*").alias("n")).checkpoint()

    def link(i):
        here, before = F.get("steps", i)["bare"], F.get("steps", i - 1)["bare"]
        name = F.concat_ws("\t", F.least(here, before), F.greatest(here, before))
        return F.when(F.get("steps", i)["is_head"], "change").otherwise(name)

    parts = F.transform(F.sequence(F.lit(1), F.size("steps") - 1), link)
    paths = travelled_paths(trips).select(
        *ends, F.concat(F.array(F.lit("trip")), parts).alias("parts")
    )
    # each part once with how often it occurs, as one path may change lines twice
    paths = paths.select(*ends, F.explode("parts").alias("part")).groupBy(*ends, "part").agg(
        F.count("*").cast("double").alias("times")
    ).checkpoint()

    weight, fitted, names = F.lit(1.0), None, []
    for _ in range(rounds):
        if fitted is None:
            weighed = journeys.withColumn("weight", F.col("n") * weight)
        else:
            known = trips.sparkSession.createDataFrame(
                pd.DataFrame({"part": names, "value": fitted}), "part string, value double"
            )
            expected = paths.join(F.broadcast(known), "part").groupBy(*ends).agg(F.sum(F.col("times") * F.col("value")).alias("expected"))
            miss = (F.col("minutes") - F.col("expected")) / usual_miss
            weighed = journeys.join(expected, ends).withColumn("weight", F.col("n") / (1 + miss * miss) ** 2)
        sums = weighed.groupBy(*ends).agg(
            F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("minutes")).alias("total")
        )
        rows = paths.join(sums, ends).groupBy(*ends).agg(
            F.first("weight").alias("weight"), F.first("total").alias("total"), F.collect_list(F.struct("part", "times")).alias("parts")
        )
        one = rows.select("weight", "total", "parts", F.inline("parts"))
        two = one.select(
            "part", F.lit(None).alias("other"), (F.col("times") * F.col("total")).alias("value")
        ).unionByName(
            one.select(F.col("part").alias("first"), F.col("times").alias("first_times"), "weight", F.inline("parts")).select(
                "part", F.col("first").alias("other"), (F.col("times") * F.col("first_times") * F.col("weight")).alias("value")
            )
        )
        equations = two.groupBy("part", "other").agg(F.sum("value").alias("value")).toPandas()
        names = sorted(equations.part.unique())
        place = {name: i for i, name in enumerate(names)}
        right = equations.other.isna()
        gram, target = np.zeros((len(names), len(names))), np.zeros(len(names))
        target[equations.part[right].map(place)] = equations.value[right]
        gram[equations.part[~right].map(place), equations.other[~right].map(place)] = equations.value[~right]
        fitted = non_negative_least_squares(gram, target, np.full(len(names), 2.0) if fitted is None else fitted)

    values = dict(zip(names, map(float, fitted if names else [])))
    counts = journeys.groupBy(*ends).agg(F.sum("n").alias("n"))
    travelled = paths.join(counts, ends).where(~F.col("part").isin("trip", "change")).groupBy("part").agg(F.sum("n").alias("trips"))
    known = trips.sparkSession.createDataFrame([(k, v) for k, v in values.items()], "part string, minutes double")
    pair = F.split("part", "\t")
    return travelled.join(F.broadcast(known), "part").select(
        pair[0].alias("from_name"), pair[1].alias("to_name"), "minutes", "trips",
        F.lit(values.get("change")).cast("double").alias("change_minutes"),
        F.lit(values.get("trip")).cast("double").alias("trip_minutes"),
    )
