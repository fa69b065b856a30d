"""Checks and derived tables over the metro network itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.functions.stations import code_line
from urbanflow.plans.metro import MetroNetwork

TRANSFER_MINUTES = 3
RING = ("0401", "0426")


def validate_metro_paths(spark, data_dir) -> DataFrame:
    """Stored paths that break the network, with the first broken rule, plus
    every ordered pair of distinct station labels that has no path."""
    net = MetroNetwork(spark, data_dir)
    st = F.broadcast(net.stations.select("station_id", "line", F.col("name").alias("bare"), "label"))
    steps = net.paths.select("origin", "destination", F.posexplode_outer("path").alias("pos", "station_id"))
    steps = steps.join(st, "station_id", "left")
    w = Window.partitionBy("origin", "destination").orderBy("pos")
    steps = steps.withColumn("p_line", F.lag("line").over(w)).withColumn("p_bare", F.lag("bare").over(w))
    links = F.broadcast(net.links.select(F.col("from_name").alias("p_bare"), F.col("to_name").alias("bare"), "minutes"))
    steps = steps.join(links, ["p_bare", "bare"], "left")
    checked = steps.groupBy("origin", "destination").agg(
        F.max((F.col("station_id").isNotNull() & F.col("line").isNull()).cast("int")).alias("unknown"),
        F.min_by("label", "pos").alias("first_label"),
        F.max_by("label", "pos").alias("last_label"),
        F.max((F.col("p_line").isNotNull() & (F.col("p_line") == F.col("line")) & F.col("minutes").isNull()).cast("int")).alias("no_link"),
        F.max((F.col("p_line").isNotNull() & (F.col("p_line") != F.col("line")) & (F.col("p_bare") != F.col("bare"))).cast("int")).alias("bad_transfer"),
    )
    reason = (
        F.when(F.col("unknown") == 1, F.lit("unknown_station"))
        .when(~F.coalesce(F.col("first_label") == F.col("origin"), F.lit(False)), F.lit("wrong_origin"))
        .when(~F.coalesce(F.col("last_label") == F.col("destination"), F.lit(False)), F.lit("wrong_destination"))
        .when(F.col("no_link") == 1, F.lit("no_link"))
        .when(F.col("bad_transfer") == 1, F.lit("bad_transfer"))
    )
    bad = checked.select("origin", "destination", reason.alias("reason")).where(F.col("reason").isNotNull())
    # every ordered pair of distinct labels: the label list is one row (the
    # network's size), expanded twice
    labels = net.stations.agg(F.sort_array(F.collect_set("label")).alias("labels"))
    pairs = labels.select(F.explode("labels").alias("origin"), "labels").select(
        "origin", F.explode("labels").alias("destination")
    ).where(F.col("origin") != F.col("destination"))
    missing = pairs.join(net.paths.select("origin", "destination"), ["origin", "destination"], "left_anti")
    return bad.unionByName(missing.withColumn("reason", F.lit("missing")))


def line_edges(net: MetroNetwork, ring=RING) -> DataFrame:
    """Directed edges between consecutive codes on one line (and the ring's
    ends), with the link minutes of their bare names."""
    st = net.stations.select("station_id", "line", F.col("name").alias("bare"), F.substring("station_id", 3, 2).cast("int").alias("pos"))
    a = st.toDF("a", "line", "a_bare", "p")
    b = st.toDF("b", "line", "b_bare", "q")
    ends = F.array(*map(F.lit, ring))
    neighbours = (F.abs(F.col("p") - F.col("q")) == 1) | (F.array_contains(ends, F.col("a")) & F.array_contains(ends, F.col("b")))
    same_line = a.join(F.broadcast(b), "line").where((F.col("a") != F.col("b")) & neighbours)
    lk = F.broadcast(net.links.select(F.col("from_name").alias("a_bare"), F.col("to_name").alias("b_bare"), "minutes"))
    return same_line.join(lk, ["a_bare", "b_bare"]).select("a", "b", F.col("minutes").cast("long").alias("w"))


def network_edges(net: MetroNetwork, transfer_minutes: int = TRANSFER_MINUTES, ring=RING) -> DataFrame:
    """Line edges, and transfers between stations of one bare name on
    different lines."""
    a = net.stations.select(F.col("station_id").alias("a"), F.col("line").alias("a_line"), "name")
    b = net.stations.select(F.col("station_id").alias("b"), F.col("line").alias("b_line"), "name")
    transfers = a.join(F.broadcast(b), "name").where(F.col("a_line") != F.col("b_line")).select(
        "a", "b", F.lit(transfer_minutes).cast("long").alias("w")
    )
    return line_edges(net, ring).unionByName(transfers).groupBy("a", "b").agg(F.min("w").alias("w"))


def metro_shortest_paths(spark, data_dir) -> DataFrame:
    """Least minutes between every ordered pair of distinct connected
    stations, by repeated min-plus squaring of the distance table (each round
    doubles the number of hops covered), next to the weight of the stored
    path of their labels."""
    net = MetroNetwork(spark, data_dir)
    edges = network_edges(net).persist()
    dist = edges.select(F.col("a").alias("o"), F.col("b").alias("d"), "w")
    while True:
        left = dist.alias("x")
        right = dist.select(F.col("o").alias("m"), F.col("d").alias("d2"), F.col("w").alias("w2"))
        longer = left.join(right, F.col("x.d") == F.col("m")).select(
            F.col("x.o").alias("o"), F.col("d2").alias("d"), (F.col("x.w") + F.col("w2")).alias("w")
        )
        nxt = dist.unionByName(longer).where(F.col("o") != F.col("d")).groupBy("o", "d").agg(F.min("w").alias("w"))
        nxt = nxt.checkpoint(eager=True) if spark.sparkContext._jsc.sc().getCheckpointDir().isDefined() else nxt.persist()
        changed = nxt.join(dist.withColumnRenamed("w", "w0"), ["o", "d"], "left").where(
            F.col("w0").isNull() | (F.col("w") < F.col("w0"))
        ).limit(1).count()
        dist = nxt
        if changed == 0:
            break
    # stored path weight: sum of the edge weights along it, NULL if a step has none
    st = net.stations.select("station_id", "label")
    hops = net.paths.select(
        "origin", "destination", F.posexplode("path").alias("i", "a")
    ).withColumn("b", F.lead("a").over(Window.partitionBy("origin", "destination").orderBy("i")))
    hop_w = hops.where(F.col("b").isNotNull()).join(F.broadcast(edges), ["a", "b"], "left")
    stored = hop_w.groupBy("origin", "destination").agg(
        F.sum("w").alias("w"), F.max(F.col("w").isNull().cast("int")).alias("gap")
    ).select("origin", "destination", F.when(F.col("gap") == 0, F.col("w")).alias("stored_minutes"))
    o = F.broadcast(st.select(F.col("station_id").alias("o"), F.col("label").alias("origin")))
    d = F.broadcast(st.select(F.col("station_id").alias("d"), F.col("label").alias("destination")))
    out = dist.join(o, "o").join(d, "d").join(stored, ["origin", "destination"], "left")
    return out.select(
        F.col("o").alias("origin_id"), F.col("d").alias("destination_id"),
        F.col("w").alias("minutes"), F.col("stored_minutes").cast("long").alias("stored_minutes"),
    )
