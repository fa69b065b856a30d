"""Per-entity ordered logic that survives hot keys.

Trip pairing, bus run matching and taxi segmentation all walk each entity's
rows in order (a card, a vehicle, a taxi). A plain window partitioned by the
entity puts every row of one entity in one task, and the feeds have such
entities: a test card, a placeholder taxi id shared by unregistered devices.

``split_run`` runs ordinary and hot entities as two plans. Ordinary entities
are a chain of plain windows over one shuffle and one sort. The rows of hot
entities are range-partitioned by entity and the caller's own order, so chunks
hold about equally many rows however they lie in time. Each row gets its place
in that order once; all later passes follow the place, so rows that tie keep
one order throughout. ``carry`` stitches the chunks together: each chunk is
summarised (its last row, its sums, its last non-NULL value), the summaries are
scanned per entity in chunk order, and the carried state is joined back.

Each stage of the hot plan is checkpointed into the cluster's checkpoint
folder, because its rows feed both the summaries and the join that stitches
them back; this also cuts the lineage of long hot plans, so a lost executor does
not replay every stage. The summaries are broadcast: there is one per chunk and
entity, so they stay few.

The split never changes results: it only decides which rows share a task.
Hot keys are detected on a random sample of the key columns because a miss
merely costs time; the results are exact either way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.operators.sizing import broadcast_if_small

#: On rows of hot entities: the entity's number, the chunk and the row's place.
ENTITY, CHUNK, PLACE = "_entity", "_chunk", "_place"
HOT_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class HotKeyPolicy:
    """When an entity counts as hot and how finely it is cut.

    An entity is hot when it has more than two chunks' worth of rows, as
    estimated from a sample; its share of all rows doesn't matter. Chunks hold
    about ``target_rows`` rows each. Every window keeps a chunk, or an entity that
    is not hot, in one task's memory, and a walk has several windows in a row: at
    400 bytes a row, 250,000 rows take about 100 MB.
    """

    sample_fraction: float = 0.02
    target_rows: int = 250_000
    seed: int = 17


DEFAULT_POLICY = HotKeyPolicy()


def _count_rows(df: DataFrame, keys: Sequence[str], policy: HotKeyPolicy) -> DataFrame:
    """Estimated ``_rows`` of each hot entity, whose keys are in ``_key``, and of
    all of ``df``, where ``_key`` is NULL."""
    key = F.struct(*[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)])
    sample = df.select(key.alias("_key")).sample(fraction=policy.sample_fraction, seed=policy.seed)
    counts = sample.rollup("_key").agg((F.count("*") / policy.sample_fraction).alias("_rows"))
    found = counts.where(F.col("_key").isNull() | (F.col("_rows") > 2 * policy.target_rows))
    return found.withColumn(ENTITY, F.monotonically_increasing_id()).checkpoint()


def find_hot_keys(df: DataFrame, keys: Sequence[str], policy: HotKeyPolicy = DEFAULT_POLICY) -> DataFrame:
    """The hot entities: their keys as ``_key_0``, ``_key_1`` ..., a number for
    each and its estimated ``_rows``. NULL is a key like any other."""
    return _hot_keys(_count_rows(df, keys, policy))


def _hot_keys(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("_key").isNotNull()).select("_key.*", "_rows", ENTITY)


def spread(
    df: DataFrame, keys: Sequence[str], rows: float, policy: HotKeyPolicy = DEFAULT_POLICY
) -> DataFrame:
    """``df`` by ``keys`` in tasks of about ``target_rows`` rows. Left to itself,
    Spark merges small partitions until there is one for each core, so a task's
    rows, and the memory it sorts them in, would grow with the table."""
    tasks = math.ceil(rows / policy.target_rows)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return df.repartition(tasks, *keys)


def split_run(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    walk,
    policy: HotKeyPolicy | None = DEFAULT_POLICY,
    prepare=lambda rows: rows,
) -> DataFrame:
    """Run ``walk(rows, chunked)`` separately over ordinary entities
    (``chunked=0``: plain windows) and hot ones (``chunked``: how many chunks
    they fill in ``order``, stitched by ``carry``), and union the results.

    ``prepare`` makes the rows to walk of those in ``df`` and leaves ``keys`` as
    they are. A raw feed is then sampled and split unparsed, and parsed once."""
    if policy is None:
        return walk(prepare(df), 0)
    counts = _count_rows(df, keys, policy)
    hot = _hot_keys(counts)
    total = counts.where(F.col("_key").isNull()).agg(F.sum("_rows")).first()[0] or 0
    estimated = hot.agg(F.sum("_rows")).first()[0]
    if not estimated:
        return walk(spread(prepare(df), keys, total, policy), 0)
    hot = broadcast_if_small(hot.drop("_rows"), HOT_BROADCAST_ROWS)

    def same(rows):
        return reduce(and_, (rows[k].eqNullSafe(hot[f"_key_{i}"]) for i, k in enumerate(keys)))

    chunks = max(2, round(estimated / policy.target_rows))
    # range partitioning reads its rows twice: store them, or all of ``df`` is read twice
    found = prepare(df.join(hot, same(df), "left_semi"))
    found = found.join(hot, same(found)).drop(*(f"_key_{i}" for i in range(len(keys)))).checkpoint()
    busy = (
        found.repartitionByRange(chunks, ENTITY, *order)
        .sortWithinPartitions(ENTITY, *order)
        .withColumn(CHUNK, F.spark_partition_id())
        .withColumn(PLACE, F.monotonically_increasing_id())
        .checkpoint()
    )
    walked = walk(busy, chunks).drop(ENTITY, CHUNK, PLACE)
    ordinary = spread(prepare(df.join(hot, same(df), "left_anti")), keys, total - estimated, policy)
    return walk(ordinary, 0).unionByName(walked)


# ------------------------------------------------------------------ carries


@dataclass(frozen=True)
class Prev:
    """Value of ``expr`` at the entity's previous row (NULL at its first)."""

    name: str
    expr: Column


@dataclass(frozen=True)
class IsFirst:
    """True at the entity's first row."""

    name: str


@dataclass(frozen=True)
class HasNext:
    """True unless this is the entity's last row."""

    name: str


@dataclass(frozen=True)
class RunningSum:
    """Sum of ``expr`` over the entity's rows up to this one (``inclusive``)
    or strictly before it; 0 when there is none."""

    name: str
    expr: Column
    inclusive: bool = True


@dataclass(frozen=True)
class LastSeen:
    """Last non-NULL ``expr`` over the entity's rows up to this one
    (``inclusive``) or strictly before it."""

    name: str
    expr: Column
    inclusive: bool = True


@dataclass(frozen=True)
class FirstValue:
    """Value of ``expr`` at the entity's first row."""

    name: str
    expr: Column


def carry(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], specs, chunked: int = 0
) -> DataFrame:
    """Evaluate sequential ``specs`` per entity in ``order``.

    With ``chunked=0`` the specs are plain window functions over each entity.
    Otherwise the rows come from the hot side of ``split_run``, in that many chunks: the specs are evaluated per chunk in the order of the rows'
    places, each chunk is summarised, the summaries are scanned per entity in
    chunk order, and the carried state is joined back. ``order`` must be a total
    order of an entity's rows up to identical rows.
    """
    if chunked:
        # one task for each chunk, however many there are
        df = df.repartitionById(chunked, F.col(CHUNK))
        local = Window.partitionBy(ENTITY, CHUNK).orderBy(PLACE)
    else:
        local = Window.partitionBy(*keys).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    by_chunk = Window.partitionBy(ENTITY).orderBy(CHUNK)
    chunks_before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    rank = F.col(PLACE)

    # added together, so that they share one window and its copy of the rows
    running = {"_first_in_chunk": F.lag(F.lit(1)).over(local).isNull()}
    summary_aggs, carried, plain, stitched = [], [], {}, {}
    for i, s in enumerate(specs):
        loc, summ, car = f"_l{i}", f"_s{i}", f"_c{i}"
        lc, cc = F.col(loc), F.col(car)
        if isinstance(s, Prev):
            running[loc] = F.lag(s.expr).over(local)
            summary_aggs.append(F.max_by(s.expr, rank).alias(summ))
            carried.append(F.lag(summ).over(by_chunk).alias(car))
            plain[s.name] = lc
            stitched[s.name] = F.when(F.col("_first_in_chunk"), cc).otherwise(lc)
        elif isinstance(s, IsFirst):
            summary_aggs.append(F.min(F.lit(1)).alias(summ))
            carried.append(F.lag(summ).over(by_chunk).alias(car))
            plain[s.name] = F.col("_first_in_chunk")
            stitched[s.name] = F.col("_first_in_chunk") & cc.isNull()
        elif isinstance(s, HasNext):
            running[loc] = F.lead(F.lit(1)).over(local).isNotNull()
            summary_aggs.append(F.min(F.lit(1)).alias(summ))
            carried.append(F.lead(summ).over(by_chunk).alias(car))
            plain[s.name] = lc
            stitched[s.name] = lc | cc.isNotNull()
        elif isinstance(s, RunningSum):
            frame = upto if s.inclusive else before
            running[loc] = F.coalesce(F.sum(s.expr).over(frame), F.lit(0))
            summary_aggs.append(F.coalesce(F.sum(s.expr), F.lit(0)).alias(summ))
            carried.append(F.sum(summ).over(chunks_before).alias(car))
            plain[s.name] = lc
            stitched[s.name] = lc + F.coalesce(cc, F.lit(0))
        elif isinstance(s, LastSeen):
            frame = upto if s.inclusive else before
            running[loc] = F.last(s.expr, ignorenulls=True).over(frame)
            summary_aggs.append(F.max_by(s.expr, F.when(s.expr.isNotNull(), rank)).alias(summ))
            carried.append(F.last(summ, ignorenulls=True).over(chunks_before).alias(car))
            plain[s.name] = lc
            stitched[s.name] = F.coalesce(lc, cc)
        elif isinstance(s, FirstValue):
            running[loc] = F.first(s.expr).over(upto)
            summary_aggs.append(F.min_by(s.expr, rank).alias(summ))
            carried.append(F.first(summ).over(by_chunk).alias(car))
            plain[s.name] = lc
            stitched[s.name] = cc
        else:
            raise TypeError(f"unknown carry spec {s!r}")

    out = df.withColumns(running)
    temp = ["_first_in_chunk"] + [f"_l{i}" for i in range(len(specs))]
    if not chunked:
        return out.withColumns(plain).drop(*[c for c in temp if c in out.columns])

    # The rows feed both the join and their chunk summaries: store them once
    # so the stage (and every stage before it) is not computed twice.
    out = out.checkpoint()
    summary = out.groupBy(ENTITY, CHUNK).agg(*summary_aggs).select(ENTITY, CHUNK, *carried)
    joined = out.join(F.broadcast(summary), [ENTITY, CHUNK], "left")
    joined = joined.withColumns(stitched)
    temp += [f"_c{i}" for i in range(len(specs))]
    return joined.drop(*[c for c in temp if c in joined.columns])
