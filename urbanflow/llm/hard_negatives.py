"""Mines hard negatives: vectors of another label that are nearly as close to an
anchor as its own positives are.

Inner products are exact and come from tables. Eight dimensions form a group;
for each group an anchor's table holds the sum of every subset of its eight
entries. A candidate is stored as bit planes: one byte for each group and binary
digit of its entries. Looking these bytes up, plane by plane from the sign
downwards, doubling and adding, gives the whole product without multiplying.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.llm.ordering import range_count

#: Candidates that one task holds in memory while anchors pass by.
BLOCK_ROWS = 200_000
#: Candidates and anchors whose products are in memory at once.
SLICE, ANCHORS = 1024, 256
#: Products of longer entries might not fit into 64 bits.
MOST_BITS = 26


def pack_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement digits, least first: an array (row, plane, group) of
    bytes. The number of dimensions must be a multiple of eight."""
    digits = (vectors[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(digits.astype("u1").reshape(len(vectors), planes, -1, 8), axis=3, bitorder="little")[..., 0]


def unpack_planes(codes: np.ndarray) -> np.ndarray:
    """The vectors of ``pack_planes``."""
    digits = np.unpackbits(codes, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(codes.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("rpd,p->rd", digits, weights)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """For every group of eight dimensions, the sums of all subsets of each
    anchor's entries: an array (group, subset, anchor)."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    tables = np.zeros((len(groups), 256, len(anchors)), kind)
    for i in range(8):
        tables[:, 1 << i : 2 << i] = tables[:, : 1 << i] + groups[:, i, None]
    return tables


def products(tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) and the tables' anchors (columns)."""
    total = np.zeros((len(codes), tables.shape[2]), tables.dtype)
    found = np.empty_like(total)
    for plane in reversed(range(codes.shape[1])):
        total <<= 1
        for group in range(codes.shape[2]):
            np.take(tables[group], codes[:, plane, group], axis=0, out=found, mode="clip")
            total += found
        if plane == codes.shape[1] - 1:
            np.negative(total, out=total)
    return total


def _first(rows: list[np.ndarray], keep: int) -> list[np.ndarray]:
    """Of parallel arrays (group, score, id, ...) the ``keep`` best rows of each
    group: highest score first, then least id."""
    group, score, ids = rows[:3]
    order = np.lexsort((ids, -score, group))
    group = group[order]
    place = np.arange(len(group)) - np.searchsorted(group, group)
    return [values[order][place < keep] for values in rows]


def mine_hard_negatives(
    vectors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives.

    ``vectors`` has ``vec_id``, ``label``, ``vector`` (array of long) and
    ``is_anchor``. An anchor's positives are the ``positives`` other rows of its
    label with the highest inner product. A negative has another label and at
    least ``least_percent`` of the positive's product, but no more than all of
    it. Ties go to the smaller ``vec_id``.

    Rows with a null id, label or vector take no part, nor do vectors with an
    entry of 2**26 or more. Shorter vectors count as filled up with zeros. Of
    rows that repeat an id, the one with the smallest label and packed vector
    counts. Anchors without positives, and positives without negatives, give no
    rows.
    """
    length = F.array_max(F.transform("vector", F.abs))
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
        & (F.coalesce(length, F.lit(0)) < 1 << MOST_BITS)
    ).select("vec_id", "label", "vector", F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"))
    size = usable.agg(F.count("*").alias("rows"), F.max(length).alias("longest"), F.max(F.size("vector")).alias("dims")).first()
    longest, dims = size.longest or 0, -(-max(size.dims or 0, 1) // 8) * 8
    planes = int(longest).bit_length() + 1
    kind = np.int32 if dims * max(longest, 1) ** 2 < 1 << 30 else np.int64
    blocks = max(range_count(vectors), -(-size.rows // BLOCK_ROWS))

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        if column.empty:
            return pd.Series(dtype=object)
        return pd.Series([codes.tobytes() for codes in pack_planes(np.stack(column), planes)])

    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector")))
    rows = (
        usable.select("vec_id", "is_anchor", F.struct("label", packed(filled).alias("codes")).alias("row"))
        .groupBy("vec_id")
        .agg(F.max("is_anchor").alias("is_anchor"), F.min("row").alias("row"))
        .select("vec_id", "is_anchor", "row.*")
        .checkpoint()
    )

    def codes_of(frame: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(frame.codes), "u1").reshape(len(frame), planes, dims // 8)

    def against_all(anchors: DataFrame, search, schema: str) -> DataFrame:
        """Runs ``search(block, its codes, anchors)`` for every block of
        candidates and all anchors. A task holds one block at a time; anchors
        follow it in the task's order of rows and are never gathered."""
        extra = [c for c in anchors.columns if c not in rows.columns]
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        candidates = rows.select(own.alias("block"), F.lit(False).alias("asks"), "vec_id", "label", "codes")
        asking = anchors.select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"),
            "vec_id", "label", "codes", *extra,
        )

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            held, parts, block, codes = None, [], None, None
            for frame in frames:
                for (number, asks), part in frame.groupby(["block", "asks"], sort=True):
                    if number != held:
                        held, parts, block = number, [], None
                    if not asks:
                        parts.append(part[["vec_id", "label", "codes"]])
                        continue
                    if block is None and parts:
                        block = pd.concat(parts, ignore_index=True)
                        codes, parts = codes_of(block), []
                        block = block.drop(columns="codes")
                    for at in range(0, len(part) if block is not None else 0, ANCHORS):
                        yield from search(block, codes, part.iloc[at : at + ANCHORS])

        together = candidates.unionByName(asking, allowMissingColumns=True).repartitionById(blocks, F.col("block"))
        return together.sortWithinPartitions("block", "asks", "vec_id").mapInPandas(run, schema)

    def closest(block: pd.DataFrame, codes: np.ndarray, anchors: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids, labels = block.vec_id.to_numpy(), block.label.to_numpy()
        for label, same in anchors.groupby("label"):
            tables, own = subset_sums(unpack_planes(codes_of(same)), kind), same.vec_id.to_numpy()
            members, best = np.flatnonzero(labels == label), []
            for at in range(0, len(members), SLICE):
                part = members[at : at + SLICE]
                scores = products(tables, codes[part])
                # one more than asked for, as the anchor itself may be among them
                bound = np.partition(scores, -positives - 1, axis=0)[-positives - 1] if len(part) > positives else scores.min(axis=0)
                row, column = np.nonzero(scores >= bound)
                other = ids[part[row]] != own[column]
                row, column = row[other], column[other]
                best.append(_first([column, scores[row, column].astype(np.int64), ids[part[row]]], positives))
            if best:
                column, score, found = _first([np.concatenate(x) for x in zip(*best)], positives)
                yield pd.DataFrame({"anchor_id": own[column], "positive_id": found, "positive_score": score})

    def nearly_as_close(block: pd.DataFrame, codes: np.ndarray, anchors: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids, labels = block.vec_id.to_numpy(), block.label.to_numpy()
        tables, own = subset_sums(unpack_planes(codes_of(anchors)), kind), anchors.label.to_numpy()
        n = anchors.positive_scores.str.len().to_numpy()
        most = np.full((len(anchors), positives), -1, np.int64)
        most[np.arange(positives) < n[:, None]] = np.concatenate(anchors.positive_scores.to_numpy())
        # a positive with a product below 0 has no room for negatives: 0 to -1 is empty
        least = np.where(most < 0, 0, -(-least_percent * most // 100))
        lowest, highest = np.where(most < 0, np.iinfo(kind).max, least).min(axis=1), most.max(axis=1)
        best: list[list[list[np.ndarray]]] = [[] for _ in range(positives)]
        for at in range(0, len(block), SLICE):
            scores = products(tables, codes[at : at + SLICE])
            row, column = np.nonzero((scores >= lowest) & (scores <= highest))
            other = labels[at + row] != own[column]
            row, column = row[other], column[other]
            score, found = scores[row, column].astype(np.int64), ids[at + row]
            for i in range(positives):
                fits = (score >= least[column, i]) & (score <= most[column, i])
                best[i].append(_first([column[fits], score[fits], found[fits]], negatives))
        for i in range(positives):
            column, score, found = _first([np.concatenate(x) for x in zip(*best[i])], negatives)
            if len(column):
                positive = np.array([p[i] if i < len(p) else -1 for p in anchors.positive_ids], np.int64)
                yield pd.DataFrame(
                    {
                        "anchor_id": anchors.vec_id.to_numpy()[column], "positive_id": positive[column],
                        "negative_id": found, "positive_score": most[column, i], "negative_score": score,
                    }
                )

    def ranked(found: DataFrame, keys: list[str], score: str, candidate: str, keep: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), candidate)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    anchors = rows.where("is_anchor").select("vec_id", "label", "codes")
    near = against_all(anchors, closest, "anchor_id long, positive_id long, positive_score long")
    near = ranked(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near")
    )
    judged = anchors.join(near, anchors.vec_id == near.anchor_id).select(
        "vec_id", "label", "codes",
        F.col("near.positive_id").alias("positive_ids"), F.col("near.positive_score").alias("positive_scores"),
    )
    found = against_all(
        judged, nearly_as_close,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    return ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
