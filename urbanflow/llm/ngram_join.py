"""Near-duplicate documents by Jaccard similarity of their word n-grams, with
adaptive multi-match prefixes.

Two similar sets must share an element among the first few of each, in an
order with rare elements first; with prefixes longer by one they must share two,
and so on. Longer prefixes take longer to look up and leave fewer pairs
to verify, so each document's prefix is lengthened for as long as that pays.

Only shingles that several documents have can link documents. They are found
first, by shuffling hashes; texts with too few of them are done. The others fall
into clusters that share prefix elements, and each cluster is joined where it lies.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.components import connected_components
from urbanflow.llm.ordering import range_count
from urbanflow.llm.slices import slices
from urbanflow.llm.suffix_dedup import mixed, packed, unpacked

WORDS = 5
PERCENT = 80
BUCKET_BYTES = 12_000_000
#: Bytes of a document's shingle on its way to others, and the share of a bucket from which one is frequent.
ENTRY_BYTES, FREQUENT_SHARE = 16, 8
#: Bytes of text in which frequent shingles are looked for.
SAMPLE_BYTES = 32_000_000
#: Documents of a cluster that are joined in one task; larger clusters are joined block by block.
BLOCK_DOCS = 4_000
MOST_SHARED = 6
#: More documents than this count as so many when shingles are put in order.
MOST_USES = 255
#: What it costs to verify a pair, in looked-up index entries.
VERIFY_COST = 20
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Hashes of the distinct ``WORDS``-word shingles of each text, ascending.
    Words end at ASCII white space; A-Z count as a-z. A text of fewer words is
    one shingle as a whole."""
    words = [t.encode().lower().split() for t in texts]
    sizes = np.array([len(w) for w in words])
    flat = np.empty(int(sizes.sum()), object)
    flat[:] = [x for w in words for x in w]
    hashed = mixed(pd.util.hash_array(flat, categorize=False).astype(np.uint64))
    room = np.concatenate([hashed, np.zeros(WORDS, np.uint64)])
    rolled = np.zeros(len(hashed), np.uint64)
    for i, factor in enumerate(FACTORS):
        rolled += room[i : i + len(hashed)] * factor
    rolled = mixed(rolled)
    out = []
    for end, size in zip(np.cumsum(sizes), sizes):
        if size >= WORDS:
            out.append(np.unique(rolled[end - size : end - WORDS + 1]))
        else:
            # the number of words keeps a short text apart from any shingle
            whole = (hashed[end - size : end] * FACTORS[:size]).sum(dtype=np.uint64) + np.uint64(size)
            out.append(mixed(np.array([whole] if size else [], np.uint64)))
    return out


def needed(size: int) -> int:
    """Elements that a set shares with any similar one, at least."""
    return -(-PERCENT * size // 100)


def similar(shared: int, a: int, b: int) -> bool:
    return 100 * shared >= PERCENT * (a + b - shared)


class Groups:
    """Disjoint sets of documents."""

    def __init__(self, n: int):
        self.above = list(range(n))

    def find(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = i = self.above[self.above[i]]
        return i


def local_links(sizes: list[int], sets: list[np.ndarray], side: list[int]) -> list[tuple[int, int]]:
    """Links that join all groups of similar sets, one fewer than each has
    members. ``sets`` hold their elements in the common order, those that no
    other document has left out. Where ``side`` has two values, only pairs across are looked for.

    Entries of the index carry the level at which they enter a prefix.
    """
    levels: list[dict[int, list[int]]] = [defaultdict(list) for _ in range(MOST_SHARED)]
    members, groups, links = [frozenset(s.tolist()) for s in sets], Groups(len(sets)), []
    crossing = len(set(side)) > 1
    for x in sorted(range(len(sets)), key=sizes.__getitem__):
        order = sets[x].tolist()
        first = len(order) - needed(sizes[x]) + 1
        counts: dict[int, int] = defaultdict(int)
        for level in range(MOST_SHARED):
            if first + level > len(order):
                break
            added = order[first + level - 1] if level else None
            entries = [levels[level].get(t, ()) for t in order[: first + level]]
            if level:
                entries += [levels[k].get(added, ()) for k in range(level)]
                # go on while the entries to read cost less than the pairs they may rule out
                if sum(map(len, entries)) >= VERIFY_COST * len(candidates):
                    break
            for entry in entries:
                for y in entry:
                    counts[y] += 1
            candidates = [y for y, n in counts.items() if n > level]
            if not candidates:
                break
        for y in candidates:
            if crossing and side[x] == side[y] or 100 * sizes[y] < PERCENT * sizes[x]:
                continue
            a, b = groups.find(x), groups.find(y)
            if a != b and similar(len(members[x] & members[y]), sizes[x], sizes[y]):
                groups.above[a] = b
                links.append((x, y))
        for level in range(MOST_SHARED):
            for t in order[:first] if not level else order[first + level - 1 : first + level]:
                levels[level][t].append(x)
    return links


def frequent_shingles(docs: DataFrame, total: int) -> np.ndarray:
    """Shingles of so many documents that one bucket would fill with them, judged
    by a sample. They count as used by ``MOST_USES`` documents at once, so that
    nobody has to gather them; which ones are found changes no result."""
    share = min(1.0, SAMPLE_BYTES / max(total, 1))

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            shingle, uses = np.unique(np.concatenate(shingle_sets(frame.text.tolist())), return_counts=True)
            some = uses > 1
            yield pd.DataFrame({"shingle": shingle[some].astype(np.int64), "uses": uses[some]})

    counts = (docs.sample(share, seed=1) if share < 1 else docs).mapInPandas(count, "shingle long, uses long")
    least = max(MOST_USES * share, BUCKET_BYTES / FREQUENT_SHARE / ENTRY_BYTES * share)
    found = counts.groupBy("shingle").agg(F.sum("uses").alias("uses")).where(F.col("uses") > least).collect()
    return np.array([r.shingle for r in found], np.int64).astype(np.uint64)


def shared_shingles(docs: DataFrame) -> DataFrame:
    """Packed columns for each ``range`` of documents: ``sizes`` (document, size
    of its set, and the smallest id with an equal set in the same slice), or
    ``shingles`` (document, a shingle that others have too, its uses)."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, int(total * 1.3 / BUCKET_BYTES))
    ranges = 4 * range_count(docs)
    frequent = frequent_shingles(docs, total)

    def by_range(doc: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The rows of each range of documents."""
        own = (mixed(doc.astype(np.uint64)) % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(own, kind="stable")
        starts = np.flatnonzero(np.diff(own[order], prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(order)]):
            yield int(own[order[a]]), order[a:b]

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for turn, frame in enumerate(slices(frames)):
            ids, sets = frame.doc_id.to_numpy(np.int64), shingle_sets(frame.text.tolist())
            first: dict[bytes, int] = {}
            for i, s in sorted(zip(ids.tolist(), sets), key=lambda x: x[0]):
                first.setdefault(s.tobytes(), i)
            twins = np.array([first[s.tobytes()] if len(s) else i for i, s in zip(ids.tolist(), sets)], np.int64)
            sizes = np.array([len(s) for s in sets], np.int64)
            own = np.flatnonzero(twins == ids)
            doc, shingle = np.repeat(ids[own], sizes[own]), np.concatenate([sets[i] for i in own])
            known = np.isin(shingle, frequent)
            rows = [(turn % buckets, packed(ids, sizes, twins), packed(doc[known], shingle[known]), None)]
            doc, shingle = doc[~known], shingle[~known]
            bucket = (shingle % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(order)]):
                some = order[a:b]
                rows.append((int(bucket[some[0]]), None, None, packed(doc[some], shingle[some])))
            yield pd.DataFrame(rows, columns=["bucket", "sizes", "frequent", "shingles"])

    def share(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for sizes in frame.sizes.dropna():
            columns = unpacked(sizes, "<i8", "<i8", "<i8")
            rows += [(own, packed(*(c[some] for c in columns)), None) for own, some in by_range(columns[0])]
        entries = [(*unpacked(x, "<i8", "<u8"), None) for x in frame.frequent.dropna()]
        blobs = [unpacked(x, "<i8", "<u8") for x in frame.shingles.dropna()]
        if blobs:
            doc, shingle = map(np.concatenate, zip(*blobs))
            _, place, uses = np.unique(shingle, return_inverse=True, return_counts=True)
            uses = uses[place]
            entries.append((doc[uses > 1], shingle[uses > 1], uses[uses > 1]))
        uses = [np.full(len(doc), MOST_USES) if n is None else np.minimum(n, MOST_USES) for doc, _, n in entries]
        doc, shingle = (np.concatenate(x) for x in list(zip(*entries))[:2]) if entries else (np.empty(0, np.int64),) * 2
        uses = np.concatenate([np.empty(0, np.int64), *uses]).astype("u1")
        rows += [(own, None, packed(doc[some], shingle[some], uses[some])) for own, some in by_range(doc)]
        return pd.DataFrame(rows, columns=["range", "sizes", "shingles"])

    dealt = docs.mapInPandas(cut, "bucket long, sizes binary, frequent binary, shingles binary")
    return dealt.groupBy("bucket").applyInPandas(share, "range int, sizes binary, shingles binary")


def linked_documents(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``: ``n_shingles`` and ``component_id``, the smallest
    id that links lead to.

    Documents are linked if their shingle sets have a Jaccard similarity of
    ``PERCENT`` % or more. Null texts and texts without words have an empty set and
    no links. Rows with a null ``doc_id`` are left out; of rows that share an
    id, the largest set counts. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")

    def order(frame: pd.DataFrame) -> pd.DataFrame:
        """Keeps the shingles of documents that may have links, rare ones first."""
        sizes = [unpacked(x, "<i8", "<i8", "<i8") for x in frame.sizes.dropna()]
        sizes = pd.DataFrame(dict(zip(("doc_id", "n", "twin"), map(np.concatenate, zip(*sizes)))))
        sizes = sizes.groupby("doc_id", as_index=False).agg({"n": "max", "twin": "min"})
        shared = [unpacked(x, "<i8", "<u8", "u1") for x in frame.shingles.dropna()] or [[np.empty(0, k) for k in ("<i8", "<u8", "u1")]]
        doc, shingle, uses = map(np.concatenate, zip(*shared))
        by_use = np.lexsort((shingle, uses, doc))
        doc, shingle = doc[by_use], shingle[by_use]
        out = []
        for doc_id, n, twin, a, b in zip(
            sizes.doc_id, sizes.n, sizes.twin, np.searchsorted(doc, sizes.doc_id), np.searchsorted(doc, sizes.doc_id, "right")
        ):
            likely = twin == doc_id and 0 < needed(n) <= b - a
            same = mixed(np.sort(shingle[a:b])).sum(dtype=np.uint64).astype(np.int64) if likely and b - a == n else None
            out.append((doc_id, n, twin, shingle[a:b].tobytes() if likely else None, same))
        return pd.DataFrame(out, columns=["doc_id", "n", "twin", "shingles", "same"]).astype({"same": "Int64"})

    sets = shared_shingles(rows).groupBy("range").applyInPandas(
        order, "doc_id long, n long, twin long, shingles binary, same long"
    ).checkpoint()
    # of equal sets one goes on
    equal = sets.where("same is not null").groupBy("same", "n").agg(F.min("doc_id").alias("leader"))
    copies = sets.where("same is not null").join(equal, ["same", "n"]).where("doc_id <> leader").select("doc_id", "leader")
    likely = sets.where("shingles is not null").select("doc_id", "n", "shingles")

    def prefixes(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [np.frombuffer(s, "<i8") for s in frame.shingles]
            sets = [s[: len(s) - needed(n) + 1] for s, n in zip(sets, frame.n)]
            doc = np.repeat(frame.doc_id.to_numpy(), [len(s) for s in sets])
            yield pd.DataFrame({"doc_id": doc, "shingle": np.concatenate(sets) if sets else doc})

    # ids take all the joins; the sets themselves move once, to where they are compared
    firsts = likely.mapInPandas(prefixes, "doc_id long, shingle long").join(copies, "doc_id", "left_anti").checkpoint()
    leaders = firsts.groupBy("shingle").agg(F.min("doc_id").alias("b"), F.count("*").alias("docs")).where("docs > 1")
    near = connected_components(firsts.join(leaders, "shingle").select(F.col("doc_id").alias("a"), "b"))
    clusters = near.union(near.select("component", "component").distinct()).toDF("doc_id", "cluster")
    links = cluster_links(likely, clusters)
    twins = sets.where("twin <> doc_id").select(F.col("doc_id").alias("a"), F.col("twin").alias("b"))
    components = connected_components(links.union(copies).union(twins)).withColumnRenamed("node", "doc_id")
    return sets.join(components, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def cluster_links(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links within each cluster of documents. Small clusters share tasks; a large one is
    cut into blocks, and each pair of blocks is a task of its own."""
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    bins = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    small = F.col("blocks") == 1
    block = F.when(small, 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).cast("int").alias("block")
    task = F.when(small, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")).alias("task")
    placed = clusters.join(sizes, "cluster").select("doc_id", "blocks", block, task)
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = sets.join(placed, "doc_id").select("doc_id", "n", "shingles", "blocks", "block", "task", others)
    placed = placed.select(
        "doc_id", "n", "shingles", "block", "task",
        F.when(small, -1).otherwise(F.least("block", "other")).alias("low"),
        F.greatest("block", "other").alias("high"),
    )

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame.doc_id.to_numpy()
        links = local_links(frame.n.tolist(), [np.frombuffer(s, "<u8") for s in frame.shingles], frame.block.tolist())
        return pd.DataFrame([(ids[x], ids[y]) for x, y in links], columns=["a", "b"], dtype="int64")

    return placed.groupBy("task", "low", "high").applyInPandas(join, "a long, b long")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose document has the
    smallest id among those it is linked with. Rows with a null ``doc_id`` stay."""
    copies = linked_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
