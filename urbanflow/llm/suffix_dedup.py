"""Removes passages that stand in an earlier document too.

A passage is any string of ``LENGTH`` bytes; equal ones are neighbours in a
suffix array. To sort suffixes in many tasks, each passage goes to the bucket
of its anchor, the 8-byte string of least hash inside it. Equal passages have
equal anchors, and neighbouring passages mostly share theirs, so that they
travel as one segment of text. Passages of an anchor that would fill a bucket
alone are dealt out by a hash of the whole passage.

Within a bucket, a passage that two documents share has ``CONTEXT`` equal bytes
before or behind its anchor too, so segments without such an equal are left out.
The other suffixes are sorted deep-shallow: multikey quicksort by eight bytes at
a time to a shallow depth, then blind tries for groups that still agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.slices import slices

LENGTH = 50
ANCHOR = 8
#: Every passage has as many bytes on one side of its anchor.
CONTEXT = (LENGTH - ANCHOR) // 2
SHALLOW = 24
#: Bytes of segments in a bucket, about; segments take some 3.5 bytes for each byte of text.
BUCKET_BYTES = 12_000_000
SEGMENTS_PER_TEXT = 3.5
#: Bytes of text in which anchors that fill a bucket are looked for.
SAMPLE_BYTES = 32_000_000
#: Longer texts are cut into overlapping parts.
PART_BYTES = 4_000_000
PLACE_BITS = 24
#: Bytes that are hashed at a time.
HASH_BLOCK = 1 << 17
LEVEL = 3  # of compression
FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNFACTOR = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, where ``start`` ascends. It comes
    from running sums, made for a block at a time: for all of ``data`` they
    would take many times its room."""
    out = np.empty(len(start), np.uint64)
    if not len(start):
        return out
    letters = mixed(np.arange(256, dtype=np.uint64) + np.uint64(77))
    size = HASH_BLOCK + int((end - start).max())
    powers, inverse = np.cumprod(np.full(size, FACTOR)), np.cumprod(np.full(size, UNFACTOR))
    inverse *= FACTOR  # so that it begins with 1
    cuts = np.searchsorted(start, np.arange(0, len(data) + HASH_BLOCK + 1, HASH_BLOCK))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if a < b:
            low, high = start[a:b] - start[a], end[a:b] - start[a]
            block = data[start[a] : start[a] + high.max()]
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(powers[: len(block)] * letters[block], out=sums[1:])
            out[a:b] = mixed((sums[high] - sums[low]) * inverse[low])
    return out


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cuts texts that lie one after the other, up to ``ends``, into runs of
    passages of one anchor: first passage, number of passages, anchor's hash
    and place."""
    places = len(data) - LENGTH + 1
    if places < 1:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    n = len(data) - ANCHOR + 1
    least = data[:n].astype(np.uint64)
    for i in range(1, ANCHOR):
        least *= FACTOR
        least += data[i : n + i]
    # the place breaks ties, so that the first of equal anchors counts
    least = mixed(least)
    least >>= np.uint64(PLACE_BITS)
    least <<= np.uint64(PLACE_BITS)
    least |= np.arange(n, dtype=np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while width < span:
        step = min(width, span - width)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        least = least[:-step]
        width += step
    inside = np.ones(len(data), bool)  # passages that end in the text where they start
    for end, size in zip(ends, np.diff(ends, prepend=0)):
        inside[end - min(size, LENGTH - 1) : end] = False
    inside = inside[:places]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    count = np.diff(first, append=places)
    first, count = first[inside[first]], count[inside[first]]
    place = (least[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return first, count, least[first] >> np.uint64(PLACE_BITS), place


def first_copies(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each segment, the first one of equal ``key`` in the smallest document."""
    order = np.lexsort((doc, key))
    group = np.concatenate([[True], key[order][1:] != key[order][:-1]]) if len(order) else np.empty(0, bool)
    firsts = np.flatnonzero(group)
    out = np.empty(len(order), np.int64)
    out[order] = np.repeat(order[firsts], np.diff(firsts, append=len(order)))
    return out


@dataclass
class Segments:
    """Segments of some texts. One that follows itself, as in a line of dashes, is kept once with its number of times."""

    doc: np.ndarray
    begin: np.ndarray  # in the document
    start: np.ndarray  # in the texts' data
    count: np.ndarray  # of passages
    times: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray  # of the anchor in the segment
    leader: np.ndarray  # the first equal one in the smallest document

    @classmethod
    def of(cls, parts: list, data: np.ndarray, heavy: np.ndarray) -> Segments:
        """``parts`` are documents, places in them and texts, which ``data``
        holds one after the other. Passages of ``heavy`` anchors become segments of their own."""
        ends = np.cumsum([len(p) for _, _, p in parts])
        start, count, anchor, place = segments(data, ends)
        apart = np.isin(anchor, heavy)
        if apart.any():
            n = np.where(apart, count, 1)
            start = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            apart, count, anchor, place = (np.repeat(x, n) for x in (apart, np.where(apart, 1, count), anchor, place))
            anchor[apart] = hashes(data, start[apart], start[apart] + LENGTH)
        key = hashes(data, start, start + count + LENGTH - 1)
        new = np.ones(len(start), bool)
        new[1:] = (key[1:] != key[:-1]) | (start[1:] != start[:-1] + count[:-1])
        times = np.diff(np.flatnonzero(new), append=len(start))
        start, count, anchor, place, key = start[new], count[new], anchor[new], place[new], key[new]
        part = np.searchsorted(ends, start, "right")
        doc = np.array([d for d, _, _ in parts], np.int64)[part]
        shift = np.array([at for _, at, _ in parts], np.int64) - ends + np.diff(ends, prepend=0)
        return cls(doc, start + shift[part], start, count, times, anchor, place - start, first_copies(key, doc))


def gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``data[start:start + size]`` of all rows, one after the other."""
    return data[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


def in_several(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows have a ``key`` that also stands in another document."""
    if not len(key):
        return np.empty(0, bool)
    order = np.argsort(key)
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    firsts = np.flatnonzero(new)
    several = np.maximum.reduceat(doc[order], firsts) > np.minimum.reduceat(doc[order], firsts)
    out = np.empty(len(key), bool)
    out[order] = several[np.cumsum(new) - 1]
    return out


class BlindTrie:
    """Strings of one length in a trie that keeps only the places where they
    differ. A string is led down by these places alone and then compared once."""

    def __init__(self) -> None:
        self.root: object = None

    def add(self, text: bytes) -> bytes:
        """Adds ``text``; returns it, or its equal that is there already."""
        node = self.root
        while isinstance(node, tuple):
            place, below = node
            node = below.get(text[place]) or next(iter(below.values()))
        if node is None or node == text:
            self.root = self.root or text
            return node or text
        differs = int.from_bytes(text) ^ int.from_bytes(node)
        at = len(text) - (differs.bit_length() + 7) // 8
        above, node = None, self.root
        while isinstance(node, tuple) and node[0] < at:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == at:
            node[1][text[at]] = text
            return text
        other = node
        while isinstance(other, tuple):
            other = next(iter(other[1].values()))
        fork = (at, {text[at]: text, other[at]: node})
        if above is None:
            self.root = fork
        else:
            above[1][text[above[0]]] = fork
        return text


def repeated(data: np.ndarray, start: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of the passages at ``start`` equal one of a smaller document."""
    out = np.zeros(len(start), bool)
    rows, group = np.arange(len(start)), np.zeros(len(start), np.int64)
    for depth in range(0, SHALLOW, 8):
        key, place = np.zeros(len(rows), np.uint64), start[rows] + depth
        for _ in range(8):
            key <<= np.uint64(8)
            key |= data[place]
            place += 1
        del place
        order = np.argsort(key) if not depth else np.lexsort((key, group))
        rows, group, key = rows[order], group[order], key[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])]) if len(rows) else np.empty(0, bool)
        group = np.cumsum(new) - 1
        firsts = np.flatnonzero(new)
        if not len(firsts):
            return out
        several = np.maximum.reduceat(doc[rows], firsts) > np.minimum.reduceat(doc[rows], firsts)
        rows, group = rows[several[group]], group[several[group]]
    raw, hits, at = data.tobytes(), [], 0
    starts, docs, rows = start[rows].tolist(), doc[rows].tolist(), rows.tolist()
    for end in (np.flatnonzero(np.diff(group, append=-1)) + 1).tolist():
        trie, least, own = BlindTrie(), {}, []
        for i in range(at, end):
            text = trie.add(raw[starts[i] + SHALLOW : starts[i] + LENGTH])
            own.append(text)
            least[text] = min(least.get(text, docs[i]), docs[i])
        hits += [row for row, i, text in zip(rows[at:end], docs[at:end], own) if i > least[text]]
        at = end
    out[hits] = True
    return out


def joined(doc: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> list[np.ndarray]:
    """The ranges in order, with those that overlap a forerunner or meet it joined to it."""
    if not len(doc):
        return [doc, begin, stop]
    order = np.lexsort((begin, doc))
    doc, begin, stop = doc[order], begin[order], stop[order]
    other = np.concatenate([[True], doc[1:] != doc[:-1]])
    above = np.cumsum(other) * (stop.max() + 1)
    stop = np.maximum.accumulate(stop + above) - above  # the furthest so far in the document
    new = other | np.concatenate([[True], begin[1:] > stop[:-1]])
    return [doc[new], begin[new], stop[np.append(new[1:], True)]]


def packed(*columns: np.ndarray) -> bytes:
    sizes = np.array([c.nbytes for c in columns], "<i8")
    return zstandard.ZstdCompressor(level=LEVEL).compress(b"".join([sizes.tobytes(), *(c.tobytes() for c in columns)]))


def unpacked(blob: bytes, *kinds: str) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(blob)
    ends = np.cumsum(np.frombuffer(data, "<i8", len(kinds))) + 8 * len(kinds)
    return [np.frombuffer(data[a:b], kind) for kind, a, b in zip(kinds, [8 * len(kinds), *ends], ends)]


def parted(frames: Iterable[pd.DataFrame]) -> Iterator[tuple[list, np.ndarray]]:
    """Texts in parts (document, place in it, bytes), about ``PART_BYTES`` at a time, and these bytes in one."""
    for frame in slices(frames):
        parts = [
            (doc, at, part)
            for doc, text in zip(frame.doc_id, (np.frombuffer(t.encode(), np.uint8) for t in frame.text))
            for at in range(0, max(1, len(text) - LENGTH + 1), PART_BYTES)
            for part in [text[at : at + PART_BYTES + LENGTH - 1]]
        ]
        while parts:
            sizes = np.cumsum([len(p) for _, _, p in parts])
            some = max(1, int(np.searchsorted(sizes, PART_BYTES, "right")))
            yield parts[:some], np.concatenate([p for _, _, p in parts[:some]])
            parts = parts[some:]


def heavy_anchors(rows: DataFrame, total: int) -> tuple[np.ndarray, int]:
    """Anchors whose segments would fill a bucket alone, judged by a sample of
    the texts, and about how many bytes their passages take one by one. Which
    anchors are found only changes how evenly passages are dealt out."""
    share = min(1.0, SAMPLE_BYTES / total)

    def weigh(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for parts, data in parted(frames):
            found = Segments.of(parts, data, np.empty(0, np.uint64))
            own = np.flatnonzero(found.leader == np.arange(len(found.doc)))
            anchor, place = np.unique(found.anchor[own], return_inverse=True)
            passages = np.bincount(place, found.count[own], len(anchor)).astype(np.int64)
            weight = passages + np.bincount(place, minlength=len(anchor)) * (LENGTH - 1)
            yield pd.DataFrame({"anchor": anchor.astype(np.int64), "bytes": weight, "passages": passages})

    weights = rows.sample(share, seed=1) if share < 1 else rows
    weights = weights.mapInPandas(weigh, "anchor long, bytes long, passages long").groupBy("anchor")
    weights = weights.agg(F.sum("bytes").alias("bytes"), F.sum("passages").alias("passages"))
    heavy = weights.where(F.col("bytes") > BUCKET_BYTES * share).collect()
    return np.array([r.anchor for r in heavy], np.uint64), int(sum(r.passages for r in heavy) * LENGTH / share)


def dealt_segments(docs: DataFrame) -> DataFrame:
    """Segments of all texts by ``bucket``, and ranges that are ``done``.

    Copies within one task's slice of texts are settled there, so that a
    passage of many documents reaches its bucket once for each slice. Of equal
    segments in one document the text is sent once."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    heavy, more = heavy_anchors(rows, total) if total else (np.empty(0, np.uint64), 0)
    buckets = max(1, int((total * SEGMENTS_PER_TEXT + more) / BUCKET_BYTES))

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for turn, (parts, data) in enumerate(parted(frames), 1):
            own = Segments.of(parts, data, heavy)
            first = own.doc == own.doc[own.leader]
            stop = own.begin + own.times * own.count + LENGTH - 1
            rows = [(turn % buckets, None, packed(*joined(own.doc[~first], own.begin[~first], stop[~first])))]
            bucket = (mixed(own.anchor) % np.uint64(buckets)).astype(np.int64)
            order = np.flatnonzero(first)
            order = order[np.argsort(bucket[order], kind="stable")]
            place = np.zeros(len(first), np.int64)
            place[order] = np.arange(len(order))
            back = place - place[own.leader]  # to the row that has the text
            firsts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            for a, b in zip(firsts, [*firsts[1:], len(order)]):
                some = order[a:b]
                texts = some[back[some] == 0]
                text = gathered(data, own.start[texts], own.count[texts] + LENGTH - 1)
                columns = own.doc[some], own.begin[some], own.times[some].astype("<i4"), back[some].astype("<i4")
                columns += own.count[some].astype("u1"), own.offset[texts].astype("u1"), text
                rows.append((int(bucket[some[0]]), packed(*columns), None))
            yield pd.DataFrame(rows, columns=["bucket", "segments", "done"])

    return rows.mapInPandas(cut, "bucket long, segments binary, done binary")


def unpacked_segments(blobs: Iterable[bytes]) -> list[np.ndarray]:
    """Document, begin, times, rows back to the one with the text, and count of
    segments; the anchor's offset in each text; the texts."""
    return [np.concatenate(c) for c in zip(*(unpacked(x, "<i8", "<i8", "<i4", "<i4", "u1", "u1", "u1") for x in blobs))]


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges (``doc_id``, ``begin``, ``stop``) that cover exactly the
    bytes of passages which an earlier document has too. Ranges may overlap."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = [unpacked(x, "<i8", "<i8", "<i8") for x in frame.done.dropna()]
        blobs = frame.segments.dropna()
        if len(blobs):
            doc, begin, times, back, count, anchor, data = unpacked_segments(blobs)
            count = count.astype(np.int64)
            text = (np.cumsum(back == 0) - 1)[np.arange(len(doc)) - back]
            docs, counts = doc[back == 0], count[back == 0]
            end = np.cumsum(counts + LENGTH - 1)
            start = end - counts - LENGTH + 1
            leader = first_copies(hashes(data, start, end), docs)
            text = leader[text]
            last = begin + (times - 1) * count  # where the segment stands for the last time
            first = doc == docs[text]
            found.append([doc[~first], begin[~first], (last + count + LENGTH - 1)[~first]])
            # the passages of one copy of each segment, and then of all its copies in the same document
            leader = np.unique(leader)
            anchor, shared = (start + anchor)[leader], np.zeros(len(leader), bool)
            for low, high in ((anchor - CONTEXT, anchor + ANCHOR), (anchor, anchor + ANCHOR + CONTEXT)):
                inside = np.flatnonzero((low >= start[leader]) & (high <= end[leader]))
                shared[inside] |= in_several(hashes(data, low[inside], high[inside]), docs[leader][inside])
            leader = leader[shared]
            passages = np.repeat(leader, counts[leader])
            offset = np.arange(len(passages)) - np.repeat(np.cumsum(counts[leader]) - counts[leader], counts[leader])
            hit = repeated(data, start[passages] + offset, docs[passages])
            # a segment has fewer than LENGTH passages, so that those found in it overlap, also from one time to the next
            low, high = np.full(len(docs), LENGTH), np.full(len(docs), -1)
            np.minimum.at(low, passages[hit], offset[hit])
            np.maximum.at(high, passages[hit], offset[hit])
            some = first & (high[text] >= 0)
            found.append([doc[some], (begin + low[text])[some], (last + high[text] + LENGTH)[some]])
        return pd.DataFrame({n: np.concatenate(c) for n, c in zip(("doc_id", "begin", "stop"), zip(*found))}, dtype="int64")

    return dealt_segments(docs).groupBy("bucket").applyInPandas(compare, "doc_id long, begin long, stop long")


def merged(ranges: list) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for begin, stop in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((begin, stop))
    return out


def squeezed(texts: Column) -> Column:
    """Texts packed one by one: on the way to their ranges they take most of the
    room. Null texts are empty."""

    def pack(texts: pd.Series) -> pd.Series:
        compressor = zstandard.ZstdCompressor(level=1)
        return texts.map(lambda text: compressor.compress(text.encode()))

    return F.pandas_udf(pack, "binary")(F.coalesce(texts, F.lit("")))


def kept_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``spans`` (removed byte ranges in
    order, apart from each other), ``n_bytes``, ``kept`` (the other bytes).

    A byte goes if a string of ``LENGTH`` bytes over it also starts in a document of
    smaller ``doc_id``; all texts are judged as they were. Null texts are empty. Rows with
    a null ``doc_id`` are neither compared nor cut. Rows that share an id are
    taken for copies of one document.
    """
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "stop")).alias("ranges"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), squeezed(F.col("text")).alias("text"))

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for frame in frames:
            out, held = [], 0
            for doc_id, text, ranges in zip(frame.doc_id, frame.text, frame.ranges):
                data = unpack.decompress(text)
                spans = [] if ranges is None else merged([(r["begin"], r["stop"]) for r in ranges])
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((None if pd.isna(doc_id) else int(doc_id), spans, len(data), kept))
                held += len(kept)
                if held > PART_BYTES:
                    yield kept_frame(out)
                    out, held = [], 0
            yield kept_frame(out)

    def kept_frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "spans", "n_bytes", "kept"]).astype({"doc_id": "Int64"})

    rows = texts.join(ranges, "doc_id", "left")
    return rows.mapInPandas(cut, "doc_id long, spans array<struct<begin: long, stop: long>>, n_bytes long, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """What ``kept_texts`` does to each document, in numbers: ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept_sha256``."""
    return kept_texts(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns and rows, where ``text`` has lost its repeated
    passages and ``n_chars``, if there is such a column, is its new length.
    Characters that a cut splits go entirely."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        out, unpack = [], zstandard.ZstdDecompressor()
        for text, found in zip(texts, ranges):
            data = unpack.decompress(text)
            edges = [0, *(x for span in merged([(r["begin"], r["stop"]) for r in found]) for x in span), len(data)]
            out.append("".join(data[a:b].decode(errors="ignore") for a, b in zip(edges[::2], edges[1::2])))
        return pd.Series(out, dtype=object)

    ranges = repeated_ranges(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("begin", "stop")).alias("ranges")
    )
    # all columns but the text travel in one, so that no name of theirs can clash
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    rows = docs.select(
        docs["doc_id"].cast("long").alias("id"), squeezed(F.col("text")).alias("packed"),
        F.col("text").isNull().alias("missing"), others.alias("others"),
    )
    joined = rows.join(ranges, "id", "left")
    some = F.coalesce("ranges", F.array().cast(ranges.schema["ranges"].dataType))
    text = F.when(~F.col("missing"), cut("packed", some))
    out = joined.withColumn("text", text).select(
        *[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns]
    )
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
