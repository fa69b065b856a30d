"""Finds benchmark passages in documents, with a few edits allowed.

A passage may start at any byte of a benchmark text. By the q-gram lemma, a copy
of a passage with at most so many edits still shares a number of its
q-character strings, and these lie on neighbouring diagonals (place in the
document less place in the benchmark text). Passages with enough of them in a
band of diagonals are verified by a banded alignment.

Indents, rules and table borders tell nothing. White space counts as one space,
however long, other repetition is cut short on both sides, and what still repeats
itself for the most part is no passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.slices import slices

Q = 10
PASSAGE = 80
#: Passages of an item are counted by so many bytes of their start.
STEP = 40
#: One edit for so many characters of a passage.
CHARS_PER_EDIT = 16
#: Bytes of benchmark text that are searched for at once; more are searched for block by block.
BLOCK_BYTES = 2_000_000
#: A string of up to ``LONGEST_PERIOD`` bytes that repeats is cut to about ``RUN`` bytes.
LONGEST_PERIOD, RUN = 4, 8
#: Pairs of a q-gram in a text and one in the benchmark that are counted at once.
MOST_PAIRS = 4_000_000
SEEN_BITS = 24
PLACE_BITS = 31
#: Passages that are aligned at once.
ALIGNED = 50_000
BETWEEN = np.zeros(1, np.uint8)  # between the texts of a slice
FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Lower-case A-Z, white space as spaces: both sides are compared in this form.
FOLD = bytes(0x20 if b in b"\t\n\r\v\f" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def folded(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The form in which texts are compared, and where each of its bytes stands in the text."""
    data = np.frombuffer(text.encode().translate(FOLD), np.uint8)
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    places = np.flatnonzero(kept)
    data = data[places]
    for period in range(1, LONGEST_PERIOD + 1):
        repeats = np.concatenate([[0], np.cumsum(data[period:] == data[:-period])])
        if repeats[-1] < RUN:
            continue
        kept = np.ones(len(data), bool)
        kept[period + RUN - 1 :] = repeats[RUN:] - repeats[:-RUN] < RUN
        data, places = data[kept], places[kept]
    return data, places


def qgrams(data: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` bytes from each place on; its first bits are spread."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    places = len(data) - Q + 1
    letters = data.astype(np.uint64)
    hashed = letters[:places].copy()
    for i in range(1, Q):
        hashed *= FACTOR
        hashed += letters[i : places + i]
    return hashed * FACTOR


@dataclass
class Passages:
    """Benchmark items one after the other, and where each of their q-grams stands."""

    items: list
    data: np.ndarray
    begin: np.ndarray  # of each item in data
    size: np.ndarray  # of each item's passages
    last: np.ndarray  # place in data where each item's last passage starts
    edits: np.ndarray
    telling: np.ndarray  # whether the passage at each place does not merely repeat itself
    grams: np.ndarray  # ascending
    place: np.ndarray  # of each q-gram in data
    seen: np.ndarray  # whether any q-gram has these first bits

    @classmethod
    def of(cls, items: list, texts: list[str]) -> Passages:
        every = [(i, t) for i, (t, _) in zip(items, map(folded, texts)) if len(t) > Q]
        length = np.array([len(t) for _, t in every], np.int64)
        begin, size = np.cumsum(length) - length, np.minimum(length, PASSAGE)
        data = np.concatenate([t for _, t in every] or [np.empty(0, np.uint8)])
        grams = qgrams(data)
        place = np.flatnonzero(np.repeat(begin + length, length)[: len(grams)] - np.arange(len(grams)) >= Q)
        place = place[np.argsort(grams[place], kind="stable")]
        # q-grams that stand once more a few bytes before, and how many of them each passage has
        near = (np.diff(grams[place]) == 0) & (np.diff(place) <= PASSAGE // 2)
        again = np.zeros(len(data) + 1, np.int64)
        again[place[1:][near] + 1] = 1
        again, reach = np.cumsum(again), np.repeat(size - Q + 1, length)
        start = np.arange(len(data))
        telling = 2 * (again[np.minimum(start + reach, len(data))] - again[start]) <= reach
        telling &= start <= np.repeat(begin + length - size, length)
        # only q-grams of such passages are looked for
        open_ = np.zeros(len(data) + 1, np.int64)
        np.add.at(open_, start[telling], 1)
        np.add.at(open_, (start + reach)[telling], -1)
        place = place[np.cumsum(open_)[place] > 0]
        seen = np.zeros(1 << SEEN_BITS, bool)
        seen[grams[place] >> np.uint64(64 - SEEN_BITS)] = True
        return cls([i for i, _ in every], data, begin, size, begin + length - size, size // CHARS_PER_EDIT, telling, grams[place], place, seen)

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages that ``data`` holds: the item, the step of the passage's
        start in it, and about where the passage starts in ``data``. At least one
        passage is returned for each step and band of diagonals that has any."""
        grams = qgrams(data)
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - SEEN_BITS)])
        low = np.searchsorted(self.grams, grams[at], "left")
        uses = np.searchsorted(self.grams, grams[at], "right") - low
        at, low, uses = (x[uses > 0] for x in (at, low, uses))
        pairs, first, parts = np.cumsum(uses), 0, [(np.empty(0, np.int64),) * 3]
        while first < len(at):
            stop = max(first + 1, int(np.searchsorted(pairs, pairs[first] + MOST_PAIRS)))
            # a passage that begins in this part is in it to its end
            end = int(np.searchsorted(at, at[stop - 1] + 2 * PASSAGE))
            parts.append(self.find_among(data, at[first:end], low[first:end], uses[first:end]))
            first = stop
        return tuple(np.concatenate(x) for x in zip(*parts))

    def find_among(
        self, data: np.ndarray, at: np.ndarray, low: np.ndarray, uses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``find`` for q-grams at some places of ``data``, each with its first
        place among the benchmark's and how often it is there."""
        none = (np.empty(0, np.int64),) * 3
        hit = np.repeat(low - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        place = self.place[hit]
        item = np.searchsorted(self.begin, place, "right") - 1
        shift = len(self.data) + PASSAGE  # keeps bands positive
        diagonal = np.repeat(at, uses) - place + shift
        # two overlapping bands hold each diagonal; any copy's diagonals lie in one of them together
        band = diagonal // (self.edits[item] + 1)
        key = np.sort(np.concatenate([band, band - 1]) << PLACE_BITS | np.concatenate([place, place]))
        passage, shared = self.likely(key)
        telling = self.telling[passage & (1 << PLACE_BITS) - 1]
        passage, shared = passage[telling], shared[telling]
        if not len(passage):
            return none
        band, place = passage >> PLACE_BITS, passage & (1 << PLACE_BITS) - 1
        item = np.searchsorted(self.begin, place, "right") - 1
        start = band * (self.edits[item] + 1) - shift + place
        step = -(-(place - self.begin[item]) // STEP)
        # the likeliest passage of each step comes first; the others are aligned only if it isn't there
        order = np.lexsort((place, -shared, step, item, band))
        item, step, place, start, band = (x[order] for x in (item, step, place, start, band))
        new = np.concatenate([[True], (np.diff(band) != 0) | (np.diff(item) != 0) | (np.diff(step) != 0)])
        found = np.zeros(len(order), bool)
        firsts = np.flatnonzero(new)
        found[firsts] = self.aligned(data, item[firsts], place[firsts], start[firsts])
        others = np.flatnonzero(~new & ~found[firsts][np.cumsum(new) - 1])
        found[others] = self.aligned(data, item[others], place[others], start[others])
        return item[found], step[found], np.maximum(start[found], 0)

    def likely(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages, as band and place of their start, that share enough q-grams
        with a band of diagonals, and how many. ``key`` has band and place of all shared q-grams, ascending."""
        item = np.searchsorted(self.begin, key & (1 << PLACE_BITS) - 1, "right") - 1
        reach = self.size[item] - Q  # from a passage's first q-gram to its last
        least = np.maximum(reach + 1 - self.edits[item] * Q, 1)
        end = np.minimum(np.arange(len(key)) + least - 1, len(key) - 1)
        # so many q-grams from here on lie within one passage
        near = (np.arange(len(key)) + least <= len(key)) & (key[end] - key <= reach) & (item[end] == item)
        own, end, item, reach = key[near], key[end[near]], item[near], reach[near]
        base = own >> PLACE_BITS << PLACE_BITS
        stop = np.minimum(own, base + self.last[item]) + 1
        # stops ascend, so that each passage is left to the first q-gram that leads to it
        first = np.maximum(np.maximum(end - reach, base + self.begin[item]), np.concatenate([[0], stop])[:-1])
        count = np.maximum(stop - first, 0)
        passage = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        return passage, np.searchsorted(key, passage + np.repeat(reach, count), "right") - np.searchsorted(key, passage)

    def aligned(self, data: np.ndarray, item: np.ndarray, place: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether each item's passage at ``place`` lies in ``data`` within its edits, on
        the diagonals of the band from ``start`` on. Costs are kept by diagonal."""
        if len(item) > ALIGNED:
            parts = [slice(i, i + ALIGNED) for i in range(0, len(item), ALIGNED)]
            return np.concatenate([self.aligned(data, item[p], place[p], start[p]) for p in parts])
        if not len(item):
            return np.empty(0, bool)
        edits = self.edits[item]
        most = int(edits.max())
        columns = 4 * most + 3  # the band, and as many diagonals on both sides as edits may lead to
        first = start - most
        padded = np.concatenate([np.zeros(columns, np.uint8), data, np.zeros(PASSAGE + 2 * columns, np.uint8)])
        cost = np.zeros((columns, len(item)), np.int64)
        for i in range(int(self.size[item].max())):
            letter = self.data[np.minimum(place + i, len(self.data) - 1)]
            going = i < self.size[item]
            new = np.empty_like(cost)
            for j in range(columns):
                best = cost[j] + (padded[np.clip(first + i + j + columns, 0, len(padded) - 1)] != letter)
                if j + 1 < columns:
                    best = np.minimum(best, cost[j + 1] + 1)
                if j:
                    best = np.minimum(best, new[j - 1] + 1)
                new[j] = best
            cost = np.where(going, new, cost)
        return cost.min(axis=0) <= edits


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage:
    ``doc_id``, ``item_id``, ``n_passages`` (those that start within the same
    ``STEP`` bytes of the item count once) and ``first_byte`` (about where the
    first of them starts in the text's UTF-8 bytes).

    A passage is any ``PASSAGE`` bytes of an item or all of a shorter one; a copy may
    differ by an edit for every ``CHARS_PER_EDIT`` bytes. Case of A-Z and the kind
    and amount of white space don't count, and repetition is cut short (``folded``)
    before bytes are counted. Items of ``Q`` bytes or fewer are too short
    to tell anything and never found. Null and empty texts hold nothing. Rows
    that share a ``doc_id`` are searched each. The benchmark is sent to the
    executors in blocks of bounded size; documents are not shuffled.
    """
    items = benchmark.select("item_id", F.col("text").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, item_id {item_type}, n_passages int, first_byte long"

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Passages.of([r.item_id for r in rows], [r.text for r in rows]))

        def found(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            passages = shared.value
            for frame in slices(frames):
                texts, places = zip(*map(folded, frame.text))
                ends = np.cumsum([len(t) + 1 for t in texts])
                item, step, start = passages.find(np.concatenate([x for t in texts for x in (t, BETWEEN)]))
                row = np.searchsorted(ends, start + passages.size[item] // 2, "right")
                start = np.maximum(start - (ends[row] - [len(texts[r]) + 1 for r in row]), 0)
                # seen from its middle, as a long run cut short may lie just before it
                half = passages.size[item] // 2
                middle = np.array([places[r][min(i, len(places[r]) - 1)] for r, i in zip(row, start + half)], np.int64)
                start = np.maximum(middle - half, 0)
                found = pd.DataFrame({"row": row, "item": item, "step": step, "start": start})
                found = found.groupby(["row", "item"], as_index=False).agg({"step": "nunique", "start": "min"})
                yield pd.DataFrame(
                    {
                        "doc_id": frame.doc_id.to_numpy()[found.row],
                        "item_id": [passages.items[i] for i in found["item"]],
                        "n_passages": found.step,
                        "first_byte": found.start,
                    }
                )

        return docs.select("doc_id", "text").mapInPandas(found, schema)

    if not blocks:
        return docs.sparkSession.createDataFrame([], schema)
    found = search(0)
    for block in range(1, blocks):
        found = found.unionByName(search(block))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, in whose document no
    benchmark passage was found. Rows with a null ``doc_id`` stay."""
    leaks = find_benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
