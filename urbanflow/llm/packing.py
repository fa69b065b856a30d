"""Packs token sequences into windows of nearly equal length by multiway
differencing (Karmarkar and Karp)."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.encoding import pack, word_encoder
from urbanflow.llm.slices import slices

#: Tokens that are packed together, at least, while a task has as many.
GROUP_TOKENS = 400_000
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def difference(sizes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Deals ``sizes`` into ``k`` windows; returns each size's window and the
    windows' sums.

    Every size starts as a partition with one filled window. Again and again
    the two partitions of the largest imbalance merge, the fullest window of
    one with the emptiest of the other. Merges are remembered as window orders
    and undone from the last one to find each size's window.
    """
    heap, made = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(k, np.int64)
        sums[0] = size
        heap.append((-int(size), i, sums))
    heapq.heapify(heap)
    node = len(sizes)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heap[0]
        sums = left + right[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        made.append((a, b, order))
        heapq.heapreplace(heap, (-int(sums[0]), node, sums))
        node += 1
    windows = {node - 1: np.arange(k)}
    for a, b, order in reversed(made):
        node -= 1
        own = windows.pop(node)
        windows[a], windows[b] = np.empty(k, np.int64), np.empty(k, np.int64)
        windows[a][order] = own
        windows[b][k - 1 - order] = own
    window = np.array([windows[i][0] for i in range(len(sizes))], np.int64)
    return window, np.bincount(window, sizes, minlength=k).astype(np.int64)


def balance(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, in as few windows as differencing manages:
    the count rises for as long as the fullest one exceeds ``capacity``."""
    total = int(sizes.sum())
    k = max(1, -(-total // capacity))
    while True:
        window, sums = difference(sizes, k)
        over = int(sums.max()) - total / k
        if sums.max() <= capacity:
            return window
        k = max(k + 1, min(len(sizes), int(np.ceil(total / max(capacity - over, capacity / 2)))))


def cut(n: int, capacity: int, grain: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full windows first, then pieces
    of at most ``grain`` tokens."""
    full = n - n % capacity
    steps = [(s, capacity) for s in range(0, full, capacity)]
    return steps + [(s, min(grain, n - s)) for s in range(full, n, grain)]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, grain: int = 256
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document is its text's ids and ``end_id``; null and empty texts are
    ``end_id`` alone. Documents longer than a window fill windows of their own,
    what is left of each is cut at every ``grain`` ids and packed with others
    read by the same task. Rows are packed as they come: repeated rows and null
    ids are documents too. Other columns are ignored. ``sequence_id`` is unique
    and not gapless. No data is shuffled.
    """

    def packed(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer_path), pack([end_id])
        sequence = TaskContext.get().partitionId() << 36
        pieces: list[tuple] = []
        waiting = 0

        def flush() -> pd.DataFrame:
            nonlocal sequence
            out = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            length = out.length.to_numpy()
            window = np.zeros(len(out), np.int64)
            small = length < capacity
            if small.any():
                window[small] = balance(length[small], capacity)
            window[~small] = window.max(initial=0) + 1 + np.arange((~small).sum())
            out["sequence_id"] = sequence + window
            out["offset"] = out.groupby("sequence_id").length.cumsum() - out.length
            sequence += int(window.max()) + 1
            return out.astype({"doc_id": "Int64"})

        for frame in slices(frames):
            for doc_id, ids in zip(frame.doc_id, encoder.encode(frame.text.tolist())):
                ids += end
                n = len(ids) // 4
                for start, length in cut(n, capacity, grain):
                    crc = crc32(ids[4 * start : 4 * (start + length)])
                    pieces.append((None if pd.isna(doc_id) else int(doc_id), start, length, crc, n))
                waiting += n % capacity
                if waiting >= GROUP_TOKENS:
                    yield flush()
                    pieces, waiting = [], 0
        if pieces:
            yield flush()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(packed, PIECE_SCHEMA)
