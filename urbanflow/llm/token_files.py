"""Token-id files in patched frame-of-reference blocks.

Ids are cut into blocks of 128. A block stores its minimum and every id's
distance to it in as many bits as nine tenths of its ids need; the others are
listed as exceptions with their whole distance. The start of each block's
packed words is indexed, so a document is read without decoding what lies
before it. Blocks are gathered into chunks of whole documents, one row of a
Parquet table each, which any store that Spark writes to can hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.encoding import pack, word_encoder
from urbanflow.llm.ordering import before, range_count
from urbanflow.llm.slices import slices

BLOCK = 128
LANES = 4
COVERED = 0.9
CHUNK_IDS = 1 << 18
MAGIC = b"PFR1"

CHUNK_SCHEMA = (
    "part int, first long, n_ids long, doc_ids array<long>, doc_starts array<long>, blocks binary"
)


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value takes: 0 for 0."""
    return np.where(values > 0, np.frexp(values.astype(np.float64))[1], 0)


def _columns(width: int) -> Iterator[tuple[int, int, int]]:
    """Where each of a lane's 32 values goes: (value, word, shift)."""
    for i in range(BLOCK // LANES):
        yield i, i * width // 32, i * width % 32


def encode_blocks(ids: np.ndarray) -> bytes:
    """Packs unsigned 32-bit ids; the last block repeats its last id."""
    n = len(ids)
    if not n:
        return MAGIC + np.zeros(2, "<u4").tobytes()
    padded = np.concatenate([ids, np.full(-n % BLOCK, ids[-1], ids.dtype)]).astype("<u4").reshape(-1, BLOCK)
    least = padded.min(axis=1)
    rest = padded - least[:, None]
    widths = _bits(np.partition(rest, int(BLOCK * COVERED) - 1, axis=1)[:, int(BLOCK * COVERED) - 1])
    # a shift by 32 is not defined, so the mask is made in 64 bits
    mask = ((np.uint64(1) << widths.astype(np.uint64)) - np.uint64(1)).astype("<u4")
    block, place = np.nonzero(rest > mask[:, None])
    starts = np.concatenate([[0], np.cumsum(widths * LANES)]).astype("<u4")
    words = np.zeros(int(starts[-1]), "<u4")
    for width in np.unique(widths[widths > 0]):
        same = np.flatnonzero(widths == width)
        lanes = (rest[same] & mask[same, None]).reshape(len(same), -1, LANES)
        out = np.zeros((len(same), int(width), LANES), "<u4")
        for i, word, shift in _columns(int(width)):
            out[:, word] |= lanes[:, i] << np.uint32(shift)
            if shift + width > 32:
                out[:, word + 1] |= lanes[:, i] >> np.uint32(32 - shift)
        words[starts[same][:, None] + np.arange(width * LANES, dtype="<u4")] = out.reshape(len(same), -1)
    parts = [
        np.array([n, len(block)], "<u4"), least, widths.astype("u1"), starts,
        np.bincount(block, minlength=len(least)).astype("u1"), place.astype("u1"), rest[block, place], words,
    ]
    return MAGIC + b"".join(p.tobytes() for p in parts)


def decode_blocks(data: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``end``, from the blocks that hold them."""
    if data[:4] != MAGIC:
        raise ValueError("not a chunk of token blocks")
    at = 4

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    n, n_exceptions = map(int, take("<u4", 2))
    end = n if end is None else min(end, n)
    if start >= end:
        return np.empty(0, "<u4")
    n_blocks = -(-n // BLOCK)
    least, widths, starts = take("<u4", n_blocks), take("u1", n_blocks), take("<u4", n_blocks + 1)
    counts, places, values = take("u1", n_blocks), take("u1", n_exceptions), take("<u4", n_exceptions)
    words = take("<u4", int(starts[-1]))
    first, last = start // BLOCK, -(-end // BLOCK)
    rest = np.zeros((last - first, BLOCK), "<u4")
    own = widths[first:last]
    for width in np.unique(own[own > 0]).astype(int):
        same = np.flatnonzero(own == width)
        packed = words[starts[first:last][same][:, None] + np.arange(width * LANES, dtype="<u4")]
        packed = packed.reshape(len(same), width, LANES)
        lanes = np.empty((len(same), BLOCK // LANES, LANES), "<u4")
        for i, word, shift in _columns(width):
            value = packed[:, word] >> np.uint32(shift)
            if shift + width > 32:
                value = value | packed[:, word + 1] << np.uint32(32 - shift)
            lanes[:, i] = value & np.uint32((1 << width) - 1)
        rest[same] = lanes.reshape(len(same), BLOCK)
    block = np.repeat(np.arange(n_blocks), counts)
    inside = (block >= first) & (block < last)
    rest[block[inside] - first, places[inside]] = values[inside]
    ids = (rest + least[first:last, None]).reshape(-1)
    return ids[start - first * BLOCK : end - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Writes each text's ids and ``end_id``, in ascending ``doc_id`` order, to
    the Parquet table at ``path``, which must not exist.

    Null and empty texts are ``end_id`` alone. Null ids come first; documents
    of equal ids stay apart and lie next to each other, shorter text first. An
    empty table gives an empty file. Other columns are ignored.
    """

    def chunks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer_path), pack([end_id])
        part, first = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []

        def chunk() -> pd.DataFrame:
            nonlocal first
            lengths = np.array([len(x) // 4 for x in texts])
            ids = np.frombuffer(b"".join(texts), "<u4")
            starts = np.cumsum(lengths) - lengths
            row = (part, first, len(ids), list(doc_ids), starts, encode_blocks(ids))
            first += len(ids)
            return pd.DataFrame([row], columns=["part", "first", "n_ids", "doc_ids", "doc_starts", "blocks"])

        held = 0
        for frame in slices(frames):
            for doc_id, ids in zip(frame.doc_id, encoder.encode(frame.text.tolist())):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= CHUNK_IDS:
                    yield chunk()
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield chunk()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = rows.repartitionByRange(range_count(docs), "doc_id").sortWithinPartitions("doc_id", F.length("text"), "text")
    ordered.mapInPandas(chunks, CHUNK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files at ``path``: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of its ids
    as little-endian unsigned 32-bit integers."""
    files = spark.read.parquet(path)
    earlier = before(files.groupBy("part").agg(F.sum("n_ids").alias("n_ids")), "part", "n_ids")

    def documents(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids = decode_blocks(row.blocks).tobytes()
                ends = [*row.doc_starts[1:], row.n_ids]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if x is None or x != x else int(x) for x in row.doc_ids], "Int64"),
                        "start": row.before + row.first + row.doc_starts,
                        "n_tokens": np.array(ends) - row.doc_starts,
                        "ids_crc32": [crc32(ids[4 * a : 4 * b]) for a, b in zip(row.doc_starts, ends)],
                    }
                )

    return files.join(F.broadcast(earlier), "part").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
