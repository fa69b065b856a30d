"""Token counts of whole documents without encoding them.

The tokenizer never merges across white space, so a text has as many tokens as
its white-space separated pre-tokens have together. Each distinct pre-token is
counted once by the tokenizer, wherever its uses meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanflow.llm.encoding import load_tokenizer

ASCII_SPACE = r"[ \t\n\x0B\f\r]+"
#: Frequent pre-tokens sent to every executor: pre-tokens of at most so many
#: characters, and how many of them at most.
FREQUENT = {32: 250_000, 4096: 1_000}
#: Share of the documents in which frequent pre-tokens are looked for.
SAMPLE = 0.1


def numbers_of_pieces(tokenizer, words: list[str]) -> list[int]:
    parts = (words[i : i + 2000] for i in range(0, len(words), 2000))
    return [len(e) for part in parts for e in tokenizer.encode_batch(part, add_special_tokens=False)]


def count_pieces(path: str):
    def counted(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(path)
        for frame in frames:
            yield frame.assign(pieces=numbers_of_pieces(tokenizer, frame.word.tolist()))

    return counted


def count_uses(path: str):
    """For rows in order of their pre-tokens, each named at its first use only."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, last = load_tokenizer(path), 0
        for batch in batches:
            if not len(batch):
                continue
            words = batch.column("word")
            pieces = np.array([last, *numbers_of_pieces(tokenizer, words.drop_null().to_pylist())], np.int64)
            pieces = pieces[np.cumsum(words.is_valid().to_numpy(zero_copy_only=False))]
            last = pieces[-1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pieces)], ["doc_id", "n_tokens"])

    return counted


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """One row per ``doc_id``: ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    The tokenizer must not merge across white space and must drop it. Special
    strings inside a text count as the tokenizer's file says. Null and empty
    texts have 0 tokens. Rows that share a ``doc_id``, null included, are parts
    of one document, whose counts add up. Other columns are ignored.

    Frequent pre-tokens, a table of bounded size, meet the documents in place;
    only the rest is shuffled, once. Which ones are frequent is judged by a
    sample; the counts are exact whatever it holds.
    """
    text = F.coalesce("text", F.lit(""))

    def words_of(some: DataFrame) -> DataFrame:
        return some.select("doc_id", F.explode(F.split(text, ASCII_SPACE)).alias("word")).where("word <> ''")

    words = words_of(docs)
    pieces = (
        words_of(docs.sample(SAMPLE, seed=1))
        .groupBy("word")
        .agg(F.count("*").alias("uses"))
        .mapInPandas(count_pieces(tokenizer_path), "word string, uses long, pieces int")
        .checkpoint()
    )
    most_used = [
        pieces.where(F.length("word") <= chars).orderBy(F.desc("uses"), "word").limit(count).select("word", "pieces")
        for chars, count in FREQUENT.items()
    ]
    frequent = reduce(DataFrame.union, most_used).distinct().checkpoint()
    near = words.join(F.broadcast(frequent), "word").groupBy("doc_id").agg(F.sum("pieces").alias("n_tokens"))
    rare = words.join(F.broadcast(frequent), "word", "left_anti")
    use = F.row_number().over(Window.partitionBy("word").orderBy("doc_id"))
    rare = rare.select("doc_id", F.when(use == 1, F.col("word")).alias("word"))
    far = rare.mapInArrow(count_uses(tokenizer_path), T.StructType([rare.schema["doc_id"], T.StructField("n_tokens", T.LongType())]))
    sizes = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens"))
    return (
        sizes.unionByName(near.unionByName(far), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
