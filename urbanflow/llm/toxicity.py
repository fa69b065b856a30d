"""Scores texts for toxicity with a linear classifier learnt from confirmed
toxic examples and unlabelled text.

Unlabelled text is toxic now and then, so it can't serve as clean text. The
classifier minimises the non-negative positive-unlabelled risk: the loss of the
toxic examples as toxic, plus the loss of unlabelled text as clean less what
its toxic share accounts for, held at zero where the estimate falls below it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanflow.llm.slices import slices

WORD = re.compile(r"[^\W\d_]+")
#: Beside the word itself: its first letters, so that inflected forms count together.
STEMS = (4, 5, 6)
BINS = 1 << 20
#: Examples that training sees: at most about so many toxic and unlabelled texts.
TOXIC_SAMPLE = 3_000
UNLABELLED_SAMPLE = 9_000
FOLDS = 5


def features(word: str) -> tuple[int, ...]:
    """Hash bins of a word and its stems."""
    stems = {word + "$", *(word[:n] for n in STEMS if len(word) >= n)}
    return tuple(crc32(x.encode()) % BINS for x in stems)


def text_bins(text: str) -> np.ndarray:
    """The distinct bins of a text, sorted."""
    return np.unique(np.fromiter((b for w in set(WORD.findall(text.lower())) for b in features(w)), np.int64))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    steps: int = 300,
    rate: float = 0.1,
    surprise: float = 3.5,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Bins, their weights and the bias. Only bins take part that are more
    frequent in toxic examples than in unlabelled text, by ``surprise``
    standard deviations; the weights of others would be noise, which adds up
    over long texts."""
    if not toxic or not unlabelled:
        return np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior)))
    share = lambda texts: np.bincount(np.concatenate(texts).astype(np.int64), minlength=BINS) / len(texts)
    usual, among = share(unlabelled), share(toxic)
    spread = np.sqrt((usual * (1 - usual) + 1 / len(toxic)) / len(toxic))
    bins = np.flatnonzero(among - usual > surprise * spread)
    column = np.full(BINS, -1)
    column[bins] = np.arange(len(bins))

    def matrix(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = [column[t[column[t] >= 0]] for t in texts]
        row = np.repeat(np.arange(len(texts)), [len(f) for f in found])
        return row, np.concatenate(found)

    sides = [(*matrix(texts), len(texts)) for texts in (toxic, unlabelled)]
    weights, bias = np.zeros(len(bins)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(bins) + 1), np.zeros(len(bins) + 1)
    for step in range(1, steps + 1):
        z = [np.bincount(row, weights[col], minlength=n) + bias for row, col, n in sides]
        likely = [sigmoid(x) for x in z]
        # slopes of the sigmoid loss: toxic examples as toxic; then unlabelled text as clean, less the toxic share
        steep = [p * (1 - p) for p in likely]
        slopes = [-prior * steep[0], 0 * steep[1]]
        if likely[1].mean() - prior * likely[0].mean() >= 0:
            slopes = [slopes[0] - prior * steep[0], steep[1]]
        gradient = np.zeros(len(bins) + 1)
        for slope, (row, col, n) in zip(slopes, sides):
            gradient[:-1] += np.bincount(col, slope[row], minlength=len(bins)) / n
            gradient[-1] += slope.mean()
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        move = rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights -= move[:-1]
        bias -= move[-1]
    return bins, weights, bias


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in ``FOLDS``, by the
    checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Bins, weights and bias learnt from labelled documents that aren't held out.

    Toxic examples are rows with ``toxic`` = 1. The unlabelled text is drawn
    from all labelled rows without reading their labels, so that its toxic
    share is the one that labels show. Both samples are bounded, drawn evenly
    by a hash of ``doc_id`` and learnt from whole texts. Null labels and labels
    without a document are ignored; without toxic examples nothing is toxic. An
    id labelled more than once is toxic if any of its labels says so; of texts
    that share an id the least one is learnt from.
    """
    rows = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out())
    rows = rows.groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n = counts.get(1, 0), sum(counts.values())
    prior = min(0.9, max(1e-4, n_toxic / max(n, 1)))
    drawn = lambda seed, bound, of: F.abs(F.xxhash64("doc_id", F.lit(seed)) % 1_000_000) < int(1e6 * bound / max(of, 1))
    rows = rows.select(
        "doc_id",
        ((F.col("toxic") == 1) & drawn(1, TOXIC_SAMPLE, n_toxic)).alias("example"),
        drawn(2, UNLABELLED_SAMPLE, n).alias("unlabelled"),
    ).where("example or unlabelled")
    # one row for each drawn id, so the samples' bounds hold for what is broadcast and for what is learnt
    texts = docs.select("doc_id", "text").join(F.broadcast(rows), "doc_id")
    texts = texts.groupBy("doc_id", "example", "unlabelled").agg(F.min("text").alias("text")).drop("doc_id")

    def to_bins(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            yield frame.assign(bins=[text_bins(t) for t in frame.text]).drop(columns="text")

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        bins, weights, bias = fit(list(frame.bins[frame.example]), list(frame.bins[frame.unlabelled]), prior)
        return pd.DataFrame({"bins": [bins], "weights": [weights], "bias": [bias]})

    model = (
        texts.mapInPandas(to_bins, "example boolean, unlabelled boolean, bins array<long>")
        .groupBy()
        .applyInPandas(learn, "bins array<long>, weights array<double>, bias double")
        .first()
    )
    if model is None:
        return np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior)))
    return np.array(model.bins, np.int64), np.array(model.weights), model.bias


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A column function from a text to its score, learnt from ``docs``."""
    bins, weights, bias = learn_toxicity(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast((dict(zip(bins.tolist(), range(len(bins)))), weights, bias))

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        column, weights, bias = model.value
        telling: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            scores = [np.empty(0)]
            for frame in slices([batch.to_frame("text")]):
                texts = [set(WORD.findall(t.lower())) for t in frame.text]
                if len(telling) > 1_000_000:
                    telling.clear()
                for word in set().union(*texts).difference(telling):
                    telling[word] = tuple(column[b] for b in features(word) if b in column)
                found = ({c for columns in map(telling.__getitem__, words) for c in columns} for words in texts)
                scores.append(sigmoid(np.array([weights[list(columns)].sum() if columns else 0.0 for columns in found]) + bias))
            yield pd.Series(np.concatenate(scores))

    return F.pandas_udf(scored, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to
    1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on).

    Scores come from the text alone. Null and empty texts get the score of a
    text without any telling word. Repeated rows are scored each.
    """
    score = toxicity_scorer(docs, labels)
    rows = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text isn't scored as
    toxic. Each row is judged where it lies; nothing is shuffled."""
    score = toxicity_scorer(docs, labels)
    return docs.where(score(F.col("text")) < 0.5)
