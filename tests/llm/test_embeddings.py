"""Embedding operators against numpy and plain loops, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from urbanflow.llm.bidiagonal import right_singular
from urbanflow.llm.hard_negatives import mine_hard_negatives, pack_planes, products, subset_sums, unpack_planes
from urbanflow.llm.vectors import steps
from urbanflow.llm.whitening import fit_whitening, identity_error, whiten

ROWS = "vec_id long, vector array<long>, label int, is_anchor boolean, whitened string, codes string"


def matrices():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    equal = np.repeat([3.0, 2.0, 1.0], 8)
    yield "random", np.triu(rng.normal(size=(24, 24)))
    yield "equal values", np.linalg.qr((turn * equal) @ turn.T)[1]
    yield "nearly equal values", np.linalg.qr((turn * (equal + 1e-9 * np.arange(24))) @ turn.T)[1]
    yield "low rank", np.linalg.qr(np.vstack([rng.normal(size=(5, 24)), np.zeros((24, 24))]))[1]
    yield "one-hot rows", np.linalg.qr(np.tile(np.eye(24), (3, 1)) - 1 / 24)[1]
    yield "zeros", np.zeros((4, 4))
    yield "one entry", np.array([[-3.0]])
    yield "symmetric ladder", np.diag(np.abs(np.arange(21) - 10.0) + 1) + np.diag(np.ones(20), 1)


@pytest.mark.parametrize("name,matrix", matrices(), ids=lambda x: x if isinstance(x, str) else "")
def test_singular_values_and_vectors(name, matrix):
    squares, vectors = right_singular(matrix)
    size = max(1.0, squares[0])
    assert np.allclose(squares, np.linalg.svd(matrix)[1] ** 2, rtol=0, atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(matrix)), atol=1e-11)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * squares, atol=1e-12 * size)


def test_steps(spark):
    rows = [[0.5, -0.01], None, [1.0, None], [float("nan")], [float("inf")], [-float("inf")], [1e30], []]
    frame = spark.createDataFrame([(r,) for r in rows], "v array<float>")
    assert [r[0] for r in frame.select(steps(F.col("v"), 64)).collect()] == [[32, -1], *[None] * 6, []]


def test_whitening(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(300, 9)) * 50 * np.arange(1, 10)).astype(np.int64) + 10**9
    vectors[:, 4] = 7  # a dimension that never changes
    vectors[100:200] = vectors[0]  # rows that repeat
    rows = [(i, v.tolist(), 1, None, "clash", None) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1, None, None, None), (1001, [], 1, None, None, None), (1002, [1, 2], None, None, None, None)]
    frame = spark.createDataFrame(rows + odd, ROWS).repartition(7)
    model = fit_whitening(frame, components=32)
    centred = vectors - vectors.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    assert model.n == 300 and model.sums == vectors.sum(axis=0).tolist() and len(model.variances) == 8
    assert np.allclose(model.variances, variances[:0:-1]) and np.isclose(model.total, variances.sum())
    assert identity_error(frame, model) < 1e-10
    found = {r.vec_id: r.whitened for r in whiten(frame, model).collect()}
    assert len(found) == 303 and found[1000] is None and found[1001] is None and found[1002] is None
    found = np.array([found[i] for i in range(300)])
    plain = centred @ axes[:, :0:-1] / np.sqrt(variances[:0:-1])
    assert np.allclose(found * np.sign((found * plain).sum(axis=0)), plain, atol=1e-9)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [5, 6], 1, None, None, None) for i in range(3)], ROWS)
    model = fit_whitening(same, components=2)
    assert len(model.variances) == 0 and identity_error(same, model) == 0
    assert [r.whitened for r in whiten(same, model).collect()] == [[], [], []]
    assert fit_whitening(same.where("vec_id < 0"), components=2) is None


def test_products_from_tables():
    rng = np.random.default_rng(1)
    anchors, others = rng.integers(-300, 300, (5, 24)), rng.integers(-512, 512, (40, 24))
    codes = pack_planes(others, 10)
    assert (unpack_planes(codes) == others).all()
    assert (products(subset_sums(anchors, np.int64), codes) == others @ anchors.T).all()


@pytest.mark.parametrize("high", [3, 1000, 1 << 25])
def test_hard_negatives(spark, high):
    """Few distinct entries make ties; long ones need sums of 64 bits."""
    rng = np.random.default_rng(high)
    vectors = rng.integers(-high // 3, high, (400, 11))
    vectors[50:120] = vectors[50]
    labels = np.where(rng.random(400) < 0.4, 0, rng.integers(0, 6, 400))
    rows = [(i, v.tolist(), int(y), i % 9 == 0, None, "clash") for i, (v, y) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1, True, None, None), (901, [1] * 11, None, True, None, None), (None, [1] * 11, 1, True, None, None),
           (902, [1 << 26] * 11, 1, True, None, None)]
    frame = spark.createDataFrame(rows + rows[:60] + odd, ROWS).repartition(5)
    expected = []
    for a in range(0, 400, 9):
        score = vectors @ vectors[a]
        order = np.lexsort((np.arange(400), -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            expected += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:5], 1)]
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = mine_hard_negatives(frame).select(*columns)
    assert sorted(map(tuple, found.collect())) == sorted(tuple(map(int, row)) for row in expected)


def test_hard_negatives_of_few_rows(spark):
    rows = [(1, [3, 1], 0, True, None, None), (2, [3], 0, False, None, None), (3, [3], 1, None, None, None)]
    frame = spark.createDataFrame(rows, ROWS)
    found = mine_hard_negatives(frame).collect()
    assert [(r.anchor_id, r.positive_id, r.negative_id, r.negative_score) for r in found] == [(1, 2, 3, 9)]
    assert mine_hard_negatives(frame.where("vec_id < 0")).count() == 0
    assert mine_hard_negatives(frame.where("vec_id = 1")).count() == 0
