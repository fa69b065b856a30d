"""Singular values and right singular vectors of a small square matrix.

Householder reflections turn the matrix into an upper bidiagonal one. The
quotient-difference recurrence with shifts (dqds) finds its singular values
without forming a product, so small ones keep their leading digits. Twisted
factorisations then give each value's vector directly.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(np.float64).eps)
#: Squared singular values whose relative distance is smaller share a cluster.
CLUSTER_GAP = 1e-6


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of ``matrix`` = U B V'."""
    work, right = matrix.astype(np.float64), np.eye(len(matrix))

    def reflection(x: np.ndarray) -> np.ndarray | None:
        size = np.linalg.norm(x)
        if size == 0 or not x[1:].any():
            return None
        v = x.copy()
        v[0] += np.copysign(size, v[0])
        return v / np.linalg.norm(v)

    for k in range(len(work) - 1):
        v = reflection(work[k:, k])
        if v is not None:
            work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        v = reflection(work[k, k + 1 :])
        if v is not None:
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds transform: the new q and e, and the differences on the way."""
    d, new_q, new_e, seen = q[0] - shift, [], [], []
    for i in range(len(e)):
        seen.append(d)
        total = d + e[i]
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*seen, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Descending squares of a bidiagonal matrix's singular values.

    Each shift is the Newton step from zero, 1 / sum(1 / d), which never
    passes the least square that is left. A transform that still turns
    negative by rounding is made again without a shift.
    """
    found, blocks = [], [(list(diagonal**2), list(above**2), 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        while e:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (base + q[i + 1])), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], base))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            plain_q, plain_e, d = _step(q, e, 0.0)
            shift = (1 - 4 * EPS) / sum(1 / x for x in d) if min(d) > 0 else 0.0
            if shift > EPS * base:
                new_q, new_e, d = _step(q, e, shift)
                if min(d) >= 0:
                    q, e, base = new_q, new_e, base + shift
                    continue
            q, e = plain_q, plain_e
        found.append(base + q[0])
    return np.sort(found)[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, of an unreduced bidiagonal
    matrix for all ``squares`` at once.

    B'B - s is factorised from the top and from the bottom; both meet where
    the twist's pivot is least, and the vector is read off from there.
    """
    n, many = len(diagonal), len(squares)
    pivots, lower = diagonal**2, above / diagonal[:-1]
    top, bottom = np.empty((n, many)), np.empty((n, many))
    down, up = np.empty((n - 1, many)), np.empty((n - 1, many))

    def nonzero(x: np.ndarray, size: float) -> np.ndarray:
        return np.where(x == 0, EPS * size + np.finfo(np.float64).tiny, x)

    top[0] = -squares
    for i in range(n - 1):
        down[i] = pivots[i] * lower[i] / nonzero(pivots[i] + top[i], pivots[i])
        top[i + 1] = down[i] * lower[i] * top[i] - squares
    bottom[-1] = pivots[-1] - squares
    for i in reversed(range(n - 1)):
        ratio = pivots[i] / nonzero(pivots[i] * lower[i] ** 2 + bottom[i + 1], pivots[i])
        up[i] = lower[i] * ratio
        bottom[i] = bottom[i + 1] * ratio - squares
    twist = np.abs(top + bottom + squares).argmin(axis=0)
    vectors = np.zeros((n, many))
    vectors[twist, np.arange(many)] = 1
    for i in range(n - 1):
        vectors[i + 1] = np.where(twist <= i, -up[i] * vectors[i], vectors[i + 1])
    for i in reversed(range(n - 1)):
        vectors[i] = np.where(twist > i, -down[i] * vectors[i + 1], vectors[i])
    return vectors / np.linalg.norm(vectors, axis=0)


def _part_clusters(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Where values nearly agree, their twisted vectors may lean on each other.
    Plane rotations then part them, starting from the vectors made orthogonal."""
    if np.all(squares[:-1] - squares[1:] > CLUSTER_GAP * squares[:-1]):
        return vectors
    vectors = np.linalg.qr(vectors)[0]
    image = (np.diag(diagonal) + np.diag(above, 1)) @ vectors
    turned = True
    while turned:
        turned = False
        for i in range(len(squares)):
            for j in range(i + 1, len(squares)):
                a, b = image[:, i], image[:, j]
                dot, square_a, square_b = a @ b, a @ a, b @ b
                if abs(dot) <= len(a) * EPS * np.sqrt(square_a * square_b) + EPS**2:
                    continue
                turned, zeta = True, (square_b - square_a) / (2 * dot)
                t = np.copysign(1, zeta) / (abs(zeta) + np.hypot(1, zeta))
                turn = np.array([[1, t], [-t, 1]]) / np.hypot(1, t)
                for columns in (image, vectors):
                    columns[:, [i, j]] = columns[:, [i, j]] @ turn
    return vectors[:, np.argsort(-(image**2).sum(axis=0), kind="stable")]


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, descending, and their unit
    right singular vectors as columns."""
    n = len(matrix)
    size = float(np.abs(matrix).max(initial=0.0))
    if size == 0:
        return np.zeros(n), np.eye(n)
    diagonal, above, right = bidiagonalise(matrix / size)
    # a diagonal entry of zero would end the factorisations; this one is below rounding
    diagonal[np.abs(diagonal) < EPS / n] = EPS / n
    squares, vectors = np.empty(n), np.zeros((n, n))
    cuts = [0, *(np.flatnonzero(np.abs(above) <= EPS) + 1), n]
    for a, b in zip(cuts, cuts[1:]):
        squares[a:b] = squared_singular_values(diagonal[a:b], above[a : b - 1])
        own = twisted_vectors(diagonal[a:b], above[a : b - 1], squares[a:b])
        vectors[a:b, a:b] = _part_clusters(diagonal[a:b], above[a : b - 1], squares[a:b], own)
    order = np.argsort(-squares, kind="stable")
    return squares[order] * size**2, right @ vectors[:, order]
