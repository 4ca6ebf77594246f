"""Singular values and right singular vectors of a small matrix by way of its bidiagonal form.

Householder reflections make the matrix bidiagonal. The dqds algorithm finds
its squared singular values to high relative accuracy, small ones too, and a
twisted factorisation at each value gives the vector.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(np.float64).eps
NEGLECTED = 16 * EPS  # entries off the diagonal, as a share of those on it, that count as zero


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right rotation ``v``: ``matrix = u @ B @ v.T`` with orthogonal ``u`` and ``v``."""
    a = np.array(matrix, np.float64)
    size = a.shape[1]
    v = np.eye(size)

    def reflection(x: np.ndarray) -> tuple[np.ndarray, float]:
        w = x.copy()
        w[0] += math.copysign(np.linalg.norm(x), x[0])
        square = w @ w
        return w, 2 / square if square else 0.0

    for k in range(size):
        w, scale = reflection(a[k:, k])
        a[k:, k:] -= scale * np.outer(w, w @ a[k:, k:])
        if k < size - 2:
            w, scale = reflection(a[k, k + 1:])
            a[k:, k + 1:] -= scale * np.outer(a[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= scale * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform with a shift: new ``q`` and ``e``, and the intermediate ``d``."""
    d, new_q, new_e, steps = q[0] - shift, [], [], []
    for k in range(len(e)):
        steps.append(d)
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k] if new_q[k] else math.inf
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    steps.append(d)
    return [*new_q, d], new_e, steps


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, falling, of a bidiagonal matrix given by its squared entries.

    Every entry of ``e`` must be positive. An unshifted step bounds the smallest value from
    below (by the trace of the inverse), and the next step is shifted by that
    bound, so the entries stay positive.
    """
    q, e, total, found = q.tolist(), e.tolist(), 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= NEGLECTED ** 2 * (total + q[-1]):
            found.append(total + q.pop())
            e = e[:-1]
            continue
        q, e, steps = _qd_step(q, e, 0.0)
        if min(steps) <= 0 or e[-1] <= NEGLECTED ** 2 * (total + q[-1]):
            continue
        bound = (1 - 1e-12) / sum(1 / d for d in steps)
        next_q, next_e, steps = _qd_step(q, e, bound)
        if bound > EPS * total and min(next_q) > 0 and min(steps) > 0:
            q, e, total = next_q, next_e, total + bound
    return np.array(sorted(found, reverse=True))


def _twisted(a: np.ndarray, b: np.ndarray, value: float, near: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of ``B.T @ B`` for ``value``, orthogonal to the vectors ``near`` it.

    Factors the shifted matrix from both ends and joins the factors where the
    remainder is smallest. For values that lie close together, other joints
    give the other vectors.
    """
    size = len(a)
    q, e, off = a * a, b * b, a[:-1] * b
    least = EPS ** 2 * q.max()                     # stands in for a pivot of zero
    down, up = np.zeros(size), np.zeros(size)      # pivots from the top and from the bottom
    s, p = np.full(size, -value), np.full(size, -value)
    p[-1] = q[-1] - value
    for i in range(size):
        down[i] = s[i] + q[i] or least
        if i < size - 1:
            s[i + 1] = e[i] * (s[i] / down[i]) - value
    for i in range(size - 1, 0, -1):
        up[i] = p[i] + e[i - 1] or least
        p[i - 1] = q[i - 1] * (p[i] / up[i]) - value
    joints = np.argsort(np.abs(s + p + value), kind="stable")
    best = None
    for joint in joints[:4 * len(near) + 1].tolist():
        z = np.zeros(size)
        z[joint] = 1.0
        for i in range(joint - 1, -1, -1):
            z[i] = -off[i] * z[i + 1] / down[i]
        for i in range(joint, size - 1):
            z[i + 1] = -off[i] * z[i] / up[i + 1]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in near:
                z -= (other @ z) * other
        length = np.linalg.norm(z)
        if best is None or length > best[0]:
            best = length, z / (length or 1)
        if length > 0.5:
            break
    return best[1]


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, falling, and the right singular vectors (as columns) of the first ``count``."""
    a, b, v = bidiagonalise(matrix)
    cuts = [0, *(np.flatnonzero(np.abs(b) <= NEGLECTED * (np.abs(a[:-1]) + np.abs(a[1:]))) + 1).tolist(), len(a)]
    found = []  # (squared singular value, first row of its block, end of its block)
    for start, end in zip(cuts, cuts[1:]):
        found += [(value, start, end) for value in dqds(a[start:end] ** 2, b[start:end - 1] ** 2)]
    found.sort(key=lambda own: -own[0])
    vectors: list[np.ndarray] = []
    for k, (value, start, end) in enumerate(found[:count]):
        near = [vectors[i][start:end] for i in range(k) if found[i][1] == start and found[i][0] - value <= 1e-3 * found[i][0]]
        z = np.zeros(len(a))
        z[start:end] = _twisted(a[start:end], b[start:end - 1], value, near)
        vectors.append(z)
    return np.array([value for value, _, _ in found]), v @ np.array(vectors).reshape(-1, len(a)).T
