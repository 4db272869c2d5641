"""Singular values and right singular vectors of a small square matrix by qd transforms.

Householder reflections bring the matrix to upper bidiagonal form. The dqds
algorithm (differential quotient-difference with shifts) finds the squares of its
singular values, small ones as accurately as large ones. A twisted factorisation of
the shifted tridiagonal matrix then gives each vector directly.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-3  # relative distance below which neighbouring vectors are kept orthogonal explicitly


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, superdiagonal b and orthogonal V with matrix = U B V'."""
    m = matrix.astype(float).copy()
    n = len(m)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector u for which x - 2 u (u'x) has only its first entry left."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for k in range(n):
        u = reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(u, u @ m[k:, k:])
        if k < n - 2:
            u = reflector(m[k, k + 1 :])
            m[k:, k + 1 :] -= 2 * np.outer(m[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(m).copy(), np.diag(m, 1).copy(), v


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One qd transform of the array shifted down by `shift`, and its least pivot."""
    d = q[0] - shift
    least, out_q, out_e = d, [], []
    for i in range(len(e)):
        pivot = d + e[i]
        ratio = q[i + 1] / pivot if pivot else np.inf
        out_q.append(pivot)
        out_e.append(e[i] * ratio)
        d = d * ratio - shift
        least = min(least, d)
        if not least >= 0:
            return q, e, -1.0
    return [*out_q, d], out_e, least


def squared_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an unreduced bidiagonal matrix, falling."""
    q, e = (a * a).tolist(), (b * b).tolist()
    found, total, guess = [], 0.0, 0.0
    while q:
        n = len(q)
        if n == 1 or e[-1] <= EPS * EPS * (total + q[-1]):
            found.append(total + q.pop())
            if e:
                e.pop()
            guess = 0.0
            continue
        if q[0] < q[-1]:  # small values leave faster from the end where they already are
            q.reverse()
            e.reverse()
        if min(e) <= EPS * EPS * total:
            # Two independent parts: the end of the array goes on alone.
            cut = max(i for i, x in enumerate(e) if x <= EPS * EPS * total)
            for part_q, part_e in ((q[: cut + 1], e[:cut]), (q[cut + 1 :], e[cut + 1 :])):
                found += (total + squared_values(np.sqrt(part_q), np.sqrt(part_e))).tolist()
            break
        while True:
            new_q, new_e, least = _dqds_step(q, e, guess)
            if least >= 0:
                break
            guess = guess / 4 if guess > EPS * q[-1] else 0.0
        q, e, total = new_q, new_e, total + guess
        # The smaller value of the last two rows lies above the least value by little once e is small.
        x, y, z = q[-2], q[-1], e[-1]
        half = (x + y + z) / 2
        guess = min(least, x * y / (half + np.sqrt(max(half * half - x * y, 0.0)))) * (1 - 4 * EPS) if half else 0.0
    return np.sort(np.array(found))[::-1]


class _Twisted:
    """B'B - value, factored from both ends towards the row where they meet best."""

    def __init__(self, a: np.ndarray, b: np.ndarray, value: float):
        n, tiny = len(a), EPS * EPS * max(value, np.finfo(float).tiny / EPS**3)
        self.down, self.up, pivots, backs = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
        d, off = a * a, b * b
        s = -value
        meet = np.zeros(n)
        for i in range(n):
            meet[i] = s
            pivots[i] = d[i] + s or -tiny
            if i < n - 1:
                self.down[i] = a[i] * b[i] / pivots[i]
                s = off[i] * s / pivots[i] - value
        p = d[-1] - value
        for i in range(n - 1, -1, -1):
            meet[i] += p + value
            if i:
                backs[i] = off[i - 1] + p or -tiny
                self.up[i] = a[i - 1] * b[i - 1] / backs[i]
                p = d[i - 1] * p / backs[i] - value
        self.at = int(np.argmin(np.abs(meet)))
        self.pivots = np.concatenate((pivots[: self.at], [meet[self.at] or tiny], backs[self.at + 1 :]))

    def solve(self, y: np.ndarray) -> np.ndarray:
        y, n = y.copy(), len(y)
        for i in range(self.at):
            y[i + 1] -= self.down[i] * y[i]
        for i in range(n - 1, self.at, -1):
            y[i - 1] -= self.up[i] * y[i]
        y /= self.pivots
        for i in range(self.at - 1, -1, -1):
            y[i] -= self.down[i] * y[i + 1]
        for i in range(self.at + 1, n):
            y[i] -= self.up[i] * y[i - 1]
        return y / np.linalg.norm(y)


def _vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of an unreduced bidiagonal matrix, one column a value."""
    out, first = np.zeros((len(a), len(values))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * values[k - 1]:
            first = k
        factors = _Twisted(a, b, value)
        z = factors.solve(np.eye(len(a))[factors.at])
        near = out[:, first:k]
        for turn in range(4 if k > first else 0):
            # Start anew: the direct vector may repeat one already found.
            z = np.random.default_rng(k).standard_normal(len(a)) if turn == 0 else factors.solve(z)
            z -= near @ (near.T @ z)
            z -= near @ (near.T @ z)
            z /= np.linalg.norm(z)
        out[:, k] = z
    return out


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest singular values that are not zero, squared, and their right vectors."""
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(0), np.zeros((len(matrix), 0))
    a, b, v = bidiagonalize(matrix / size)
    # Entries below rounding error split the matrix or stand for a zero value.
    least = EPS * np.sqrt(np.sum(a * a) + np.sum(b * b))
    a = np.where(np.abs(a) < least * EPS, least * EPS, a)
    cuts = np.flatnonzero(np.abs(b) <= least) + 1
    values, vectors = [], []
    for start, end in zip([0, *cuts], [*cuts, len(a)], strict=True):
        own = squared_values(a[start:end], b[start : end - 1])
        own = own[own > (len(a) * least) ** 2][:count]
        values.append(own)
        vectors.append(v[:, start:end] @ _vectors(a[start:end], b[start : end - 1], own))
    values, vectors = np.concatenate(values), np.concatenate(vectors, axis=1)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order] * size * size, vectors[:, order]
