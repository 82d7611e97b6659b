"""Singular values and right singular vectors of a small square matrix.

The matrix is made bidiagonal by Householder reflections. The differential qd algorithm with
shifts then finds the squared singular values without subtracting large numbers from each
other, so that small ones are as accurate as large ones, and a twisted factorisation gives the
vector to each value.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which (1 - 2 v v') x has only a first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    norm = np.linalg.norm(v)
    return v / norm if norm else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U' A V for orthogonal U and V, and V."""
    a, n = matrix.astype(float).copy(), len(matrix)
    right = np.eye(n)
    for k in range(n - 1):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        v = _reflector(a[k, k + 1:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One qd transform, and the least of its pivots: if negative, the shift was too large."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = least = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            break
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
        least = min(least, d)
    new_q[-1] = d
    return new_q, new_e, least


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix without zeros on its diagonal, in
    falling order."""
    blocks, found = [(diagonal ** 2, upper ** 2, 0.0)], []
    while blocks:
        q, e, moved = blocks.pop()
        if len(q) == 1:
            found.append(q[0] + moved)
            continue
        negligible = np.flatnonzero(e <= (100 * EPS) ** 2 * (moved + np.minimum(q[:-1], q[1:])))
        if len(negligible):
            cut = negligible[-1] + 1
            blocks += [(q[:cut], e[:cut - 1], moved), (q[cut:], e[cut:], moved)]
            continue
        if q[0] < q[-1]:  # small values are found at the end
            q, e = q[::-1], e[::-1]
        # The smaller value of the last two rows is close to the least one, or above it.
        total, product = q[-2] + e[-1] + q[-1], q[-2] * q[-1]
        shift = 2 * product / (total + np.sqrt(max(total * total - 4 * product, 0.0)))
        for _ in range(8):
            new_q, new_e, least = _step(q, e, shift)
            if least >= 0:
                break
            shift = shift + least if 0 < shift + least < shift else shift / 4
        else:
            shift = 0.0
            new_q, new_e, _ = _step(q, e, shift)
        blocks.append((new_q, new_e, moved + shift))
    return np.sort(found)[::-1]


def _vectors_at(diagonal: np.ndarray, upper: np.ndarray, value: float):
    """Vectors z with (B'B - value) z close to 0, the closest first: one for each place at
    which the factorisations from both ends can meet."""
    n = len(diagonal)
    d, l = diagonal ** 2, upper / diagonal[:-1]
    nonzero = lambda x: x if x else EPS * EPS * d.max()
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        down[i] = d[i] * l[i] / nonzero(s[i] + d[i])
        s[i + 1] = down[i] * l[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / nonzero(d[i] * l[i] ** 2 + p[i + 1])
        up[i] = l[i] * ratio
        p[i] = p[i + 1] * ratio - value
    for k in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[k] = 1.0
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


def principal_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``matrix`` in falling order, and as columns the right
    singular vectors of the first ``most``, without those that are zero to rounding."""
    n = len(matrix)
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(n), np.zeros((n, 0))
    diagonal, upper, right = bidiagonalise(matrix / scale)
    # A zero on the diagonal would end the qd transform; this moves no value beyond rounding.
    diagonal[np.abs(diagonal) < EPS * EPS] = EPS * EPS
    values = squared_values(diagonal, upper)
    bidiagonal = np.diag(diagonal) + np.diag(upper, 1)
    found: list[np.ndarray] = []
    for value in values[:most]:
        if value <= (8 * n * EPS) ** 2 * values[0]:
            break
        # Equal values share a plane: their vectors come from different meeting places.
        best, least = None, np.inf
        for z in _vectors_at(diagonal, upper, value):
            for _ in range(2):
                for other in found:
                    z = z - (other @ z) * other
            norm = np.linalg.norm(z)
            if norm > 1e-3:
                z = z / norm
                error = np.linalg.norm(bidiagonal.T @ (bidiagonal @ z) - value * z)
                if error < least:
                    best, least = z, error
                if error <= 8 * n * EPS * values[0]:
                    break
        if best is None:
            raise ArithmeticError("no independent vector found")
        found.append(best)
    return values * scale ** 2, right @ np.array(found).reshape(-1, n).T
