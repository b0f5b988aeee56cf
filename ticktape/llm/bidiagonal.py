"""Leading principal directions of a square factor by quotient differences.

Householder reflections make the factor bidiagonal. Its singular values come
from the dqds algorithm, whose steps only add, multiply and divide positive
numbers and so keep all digits of small ones, and each direction from a twisted
factorisation, which solves for the vector from the place where it is largest.
"""

from __future__ import annotations

import math

import numpy as np

_EPS = np.finfo(float).eps
_TINY = 1e-290


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection maps ``x`` to a multiple of the first axis; zero if it is one already."""
    v = x.copy()
    if not np.any(v[1:]):
        return np.zeros_like(v)
    v /= np.abs(v).max()
    v[0] += math.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor P of ``r = U B P'`` for a square ``r``."""
    b, n = r.astype(float), len(r)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k < n - 2:
            v = _reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diagonal(b).copy(), np.diagonal(b, 1).copy(), right


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One dqds step: the new quotients and differences, the least pivot, and whether only the last one fell below zero."""
    pivot, least, new_q, new_e = q[0] - shift, q[0] - shift, [], []
    for i, difference in enumerate(e):
        if pivot < 0:
            return [], [], pivot, False
        new_q.append(max(pivot + difference, _TINY))
        ratio = q[i + 1] / new_q[-1]
        new_e.append(difference * ratio)
        pivot = pivot * ratio - shift
        least = min(least, pivot)
    return [*new_q, pivot], new_e, least, True


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, the greatest first."""
    size = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not size:
        return np.zeros(len(diagonal))
    out = []
    blocks = [(np.maximum((diagonal / size) ** 2, _EPS ** 2 * 1e-4).tolist(), ((upper / size) ** 2).tolist(), 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        cut = next((i for i in reversed(range(len(e))) if e[i] <= _EPS ** 2 * (total + min(q[i], q[i + 1]))), None)
        if not e:
            out.append(q[0] + total)
        elif cut is not None:
            blocks += [(q[:cut + 1], e[:cut], total), (q[cut + 1:], e[cut + 1:], total)]
        else:
            # The least eigenvalue of the last two rows is a good guess at that of all.
            a, b, c = q[-2] + e[-1], math.sqrt(q[-1]) * math.sqrt(e[-1]), q[-1]
            shift = max(0.0, (a * c - b * b) / ((a + c) / 2 + math.hypot((a - c) / 2, b)))
            for attempt in range(6):
                new_q, new_e, least, late = _shifted(q, e, shift)
                if least >= 0:
                    break
                shift = max(0.0, shift + least) * (1 - 4 * _EPS) if late and attempt < 2 else shift / 4 if attempt < 4 else 0.0
            blocks.append((new_q, new_e, total + shift))
    return np.sort(out)[::-1] * size ** 2


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How well each place suits as the twist for an eigenvalue of ``B'B``, and the factors above and below it."""
    n = len(diagonal)
    d = diagonal ** 2
    low = upper / diagonal[:-1]
    down, up = np.zeros(n), np.zeros(n)
    above, below = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    down[0], up[-1] = -value, d[-1] - value
    for i in range(n - 1):
        above[i] = d[i] * low[i] / ((d[i] + down[i]) or _EPS ** 2)
        down[i + 1] = above[i] * low[i] * down[i] - value
    for i in reversed(range(n - 1)):
        up[i + 1] = up[i + 1] or _EPS ** 2
        ratio = d[i] / ((d[i] * low[i] ** 2 + up[i + 1]) or _EPS ** 2)
        below[i] = low[i] * ratio
        up[i] = up[i + 1] * ratio - value
    return np.abs(down + up + value), above, below


def leading_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of ``r'r`` and their unit eigenvectors as columns; those that are zero but for rounding are left out."""
    diagonal, upper, right = bidiagonalise(r)
    values = squared_singular_values(diagonal, upper)
    values = values[:most][values[:most] > values[0] * (_EPS * len(r)) ** 2] if len(values) and values[0] > 0 else values[:0]
    scale = math.sqrt(values[0]) if len(values) else 1.0
    diagonal = np.where(np.abs(diagonal) < scale * _EPS * 1e-2, scale * _EPS * 1e-2, diagonal) / scale
    vectors: list[np.ndarray] = []
    for value in values / scale ** 2:
        unsuited, above, below = _twisted(diagonal, upper / scale, value)
        best = np.zeros(len(r))
        for twist in np.argsort(unsuited, kind="stable"):
            z = np.zeros(len(r))
            z[twist] = 1
            steps = [(i, i + 1, above[i]) for i in reversed(range(twist))] + [(i + 1, i, below[i]) for i in range(twist, len(r) - 1)]
            for to, near, factor in steps:
                z[to] = -factor * z[near]
                if abs(z[to]) > 1e100:
                    z /= abs(z[to])
            z /= np.linalg.norm(z)
            for _ in range(2):  # equal eigenvalues leave the direction open
                for other in vectors:
                    z -= (other @ z) * other
            if np.linalg.norm(z) > np.linalg.norm(best):
                best = z
            if np.linalg.norm(best) > 0.5:
                break
        vectors.append(best / np.linalg.norm(best))
    return values, right @ np.array(vectors).reshape(-1, len(r)).T
