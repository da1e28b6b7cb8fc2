"""Singular values and right singular vectors of a small square matrix.

Householder reflections bring the matrix to upper bidiagonal form; the dqds
algorithm (differential quotient-difference with shifts) then finds all squared
singular values with high relative accuracy, small ones included; and a twisted
factorisation at each of them gives its vector directly.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
TINY = np.finfo(np.float64).tiny


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and W of B = Q' A W, with A square."""
    a, w = matrix.astype(np.float64).copy(), np.eye(len(matrix))

    def reflector(x: np.ndarray) -> np.ndarray | None:
        norm = np.linalg.norm(x)
        if norm == 0:
            return None
        v = x / norm
        v[0] += 1.0 if v[0] >= 0 else -1.0
        return v / np.linalg.norm(v)

    for i in range(len(a) - 1):
        v = reflector(a[i:, i])
        if v is not None:
            a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        v = reflector(a[i, i + 1 :])
        if v is not None:
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            w[:, i + 1 :] -= 2 * np.outer(w[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def _lower_bound(q: list[float], e: list[float]) -> float:
    """A bound below the least eigenvalue: the inverse of the sum of inverse
    eigenvalues, which one step without shift yields."""
    d, inverse = q[0], 0.0
    for i in range(len(q)):
        if d <= TINY:
            return 0.0
        inverse += 1 / d
        if i < len(e):
            d *= q[i + 1] / (d + e[i])
    return 1 / inverse


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; None if the shift is too large."""
    new_q, new_e, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[i])
        ratio = q[i + 1] / max(new_q[-1], TINY)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return None if d < 0 else (new_q + [d], new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first."""
    found = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    tolerance = (10 * EPS) ** 2
    while blocks:
        q, e, known = blocks.pop()
        while q:
            # a negligible link parts the matrix; the lower part goes first
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= tolerance * (known + min(q[i], q[i + 1]))), None)
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], known))
                q, e = q[cut + 1 :], e[cut + 1 :]
            if len(q) == 1:
                found.append(known + q[0])
                break
            shift = _lower_bound(q, e) * (1 - 4 * EPS * len(q))
            if known + shift == known:
                shift = 0.0
            after = _step(q, e, shift)
            while after is None:
                shift = shift / 2 if shift > EPS * known else 0.0
                after = _step(q, e, shift)
            (q, e), known = after, known + shift
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of B'B for an accurate eigenvalue: the factorisation
    from above and the one from below meet where their pivots cancel best."""
    n = len(diagonal)
    if n == 1:
        return np.ones(1)
    pivots = np.maximum(diagonal**2, TINY).tolist()
    links = (diagonal[:-1] * upper).tolist()
    down, up = [0.0] * n, [0.0] * n
    factor_down, factor_up = [0.0] * (n - 1), [0.0] * (n - 1)
    s = -value
    for i in range(n - 1):
        down[i] = s
        plus = s + pivots[i] or TINY
        factor_down[i] = links[i] / plus
        s = factor_down[i] * (upper[i] / diagonal[i] if diagonal[i] else 0.0) * s - value
    down[n - 1] = s
    p = pivots[n - 1] - value
    for i in range(n - 2, -1, -1):
        up[i + 1] = p
        minus = upper[i] ** 2 + p or TINY
        factor_up[i] = links[i] / minus
        p = p * pivots[i] / minus - value
    up[0] = p
    k = int(np.argmin(np.abs(np.array(down) + np.array(up) + value)))
    z = np.zeros(n)
    z[k] = 1.0
    for i in range(k - 1, -1, -1):
        z[i] = -factor_down[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] = -factor_up[i] * z[i]
    return z / np.linalg.norm(z)


def _common_space(diagonal: np.ndarray, upper: np.ndarray, value: float, size: int) -> np.ndarray:
    """Orthonormal vectors for ``size`` eigenvalues that can't be told apart."""
    b = np.diag(diagonal) + np.diag(upper, 1)
    shifted = b.T @ b - value * np.eye(len(b))
    shifted[np.diag_indices(len(b))] += EPS * max(value, TINY) + EPS * np.abs(shifted).max()
    space = np.random.default_rng(0).standard_normal((len(b), size))
    for _ in range(4):
        space = np.linalg.qr(np.linalg.solve(shifted, space))[0]
    return space


def right_singular(matrix: np.ndarray, closest: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of a square matrix, largest first, and its right
    singular vectors as columns. Values closer than ``closest`` to each other,
    relatively, share a space of which any orthonormal basis is returned."""
    scale = np.abs(matrix).max(initial=0.0)
    if not len(matrix) or scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    diagonal, upper, w = bidiagonalise(matrix / scale)
    values = squared_singular_values(diagonal, upper)
    vectors = np.zeros((len(values), len(values)))
    floor = (EPS * len(values)) ** 2 * values[0]
    i = 0
    while i < len(values):
        last = i + 1
        while last < len(values) and values[last - 1] - values[last] <= closest * values[last] + floor:
            last += 1
        if last == i + 1:
            vectors[:, i] = _twisted(diagonal, upper, values[i])
        else:
            vectors[:, i:last] = _common_space(diagonal, upper, values[i:last].mean(), last - i)
        i = last
    # neighbours that are close lean on each other a little
    vectors, r = np.linalg.qr(vectors)
    return values * scale**2, w @ (vectors * np.sign(np.diag(r)))
