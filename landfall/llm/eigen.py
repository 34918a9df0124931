"""Largest eigenvalues of a symmetric matrix by contour integration.

A circle in the complex plane around part of the spectrum picks out the
eigenvectors that belong there: the integral of (zI - A)^-1 along it is the
projection onto them.  It is approximated by solving with A at a few points
of the circle, and Rayleigh-Ritz then gives the single eigenvectors.  How many there must
be is known beforehand from the signs of pivots (the inertia), so none is missed.
"""

from __future__ import annotations

import numpy as np

INSIDE = 12
"""Most eigenvalues looked for within one circle, unless they lie too close to be divided."""
CLOSE = 1e-10
"""Eigenvalues that differ by less, relative to the largest, stay within one circle."""
POINTS = 8
ROUNDS = 30


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (by reflections)."""
    a = matrix.astype(float)
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_below(diagonal: np.ndarray, beside: np.ndarray, value: float) -> int:
    """Eigenvalues below ``value``: the negative pivots when the matrix less ``value`` is eliminated."""
    least = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0.0)) + np.finfo(float).tiny
    below, pivot = 0, 1.0
    for entry, side in zip(diagonal, [0.0, *beside], strict=True):
        pivot = entry - value - side * side / pivot
        if abs(pivot) < least:
            pivot = -least
        below += pivot < 0
    return below


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their eigenvectors as columns."""
    random = np.random.default_rng(1)
    block = random.standard_normal((len(matrix), min(len(matrix), count + max(4, count // 2))))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    circle = (high - low) / 2 * np.exp(0.5j * np.pi * (nodes + 1))
    scale = max(abs(low), abs(high), np.abs(matrix).max())
    best = np.inf
    for number in range(1, ROUNDS + 1):
        # The lower half of the circle gives the complex conjugate of the upper half.
        block = sum(w / 2 * (z * np.linalg.solve(((low + high) / 2 + z) * np.eye(len(matrix)) - matrix, block)).real
                    for z, w in zip(circle, weights, strict=True))
        basis = np.linalg.qr(block)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ turned
        off = np.abs(matrix @ block - block * values).max(axis=0) / scale
        # Directions beyond the wanted ones may have a value inside, but never settle there.
        inside = (values > low) & (values < high) & (off < 1e-12)
        if inside.sum() == count:
            if off[inside].max() >= best / 2:
                return values[inside][::-1], block[:, inside][:, ::-1]
            best = off[inside].max()
        elif number % 4 == 0:  # many eigenvalues lie just outside: make room for them
            block = np.hstack([block, random.standard_normal(block.shape)])[:, :len(matrix)]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {inside.sum()} were found")


def largest_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, with unit eigenvectors as columns.

    Eigenvalues that are zero within rounding are left out, so there may be fewer.
    """
    matrix = (matrix + matrix.T) / 2
    diagonal, beside = tridiagonal(matrix)
    widest = np.abs(matrix).sum(axis=1).max(initial=0.0)
    zero = len(matrix) * np.finfo(float).eps * 8 * widest
    total = len(matrix)
    ranges = [(zero, widest * 1.001, count_below(diagonal, beside, zero), total)]
    values, vectors = [np.zeros(0)], [np.zeros((total, 0))]
    while ranges and sum(map(len, values)) < count:
        low, high, below_low, below_high = ranges.pop()
        if below_high - below_low > INSIDE and (cut := _gap(diagonal, beside, low, high)):
            below = count_below(diagonal, beside, cut)
            ranges += [(low, cut, below_low, below), (cut, high, below, below_high)]
        elif below_high > below_low:
            found = eigenvectors_between(matrix, low, high, below_high - below_low)
            values.append(found[0])
            vectors.append(found[1])
    return np.concatenate(values)[:count], np.concatenate(vectors, axis=1)[:, :count]


def _gap(diagonal: np.ndarray, beside: np.ndarray, low: float, high: float) -> float | None:
    """A value between ``low`` and ``high`` with no eigenvalue close by, as near to the middle as there is one."""
    room = (high - low) / 400
    if room < CLOSE * np.abs(diagonal).max():
        return None
    for share in sorted(np.linspace(0.02, 0.98, 49), key=lambda s: abs(s - 0.5)):
        cut = low + share * (high - low)
        if count_below(diagonal, beside, cut - room) == count_below(diagonal, beside, cut + room):
            return cut
    return None
