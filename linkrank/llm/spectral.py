"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``A - shift * I`` has eigenvalue 1 where ``A`` lies above the
shift and -1 where it lies below. It gives the projector on one invariant subspace,
so the matrix splits into two smaller ones, until each has one row. Polar factors
come from the dynamically weighted Halley iteration, which needs only QR
decompositions and ends within about six steps for any matrix.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_MOST_STEPS = 30


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, itself symmetric."""
    size = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS  # a bound below every singular value of x that is not lost to rounding
    for _ in range(_MOST_STEPS):
        if low < 1 - 1e-15:
            d = np.cbrt(4 * (1 - low**2) / low**4)
            root = np.sqrt(1 + d)
            wa = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        else:
            wa = 3.0
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(size)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * (q[:size] @ q[size:].T)
        new = (new + new.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        change, x = np.linalg.norm(new - x), new
        if low > 1 - 1e-12 and change < 1e-8:  # convergence is cubic: the next change is below rounding
            break
    return x


def _split(a: np.ndarray, shift: float, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the subspace above ``shift``."""
    projector = (polar_factor(a - shift * np.eye(len(a))) + np.eye(len(a))) / 2
    above = int(round(np.trace(projector)))
    basis = projector @ rng.standard_normal((len(a), above))
    for _ in range(2):
        basis = projector @ np.linalg.qr(basis)[0]
    return np.linalg.qr(basis, mode="complete")[0], above


def _vectors(a: np.ndarray, scale: float, rng: np.random.Generator) -> np.ndarray:
    size = len(a)
    middle = np.trace(a) / size
    if size == 1 or np.linalg.norm(a - middle * np.eye(size)) <= _EPS * scale:
        return np.eye(size)
    diagonal = np.sort(np.diag(a))
    best = None
    # An eigenvalue next to the shift cannot be told apart; another shift then splits cleanly.
    for shift in (np.median(diagonal), middle, (diagonal[0] + middle) / 2, (diagonal[-1] + middle) / 2):
        if np.linalg.norm(a - shift * np.eye(size)) == 0:
            continue
        basis, above = _split(a, shift, rng)
        if not 0 < above < size:
            continue
        left = np.linalg.norm(basis[:, :above].T @ a @ basis[:, above:])
        if best is None or left < best[0]:
            best = left, basis, above
        if left <= 4 * size * _EPS * scale:
            break
    if best is None:  # every eigenvalue is the same up to rounding
        return np.eye(size)
    _, basis, above = best
    parts = []
    for part in (basis[:, :above], basis[:, above:]):
        inner = part.T @ a @ part
        parts.append(part @ _vectors((inner + inner.T) / 2, scale, rng))
    return np.hstack(parts)


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(eigenvalues, eigenvectors in columns)`` of a symmetric matrix, largest first."""
    if not a.any():
        return np.zeros(len(a)), np.eye(len(a))
    vectors = _vectors(a, float(np.linalg.norm(a)), np.random.default_rng(20240611))
    vectors = np.linalg.qr(vectors)[0]
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
