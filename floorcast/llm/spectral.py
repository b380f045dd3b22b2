"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of A - sI is +1 on eigenvectors whose eigenvalues lie above the shift s,
and -1 on the others. This yields a projector that splits A into two smaller problems.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
_MAX_SHIFTS = 40


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley.

    Each iteration applies the rational function that maps singular values above `lower_bound`
    closest to 1. Six iterations suffice for any matrix that is not singular to working precision.
    """
    size = len(matrix)
    iterate = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    while lower_bound < 1 - 4 * _EPSILON:
        bound_sq = lower_bound**2
        gamma = math.cbrt(4 * (1 - bound_sq) / bound_sq**2)
        root = math.sqrt(1 + gamma)
        a = root + math.sqrt(2 - gamma + 2 * (2 - bound_sq) / (bound_sq * root))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * iterate, np.eye(size)])).Q
        iterate = b / c * iterate + (a - b / c) / math.sqrt(c) * (q[:size] @ q[size:].T)
        lower_bound *= (a + b * bound_sq) / (1 + c * bound_sq)
    return iterate


def _candidate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield an estimate of the median eigenvalue, then random shifts with eigenvalues on both sides."""
    yield np.median(block.diagonal())
    mean = block.diagonal().mean()
    radius = np.linalg.norm(block - mean * np.eye(len(block))) / len(block)
    yield from mean + radius * rng.uniform(-1, 1, _MAX_SHIFTS)


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift.

    A shift that coincides with an eigenvalue leaves the subspaces coupled, so the next is tried.
    """
    identity = np.eye(len(block))
    for shift in _candidate_shifts(block, rng):
        sign = polar_factor(block - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        rank = round(projector.trace())
        if not 0 < rank < len(block):
            continue
        basis = rng.standard_normal(block.shape)
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
        upper, lower = basis[:, :rank], basis[:, rank:]
        if np.linalg.norm(lower.T @ block @ upper) <= tolerance:
            return upper, lower
    raise ArithmeticError("no shift divides the spectrum")


def eigenpairs(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield the eigenvalues of a symmetric matrix in descending order, with unit eigenvectors.

    Subspaces are split lazily, so consuming only the first few pairs skips most of the work.
    Repeated eigenvalues get an arbitrary but deterministic orthonormal basis of their eigenspace.
    Each vector is signed so that its largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    scaled = matrix / scale
    tolerance = 10 * _EPSILON * math.sqrt(len(matrix)) * np.linalg.norm(scaled)
    rng = np.random.default_rng(0)
    stack = [(scaled, np.eye(len(matrix)))]
    while stack:
        block, basis = stack.pop()
        block = (block + block.T) / 2
        diagonal = block.diagonal()
        if np.linalg.norm(block - np.diag(diagonal)) > tolerance:
            subspaces = reversed(_split_spectrum(block, tolerance, rng))
            stack += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in subspaces
            ]
            continue
        for index in np.argsort(-diagonal, kind="stable"):
            vector = basis[:, index]
            yield float(diagonal[index] * scale), vector * np.sign(
                vector[np.abs(vector).argmax()]
            )
