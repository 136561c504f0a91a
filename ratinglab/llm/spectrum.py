"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

By Sylvester's law of inertia, the factors LDLᵀ of a matrix shifted by s have
as many positive pivots as there are eigenvalues above s.  The matrix is made
tridiagonal once, so that a count takes time in proportion to its rows.  Counts
close in on each leading eigenvalue until no other is near; Rayleigh quotient
iteration then converges cubically, and counts on both sides of the value
found certify its number.
"""

from __future__ import annotations

import numpy as np


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    off = np.zeros(max(0, len(a) - 1))
    for k in range(len(a) - 1):
        mirror = a[k + 1:, k].copy()
        off[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= off[k]
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            rest = a[k + 1:, k + 1:]
            image = rest @ mirror
            image -= (mirror @ image) * mirror
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
    return np.diag(a).copy(), off


def eigenvalues_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """The number of eigenvalues greater than ``shift``: positive pivots of the shifted matrix."""
    least = np.finfo(float).tiny / np.finfo(float).eps * max(1.0, float(np.max(off ** 2, initial=0)))
    positive, pivot = 0, 1.0
    for a, b in zip((diagonal - shift).tolist(), [0.0, *(off ** 2).tolist()]):
        pivot = a - b / pivot
        if abs(pivot) < least:
            pivot = -least
        positive += pivot > 0
    return positive


def _rayleigh(matrix: np.ndarray, shift: float, others: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, orthogonal to the rows of ``others``."""
    rng = np.random.default_rng(len(others))
    vector = rng.standard_normal(len(matrix))
    value = shift
    for step in range(40):
        vector = vector - others.T @ (others @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps keep the shift, to start near the eigenvalue asked for
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= tolerance:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + tolerance) * np.eye(len(matrix)), vector)
    vector = vector - others.T @ (others @ vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` greatest eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues below a 1e-10th of the matrix's norm count as zero and are left
    out.  Equal eigenvalues get any orthogonal vectors of their space.
    """
    n = len(matrix)
    bound = float(np.abs(matrix).sum(1).max()) if n else 0.0  # no eigenvalue is greater
    if bound == 0:
        return np.zeros(0), np.zeros((0, n))
    tolerance = 8 * n * np.finfo(float).eps * bound
    form = tridiagonal(matrix)
    zero, top = max(1e-10 * bound, 100 * tolerance), bound * (1 + 1e-9)
    counts = {zero: eigenvalues_above(*form, zero), top: 0}
    values, vectors = [], np.zeros((0, n))
    for number in range(1, min(count, counts[zero]) + 1):
        low = max(s for s, c in counts.items() if c >= number)
        high = min(s for s, c in counts.items() if c < number)
        while True:
            near = counts[low] - counts[high] == 1 or high - low <= 2 * tolerance
            if near:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, tolerance / 8)
                if low - 2 * tolerance <= value <= high + 2 * tolerance:
                    break
                if high - low <= 2 * tolerance:
                    raise ArithmeticError(f"no eigenvector found for eigenvalue {number}")
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(*form, middle)
            low, high = (middle, high) if counts[middle] >= number else (low, middle)
        for side in (value - 2 * tolerance, value + 2 * tolerance):
            counts[side] = eigenvalues_above(*form, side)
        if not counts[value + 2 * tolerance] < number <= counts[value - 2 * tolerance]:
            raise ArithmeticError(f"eigenvalue {value} is not number {number}")
        values.append(value)
        vectors = np.vstack((vectors, vector))
    return np.array(values), vectors
