"""Binary quantization of randomly rotated unit vectors, using the RaBitQ estimator (Gao and Long, 2024).

Let ``c`` be the unit vector with the signs of the rotated ``x``, and ``factor = <c, x>``. For any unit ``y``,
``<c, y> / factor`` is an unbiased estimate of ``<x, y>``. Its error is ``sqrt(1 - <x, y>^2)`` times
``sqrt(1 - factor^2) / factor`` times one coordinate of a random unit vector in ``dimension - 1`` dimensions.
"""

import math

import numpy as np

# Tolerance for rounding error in estimates accumulated in float32.
ROUNDING_MARGIN = 1e-3


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Sample a uniformly random orthogonal matrix. It is seeded, so every task gets the same one."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, dimension]).standard_normal((dimension, dimension))
    )
    return q * np.sign(np.diag(r))


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and the correction factor of each row."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / math.sqrt(
        rotated.shape[1]
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Estimate the inner product of each encoded vector with each row of ``rotated``."""
    dimension = rotated.shape[1]
    signs = 2.0 * np.unpackbits(codes, axis=1, count=dimension) - 1
    return (signs / (factors[:, None] * math.sqrt(dimension))).astype(
        np.float32
    ) @ rotated.astype(np.float32).T


def compute_pruning_thresholds(
    factors: np.ndarray, dimension: int, threshold: float, z_score: float
) -> np.ndarray:
    """Return, per encoded vector, the estimate below which the cosine's upper confidence bound is under ``threshold``.

    The bound fails with a probability of at most ``exp(-z_score^2 / 2)``, and always holds if ``z_score^2`` is at
    least ``dimension - 1``.
    """
    coordinate_bound = min(z_score / math.sqrt(max(dimension - 1, 1)), 1.0)
    error_scales = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
    return (
        threshold
        - math.sqrt(1 - threshold**2) * error_scales * coordinate_bound
        - ROUNDING_MARGIN
    )
