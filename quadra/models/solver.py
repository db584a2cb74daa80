"""Batched elastic net solver for Gram matrices aggregated by Spark."""

import numpy as np

MAX_ITERATIONS = 8000
TOLERANCE = 1e-12


def solve(
    grams: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise ``mean((z - b - w.x)^2) / 2 + l1 * |w| + l2 * w.w / 2`` for a batch of problems.

    Each matrix holds the sums of products of ``(1, x..., z)``. Returns intercepts, weights and objective values.
    Coordinate descent identifies the active set (the non-zero weights), and Newton steps optimise over it.
    Coordinate descent alone would converge slowly, because lags and their moving averages are collinear.
    """
    moments = grams / grams[:, :1, :1]
    mean = moments[:, 0, 1:]
    covariance = moments[:, 1:, 1:] - mean[:, :, None] * mean[:, None, :]
    n_features = mean.shape[1] - 1
    hessian = covariance[:, :n_features, :n_features] + l2 * np.eye(n_features)
    target_cov = covariance[:, :n_features, n_features]

    weights = np.zeros_like(target_cov)
    unconverged = np.arange(len(grams))
    for _ in range(MAX_ITERATIONS):
        problems = (hessian[unconverged], target_cov[unconverged])
        previous_weights = weights[unconverged]
        updated_weights = _coordinate_sweep(*problems, previous_weights, l1)
        weights[unconverged] = _solve_active_set(*problems, updated_weights, l1)
        unconverged = unconverged[
            np.abs(updated_weights - previous_weights).max(axis=1) > TOLERANCE
        ]
        if not unconverged.size:
            break

    intercepts = mean[:, n_features] - (mean[:, :n_features] * weights).sum(axis=1)
    smooth_loss = covariance[:, n_features, n_features] / 2 + (
        weights * (_batch_matvec(hessian, weights) / 2 - target_cov)
    ).sum(axis=1)
    return intercepts, weights, smooth_loss + l1 * np.abs(weights).sum(axis=1)


def _coordinate_sweep(
    hessian: np.ndarray, target_cov: np.ndarray, weights: np.ndarray, l1: float
) -> np.ndarray:
    """Run one pass of coordinate descent, soft-thresholding each weight with the others held fixed."""
    weights = weights.copy()
    diagonal = _clipped_diagonal(hessian)
    for j in range(weights.shape[1]):
        partial_residual_cov = (
            target_cov[:, j]
            - (hessian[:, j] * weights).sum(axis=1)
            + diagonal[:, j] * weights[:, j]
        )
        weights[:, j] = (
            np.sign(partial_residual_cov)
            * np.maximum(np.abs(partial_residual_cov) - l1, 0)
            / diagonal[:, j]
        )
    return weights


def _solve_active_set(
    hessian: np.ndarray, target_cov: np.ndarray, weights: np.ndarray, l1: float
) -> np.ndarray:
    """Optimise the non-zero weights with their signs fixed. A weight that reaches zero leaves the active set."""
    identity = np.eye(weights.shape[1])
    weights, unconverged = weights.copy(), np.arange(len(weights))
    while unconverged.size:
        h = hessian[unconverged]
        c = target_cov[unconverged]
        w = weights[unconverged]
        active = w != 0
        damping = np.where(active, TOLERANCE * _clipped_diagonal(h), 1.0)
        active_hessian = (
            h * (active[:, :, None] & active[:, None, :])
            + damping[:, :, None] * identity
        )
        negative_gradient = active * (c - _batch_matvec(h, w) - l1 * np.sign(w))
        step = np.linalg.solve(active_hessian, negative_gradient[:, :, None])[:, :, 0]
        zero_crossings = np.divide(
            -w, step, out=np.full_like(w, np.inf), where=w * step < 0
        )
        step_size = np.minimum(zero_crossings.min(axis=1, keepdims=True), 1.0)
        weights[unconverged] = np.where(
            zero_crossings <= step_size, 0.0, w + step_size * step
        )
        unconverged = unconverged[step_size[:, 0] < 1]
    return weights


def _clipped_diagonal(matrices: np.ndarray) -> np.ndarray:
    return np.maximum(np.diagonal(matrices, axis1=1, axis2=2), TOLERANCE)


def _batch_matvec(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (matrices @ vectors[:, :, None])[:, :, 0]
