"""Exact one-sided confidence bounds for a binomial rate (Clopper and Pearson, 1934)."""

import math

import numpy as np

BISECTION_STEPS = 50


def clopper_pearson_upper_bound(errors: int, trials: int, significance: float) -> float:
    """Return the largest rate for which ``P(X <= errors) >= significance``, where ``X ~ Binomial(trials, rate)``."""
    if errors >= trials:
        return 1.0
    counts = np.arange(errors + 1)
    log_binom_coeffs = np.concatenate(
        [[0.0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > math.log(significance) else (low, rate)
    return high
