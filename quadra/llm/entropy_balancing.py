"""Entropy balancing: per-document sampling rates that meet each source's word target while staying close to 1.

Minimising the relative entropy ``sum(size^(1 - p) * (rate * ln(rate) - rate + 1))`` under the constraints
``sum(size * rate) = target`` per source and ``rate <= cap`` gives the exponential tilt
``rate = min(cap, exp(tilt * size^p))`` (Hainmueller, 2012). The tilts minimise the convex dual, whose gradient is
each source's expected word count minus its target. The Hessian is diagonal, so a single aggregation computes the
Newton step for all sources.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.operators.skew import lookup_join
from quadra.runtime import materialize
from quadra.schema import InputError

TOLERANCE = 1e-7
MAX_ITERATIONS = 80


@dataclass(frozen=True)
class TiltingConfig:
    """Exponential tilting settings. Each document is sampled at most ``cap`` times.

    A ``length_power`` of 0 gives all documents in a source the same rate. A value of 1 affects the fewest documents,
    because long documents, which change the word count most, are dropped or repeated first.
    """

    cap: int = 3
    length_power: float = 0.5

    def __post_init__(self):
        if self.cap < 1 or not 0 <= self.length_power <= 1:
            raise InputError(
                "The cap must be at least 1, and the length power from 0 to 1"
            )

    def leverage(self) -> Column:
        """Return the multiplier applied to the tilt for a document of ``size`` words."""
        return F.pow("size", self.length_power)

    def rate(self) -> Column:
        """Return the sampling rate for a ``size``-word document. Sources with a null ``tilt`` get 0 or the cap."""
        return (
            F.when(
                F.col("tilt").isNotNull(),
                F.least(F.exp(F.col("tilt") * self.leverage()), F.lit(self.cap)),
            )
            .when(F.col("target") > 0, F.lit(self.cap))
            .otherwise(0.0)
        )


def solve_tilts(
    lengths_df: DataFrame, sources_df: DataFrame, config: TiltingConfig
) -> DataFrame:
    """Add ``tilt`` to ``sources_df`` (origin, source_size, target), given the ``words`` per origin and ``size``.

    Uses Newton's method, falling back to bisection when a step leaves the interval that brackets the solution.
    """
    is_solvable = (F.col("target") > 0) & (
        F.col("target") < config.cap * F.col("source_size")
    )
    min_tilt = F.least(F.log(F.try_divide("target", "source_size")), F.lit(0.0))
    state_df = sources_df.withColumns(
        {
            "tilt": F.when(is_solvable, 0.0),
            "low": min_tilt - 1,
            "high": F.lit(math.log(config.cap)),
        }
    )
    expected_words = F.col("words") * config.rate()
    curvature = F.when(config.rate() < config.cap, expected_words * config.leverage())

    for _ in range(MAX_ITERATIONS):
        totals_df = lookup_join(lengths_df, state_df, ["origin"]).groupBy(
            *state_df.columns
        )
        totals_df = materialize_summary(
            totals_df.agg(
                F.sum(expected_words).alias("taken"),
                F.sum(curvature).alias("curvature"),
            )
        )
        if (
            totals_df.filter(
                F.abs(F.col("taken") - F.col("target")) > TOLERANCE * F.col("target")
            ).count()
            == 0
        ):
            return totals_df.select(*sources_df.columns, "tilt")
        state_df = _newton_step(totals_df)
    raise RuntimeError(
        f"Entropy balancing did not converge in {MAX_ITERATIONS} iterations"
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a frequently read summary, coalesced to at most one partition per cluster core."""
    return materialize(
        summary_df.coalesce(summary_df.sparkSession.sparkContext.defaultParallelism)
    )


def _newton_step(totals_df: DataFrame) -> DataFrame:
    tilt = F.col("tilt")
    expected_words = F.col("taken")
    target = F.col("target")
    low = F.when(expected_words < target, tilt).otherwise(F.col("low"))
    high = F.when(expected_words > target, tilt).otherwise(F.col("high"))
    # Approximates the gradient (taken - target) near the solution. Further away, the log form fits an exponential better.
    gradient = expected_words * F.log(F.try_divide(expected_words, target))
    newton_tilt = tilt - F.try_divide(gradient, F.col("curvature"))
    next_tilt = F.when(newton_tilt.between(low, high), newton_tilt).when(
        tilt.isNotNull(), (low + high) / 2
    )
    return totals_df.withColumns({"tilt": next_tilt, "low": low, "high": high}).drop(
        "taken", "curvature"
    )
