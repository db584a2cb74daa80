"""Elastic net regression fitted in a single scan.

The objective depends on the data only through its Gram matrix, which Spark computes with map-side
partial aggregation. One matrix can be reused for any number of penalties, and per-period matrices sum
to the matrix of their union, so tuning and backtesting need no additional scans.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.functions.names import quoted
from quadra.functions.numbers import sql_double
from quadra.models import solver
from quadra.models.scaling import Scaler
from quadra.operators.split import TemporalSplit, log_target
from quadra.schema import InputError


@dataclass(frozen=True)
class ElasticNetPenalty:
    """The regularization strength (``alpha``) and the L1 share of the penalty (``l1_ratio``)."""

    alpha: float = 0.01
    l1_ratio: float = 0.2

    def __post_init__(self):
        if not (self.alpha >= 0 and 0 <= self.l1_ratio <= 1):
            raise InputError(
                "The penalty needs an alpha of 0 or more and an L1 ratio between 0 and 1"
            )

    @property
    def l1(self) -> float:
        return self.alpha * self.l1_ratio

    @property
    def l2(self) -> float:
        return self.alpha * (1 - self.l1_ratio)


@dataclass(frozen=True)
class LinearFit:
    """The coefficients of a fitted elastic net and its minimised objective value."""

    intercept: float
    weights: tuple[float, ...]
    objective: float

    @classmethod
    def from_gram(
        cls, gram: np.ndarray, penalty: ElasticNetPenalty = ElasticNetPenalty()
    ) -> "LinearFit":
        """Fit an elastic net from the output of ``gram_matrix``."""
        intercepts, weights, objectives = solver.solve(
            gram[None], penalty.l1, penalty.l2
        )
        return cls(intercepts.item(), tuple(weights[0].tolist()), objectives.item())

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Build the SQL expression for the fitted value from one SQL expression per feature."""
        products = [
            f"{sql_double(w)} * ({expr})"
            for w, expr in zip(self.weights, feature_exprs, strict=True)
            if w
        ]
        return " + ".join([sql_double(self.intercept), *products])

    def price(self, scaler: Scaler) -> Column:
        """Return the predicted price column, computed from the raw features before imputation and scaling."""
        return F.expm1(F.expr(self.sql(scaler.scaled_sql())))


def fit_elastic_net(
    split: TemporalSplit,
    scaler: Scaler,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
) -> LinearFit:
    """Fit ln(1 + price) on the scaled features of the training rows, pooled over all series."""
    return LinearFit.from_gram(
        gram_matrix(scaler.scale(split.train), split.features, log_target()), penalty
    )


def gram_matrix(df: DataFrame, features: Sequence[str], label: Column) -> np.ndarray:
    """Compute the Gram matrix (sums of products) of ``(1, features..., label)``. ``df`` must not be empty."""
    return gram_matrices(df, features, label, F.lit(0))[0]


def gram_matrices(
    df: DataFrame, features: Sequence[str], label: Column, group_key: Column
) -> dict[int, np.ndarray]:
    """Compute a ``gram_matrix`` for each value of ``group_key``, a low-cardinality period index."""
    terms = {
        f"t{index}": term
        for index, term in enumerate([F.lit(1.0), *map(quoted, features), label])
    }
    # Grouping by matrix row keeps the aggregate narrow enough for whole-stage codegen.
    matrix_rows = (
        df.select(group_key.alias("group"), *terms.values())
        .toDF("group", *terms)
        .select("*", F.posexplode(F.array(*terms)).alias("index", "factor"))
        .groupBy("group", "index")
        .agg(F.expr(f"array({', '.join(f'sum(factor * {name})' for name in terms)})"))
    )
    matrices = {}
    for group, index, sums in matrix_rows.collect():
        matrices.setdefault(group, np.zeros((len(terms), len(terms))))[index] = sums
    return matrices
