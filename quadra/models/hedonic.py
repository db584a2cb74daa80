"""Hedonic regression: the price premium of each property attribute, controlling for location and time.

ln(price per square metre) is regressed on the attributes, with a fixed effect for each (month,
neighbourhood) cell. The fixed effects are absorbed by centring each cell's sums of products rather than
estimated, so one scan reduces the listings to a single small matrix regardless of the number of cells.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadra.operators.listings import filter_offer, prepare_listings
from quadra.schema import ROOM_MEASURES, SALE_OFFER, TARGET_COL, existing_columns
from quadra.sources.tables import create_small_dataframe

# Within-cell variance below this threshold is treated as rounding error.
VARIATION_TOLERANCE = 1e-9

PREMIUM_SCHEMA = "attribute string, coefficient double, std_error double, n_listings bigint, n_cells bigint, n_omitted bigint"


def estimate_attribute_premiums(
    listings: DataFrame, offer: str = SALE_OFFER
) -> DataFrame:
    """Estimate the effect of ``log_area`` and of one additional room of each type on ln(price per square metre).

    Missing room counts are imputed with zero and flagged by a ``<count>_unknown`` indicator with its own coefficient.
    Listings with a null neighbourhood are grouped as one neighbourhood. Only listings without a month or without a
    positive price and area are excluded, and ``n_omitted`` counts them. Estimates are null for attributes that never
    vary within a month and neighbourhood.
    """
    room_cols = existing_columns(ROOM_MEASURES, listings.columns)
    attributes = {
        "log_area": F.log("area_m2"),
        **{name: F.coalesce(name, F.lit(0.0)) for name in room_cols},
        **{
            f"{name}_unknown": F.col(name).isNull().cast("double") for name in room_cols
        },
    }
    features_df = prepare_listings(filter_offer(listings, offer)).withColumns(
        {**attributes, "log_price": F.log(TARGET_COL)}
    )
    n_listings, n_cells, n_omitted, scatter = _within_cell_scatter_matrix(
        features_df, [*attributes, "log_price"]
    )
    estimates = _solve_least_squares(scatter, n_listings - n_cells)
    rows = [
        (name, *estimates.get(index, (None, None)), n_listings, n_cells, n_omitted)
        for index, name in enumerate(attributes)
    ]
    return create_small_dataframe(listings.sparkSession, rows, PREMIUM_SCHEMA)


def _within_cell_scatter_matrix(
    df: DataFrame, terms: list[str]
) -> tuple[int, int, int, np.ndarray]:
    """Return the counts of valid rows, cells and omitted rows, and the scatter matrix of deviations from cell means."""
    pairs = list(combinations_with_replacement(terms, 2))
    centred_sums = [
        F.expr(f"sum({a} * {b}) - sum({a}) * sum({b}) / count(*)").alias(f"{a}_{b}")
        for a, b in pairs
    ]
    is_valid = F.expr(
        "date IS NOT NULL AND log_area IS NOT NULL AND log_price IS NOT NULL"
    ).alias("used")
    cell_stats = df.groupBy("date", "bairro", is_valid).agg(
        F.count("*").alias("n"), *centred_sums
    )
    count_exprs = [
        "sum(n) FILTER (WHERE used)",
        "count_if(used)",
        "sum(n) FILTER (WHERE NOT used)",
    ]
    totals = cell_stats.selectExpr(
        *count_exprs, *[f"sum({a}_{b}) FILTER (WHERE used)" for a, b in pairs]
    ).collect()[0]
    n_rows, n_cells, n_omitted, *sums = [total or 0 for total in totals]
    upper = np.zeros((len(terms), len(terms)))
    upper[np.triu_indices(len(terms))] = sums
    return n_rows, n_cells, n_omitted, upper + np.triu(upper, 1).T


def _solve_least_squares(
    scatter: np.ndarray, dof: int
) -> dict[int, tuple[float, float]]:
    """Return (coefficient, standard error) by index for each non-constant term. The last term is the label."""
    varying = np.flatnonzero(np.diag(scatter)[:-1] > VARIATION_TOLERANCE * dof)
    if not 0 < varying.size < dof:
        return {}
    inverse = np.linalg.pinv(
        scatter[np.ix_(varying, varying)], VARIATION_TOLERANCE, hermitian=True
    )
    coefficients = inverse @ scatter[varying, -1]
    variance = max(scatter[-1, -1] - coefficients @ scatter[varying, -1], 0) / (
        dof - varying.size
    )
    return dict(
        zip(
            varying.tolist(),
            zip(coefficients.tolist(), np.sqrt(variance * np.diag(inverse)).tolist()),
        )
    )
