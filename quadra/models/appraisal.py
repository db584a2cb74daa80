"""Estimate each listing's price from the model forecast for its neighbourhood and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.functions.numbers import finite, ratio
from quadra.models.price_model import PriceModel
from quadra.operators.features import PAST_ONLY_LAG_SPEC, with_temporal_features
from quadra.operators.skew import lookup_join
from quadra.runtime import materialize
from quadra.schema import TARGET_COL


def appraise_listings(
    listings: DataFrame, panel: DataFrame, model: PriceModel
) -> DataFrame:
    """Add ``est_m2``, ``est_price`` and ``price_ratio`` (asking price / estimated price) to cleaned listings.

    ``model`` must be trained on past-only features, so that a listing's price does not leak into its own estimate.
    Each panel row is scored once. Rows with no price in the three preceding rows get no forecast.
    """
    features_df = with_temporal_features(panel, PAST_ONLY_LAG_SPEC).dropna(
        subset=[PAST_ONLY_LAG_SPEC.names([TARGET_COL])[-1]]
    )
    forecasts = materialize(
        model.predict(features_df, "est_m2").select("date", "id", "est_m2")
    )
    return (
        lookup_join(listings, forecasts, ["date", "id"])
        .withColumn(
            "est_price",
            finite(_positive_or_null("est_m2") * _positive_or_null("area_m2")),
        )
        .withColumn(
            "price_ratio",
            ratio(_positive_or_null("preco"), _positive_or_null("est_price")),
        )
    )


def _positive_or_null(col_name: str) -> Column:
    return F.when(F.col(col_name) > 0, F.col(col_name))
