"""Price distribution and listing coverage statistics that complement the panel's means."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.operators.categories import build_sorted_dictionary, with_ids
from quadra.operators.filters import where_computed
from quadra.operators.listings import filter_panel_listings
from quadra.operators.quantiles import with_quantiles
from quadra.runtime import materialize, run_concurrently
from quadra.schema import SALE_OFFER, TARGET_COL

IQR_MULTIPLIER = 1.5
OUTLIER_TOLERANCE = 1e-6

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def price_quartiles(listings_df: DataFrame, offer: str = SALE_OFFER) -> DataFrame:
    """Compute the mean price, exact quartiles and outlier count per month and neighbourhood.

    An outlier lies more than 1.5 interquartile ranges outside the quartiles.
    """
    quartiles = {"q25_m2": 0.25, "median_m2": 0.5, "q75_m2": 0.75}
    price = F.col(TARGET_COL)
    q25 = F.col("q25_m2")
    q75 = F.col("q75_m2")
    outlier_margin = IQR_MULTIPLIER * (q75 - q25) + OUTLIER_TOLERANCE
    stats_df = (
        with_quantiles(
            materialize(_select_prices(listings_df, offer)),
            ["date", "bairro"],
            TARGET_COL,
            quartiles,
        )
        .groupBy("date", "bairro")
        .agg(
            F.count("*").alias("n_priced"),
            F.avg(price).alias("mean_m2"),
            *[F.first(name).alias(name) for name in quartiles],
            F.count_if(
                (q25 - price > outlier_margin) | (price - q75 > outlier_margin)
            ).alias("n_outliers"),
        )
    )
    return _with_neighbourhood_ids(stats_df, listings_df).select(
        "date", "id", "n_priced", "mean_m2", *quartiles, "n_outliers"
    )


def yearly_price_spread(
    listings_df: DataFrame, offer: str = SALE_OFFER, accuracy: int = 1000
) -> DataFrame:
    """Estimate the yearly 10th, 50th and 90th price percentiles, per neighbourhood id and overall (``all``).

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    percentiles_df = (
        _select_prices(listings_df, offer)
        .withColumn("ano", F.year("date"))
        .groupingSets([["ano", "bairro"], ["ano"]], "ano", "bairro")
        .agg(
            (F.grouping("bairro") == 1).alias("is_market"),
            F.count("*").alias("n_priced"),
            F.percentile_approx(TARGET_COL, [0.1, 0.5, 0.9], accuracy).alias("found"),
        )
    )
    return _with_neighbourhood_ids(percentiles_df, listings_df).select(
        F.when(F.col("is_market"), "all")
        .otherwise(F.col("id").cast("string"))
        .alias("series"),
        "ano",
        "n_priced",
        *[
            F.col("found")[index].alias(name)
            for index, name in enumerate(("p10", "p50", "p90"))
        ],
    )


def market_coverage(listings_df: DataFrame, offer: str = SALE_OFFER) -> DataFrame:
    """Estimate distinct ads and neighbourhoods per month, and distinct ads over the trailing 12 months.

    The trailing count is a union of twelve monthly HyperLogLog sketches, so the listings are scanned only once.
    """

    def build_hll_sketch(col_name: str) -> Column:
        # Hash first, because the sketch would skip empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), HLL_LG_CONFIG_K
        )

    def get_current_month_value(value: Column) -> Column:
        return F.max(F.when(F.col("age") == 0, value))

    monthly_df = (
        filter_panel_listings(listings_df, offer)
        .groupBy("date")
        .agg(
            F.count("*").alias("n"),
            build_hll_sketch("anuncio_id").alias("ads"),
            build_hll_sketch("bairro").alias("names"),
        )
    )
    return (
        monthly_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy(F.add_months("date", "age").alias("date"))
        .agg(
            get_current_month_value(F.col("n")).alias("n_listings"),
            get_current_month_value(F.hll_sketch_estimate("ads")).alias("n_ads"),
            get_current_month_value(F.hll_sketch_estimate("names")).alias("n_bairros"),
            F.hll_sketch_estimate(F.hll_union_agg("ads")).alias("n_ads_12m"),
        )
        .filter(F.col("n_listings").isNotNull())
    )


def _with_neighbourhood_ids(
    aggregated_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Join neighbourhood ids onto aggregated rows. The ids come from a separate scan of only the name column."""
    tasks = [
        lambda: materialize(aggregated_df),
        lambda: build_sorted_dictionary(listings_df),
    ]
    return with_ids(*run_concurrently(listings_df.sparkSession, tasks))


def _select_prices(listings_df: DataFrame, offer: str) -> DataFrame:
    return where_computed(
        filter_panel_listings(listings_df, offer).select("date", "bairro", TARGET_COL),
        F.col(TARGET_COL).isNotNull(),
    )
