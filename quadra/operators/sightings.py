"""Ad history analysis. An ad is often collected several times, sometimes long after the month it belongs to.

All operators here use aggregations with a map-side combine, so an ad with a very large number of
observations does not cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadra.functions.dates import to_month_index
from quadra.operators.filters import where_computed
from quadra.operators.listings import (
    filter_offer,
    is_offer,
    filter_panel_listings,
    prepare_listings,
)
from quadra.operators.panel import (
    added_totals,
    cell_totals,
    identified_cells,
    means,
    totalled_measures,
)
from quadra.runtime import materialize
from quadra.schema import (
    AD_ID_COL,
    COLLECTED_AT_COL,
    SALE_OFFER,
    TARGET_COL,
    require_columns,
)


def build_deduplicated_panel(listings: DataFrame, offer: str = SALE_OFFER) -> DataFrame:
    """Build the panel with each ad counted once per month and neighbourhood, using the mean of its observations.

    The standard panel overweights ads that stay on the market, which tend to be overpriced.
    Each listing with a null ad ID counts as a separate ad.
    """
    require_columns(listings.columns, [AD_ID_COL], "the listings")
    ad_totals = cell_totals(listings, is_offer(offer), by=[AD_ID_COL])

    def average_per_ad(total_col: str, count_col: str) -> Column:
        return F.when(
            F.col(AD_ID_COL).isNull() | (F.col(count_col) == 0), F.col(total_col)
        ).otherwise(F.col(total_col) / F.col(count_col))

    deduplicated_cols = {
        "n_ads": average_per_ad("n_listings", "n_listings").cast("bigint")
    }
    for name in totalled_measures(ad_totals):
        deduplicated_cols[f"sum_{name}"] = average_per_ad(f"sum_{name}", f"n_{name}")
        deduplicated_cols[f"n_{name}"] = average_per_ad(f"n_{name}", f"n_{name}").cast(
            "bigint"
        )
    ad_totals = ad_totals.withColumns(deduplicated_cols)
    panel_totals = identified_cells(
        materialize(ad_totals.groupBy("date", "bairro").agg(*added_totals(ad_totals)))
    )
    return panel_totals.select(
        "date", "id", "n_listings", "n_ads", *means(panel_totals)
    )


def asking_price_changes(listings: DataFrame, offer: str = SALE_OFFER) -> DataFrame:
    """Summarise asking price changes between each ad's first and last observation, by the month first seen.

    ``change_pct`` is the geometric mean over ads observed again at a later time. Only observations
    with an ad ID, a collection time and a positive price are included.
    """
    require_columns(listings.columns, [AD_ID_COL, COLLECTED_AT_COL], "the listings")
    observations = prepare_listings(
        filter_offer(listings, offer).dropna(subset=[AD_ID_COL, COLLECTED_AT_COL])
    )
    observation_struct = F.struct(
        F.col(COLLECTED_AT_COL).alias("time"), F.col("preco").alias("price")
    )
    ads = (
        where_computed(observations, F.col("preco") > 0)
        .groupBy(AD_ID_COL)
        .agg(
            F.min(observation_struct).alias("first"),
            F.max(observation_struct).alias("last"),
        )
    )
    is_seen_again = F.col("last.time") > F.col("first.time")
    log_change = F.when(is_seen_again, F.log("last.price") - F.log("first.price"))
    return ads.groupBy(F.trunc("first.time", "month").alias("date")).agg(
        F.count("*").alias("n_ads"),
        F.count_if(is_seen_again).alias("n_seen_again"),
        F.count_if(log_change < 0).alias("n_cut"),
        F.count_if(log_change > 0).alias("n_raised"),
        (100 * F.expm1(F.avg(log_change))).alias("change_pct"),
        F.avg(F.when(is_seen_again, F.datediff("last.time", "first.time"))).alias(
            "mean_days"
        ),
    )


def collection_delays(listings: DataFrame, offer: str = SALE_OFFER) -> DataFrame:
    """Measure late-arriving listings per panel month, to show when a month is complete enough to train on.

    Returns one row per month and delay. ``known_pct`` is the percentage of the month's listings collected within
    that delay, ``known_m2`` is their mean price, and ``revision_pct`` is how much later arrivals changed that mean.
    Listings with a null collection time are treated as having no delay.
    """
    require_columns(listings.columns, ["ano", "mes", COLLECTED_AT_COL], "the listings")
    delay = F.greatest(
        to_month_index(COLLECTED_AT_COL) - to_month_index("date"), F.lit(0)
    )
    arrivals = (
        filter_panel_listings(listings, offer)
        .groupBy("date", delay.alias("delay_months"))
        .agg(
            F.count("*").alias("n_listings"),
            F.sum(TARGET_COL).alias("total"),
            F.count(TARGET_COL).alias("n_priced"),
        )
    )
    # These windows hold only one row per collection month.
    month_window = Window.partitionBy("date")
    cumulative_window = month_window.orderBy("delay_months")
    known_mean, final_mean = [
        F.try_divide(F.sum("total").over(window), F.sum("n_priced").over(window))
        for window in (cumulative_window, month_window)
    ]
    return arrivals.select(
        "date",
        "delay_months",
        "n_listings",
        (
            100
            * F.sum("n_listings").over(cumulative_window)
            / F.sum("n_listings").over(month_window)
        ).alias("known_pct"),
        known_mean.alias("known_m2"),
        (100 * (F.try_divide(final_mean, known_mean) - 1)).alias("revision_pct"),
    )
