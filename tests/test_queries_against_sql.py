"""Check that every query expressible in SQL returns the same columns, types and rows as DuckDB."""

import pytest

from quadra.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    listings,
    listings_sql,
    market,
    market_sql,
    panels,
    panels_sql,
    refresh,
    refresh_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    panels.monthly_panel: panels_sql.SALE_PANEL,
    panels.rent_panel_month_end: panels_sql.MONTH_END_RENT_PANEL,
    panels.dated_feed_panel: panels_sql.DATED_FEED_PANEL,
    panels.panel_all_offers: panels_sql.OFFER_PANELS,
    panels.rent_yield_panel: panels_sql.RENTAL_YIELDS,
    panels.median_price_panel: panels_sql.PRICE_QUARTILES,
    panels.panel_rollup: panels_sql.PERIOD_ROLLUP,
    listings.flatten_records: listings_sql.FLAT_LISTINGS,
    listings.clean_listings: listings_sql.CLEAN_LISTINGS,
    listings.listing_quarantine: listings_sql.LISTING_PROBLEMS,
    listings.listing_quality_report: listings_sql.FIELD_QUALITY,
    listings.sorted_category_ids: listings_sql.NEIGHBOURHOOD_IDS,
    market.deduplicated_panel: market_sql.DEDUPLICATED_PANEL,
    market.asking_price_changes: market_sql.ASKING_PRICE_CHANGES,
    market.collection_delays: market_sql.COLLECTION_DELAYS,
    market.market_price_index: market_sql.MARKET_PRICE_INDEX,
    market.price_spikes: market_sql.PRICE_SPIKES,
    features.first_seen_ids: features_sql.FIRST_SEEN_IDS,
    features.normalize_panel: features_sql.NORMALIZED_PANEL,
    features.temporal_features: features_sql.TEMPORAL_FEATURES,
    features.past_only_features: features_sql.PAST_ONLY_FEATURES,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.temporal_split: features_sql.TEMPORAL_SPLIT,
    features.split_by_time_column: features_sql.SPLIT_BY_COLLECTION_TIME,
    features.median_impute: features_sql.IMPUTED_FEATURES,
    features.robust_scale: features_sql.SCALED_FEATURES,
    features.price_growth: features_sql.PRICE_GROWTH,
    features.calendar_features: features_sql.CALENDAR_FEATURES,
    features.series_coverage: features_sql.SERIES_COVERAGE,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.leakage_audit: features_sql.LEAKAGE_AUDIT,
    evaluation.evaluation_report: evaluation_sql.PREDICTIONS,
    evaluation.model_spec: evaluation_sql.MODEL_SPECS,
    evaluation.model_metrics: evaluation_sql.MODEL_METRICS,
    evaluation.metrics_by_id: evaluation_sql.METRICS_BY_ID,
    evaluation.metrics_by_month: evaluation_sql.METRICS_BY_MONTH,
    evaluation.select_champion: evaluation_sql.CHAMPIONS,
    evaluation.blend_weight_search: evaluation_sql.BLEND_WEIGHT_SEARCH,
    evaluation.blend_out_of_sample: evaluation_sql.BLEND_OUT_OF_SAMPLE,
    evaluation.worst_predictions: evaluation_sql.WORST_PREDICTIONS,
    evaluation.champion_significance: evaluation_sql.CHAMPION_SIGNIFICANCE,
    evaluation.errors_by_price_band: evaluation_sql.ERRORS_BY_PRICE_BAND,
    evaluation.run_comparison: evaluation_sql.RUN_COMPARISON,
    evaluation.prediction_intervals: evaluation_sql.PREDICTION_INTERVALS,
    training.naive_baselines: training_sql.NAIVE_BASELINES,
    refresh.panel_incremental_refresh: refresh_sql.REFRESHED_PANEL,
    refresh.stable_category_ids: refresh_sql.STABLE_IDS,
    refresh.panel_upsert: refresh_sql.UPSERTED_PANEL,
    refresh.feature_refresh: refresh_sql.REFRESHED_FEATURES,
    streams.stream_monthly_panel: streams_sql.NAMED_SALE_PANEL,
    streams.stream_latest_features: streams_sql.LATEST_FEATURES,
    streams.stream_error_monitor: streams_sql.MONTHLY_MODEL_ERRORS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), SQL_BY_QUERY[query], tables)
