"""Every deterministic job against its DuckDB statement, on the smallest
feeds and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from sitescope import jobs
from sitescope.plans import duckdb_sql as Q

from .conftest import assert_same_rows, duck

CASES = [
    (jobs.build_categories, Q.CATEGORY_DIMENSION_SQL),
    (jobs.build_business_types, Q.BUSINESS_TYPE_DIMENSION_SQL),
    (jobs.build_demographics, Q.TRACT_DIMENSION_SQL),
    (jobs.build_traffic, Q.TRAFFIC_DIMENSION_SQL),
    (jobs.build_properties, Q.PROPERTY_DIMENSION_SQL),
    (jobs.build_competitors, Q.COMPETITOR_TABLE_SQL),
    (jobs.competitor_rollup, Q.COMPETITOR_ROLLUP_SQL),
    (jobs.competitor_view, Q.COMPETITOR_VIEW_SQL),
    (jobs.property_view, Q.PROPERTY_VIEW_SQL),
    (jobs.property_cost_and_competition, Q.PROPERTY_COST_AND_COMPETITION_SQL),
    (jobs.success_labels, Q.SUCCESS_LABELS_SQL),
    (jobs.success_label_counts, Q.SUCCESS_LABEL_COUNTS_SQL),
    (jobs.competitor_spending, Q.COMPETITOR_SPENDING_SQL),
    (jobs.property_spending, Q.PROPERTY_SPENDING_SQL),
    (jobs.label_encode_business_types, Q.BUSINESS_TYPE_CODES_SQL),
    (jobs.competitor_count_per_row, Q.COMPETITOR_COUNT_PER_ROW_SQL),
    (jobs.competitors_by_category, Q.COMPETITORS_BY_CATEGORY_SQL),
    (jobs.tract_market_summary, Q.TRACT_MARKET_SUMMARY_SQL),
    (jobs.taxonomy_coverage, Q.TAXONOMY_COVERAGE_SQL),
    (jobs.tract_area_coverage, Q.TRACT_AREA_COVERAGE_SQL),
    (jobs.validate_listings, Q.LISTING_QUARANTINE_SQL),
    (jobs.validate_competitor_places, Q.COMPETITOR_PLACE_QUARANTINE_SQL),
    (jobs.listing_stream_ingest, Q.CURRENT_LISTINGS_SQL),
    (jobs.competitor_stream_rollup, Q.COMPETITOR_ROLLUP_SQL),
    (jobs.rating_histogram, Q.RATING_HISTOGRAM_SQL),
    (jobs.null_counts_per_feed, Q.NULL_COUNTS_PER_FEED_SQL),
    (jobs.listing_history, Q.LISTING_HISTORY_SQL),
    (jobs.retire_removed_listings, Q.LISTING_STATUS_SQL),
    (jobs.trade_area_competition, Q.TRADE_AREA_SQL),
    (jobs.tract_category_gap, Q.TRACT_CATEGORY_GAP_SQL),
    (jobs.estimate_missing_prices, Q.MISSING_PRICES_SQL),
    (jobs.spending_capture, Q.SPENDING_CAPTURE_SQL),
    (jobs.comparable_businesses, Q.COMPARABLE_BUSINESSES_SQL),
    (jobs.match_duplicate_places, Q.DUPLICATE_PLACES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, which, job, sql):
    raw = small_dir if which == "small" else odd_dir
    result = job(spark, raw)
    expected = duck(raw).execute(sql).fetchall()
    assert_same_rows(result.collect(), expected, result.columns)

# Natural logarithms: Spark's log1p against ln(1 + x) in DuckDB differ in the
# last digits, so these compare with a looser tolerance.
LOG_CASES = [
    (jobs.property_features, Q.PROPERTY_FEATURES_SQL),
    (jobs.competitor_density_per_property, Q.COMPETITOR_DENSITY_SQL),
    (jobs.market_saturation_index, Q.MARKET_SATURATION_SQL),
    (jobs.transformed_traffic, Q.TRANSFORMED_TRAFFIC_SQL),
    (jobs.expected_foot_traffic, Q.EXPECTED_FOOT_TRAFFIC_SQL),
    (jobs.rescore_no_competitor_clipped, Q.RESCORE_CLIPPED_SQL),
    (jobs.rescore_no_competitor_raw, Q.RESCORE_RAW_SQL),
    (jobs.no_competitor_shortlist, Q.NO_COMPETITOR_SHORTLIST_SQL),
    (jobs.competitor_presence_counts, Q.COMPETITOR_PRESENCE_SQL),
    (jobs.suitability_map_centre, Q.MAP_CENTRE_SQL),
    (jobs.describe_competitor_measures, Q.DESCRIBE_MEASURES_SQL),
    (jobs.success_group_stats, Q.SUCCESS_GROUP_STATS_SQL),
    (jobs.review_correlations, Q.REVIEW_CORRELATIONS_SQL),
    (jobs.fill_density_median, Q.FILL_DENSITY_MEDIAN_SQL),
    (jobs.category_market_summary, Q.CATEGORY_MARKET_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", LOG_CASES, ids=[c[0].__name__ for c in LOG_CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_scoring_job_matches_sql(spark, small_dir, odd_dir, which, job, sql):
    raw = small_dir if which == "small" else odd_dir
    result = job(spark, raw)
    expected = duck(raw).execute(sql).fetchall()
    assert_same_rows(result.collect(), expected, result.columns, rel=1e-7)
