"""Listings jobs against their SQL statements, run in DuckDB on the same files."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck_connection
from tablescope.jobs import listings as L

CASES = [
    ("value_counts_job", "CITY_VALUE_COUNTS_SQL"),
    ("multi_value_counts_job", "MULTI_VALUE_COUNTS_SQL"),
    ("histogram_job", "PRICE_HISTOGRAM_SQL"),
    ("density_job", "DENSITY_SQL"),
    ("grouped_sum_job", "PRICE_BY_CITY_AND_TYPE_SQL"),
    ("category_shares_job", "CITY_SHARES_SQL"),
    ("box_stats_job", "PRICE_BOX_BY_TYPE_SQL"),
    ("box_outliers_job", "PRICE_BOX_OUTLIERS_SQL"),
    ("crosstab_pct_job", "TYPE_BY_LABEL_PCT_SQL"),
    ("time_series_job", "DAILY_MEAN_PRICE_SQL"),
    ("monthly_counts_job", "MONTHLY_LISTINGS_SQL"),
    ("impute_median_job", "IMPUTE_MEDIAN_SQL"),
    ("impute_mode_job", "IMPUTE_MODE_SQL"),
    ("clip_outliers_job", "CLIP_OUTLIERS_SQL"),
    ("clean_job", "CLEANED_LISTINGS_SQL"),
    ("target_analysis_job", "STATUS_PRICE_BOX_SQL"),
    ("column_counts_job", "COLUMN_COUNTS_SQL"),
    ("numeric_summary_job", "NUMERIC_SUMMARY_SQL"),
    ("quartiles_job", "QUARTILES_SQL"),
    ("top_values_job", "TOP_VALUES_SQL"),
    ("frequency_summary_job", "FREQUENCY_SUMMARY_SQL"),
    ("date_range_job", "DATE_RANGE_SQL"),
    ("skew_report_job", "SKEW_REPORT_SQL"),
    ("missing_report_job", "MISSING_REPORT_SQL"),
    ("correlation_matrix_job", "CORRELATION_MATRIX_SQL"),
    ("ols_trend_job", "PRICE_TREND_BY_TYPE_SQL"),
    ("filter_range_job", "PRICE_RANGE_SQL"),
    ("filter_compare_job", "ROOMS_OVER_FOUR_SQL"),
    ("filter_in_job", "LOFTS_AND_CABINS_SQL"),
    ("filter_equals_job", "NOT_MARROWICK_SQL"),
    ("filter_contains_job", "DESCRIPTION_PATTERN_SQL"),
    ("filter_prefix_job", "DISTRICT_PREFIX_SQL"),
    ("filter_date_job", "LISTED_SPRING_2022_SQL"),
    ("filter_by_spec_job", "SAVED_FILTER_SQL"),
    ("filter_by_rules_job", "SAVED_RULES_SQL"),
    ("scatter_points_job", "SCATTER_AREA_PRICE_SQL"),
    ("preview_job", "PREVIEW_TOTAL_SQL"),
    ("keep_top_categories_job", "TOP_FIVE_CITIES_SQL"),
    ("line_series_job", "PRICE_AREA_SERIES_SQL"),
    ("limit_rows_job", "FIRST_100K_SQL"),
    ("sample_values_job", "FIRST_CITIES_SQL"),
    ("index_series_job", "PRICE_BY_POSITION_SQL"),
    ("pair_points_job", "PAIR_POINTS_SQL"),
    ("infer_roles_job", "ROLES_SQL"),
    ("dataset_overview_job", "OVERVIEW_SQL"),
    ("health_score_job", "HEALTH_SQL"),
    ("target_candidates_job", "TARGETS_SQL"),
    ("pick_group_column_job", "GROUP_COLUMN_SQL"),
    ("strong_pairs_job", "STRONG_PAIRS_SQL"),
    ("top_correlations_job", "TOP_CORRELATIONS_SQL"),
    ("related_columns_job", "AREA_PARTNERS_SQL"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_connection(path)


@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, folder, job, sql):
    path, con = folder
    df = getattr(L, job)(spark, path)
    assert_same(df, con, getattr(L, sql))
