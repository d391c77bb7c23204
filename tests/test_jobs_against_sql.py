"""Check every job expressible in SQL against its reference query on sample, edge-case and empty tables."""

import pytest

from tests.compare import assert_rows_equal, run_reference_sql
from tillwise.plans import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    kmeans_fits,
    kmeans_fits_sql,
    maintenance,
    maintenance_sql,
    segment_reports,
    segment_reports_sql,
    waiting_times,
    waiting_times_sql,
)
from tillwise.streaming import lines, readings, results_sql, tickets

REFERENCE_SQL = {
    ingest.load_ticket_lines: ingest_sql.LOADED_LINES,
    ingest.ingest_till_exports: ingest_sql.PARSED_TILL_LINES,
    ingest.ticket_conflicts: ingest_sql.TICKET_CONFLICTS,
    ingest.distinct_ticket_headers: ingest_sql.TICKET_HEADERS,
    ingest.distinct_stores: ingest_sql.STORE_SITES,
    features.ticket_features: features_sql.TICKET_FEATURES,
    features.pivot_item_counts: features_sql.ITEM_VECTORS,
    features.fill_missing_counts: features_sql.WIDE_ITEM_COUNTS,
    features.onehot_vocabulary: features_sql.STORE_VOCABULARY,
    features.onehot_encode: features_sql.ENCODED_TICKETS,
    features.onehot_encode_new_lines: features_sql.ENCODED_UPDATES,
    features.feature_covariance: features_sql.FEATURE_COVARIANCE,
    maintenance.ticket_features_upsert: maintenance_sql.CORRECTED_FEATURES,
    maintenance.store_segments_refresh: maintenance_sql.SEGMENT_COUNTS_BEFORE_AND_AFTER,
    maintenance.daily_tagging_backfill: maintenance_sql.DAILY_SEGMENT_TOTALS,
    kmeans_fits.kmeans_inertia: kmeans_fits_sql.TRIAL_INERTIA,
    segment_reports.kmeans_assign: segment_reports_sql.NEAREST_CENTRES,
    segment_reports.segment_profile: segment_reports_sql.SEGMENT_PROFILE,
    segment_reports.store_modal_segment: segment_reports_sql.STORE_MODES,
    segment_reports.store_segment_changes: segment_reports_sql.WEEKLY_DOMINANCE,
    segment_reports.segment_outliers: segment_reports_sql.SEGMENT_OUTLIERS,
    segment_reports.segment_top_baskets: segment_reports_sql.TOP_BASKETS,
    waiting_times.em_fit: waiting_times_sql.COLUMN_FIT,
    waiting_times.em_parameter_trace: waiting_times_sql.PARAMETER_TRACE,
    waiting_times.em_responsibility_trace: waiting_times_sql.GAMMA_TRACE,
    waiting_times.em_classify_readings: waiting_times_sql.CLASSIFIED_SERIES,
    waiting_times.em_responsibility: waiting_times_sql.READING_SCORES,
    waiting_times.em_fit_per_series: waiting_times_sql.SERIES_FITS,
    waiting_times.em_log_likelihood: waiting_times_sql.TRIAL_LIKELIHOODS,
    waiting_times.em_update: waiting_times_sql.TRIAL_UPDATES,
    waiting_times.em_best_of_trials: waiting_times_sql.TRIAL_FITS,
    waiting_times.em_order_time_peaks: waiting_times_sql.ORDER_TIME_PEAKS,
    lines.stream_till_ingest: results_sql.TILL_FILE_TOTALS,
    lines.stream_line_upserts: maintenance_sql.LATEST_UPDATES,
    lines.stream_hourly_item_counts: results_sql.HOURLY_ITEM_COUNTS,
    tickets.stream_ticket_tagging: results_sql.TAGGED_TICKETS,
    tickets.stream_store_segments: results_sql.DAILY_DOMINANT_SEGMENTS,
    readings.stream_mixture_monitor: results_sql.DAILY_READING_METRICS,
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        job(spark, data_dir), run_reference_sql(REFERENCE_SQL[job], data_dir)
    )
