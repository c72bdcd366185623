"""Test that every query expressible in SQL returns the same rows as its reference SQL in DuckDB."""

import pytest

from ledgerwatch.queries import (
    detection,
    estimates,
    export,
    features,
    feed,
    ledger,
    reports,
    reviews,
    streams,
)
from ledgerwatch.queries.catalogue import MODULES, QUERIES
from tests import sample_tables
from tests.support import Answers, assert_frames_equal, run_sql

SQL_BY_QUERY = {
    export.prepare_transactions: export.PREPARED_TRANSACTIONS_SQL,
    export.profile_raw_columns: export.RAW_COLUMN_PROFILE_SQL,
    export.cleaning_report: export.CLEANING_REPORT_SQL,
    export.quarantine_rejected_rows: export.REJECTED_ROWS_SQL,
    export.conflicting_duplicates: export.CONFLICTING_DUPLICATES_SQL,
    export.describe_prepared: export.PREPARED_STATISTICS_SQL,
    ledger.csv_handover: ledger.HANDED_OVER_LEDGER_SQL,
    ledger.transaction_type_variants: ledger.TYPE_VARIANTS_SQL,
    ledger.location_frequencies: ledger.LOCATION_FREQUENCIES_SQL,
    ledger.daily_spend: ledger.DAILY_SPEND_SQL,
    ledger.account_baselines: ledger.ACCOUNT_BASELINES_SQL,
    ledger.zscore_outliers: ledger.ZSCORE_OUTLIERS_SQL,
    ledger.zscore_threshold_sweep: ledger.THRESHOLD_SWEEP_SQL,
    ledger.spending_bursts: ledger.SPENDING_BURSTS_SQL,
    ledger.suspicious_time_activity: ledger.SUSPICIOUS_TIMES_SQL,
    ledger.prior_history_zscores: ledger.PRIOR_HISTORY_SQL,
    ledger.leave_one_out_outliers: ledger.LEAVE_ONE_OUT_SQL,
    ledger.iterative_zscore_clipping: ledger.CLIPPED_OUTLIERS_SQL,
    features.build_feature_table: features.FEATURE_TABLE_SQL,
    features.describe_features: features.FEATURE_STATISTICS_SQL,
    features.scaler_statistics: features.SCALER_SQL,
    features.standardise_features: features.STANDARDISED_FEATURES_SQL,
    features.feature_drift_by_month: features.FEATURE_DRIFT_SQL,
    features.feature_correlation: features.FEATURE_CORRELATION_SQL,
    feed.merge_feed: feed.MERGED_LEDGER_SQL,
    feed.upsert_corrections: feed.CORRECTED_LEDGER_SQL,
    feed.update_account_baselines: feed.UPDATED_BASELINES_SQL,
    feed.refresh_daily_spend: feed.RESTATED_DAILY_SPEND_SQL,
    feed.repair_velocity: feed.REPAIRED_VELOCITY_SQL,
    feed.zscore_flag_changes: feed.FLAG_CHANGES_SQL,
    feed.scale_feed_features: feed.SCALED_FEED_FEATURES_SQL,
    streams.stream_clean_transactions: streams.CLEANED_FEED_SQL,
    streams.stream_feed_quality: streams.FEED_QUALITY_SQL,
    streams.stream_daily_spend: streams.FEED_DAILY_SPEND_SQL,
    streams.stream_zscore_alerts: streams.RUNNING_ALERTS_SQL,
    streams.stream_velocity: streams.ARRIVAL_VELOCITY_SQL,
    streams.stream_burst_windows: streams.BURST_WINDOWS_SQL,
    streams.stream_baseline_heatmap: streams.BASELINE_HEATMAP_SQL,
    reviews.zscore_rule_vs_reviews: reviews.RULE_AGAINST_VERDICTS_SQL,
}

# Fixed-size outputs among queries without reference SQL; the rest return no rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    detection.detector_agreement: 1,
    estimates.approx_quantiles: 16,
    reports.flag_correlation: 9,
    reports.kpi_summary: 1,
    reports.publish_reports: 10,
    reviews.tune_settings_on_reviews: 180,
}


def parametrize_queries(queries):
    return pytest.mark.parametrize(
        "query", list(queries), ids=lambda query: query.__name__
    )


@pytest.fixture(scope="module")
def generated_answers(spark, generated_dir):
    with Answers(spark, generated_dir) as cache:
        yield cache


@pytest.fixture(scope="module")
def empty_answers(spark, tmp_path_factory):
    empty_dir = sample_tables.write_sample_tables(
        tmp_path_factory.mktemp("empty"), empty=True
    )
    with Answers(spark, empty_dir) as cache:
        yield cache


def test_all_public_sql_statements_are_covered():
    names = [
        (module, name)
        for module in MODULES
        for name in vars(module)
        if name.endswith("_SQL")
    ]
    public_sql = {
        getattr(module, name) for module, name in names if not name.startswith("_")
    }
    assert public_sql == set(SQL_BY_QUERY.values())


@parametrize_queries(SQL_BY_QUERY)
def test_query_matches_sql_on_generated_tables(generated_answers, query):
    generated_answers.start(SQL_BY_QUERY)
    assert_frames_equal(
        generated_answers(query), run_sql(SQL_BY_QUERY[query], generated_answers.folder)
    )


@parametrize_queries(SQL_BY_QUERY)
def test_query_matches_sql_on_edge_cases_with_hot_keys(cramped_answers, query):
    cramped_answers.start(SQL_BY_QUERY)
    expected = run_sql(SQL_BY_QUERY[query], cramped_answers.folder)
    assert not expected.empty
    assert_frames_equal(cramped_answers(query), expected)


@parametrize_queries(QUERIES.values())
def test_query_handles_empty_tables(empty_answers, query):
    empty_answers.start(QUERIES.values())
    if query in SQL_BY_QUERY:
        assert_frames_equal(
            empty_answers(query), run_sql(SQL_BY_QUERY[query], empty_answers.folder)
        )
    else:
        assert len(empty_answers(query)) == EMPTY_INPUT_ROW_COUNTS.get(query, 0)
