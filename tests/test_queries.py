"""Compare registered queries with their reference SQL on sample data, edge cases and empty tables."""

import pytest

from feedweir.catalog import get_query_registry
from feedweir.monitoring import sql as monitoring_sql
from feedweir.plans import sql as jobs_sql
from feedweir.reports import sql as reports_sql
from tests.comparison import assert_matches_sql

QUERIES = get_query_registry()

SQL = {
    "feed_end_to_end": jobs_sql.END_TO_END_USER_POSTS_SQL,
    "extract_posts": jobs_sql.EXTRACTED_POSTS_SQL,
    "claim_and_complete": jobs_sql.DOCUMENT_STATES_SQL,
    "users_insert_new": jobs_sql.USERS_AFTER_INSERT_SQL,
    "posts_merge": jobs_sql.MERGED_POSTS_SQL,
    "assign_serial_numbers": jobs_sql.SERIAL_NUMBERS_SQL,
    "sync_pending_documents": jobs_sql.SYNCED_POSTS_SQL,
    "requeue_documents": jobs_sql.RESYNCED_POSTS_SQL,
    "sync_step_counts": jobs_sql.STEP_COUNTS_SQL,
    "sync_strict_retry": jobs_sql.STRICT_RUNS_SQL,
    "success_log_entries": jobs_sql.SUCCESS_ENTRIES_SQL,
    "rebuild_from_raw": jobs_sql.REBUILT_POSTS_SQL,
    "posts_key_compaction": jobs_sql.DEDUPLICATED_POSTS_SQL,
    "orphan_users_backfill": jobs_sql.MISSING_AUTHORS_SQL,
    "history_expiry": jobs_sql.RETAINED_VERSIONS_SQL,
    "publish_posts": jobs_sql.PUBLISHED_POSTS_SQL,
    "publish_posts_changes": jobs_sql.POST_CHANGES_SQL,
    "dashboard_for_user": jobs_sql.PANEL_TOTALS_SQL,
    "user_posts_view": reports_sql.USER_POSTS_SQL,
    "headline_kpis": reports_sql.HEADLINE_KPIS_SQL,
    "users_by_city": reports_sql.USERS_BY_CITY_SQL,
    "user_options": reports_sql.USER_OPTIONS_SQL,
    "posts_over_time": reports_sql.POSTS_OVER_TIME_SQL,
    "user_histograms": reports_sql.USER_HISTOGRAMS_SQL,
    "recent_posts": reports_sql.RECENT_POSTS_SQL,
    "recent_posts_top": reports_sql.FIRST_PAGE_SQL,
    "user_activity_summary": reports_sql.USER_ACTIVITY_SQL,
    "city_daily_trend": reports_sql.CITY_DAILY_TREND_SQL,
    "top_posters_per_city": reports_sql.TOP_POSTERS_SQL,
    "weekly_cohort_retention": reports_sql.COHORT_RETENTION_SQL,
    "linked_accounts": reports_sql.LINKED_ACCOUNTS_SQL,
    "trending_title_words": reports_sql.TRENDING_WORDS_SQL,
    "title_edit_history": reports_sql.TITLE_EDITS_SQL,
    "redelivery_daily": reports_sql.REDELIVERY_SQL,
    "late_deliveries_daily": reports_sql.LATE_DELIVERIES_SQL,
    "user_profile_drift": reports_sql.PROFILE_DRIFT_SQL,
    "user_profile_history": reports_sql.PROFILE_HISTORY_SQL,
    "posts_as_of": reports_sql.POSTS_AS_OF_SQL,
    "users_as_of": reports_sql.USERS_AS_OF_SQL,
    "poll_health": monitoring_sql.POLL_HEALTH_SQL,
    "poll_payload_changes": monitoring_sql.PAYLOAD_CHANGES_SQL,
    "poll_to_post_latency": monitoring_sql.POLL_LATENCY_SQL,
    "ingest_status": monitoring_sql.INGEST_STATUS_SQL,
    "stage_duplicate_files": monitoring_sql.DUPLICATE_FILES_SQL,
    "file_load_delay": monitoring_sql.LOAD_DELAY_SQL,
    "pending_backlog": monitoring_sql.PENDING_BACKLOG_SQL,
    "raw_change_feed": monitoring_sql.RAW_CHANGES_SQL,
    "payload_field_profile": monitoring_sql.FIELD_PROFILE_SQL,
    "merge_actions": monitoring_sql.MERGE_ACTIONS_SQL,
    "merge_conflicts": monitoring_sql.MERGE_CONFLICTS_SQL,
    "validate_tables": monitoring_sql.TABLE_CHECKS_SQL,
    "duplicate_user_impact": monitoring_sql.DUPLICATE_USERS_SQL,
    "city_spelling_variants": monitoring_sql.CITY_SPELLINGS_SQL,
    "raw_posts_reconciliation": monitoring_sql.RECONCILIATION_SQL,
    "user_snapshot_changes": monitoring_sql.SNAPSHOT_CHANGES_SQL,
    "run_history_last_hour": monitoring_sql.RECENT_ENTRIES_SQL,
    "run_outcomes": monitoring_sql.RUN_OUTCOMES_SQL,
    "run_schedule_gaps": monitoring_sql.SCHEDULE_GAPS_SQL,
    "run_health_daily": monitoring_sql.RUN_HEALTH_SQL,
    "failure_streaks": monitoring_sql.FAILURE_STREAKS_SQL,
    "failure_causes": monitoring_sql.FAILURE_CAUSES_SQL,
    "post_run_lineage": monitoring_sql.POST_LINEAGE_SQL,
    "document_sync_wait": monitoring_sql.SYNC_WAIT_SQL,
}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), SQL[name], sample_dir)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, odd_dir, hot_keys, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in SQL:
        assert_matches_sql(result_df, SQL[name], empty_dir)
    else:
        expected_row_counts = {
            "approx_audience_rollup": 1,
            "post_volume_forecast": 14 * 24,
        }
        assert len(result_df.collect()) == expected_row_counts.get(name, 0)


@pytest.mark.parametrize(
    "name, column",
    [
        ("users_by_city", "user_city"),
        ("user_options", "user_name"),
        ("recent_posts", "recency_rank"),
        ("recent_posts_top", "list_position"),
    ],
)
def test_list_queries_return_sorted_rows(spark, odd_dir, hot_keys, name, column):
    values = [row[column] for row in QUERIES[name](spark, odd_dir).collect()]
    assert len(values) > 1 and values == sorted(values)
