"""Monitoring reports as named queries. Each takes a Spark session and a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.clock import resolve_query_time
from feedweir.monitoring import fields, integrity, latency, loads, polls, runs
from feedweir.operators import posts, states
from feedweir.schemas import (
    API_RESPONSES,
    CORE_TABLES,
    POLL_FILES,
    POSTS,
    RAW_DOCUMENTS,
    RAW_SNAPSHOT,
    RUN_LOG,
    STAGE_FILES,
    STAGED_POSTS,
    USER_SNAPSHOTS,
    USERS,
)
from feedweir.sources.tables import open_tables, read_table, read_tables


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's outcome counts, longest gap between polls and same-second poll count."""
    return polls.poll_health(read_table(spark, data_dir, API_RESPONSES))


def poll_payload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts added and dropped in each poll since the feed's previous one."""
    return polls.diff_consecutive_payloads(read_table(spark, data_dir, API_RESPONSES))


def poll_to_post_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last pipeline step each poll reached and its end-to-end latency."""
    tables = open_tables(spark, data_dir)
    poll_files, raw, run_log = map(tables.read, (POLL_FILES, RAW_DOCUMENTS, RUN_LOG))
    return latency.poll_latency(
        poll_files, tables.stage_listing(with_empty=True), raw, run_log
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and pending staged files, with the last load and oldest pending timestamps."""
    tables = open_tables(spark, data_dir)
    return loads.ingest_status(tables.stage_listing(), tables.read(RAW_DOCUMENTS))


def stage_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files that duplicate another file's content under a different name."""
    return loads.duplicate_files(read_table(spark, data_dir, STAGE_FILES))


def file_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from poll to raw table load per day."""
    return loads.file_load_delay(read_table(spark, data_dir, RAW_DOCUMENTS))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw documents and elements per sync state to show the next run's backlog."""
    return loads.pending_backlog(read_table(spark, data_dir, RAW_DOCUMENTS))


def raw_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net changes to the raw table since a consumer's snapshot."""
    return states.compute_net_changes(
        *read_tables(spark, data_dir, RAW_SNAPSHOT, RAW_DOCUMENTS)
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field and JSON type in the raw documents, whether extracted or not."""
    return fields.field_profile(read_table(spark, data_dir, RAW_DOCUMENTS))


def merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge of the staging rows, classifying each key as update, insert or keep."""
    return posts.merge_actions(*read_tables(spark, data_dir, POSTS, STAGED_POSTS))


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find post keys with conflicting staging rows."""
    return posts.merge_conflicts(*read_tables(spark, data_dir, POSTS, STAGED_POSTS))


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sixteen data quality metrics for the five core tables."""
    return integrity.validate_tables(*read_tables(spark, data_dir, *CORE_TABLES))


def duplicate_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user ids and count the extra report rows each causes."""
    return integrity.duplicate_user_impact(*read_tables(spark, data_dir, USERS, POSTS))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a city's metrics on the dashboard."""
    return integrity.city_spellings(read_table(spark, data_dir, USERS))


def raw_posts_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts in synced documents that are missing from the posts table or differ in title."""
    return integrity.reconcile_posts(
        *read_tables(spark, data_dir, RAW_DOCUMENTS, POSTS)
    )


def user_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users added and removed between consecutive snapshots of the users table."""
    return integrity.snapshot_changes(read_table(spark, data_dir, USER_SNAPSHOTS))


def run_history_last_hour(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return the sync log entries from the last hour."""
    return runs.get_recent_log_entries(
        read_table(spark, data_dir, RUN_LOG), resolve_query_time(now)
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, duration and message of each logged run."""
    return runs.run_outcomes(read_table(spark, data_dir, RUN_LOG))


def run_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which scheduled sync runs never started."""
    return runs.find_schedule_gaps(read_table(spark, data_dir, RUN_LOG))


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, throughput and durations per procedure and day."""
    return runs.run_health_daily(read_table(spark, data_dir, RUN_LOG))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (consecutive failed runs), with their cause, backlog and time to recovery."""
    return runs.failure_streaks(read_table(spark, data_dir, RUN_LOG))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed runs by SQLSTATE."""
    return runs.failure_causes(read_table(spark, data_dir, RUN_LOG))


def post_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successful runs that processed each post id, and whether the post is stored."""
    return runs.post_run_lineage(*read_tables(spark, data_dir, RUN_LOG, POSTS))


def document_sync_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time from each synced document's load to the next successful sync."""
    return runs.document_sync_wait(
        *read_tables(spark, data_dir, RAW_DOCUMENTS, RUN_LOG)
    )
