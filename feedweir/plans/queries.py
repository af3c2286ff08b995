"""Batch jobs exposed as named queries. Each takes a SparkSession and a directory of input tables.

Every query is a dry run and leaves the input directory unchanged. Jobs that write do so under
`output_dir` (by default a new directory in the cluster's shared scratch space) and return what they
wrote. To modify a live warehouse, call the job directly or use the CLI.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from feedweir.clock import resolve_query_time
from feedweir.defaults import INTERVAL
from feedweir.functions.messages import processed_message
from feedweir.monitoring.loads import get_upload_outcomes
from feedweir.operators.elements import (
    flatten_documents,
    get_quarantine_rows,
    get_staging_rows,
)
from feedweir.operators.posts import number_new_keys
from feedweir.operators.states import (
    build_claim_updates,
    build_completion_updates,
    filter_pending,
)
from feedweir.plans import backfill, maintenance, publishing
from feedweir.plans.documents import requeue, quarantine_faulty_documents, upsert_states
from feedweir.plans.end_to_end import run_feed
from feedweir.plans.load import load_stage
from feedweir.plans.polls import stage_responses, read_staged_responses
from feedweir.plans.run_log import log_backlog_runs
from feedweir.plans.sync import FaultyDocumentsError, SyncRules, sync_documents
from feedweir.plans.upsert import insert_users, upsert_posts
from feedweir.reports.dashboard import get_most_active_user_name, compute_panel_totals
from feedweir.reports.view import build_user_posts
from feedweir.schemas import (
    API_RESPONSES,
    ELEMENT_COLUMNS,
    POST_VERSIONS,
    POSTS,
    QUARANTINED_ELEMENTS,
    RAW_DOCUMENTS,
    REJECTED_FILES,
    REQUEUE_REQUESTS,
    STAGE_FILES,
    STAGED_POSTS,
    USER_SNAPSHOTS,
    USERS,
)
from feedweir.scratch import new_scratch_path
from feedweir.sources.exports import read_export
from feedweir.sources.stage import list_stage, write_files
from feedweir.sources.tables import create_shallow_clone, read_table, read_tables


def feed_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Stage, load and sync the API responses; return the dashboard rows."""
    responses = read_table(spark, data_dir, API_RESPONSES)
    result = run_feed(
        responses,
        output_dir or new_scratch_path(spark, "warehouse"),
        now=resolve_query_time(now),
    )
    result.sync.raise_if_failed()
    snapshot = result.warehouse.snapshot()
    return build_user_posts(snapshot.read(USERS), snapshot.read(POSTS))


def poll_to_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid API response to its own file, then read the files back."""
    stage_dir = output_dir or new_scratch_path(spark, "stage")
    stage_responses(read_table(spark, data_dir, API_RESPONSES), stage_dir)
    return read_staged_responses(spark, stage_dir)


def compressed_upload_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upload gzip-compressed files to an empty stage and load it; return each file's outcome."""
    warehouse = create_shallow_clone(spark, data_dir, root=output_dir)
    write_files(
        read_table(spark, data_dir, STAGE_FILES), warehouse.stage_dir, compress=True
    )
    load_stage(warehouse, warehouse.stage_dir)
    output_tables = map(warehouse.read, (RAW_DOCUMENTS, REJECTED_FILES))
    return get_upload_outcomes(list_stage(spark, warehouse.stage_dir), *output_tables)


def extract_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the typed elements of the pending documents."""
    elements = flatten_documents(
        filter_pending(read_table(spark, data_dir, RAW_DOCUMENTS))
    )
    with create_shallow_clone(spark, data_dir, root=output_dir).change() as txn:
        staged = txn.replace(STAGED_POSTS, get_staging_rows(elements))
    return staged.rows.selectExpr("delivery_id AS raw_id", "pos", *ELEMENT_COLUMNS)


def quarantine_elements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine pending elements with a missing or invalid id, recording the reason."""
    elements = flatten_documents(
        filter_pending(read_table(spark, data_dir, RAW_DOCUMENTS))
    )
    with create_shallow_clone(spark, data_dir, root=output_dir).change() as txn:
        rejected = get_quarantine_rows(elements, require_keys=True)
        return txn.replace(QUARANTINED_ELEMENTS, rejected).rows


def claim_and_complete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Claim the documents loaded by `at`, then complete them; return the states at each step."""
    at = resolve_query_time(at, "claimed_by")
    warehouse = create_shallow_clone(spark, data_dir, RAW_DOCUMENTS, root=output_dir)
    before = warehouse.read(RAW_DOCUMENTS)
    with warehouse.change() as txn:
        upsert_states(txn, build_claim_updates(before, at))
    claimed = warehouse.read(RAW_DOCUMENTS)
    with warehouse.change() as txn:
        upsert_states(txn, build_completion_updates(claimed))
    return (
        before.selectExpr("id", "filename", "sync_ind AS state_before")
        .join(claimed.selectExpr("id", "sync_ind AS state_claimed"), "id")
        .join(
            warehouse.read(RAW_DOCUMENTS).selectExpr(
                "id", "sync_ind AS state_completed"
            ),
            "id",
        )
    )


def users_insert_new(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new users from the staging rows; return the users table with an `inserted` flag."""
    with create_shallow_clone(spark, data_dir, USERS, root=output_dir).change() as txn:
        inserted = insert_users(txn, read_table(spark, data_dir, STAGED_POSTS))
    existing = txn.base.read(USERS).withColumn("inserted", lit(False))
    return existing.unionByName(inserted.rows.withColumn("inserted", lit(True)))


def posts_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert the staging rows as one batch; return the posts table."""
    warehouse = create_shallow_clone(spark, data_dir, POSTS, root=output_dir)
    with warehouse.change(resolve_query_time(now)) as txn:
        upsert_posts(txn, read_table(spark, data_dir, STAGED_POSTS))
    return warehouse.read(POSTS)


def assign_serial_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign serial numbers to new post keys in key order, continuing the posts table sequence."""
    return number_new_keys(*read_tables(spark, data_dir, POSTS, STAGED_POSTS))


def sync_pending_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run one sync over the pending documents; return the posts table."""
    warehouse = create_shallow_clone(
        spark, data_dir, RAW_DOCUMENTS, USERS, POSTS, root=output_dir
    )
    sync_documents(warehouse, now=resolve_query_time(now)).raise_if_failed()
    return warehouse.read(POSTS)


def requeue_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Requeue the requested documents with any repairs and sync; return the posts table."""
    warehouse = create_shallow_clone(
        spark, data_dir, RAW_DOCUMENTS, USERS, POSTS, root=output_dir
    )
    requeue(warehouse, read_table(spark, data_dir, REQUEUE_REQUESTS))
    sync_documents(warehouse, now=resolve_query_time(now)).raise_if_failed()
    return warehouse.read(POSTS)


def sync_step_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run one sync over the pending documents; return the affected row count for each step."""
    warehouse = create_shallow_clone(
        spark, data_dir, RAW_DOCUMENTS, STAGED_POSTS, USERS, POSTS, root=output_dir
    )
    result = sync_documents(warehouse, now=resolve_query_time(now))
    result.raise_if_failed()
    counts = list(result.affected_rows.items())
    return spark.createDataFrame(counts, "step string, affected_rows long")


def sync_strict_retry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run a strict sync, quarantine faulty documents and retry; return a summary of each run."""
    now = resolve_query_time(now)
    warehouse = create_shallow_clone(
        spark, data_dir, RAW_DOCUMENTS, USERS, POSTS, root=output_dir
    )

    def run_strict_sync(attempt: int) -> DataFrame:
        result = sync_documents(
            warehouse, SyncRules(strict=True), now + (attempt - 1) * INTERVAL
        )
        if not isinstance(result.error, FaultyDocumentsError):
            result.raise_if_failed()
        snapshot = warehouse.snapshot()
        return snapshot.read(USERS).agg(
            lit(attempt).alias("run_no"),
            lit(result.status).alias("status"),
            lit(result.documents).cast("long").alias("rows_processed"),
            count("*").alias("user_rows"),
            snapshot.read(POSTS).agg(count("*")).scalar().alias("post_rows"),
        )

    first_run = run_strict_sync(1)
    quarantine_faulty_documents(warehouse, now)
    return first_run.union(run_strict_sync(2))


def success_log_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bucket the staging rows into five-minute runs and log a SUCCESS entry for each."""
    with create_shallow_clone(spark, data_dir, root=output_dir).change() as txn:
        entries = log_backlog_runs(txn, read_table(spark, data_dir, STAGED_POSTS))
    message = processed_message(col("rows_processed")).alias("message")
    return entries.rows.select(
        "run_timestamp", "status", "rows_processed", "affected_post_ids", message
    )


def rebuild_from_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild users and posts from all raw documents; return posts with their first run time."""
    return backfill.rebuild_tables(
        create_shallow_clone(spark, data_dir, RAW_DOCUMENTS, root=output_dir)
    )


def backlog_replay_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the staging rows as one run per day; return a summary of each run."""
    warehouse = create_shallow_clone(spark, data_dir, USERS, POSTS, root=output_dir)
    return backfill.replay_backlog(warehouse, read_table(spark, data_dir, STAGED_POSTS))


def posts_key_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate posts by key; return the deduplicated table."""
    return maintenance.collapse_post_keys(
        create_shallow_clone(spark, data_dir, POSTS, root=output_dir)
    )


def orphan_users_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing authors from the staging rows; return all of them, recovered or not."""
    warehouse = create_shallow_clone(spark, data_dir, USERS, POSTS, root=output_dir)
    return maintenance.recover_missing_authors(
        warehouse, read_table(spark, data_dir, STAGED_POSTS)
    )


def history_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Expire history past the retention period; return the retained post versions."""
    warehouse = create_shallow_clone(
        spark, data_dir, POSTS, POST_VERSIONS, USER_SNAPSHOTS, root=output_dir
    )
    return maintenance.expire_history(warehouse, resolve_query_time(now))


def publish_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the posts table, then read it back as a downstream consumer would."""
    export_dir = output_dir or new_scratch_path(spark, "posts-export")
    publishing.export_posts(read_table(spark, data_dir, POSTS), export_dir)
    return read_export(spark, export_dir)


def publish_posts_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Publish the posts that changed since `at`, the time of the consumer's last copy."""
    at = resolve_query_time(at, "last_copy")
    versions, posts = read_tables(spark, data_dir, POST_VERSIONS, POSTS)
    export_dir = output_dir or new_scratch_path(spark, "changes-export")
    return publishing.export_post_changes(versions, posts, at, export_dir)


def export_feed_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the staging rows as JSON documents that can be re-ingested."""
    staged = read_table(spark, data_dir, STAGED_POSTS)
    return publishing.export_documents(
        staged, output_dir or new_scratch_path(spark, "documents-export")
    )


def dashboard_for_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard for the user name with the most posts; return the panel totals."""
    users, posts = read_tables(spark, data_dir, USERS, POSTS)
    user_name = get_most_active_user_name(users, posts)
    export_dir = output_dir or new_scratch_path(spark, "dashboard")
    totals = compute_panel_totals(
        publishing.export_dashboard(users, posts, export_dir, user_name)
    )
    return totals.where("panel = 'kpi'") if user_name is None else totals
