"""Integrity checks for tables without keys or constraints. Violations are reported, not raised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower, struct, trim

from feedweir.operators.elements import flatten_documents
from feedweir.operators.posts import (
    has_complete_key,
    get_latest_titles,
    get_distinct_post_keys,
)
from feedweir.operators.states import filter_by_state
from feedweir.operators.users import find_orphan_authors
from feedweir.reports.view import filter_dated_posts, get_distinct_profiles
from feedweir.schemas import CLAIMED, DONE, FAILED, NEW, POST_KEY


def _aggregate_checks(df: DataFrame, **checks: str) -> DataFrame:
    """Return one (check_name, total) row per aggregate expression, in a single pass over `df`."""
    agg_exprs = [f"coalesce({expr}, 0) AS {name}" for name, expr in checks.items()]
    return df.selectExpr(*agg_exprs).unpivot([], list(checks), "check_name", "total")


def validate_tables(
    raw: DataFrame,
    staged: DataFrame,
    users: DataFrame,
    posts: DataFrame,
    run_log: DataFrame,
) -> DataFrame:
    """Count rows, documents by state, duplicate and null keys, orphan posts and failed runs."""
    check_results = [
        _aggregate_checks(
            raw,
            raw_rows="count(*)",
            raw_new=f"count_if(sync_ind = '{NEW}')",
            raw_claimed=f"count_if(sync_ind = '{CLAIMED}')",
            raw_done=f"count_if(sync_ind = '{DONE}')",
        ),
        _aggregate_checks(
            raw.groupBy("filename").count(), files_loaded_twice="count_if(count > 1)"
        ),
        _aggregate_checks(staged, staged_rows="count(*)"),
        _aggregate_checks(
            users.groupBy("user_id").count(),
            user_rows="sum(count)",
            duplicate_user_ids="count_if(count > 1 AND user_id IS NOT NULL)",
            null_user_ids="sum(if(user_id IS NULL, count, 0))",
        ),
        _aggregate_checks(
            posts,
            post_rows="count(*)",
            null_post_keys="count_if(post_id IS NULL OR user_id IS NULL)",
            undated_posts="count_if(process_ts IS NULL)",
        ),
        _aggregate_checks(
            posts.where(has_complete_key()).groupBy(*POST_KEY).count(),
            duplicate_post_keys="count_if(count > 1)",
        ),
        _aggregate_checks(
            find_orphan_authors(posts, users), orphan_posts="sum(orphan_posts)"
        ),
        _aggregate_checks(
            run_log, log_rows="count(*)", failed_runs=f"count_if(status = '{FAILED}')"
        ),
    ]
    return reduce(DataFrame.union, check_results)


def duplicate_user_impact(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Find duplicate user ids and count the extra report rows each causes through join fan-out."""
    duplicate_users = (
        get_distinct_profiles(users, "user_name", "user_city")
        .groupBy("user_id")
        .agg(F.sum("copies").alias("user_rows"), count("*").alias("profiles"))
        .where("user_rows > 1")
    )
    post_counts = (
        filter_dated_posts(posts)
        .groupBy("user_id")
        .agg(count("*").alias("dated_posts"))
    )
    return (
        duplicate_users.join(post_counts, "user_id", "left")
        .fillna({"dated_posts": 0})
        .withColumn("extra_report_rows", F.expr("(user_rows - 1) * dated_posts"))
    )


def city_spellings(users: DataFrame) -> DataFrame:
    """Map city names that differ only in case or padding to their most common spelling.

    The dashboard compares cities exactly, so it counts each variant as a separate city.
    """
    spellings = (
        users.where("user_city IS NOT NULL")
        .groupBy("user_city")
        .agg(count("*").alias("user_rows"))
        .withColumn("folded", lower(trim("user_city")))
    )
    canonical = spellings.groupBy("folded").agg(
        F.expr("min_by(user_city, (-user_rows, user_city)) AS usual_city"),
        F.max("user_rows").alias("usual_rows"),
    )
    variants = spellings.join(canonical, "folded").where("user_city <> usual_city")
    return variants.select("user_city", "user_rows", "usual_city", "usual_rows")


def reconcile_posts(raw: DataFrame, posts: DataFrame) -> DataFrame:
    """Compare synced documents with `posts`, flagging posts as 'missing' or 'title_differs'."""
    expected_posts = get_latest_titles(flatten_documents(filter_by_state(raw, DONE)))
    # Wrap the title in a struct to make the join null-safe.
    title = struct("post_title").alias("title")
    stored_titles = posts.where(has_complete_key()).select(*POST_KEY, title).distinct()
    return (
        expected_posts.select("*", title)
        .join(stored_titles, [*POST_KEY, "title"], "left_anti")
        .join(
            get_distinct_post_keys(posts).withColumn("stored", lit(True)),
            POST_KEY,
            "left",
        )
        .selectExpr(
            *POST_KEY,
            "if(stored, 'title_differs', 'missing') AS finding",
            "delivery_id AS raw_id",
            "post_title AS raw_title",
        )
    )


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Count the users in each snapshot, and those added and removed since the previous one.

    Both windows have at most one row per snapshot in each partition.
    """
    snapshot_users = snapshots.select("snapshot_ts", "user_id").distinct()
    last_seen = F.expr(
        "lag(snapshot_ts) OVER (PARTITION BY user_id ORDER BY snapshot_ts)"
    )
    counts_by_last_seen = (
        snapshot_users.withColumn("last_seen", last_seen)
        .groupBy("snapshot_ts", "last_seen")
        .agg(count("user_id").alias("users"))
    )
    snapshot_counts = counts_by_last_seen.groupBy("snapshot_ts").agg(
        F.sum("users").alias("users"),
        F.max(struct("last_seen", "users")).alias("nearest"),
    )
    return (
        snapshot_counts.selectExpr(
            "*", "lag((snapshot_ts, users)) OVER (ORDER BY snapshot_ts) AS before"
        )
        .withColumn(
            "kept",
            F.expr("if(nearest.last_seen = before.snapshot_ts, nearest.users, 0)"),
        )
        .selectExpr(
            "snapshot_ts",
            "users",
            "users - kept AS added",
            "coalesce(before.users, 0) - kept AS removed",
        )
    )
