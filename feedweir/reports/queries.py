"""Named report queries. Each takes a SparkSession and the directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedweir.clock import resolve_query_time
from feedweir.operators import history
from feedweir.reports import activity, dashboard, deliveries, sketches, titles, view
from feedweir.schemas import POST_VERSIONS, POSTS, STAGED_POSTS, USER_SNAPSHOTS, USERS
from feedweir.scratch import new_scratch_path
from feedweir.sources.exports import publish
from feedweir.sources.tables import read_with_source_schema, read_table, read_tables


def user_posts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's base view: users joined to their posts with valid timestamps."""
    return view.build_user_posts(
        *read_with_source_schema(spark, data_dir, USERS, POSTS)
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of active users, posts and active cities."""
    return dashboard.headline_kpis(*read_tables(spark, data_dir, USERS, POSTS))


def users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users with posts in each city."""
    return dashboard.users_by_city(*read_tables(spark, data_dir, USERS, POSTS))


def user_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted user names for the dashboard filter."""
    return dashboard.user_options(*read_tables(spark, data_dir, USERS, POSTS))


def posts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per user name in ten equal-width bins of processing time."""
    return dashboard.posts_over_time(*read_tables(spark, data_dir, USERS, POSTS))


def user_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a time histogram per user name, so changing the filter needs no table scan."""
    return dashboard.user_histograms(*read_tables(spark, data_dir, USERS, POSTS))


def recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts with their authors, ranked newest first."""
    return dashboard.recent_posts(*read_tables(spark, data_dir, USERS, POSTS))


def recent_posts_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of recent posts (the latest 100)."""
    return dashboard.get_first_page(*read_tables(spark, data_dir, USERS, POSTS))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts, active days and the longest streak for each stored user."""
    return activity.user_activity_summary(*read_tables(spark, data_dir, USERS, POSTS))


def city_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily posts and users per city, with rolling seven-day totals."""
    return activity.city_daily_trend(*read_tables(spark, data_dir, USERS, POSTS))


def top_posters_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active users in each city."""
    return activity.top_posters_per_city(*read_tables(spark, data_dir, USERS, POSTS))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    return activity.weekly_cohort_retention(read_table(spark, data_dir, POSTS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that share posts and may therefore belong to the same person."""
    return activity.linked_accounts(read_table(spark, data_dir, POSTS))


def trending_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten title words by week-over-week increase in post count."""
    return titles.find_trending_words(read_table(spark, data_dir, POSTS))


def title_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title change made by an upsert."""
    return titles.find_title_edits(*read_tables(spark, data_dir, POST_VERSIONS, POSTS))


def redelivery_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, redelivered and edited feed rows per day."""
    return deliveries.redelivery_daily(read_table(spark, data_dir, STAGED_POSTS))


def late_deliveries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order deliveries per day and report their maximum lag."""
    return deliveries.late_deliveries_daily(read_table(spark, data_dir, STAGED_POSTS))


def user_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored users whose name or city has since changed in the feed."""
    return deliveries.detect_profile_drift(
        *read_tables(spark, data_dir, STAGED_POSTS, USERS)
    )


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's name and city history with validity periods (SCD Type 2)."""
    return deliveries.build_profile_history(read_table(spark, data_dir, STAGED_POSTS))


def posts_as_of(
    spark: SparkSession,
    data_dir: str,
    at: datetime | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the posts table as of a point in time within the retention period."""
    at = resolve_query_time(at, "look_back")
    now = resolve_query_time(now)
    return history.posts_as_of(
        *read_tables(spark, data_dir, POST_VERSIONS, POSTS), at, now
    )


def users_as_of(
    spark: SparkSession,
    data_dir: str,
    at: datetime | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Return the users table as of a point in time within the retention period."""
    at = resolve_query_time(at, "look_back")
    now = resolve_query_time(now)
    return history.users_as_of(read_table(spark, data_dir, USER_SNAPSHOTS), at, now)


def approx_audience_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users and posts per city and week, with totals, from persisted sketches."""
    audience_sketches = sketches.build_audience_sketches(
        read_table(spark, data_dir, STAGED_POSTS)
    )
    published_sketches = publish(
        audience_sketches, output_dir or new_scratch_path(spark, "audience-summaries")
    )
    return sketches.roll_up_audience_sketches(published_sketches)


def approx_heavy_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for at least 1% of the feed, with their estimated row counts."""
    return sketches.estimate_heavy_posters(read_table(spark, data_dir, STAGED_POSTS))


def approx_post_age_by_city(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Estimate post age quantiles per city."""
    return sketches.estimate_post_age_by_city(
        *read_tables(spark, data_dir, USERS, POSTS), resolve_query_time(now)
    )
