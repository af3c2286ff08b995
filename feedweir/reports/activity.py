"""User activity reports by user, city and time period.

Each report first aggregates posts by user, or by user and day or week. Window functions run on
those aggregates, so window partition size is bounded by the date range, not a user's post volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_add, desc, expr

from feedweir.functions.times import day_of, week_of
from feedweir.operators.components import find_connected_components
from feedweir.operators.ordering import get_top_n_per_key
from feedweir.operators.posts import has_complete_key
from feedweir.operators.skew import salted_join
from feedweir.operators.users import get_distinct_user_ids
from feedweir.reports.view import filter_dated_posts, join_profiles
from feedweir.schemas import POST_KEY


def user_activity_summary(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return post counts, active days and longest streak per user, including inactive users."""
    dated_posts = filter_dated_posts(posts)
    daily_activity = dated_posts.groupBy(
        "user_id", day_of("process_ts").alias("day")
    ).agg(
        count("*").alias("post_rows"),
        F.min("process_ts").alias("first_ts"),
        F.max("process_ts").alias("last_ts"),
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = expr(
        "date_sub(day, row_number() OVER (PARTITION BY user_id ORDER BY day))"
    )
    user_stats = (
        daily_activity.withColumn("streak", streak_key)
        .withColumn("streak_days", expr("count(*) OVER (PARTITION BY user_id, streak)"))
        .groupBy("user_id")
        .agg(
            F.sum("post_rows").alias("post_rows"),
            count("*").alias("active_days"),
            F.max("streak_days").alias("longest_streak_days"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    distinct_counts = dated_posts.groupBy("user_id").agg(
        count_distinct("post_id").alias("distinct_posts")
    )
    count_columns = [
        "post_rows",
        "distinct_posts",
        "active_days",
        "longest_streak_days",
    ]
    return (
        get_distinct_user_ids(users)
        .join(user_stats.join(distinct_counts, "user_id"), "user_id", "left")
        .select("user_id", *count_columns, "first_ts", "last_ts")
        .fillna(0, count_columns)
    )


def city_daily_trend(
    users: DataFrame, posts: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count posts and users per city and day, with exact rolling totals over `window_days`.

    Each active day counts its user only until that user's next active day. This turns the rolling
    distinct count into a sum, so only aggregates are exploded across the window, not user rows.
    """
    user_days = (
        filter_dated_posts(posts)
        .groupBy("user_id", day_of("process_ts").alias("day"))
        .agg(count("post_id").alias("posts"))
        .withColumn(
            "next_day", expr("lead(day) OVER (PARTITION BY user_id ORDER BY day)")
        )
    )
    daily_totals = (
        join_profiles(user_days, users.where("user_city IS NOT NULL"), "user_city")
        .groupBy(
            "user_city",
            "day",
            expr(f"least(datediff(next_day, day), {window_days}) AS reach"),
        )
        .agg(expr("sum(posts * copies) AS day_posts"), count("*").alias("day_users"))
    )
    return (
        daily_totals.withColumn(
            "ahead", expr(f"explode(sequence(0, {window_days - 1}))")
        )
        .groupBy("user_city", date_add("day", "ahead").alias("process_day"))
        .agg(
            expr("sum(if(ahead = 0, day_posts, 0)) AS posts"),
            expr("sum(if(ahead = 0, day_users, 0)) AS users"),
            expr(f"sum(day_posts) AS posts_{window_days}d"),
            expr(f"sum(if(ahead < reach, day_users, 0)) AS users_{window_days}d"),
        )
        .where("users > 0")
    )


def top_posters_per_city(
    users: DataFrame, posts: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` most active users in each city, with their share of its posts."""
    post_counts = (
        filter_dated_posts(posts)
        .where("post_id IS NOT NULL")
        .groupBy("user_id")
        .count()
    )
    posters = join_profiles(
        post_counts, users.where("user_city IS NOT NULL"), "user_city"
    ).selectExpr("user_city", "user_id", "count * copies AS posts")
    city_totals = posters.groupBy("user_city").agg(F.sum("posts").alias("city_posts"))
    top_posters = get_top_n_per_key(
        posters, ["user_city"], [desc("posts"), "user_id"], top_n, "city_rank"
    )
    return top_posters.join(city_totals, "user_city").selectExpr(
        "user_city", "city_rank", "user_id", "posts", "posts / city_posts AS post_share"
    )


def weekly_cohort_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    user_weeks = (
        filter_dated_posts(posts)
        .select("user_id", week_of("process_ts").alias("week"))
        .distinct()
    )
    return (
        user_weeks.withColumn(
            "cohort_week", expr("min(week) OVER (PARTITION BY user_id)")
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users", expr("max(active_users) OVER (PARTITION BY cohort_week)")
        )
        .withColumn("retention", expr("active_users / cohort_users"))
    )


def linked_accounts(posts: DataFrame) -> DataFrame:
    """Group authors into connected components, linked transitively by shared post IDs.

    Each author of a post gets an edge to its minimum user ID rather than to every other author,
    so the edge count is linear in the row count instead of quadratic.
    """
    keyed_posts = posts.where(has_complete_key()).select("sl_no", *POST_KEY)
    shared_posts = (
        keyed_posts.groupBy("post_id")
        .agg(F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"))
        .where("first_user < last_user")
    )
    components = find_connected_components(
        salted_join(keyed_posts, shared_posts, ["post_id"]), "user_id", "first_user"
    )
    component_sizes = components.groupBy("root").agg(expr("count(*) + 1 AS group_size"))
    members = salted_join(components, component_sizes, ["root"])
    linked_users = members.unionByName(component_sizes.withColumn("node", col("root")))
    return (
        get_distinct_user_ids(posts)
        .join(linked_users.withColumnRenamed("node", "user_id"), "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(root, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
