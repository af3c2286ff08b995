"""Base view for the reports: users joined to their posts with valid timestamps.

Neither table has a primary key, so a duplicate user ID duplicates that user's posts in the view.
Most reports never build the view. They aggregate posts per user and weight the result by the row
counts from `get_distinct_profiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from feedweir.functions.times import coerce_timestamp
from feedweir.operators.skew import salted_join
from feedweir.operators.users import get_distinct_user_ids
from feedweir.schemas import USER_COLUMNS
from feedweir.scratch import materialize_as_parquet

VIEW_COLUMNS = [*USER_COLUMNS, "post_id", "post_title", "process_ts"]


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Return posts with a user ID and a valid timestamp. The input `process_ts` may be a string."""
    normalized_posts = lowercase_columns(posts)
    process_ts = coerce_timestamp(
        col("process_ts"), normalized_posts.schema["process_ts"].dataType
    )
    parsed_posts = normalized_posts.withColumn("process_ts", process_ts)
    return parsed_posts.where("user_id IS NOT NULL AND process_ts IS NOT NULL")


def filter_by_user(
    users: DataFrame, posts: DataFrame, user_name: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return all users named `user_name` and their posts, or the unfiltered inputs if it is None.

    The filtered posts are materialized once, so downstream reports don't each scan the full table.
    """
    if user_name is None:
        return users, posts
    matched_users = users.where(col("user_name") == user_name)
    return matched_users, materialize_as_parquet(
        salted_join(
            filter_dated_posts(posts), get_distinct_user_ids(matched_users), ["user_id"]
        ),
        "posts",
    )


def get_distinct_profiles(users: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate users by non-null ID and `columns`, with each group's row count in `copies`."""
    users_with_id = users.where("user_id IS NOT NULL")
    return users_with_id.groupBy("user_id", *columns).agg(count("*").alias("copies"))


def join_profiles(
    user_aggregates: DataFrame, users: DataFrame, *columns: str
) -> DataFrame:
    """Join per-user aggregates to the profiles from `get_distinct_profiles`."""
    return salted_join(
        get_distinct_profiles(users, *columns),
        user_aggregates,
        ["user_id"],
        sized_by=users,
    )


def join_authors(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Join each post to every user row with the same `user_id`, keeping all `posts` columns."""
    authors = lowercase_columns(users).select(*USER_COLUMNS)
    return salted_join(posts, authors, ["user_id"], few_repeats=True)


def build_user_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Build the user posts view. Input column names are case-insensitive."""
    return join_authors(users, filter_dated_posts(posts)).select(*VIEW_COLUMNS)


def build_user_posts_without_titles(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Build the view without `post_title`, which a salted join would read even when unused."""
    return join_authors(users, filter_dated_posts(posts).drop("post_title"))
