"""Reports on staged data: redeliveries, edits, late arrivals and profile changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from feedweir.defaults import INTERVAL
from feedweir.functions.times import SECOND, day_of, seconds_between
from feedweir.operators.ordering import SkewAwareWindow, get_last_per_key
from feedweir.operators.posts import has_complete_key
from feedweir.reports.view import join_profiles
from feedweir.schemas import ARRIVAL_ORDER, POST_KEY

# Sort by event time first, so late-arriving rows are placed in the order the feed sent them.
EVENT_TIME_ORDER = ["delivered_ts", *ARRIVAL_ORDER]
PROFILE_COLUMNS = ["user_name", "user_city"]


def redelivery_daily(staged_posts: DataFrame) -> DataFrame:
    """Count first deliveries, unchanged redeliveries, edits and incomplete-key rows per day."""
    keyed_posts = staged_posts.where(has_complete_key()).select(
        *POST_KEY, *EVENT_TIME_ORDER, "post_title"
    )
    classified_posts = (
        SkewAwareWindow.of(keyed_posts, POST_KEY, EVENT_TIME_ORDER, distinct=True)
        .with_previous("previous", struct("post_title"))
        .rows()
        .selectExpr(
            "delivered_ts",
            """CASE WHEN previous IS NULL THEN 'first_deliveries'
                    WHEN previous.post_title <=> post_title THEN 'unchanged'
                    ELSE 'edited' END AS kind""",
        )
    )
    unkeyed_posts = (
        staged_posts.where(~has_complete_key()).select(*EVENT_TIME_ORDER).distinct()
    )
    categories = ["first_deliveries", "unchanged", "edited", "unkeyed"]
    return (
        classified_posts.union(unkeyed_posts.selectExpr("delivered_ts", "'unkeyed'"))
        .groupBy(day_of("delivered_ts").alias("delivered_day"))
        .agg(
            count("*").alias("deliveries"),
            *[
                expr(f"count_if(kind = '{category}') AS {category}")
                for category in categories
            ],
        )
    )


def late_deliveries_daily(
    staged_posts: DataFrame, interval: timedelta = INTERVAL
) -> DataFrame:
    """Count out-of-order deliveries by event date.

    A delivery is late if it arrived after one sent later, by any margin. Merges are
    last-write-wins by arrival order, so any late row may have overwritten a newer title.
    Deliveries that lag by more than `interval` also count as `very_late_deliveries`.
    """
    deliveries = staged_posts.groupBy("delivery_id").agg(
        F.max("delivered_ts").alias("sent_ts"), count("*").alias("delivered_rows")
    )
    deliveries_with_lag = (
        SkewAwareWindow.of(deliveries, [], ["delivery_id"])
        .with_running_max("newest_ts", col("sent_ts"))
        .rows()
        .withColumn("behind", seconds_between(col("sent_ts"), col("newest_ts")))
    )
    is_late = col("sent_ts") < col("newest_ts")
    return deliveries_with_lag.groupBy(day_of("sent_ts").alias("delivered_day")).agg(
        count("*").alias("deliveries"),
        count_if(is_late).alias("late_deliveries"),
        count_if(col("behind") > interval // SECOND).alias("very_late_deliveries"),
        F.sum(when(is_late, col("delivered_rows")).otherwise(0)).alias("late_rows"),
        F.max("behind").alias("max_seconds_behind"),
    )


def detect_profile_drift(staged_posts: DataFrame, users: DataFrame) -> DataFrame:
    """Find existing users whose latest delivered (name, city) matches none of their stored rows."""
    latest_profiles = get_last_per_key(
        staged_posts, ["user_id"], EVENT_TIME_ORDER, PROFILE_COLUMNS
    ).selectExpr(
        "user_id",
        "user_name AS latest_name",
        "user_city AS latest_city",
        "delivered_ts AS latest_ts",
    )
    return (
        join_profiles(latest_profiles, users, *PROFILE_COLUMNS)
        .groupBy(*latest_profiles.columns)
        .agg(
            expr("NOT any(user_name <=> latest_name) AS name_is_new"),
            expr("NOT any(user_city <=> latest_city) AS city_is_new"),
            expr(
                "any(user_name <=> latest_name AND user_city <=> latest_city) AS is_stored"
            ),
        )
        .where("NOT is_stored")
        .drop("is_stored")
    )


def build_profile_history(staged_posts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user names and cities, with a row count per version."""
    profile_events = staged_posts.where("user_id IS NOT NULL").select(
        "user_id", *EVENT_TIME_ORDER, *PROFILE_COLUMNS
    )
    return (
        SkewAwareWindow.of(profile_events, ["user_id"], EVENT_TIME_ORDER, distinct=True)
        .with_next("next_ts", col("delivered_ts"))
        .with_stretches(PROFILE_COLUMNS)
        .rows()
        .groupBy("user_id", col("stretch_no").alias("version_no"), *PROFILE_COLUMNS)
        .agg(
            F.min("delivered_ts").alias("valid_from"),
            expr("if(count(next_ts) = count(*), max(next_ts), NULL) AS valid_to"),
            count("*").alias("deliveries"),
        )
    )
