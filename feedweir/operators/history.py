"""Time travel queries and history retention for the users and posts tables.

Post history is a table of previous row versions, each valid from its `process_ts` until the row's
next version. User history is a series of full snapshots.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from feedweir.defaults import RETENTION
from feedweir.functions.times import timestamp_ntz_lit
from feedweir.operators.ordering import SkewAwareWindow, get_last_per_key
from feedweir.schemas import POSTS

VERSION_COLUMNS = ["post_id", "post_title", "user_id"]


class OutsideRetention(ValueError):
    """The requested timestamp is older than the retention period allows."""


def check_within_retention(
    as_of: datetime, now: datetime, retention: timedelta = RETENTION
) -> None:
    if as_of < now - retention:
        raise OutsideRetention(
            f"{as_of} is more than {retention.days} days before {now}"
        )


def get_all_post_versions(versions: DataFrame, posts: DataFrame) -> DataFrame:
    """Union historical and current posts that have a `process_ts`, flagged by `is_current`."""
    historical = versions.select(*POSTS.columns, lit(False).alias("is_current"))
    current = posts.select(*POSTS.columns, lit(True).alias("is_current"))
    return historical.unionByName(current).where("process_ts IS NOT NULL")


def posts_as_of(
    versions: DataFrame,
    posts: DataFrame,
    as_of: datetime,
    now: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Return the posts table at `as_of`, preferring the current version on timestamp ties."""
    check_within_retention(as_of, now, retention)
    candidates = get_all_post_versions(versions, posts).where(
        col("process_ts") <= timestamp_ntz_lit(as_of)
    )
    latest = get_last_per_key(
        candidates, ["sl_no"], ["process_ts", "is_current"], VERSION_COLUMNS
    )
    return latest.select(*POSTS.columns)


def _snapshot_ts_as_of(snapshots: DataFrame, as_of: datetime) -> Column:
    return (
        snapshots.where(col("snapshot_ts") <= timestamp_ntz_lit(as_of))
        .agg(F.max("snapshot_ts"))
        .scalar()
    )


def users_as_of(
    snapshots: DataFrame,
    as_of: datetime,
    now: datetime,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Return the latest snapshot of the users table taken at or before `as_of`."""
    check_within_retention(as_of, now, retention)
    return snapshots.where(col("snapshot_ts") == _snapshot_ts_as_of(snapshots, as_of))


def get_retained_versions(
    versions: DataFrame, posts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the historical versions still valid after `cutoff`, each with its `replaced_ts`.

    Expiry is based on when a version was superseded, not when it was written.
    """
    # Sort the current version first on timestamp ties so it does not supersede a historical one.
    order_by = ["process_ts", desc("is_current")]
    return (
        SkewAwareWindow.of(get_all_post_versions(versions, posts), ["sl_no"], order_by)
        .with_next("replaced_ts", col("process_ts"))
        .rows()
        .where("NOT is_current")
        .where(
            col("replaced_ts").isNull()
            | (col("replaced_ts") > timestamp_ntz_lit(cutoff))
        )
        .select(*POSTS.columns, "replaced_ts")
    )


def get_retained_snapshots(snapshots: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the users snapshot in effect at `cutoff` and all later snapshots."""
    oldest_ts = coalesce(
        _snapshot_ts_as_of(snapshots, cutoff), timestamp_ntz_lit(cutoff)
    )
    return snapshots.where(col("snapshot_ts") >= oldest_ts)


def get_post_changes_since(
    versions: DataFrame, posts: DataFrame, since: datetime
) -> DataFrame:
    """Classify posts written after `since` as 'INSERT', 'UPDATE' (title changed) or 'REFRESH'."""
    prior_versions = versions.where(col("process_ts") <= timestamp_ntz_lit(since))
    baseline = get_last_per_key(
        prior_versions, ["sl_no"], ["process_ts"], ["post_title"]
    ).selectExpr("sl_no", "post_title AS old_title", "true AS existed")
    return (
        posts.where(col("process_ts") > timestamp_ntz_lit(since))
        .join(baseline, "sl_no", "left")
        .selectExpr(
            *POSTS.columns,
            """CASE WHEN existed IS NULL THEN 'INSERT' WHEN post_title <=> old_title THEN 'REFRESH'
                    ELSE 'UPDATE' END AS change_type""",
            "old_title",
        )
    )
