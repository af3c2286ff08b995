"""Backfill jobs that apply many runs at once.

The final state after a series of runs depends only on each key's first and last occurrence, so
these jobs compute it with a few aggregations regardless of the number of runs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
)

from feedweir.defaults import INTERVAL
from feedweir.functions.times import day_of, next_interval_boundary
from feedweir.operators.elements import (
    flatten_documents,
    get_quarantine_rows,
    get_staging_rows,
)
from feedweir.operators.ordering import number_rows
from feedweir.operators.posts import has_complete_key, find_unmatched_rows
from feedweir.operators.skew import salted_join
from feedweir.operators.users import get_first_seen_users, exclude_existing_users
from feedweir.plans.upsert import rewrite_posts
from feedweir.schemas import (
    ARRIVAL_ORDER,
    ELEMENT_COLUMNS,
    POST_KEY,
    POST_VERSIONS,
    POSTS,
    QUARANTINED_ELEMENTS,
    RAW_DOCUMENTS,
    UNKEYED_POSTS,
    USER_COLUMNS,
    USERS,
)
from feedweir.scratch import cached, materialize
from feedweir.session import run_concurrently
from feedweir.sources.warehouse import Transaction, Warehouse

RUN_ORDER = ["run_ts", *ARRIVAL_ORDER]
DAILY_COUNT_COLUMNS = [
    "staged_rows",
    "set_aside_rows",
    "users_inserted",
    "posts_inserted",
    "posts_updated",
]


def rebuild_tables(
    warehouse: Warehouse, interval: timedelta = INTERVAL, now: datetime | None = None
) -> DataFrame:
    """Rebuild the users, posts and quarantined elements tables from the full raw history.

    Each document is assigned to the first scheduled run after it was loaded. The post version
    history is cleared along with the old rows. Returns the rebuilt posts, each with the timestamp
    of the run that inserted it as `first_run_ts`.
    """
    with warehouse.change(now) as txn:
        txn.clear(POST_VERSIONS)
        with cached(flatten_documents(txn.base.as_written(RAW_DOCUMENTS))) as elements:
            rejected = get_quarantine_rows(elements, require_keys=True)
            staged = get_staging_rows(elements, require_keys=True).withColumn(
                "run_ts", next_interval_boundary(col("delivered_ts"), interval)
            )
            posts, *_ = run_concurrently(
                txn.spark,
                lambda: _rebuild_posts(txn, staged),
                lambda: txn.replace(USERS, get_first_seen_users(staged, RUN_ORDER)),
                lambda: txn.replace(QUARANTINED_ELEMENTS, rejected),
            )
    return posts.select(*POSTS.columns, "first_run_ts")


def _rebuild_posts(txn: Transaction, staged: DataFrame) -> DataFrame:
    key_summary = staged.groupBy(*POST_KEY).agg(
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("process_ts"),
        max_by("post_title", struct(*RUN_ORDER)).alias("post_title"),
    )
    # Serial numbers are never reused, so a reader's stale row can't be mistaken for a new one.
    last_serial = max(txn.base.last_serial(POSTS), 0)
    posts = number_rows(key_summary, ["first_run_ts", *POST_KEY], "sl_no", last_serial)
    txn.replace(POSTS, posts)
    return posts


def replay_backlog(
    warehouse: Warehouse, staged: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Apply `staged` as if one run had executed at the end of each `delivered_ts` day.

    Rows without a complete key are appended to `unkeyed_posts`. Returns one row per day with the
    number of rows affected by each step and the resulting users and posts row counts.
    """
    dated_rows = staged.withColumn("run_day", day_of("delivered_ts"))
    keyed_rows = dated_rows.where(has_complete_key())
    with warehouse.change(now) as txn:
        user_events, post_events, _ = run_concurrently(
            txn.spark,
            lambda: _replay_users(txn, keyed_rows),
            lambda: _replay_posts(txn, keyed_rows),
            lambda: txn.append(UNKEYED_POSTS, staged.where(~has_complete_key())),
        )
    staging_events = dated_rows.select(
        "run_day",
        lit(1).alias("staged_rows"),
        (~has_complete_key()).cast("int").alias("set_aside_rows"),
    )
    events = staging_events
    for step_events in (user_events, *post_events):
        events = events.unionByName(step_events, allowMissingColumns=True)
    daily_counts = events.groupBy("run_day").agg(
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in DAILY_COUNT_COLUMNS]
    )
    initial_user_count = txn.base.row_count(USERS)
    initial_post_count = txn.base.row_count(POSTS)
    # The unpartitioned window is safe because there is only one row per day.
    return daily_counts.selectExpr(
        "*",
        f"{initial_user_count} + sum(users_inserted) OVER (ORDER BY run_day) AS user_rows",
        f"{initial_post_count} + sum(posts_inserted) OVER (ORDER BY run_day) AS post_rows",
    )


def _replay_users(txn: Transaction, keyed_rows: DataFrame) -> DataFrame:
    """Insert the profiles from each new user's first day and return one event per inserted row."""
    profiles = keyed_rows.groupBy(*USER_COLUMNS).agg(F.min("run_day").alias("run_day"))
    first_days = profiles.groupBy("user_id").agg(F.min("run_day").alias("run_day"))
    new_user_days = exclude_existing_users(first_days, txn.base.read(USERS))
    new_users = materialize(
        salted_join(
            profiles, new_user_days, ["user_id", "run_day"], sized_by=keyed_rows
        )
    )
    txn.append(USERS, new_users)
    return new_users.selectExpr("run_day", "1 AS users_inserted")


def _replay_posts(txn: Transaction, keyed_rows: DataFrame) -> list[DataFrame]:
    """Upsert each post's final state and return one event per day it was inserted or updated."""
    key_summary = materialize(
        keyed_rows.groupBy(*POST_KEY).agg(
            sort_array(collect_set("run_day")).alias("days"),
            max_by("post_title", struct("run_day", *ARRIVAL_ORDER)).alias("last_title"),
            expr("CAST(date_add(max(run_day), 1) AS timestamp_ntz) AS last_ts"),
        )
    )
    affected_parts = txn.base.parts_near(POSTS, key_summary)
    existing_posts = txn.base.rows_in(POSTS, affected_parts).where(has_complete_key())
    update_columns = ["days", "last_title", "last_ts"]
    matched = txn.append(
        POST_VERSIONS,
        salted_join(existing_posts, key_summary, POST_KEY),
        keep=update_columns,
    )
    updated = matched.rows.withColumn("post_title", col("last_title"))

    variants = keyed_rows.groupBy(*ELEMENT_COLUMNS).agg(
        F.min("run_day").alias("first_day")
    )
    new_posts = (
        salted_join(
            variants,
            find_unmatched_rows(key_summary, updated),
            POST_KEY,
            sized_by=keyed_rows,
        )
        .where("first_day = days[0]")
        .withColumn("post_title", expr("if(size(days) > 1, last_title, post_title)"))
        .select("first_day", *POST_KEY, "post_title", "last_ts", "days")
    )
    last_serial = txn.base.last_serial(POSTS)
    inserted = number_rows(
        new_posts, ["first_day", *POST_KEY, "post_title"], "sl_no", last_serial
    )
    output_columns = ["sl_no", *POST_KEY, "post_title", "last_ts AS process_ts"]
    upserts = updated.selectExpr(*output_columns).union(
        inserted.selectExpr(*output_columns)
    )
    rewrite_posts(txn, affected_parts, matched, upserts, inserted.count())
    return [
        updated.selectExpr("explode(days) AS run_day", "1 AS posts_updated"),
        inserted.selectExpr("posexplode(days) AS (nth, run_day)").selectExpr(
            "run_day", "int(nth = 0) AS posts_inserted", "int(nth > 0) AS posts_updated"
        ),
    ]
