"""Running totals with exact distinct counts.

Each distinct count is backed by a state table of the members seen so far. Each micro-batch is
deduplicated first; only new members are appended to the state table and added to the totals.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from feedweir.defaults import INTERVAL
from feedweir.functions.times import SECOND, to_interval_index, from_interval_index
from feedweir.operators.pruning import build_pruning_filter
from feedweir.reports.view import filter_dated_posts, join_profiles
from feedweir.schemas import LONG, TEXT, TIME, Table, build_schema
from feedweir.scratch import materialize
from feedweir.session import run_concurrently
from feedweir.sources.warehouse import Transaction, Warehouse
from feedweir.streaming.batches import Schedule, start_exactly_once

CITY_ACTIVITY = Table(
    "city_activity",
    build_schema(user_city=TEXT, users=LONG, posts=LONG, last_process_ts=TIME),
)
COUNTED_USERS = Table(
    "city_activity_users", build_schema(user_id=LONG), ranged_by="user_id"
)

# Per-batch increments for each window, summed by `read_delivery_window_totals`.
WINDOW_INCREMENTS = Table(
    "delivery_window_increments",
    build_schema(window_start=TIME, posts=LONG, documents=LONG, users=LONG),
)

# Bitmaps of the posts, documents and users counted in each window, 64 consecutive values per row.
# The window is in epoch seconds because Spark can't skip Parquet row groups on TIMESTAMP_NTZ.
WINDOW_MEMBERS = Table(
    "delivery_window_members",
    build_schema(window=LONG, kind=TEXT, owner=LONG, block=LONG, bits=LONG),
    ranged_by="window",
)

# Explodes a staging row into three members: its position in the delivery, delivery id and user id.
ROW_MEMBERS_SQL = """inline(array(
    ('posts' AS kind, delivery_id AS owner, nvl2(post_id, bigint(pos), NULL) AS number),
    ('documents' AS kind, 0L AS owner, delivery_id AS number),
    ('users' AS kind, 0L AS owner, user_id AS number)))"""
MEMBER_KINDS = ("posts", "documents", "users")


def start_city_activity(
    posts: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Incrementally update `city_activity` from a posts stream and a static `users` DataFrame."""
    users_with_city = users.where("user_city IS NOT NULL")

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        agg_exprs = count("post_id").alias("posts"), F.max("process_ts").alias(
            "last_process_ts"
        )
        authors = materialize(batch_df.groupBy("user_id").agg(*agg_exprs))
        prune = build_pruning_filter(authors, "user_id")
        counted_users = prune(txn.base.rows_near(COUNTED_USERS, authors))
        user_stats = authors.join(
            counted_users.withColumn("counted", lit(True)), "user_id", "left"
        )
        increments = join_profiles(
            user_stats, prune(users_with_city), "user_city"
        ).selectExpr(
            "user_city",
            "if(counted, 0, 1) AS users",
            "posts * copies AS posts",
            "last_process_ts",
        )
        totals = (
            increments.unionByName(txn.base.read(CITY_ACTIVITY))
            .groupBy("user_city")
            .agg(
                F.sum("users").alias("users"),
                F.sum("posts").alias("posts"),
                F.max("last_process_ts").alias("last_process_ts"),
            )
        )
        run_concurrently(
            txn.spark,
            lambda: txn.replace(CITY_ACTIVITY, totals),
            lambda: txn.append(COUNTED_USERS, user_stats.where("counted IS NULL")),
        )

    stream_df = filter_dated_posts(posts).select("user_id", "post_id", "process_ts")
    return start_exactly_once(
        stream_df, warehouse, "city_activity", apply_batch, schedule
    )


def _find_new_members(batch_df: DataFrame, existing_members: DataFrame) -> DataFrame:
    batch_members = (
        batch_df.selectExpr("window", ROW_MEMBERS_SQL)
        .where("number IS NOT NULL")
        .selectExpr("*", "number >> 6 AS block", "1L << int(number & 63) AS new")
    )
    return (
        batch_members.unionByName(existing_members, allowMissingColumns=True)
        .groupBy("window", "kind", "owner", "block")
        .agg(expr("bit_or(new) & ~coalesce(bit_or(bits), 0) AS bits"))
        .where("bits <> 0")
    )


def start_delivery_windows(
    staged: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
    width: timedelta = INTERVAL,
) -> StreamingQuery:
    """Count posts, documents and users per `delivered_ts` window, including all late-arriving rows.

    Duplicate rows are counted once. Read the result with `read_delivery_window_totals`.
    """

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        windows = materialize(batch_df.select("window").distinct())
        existing_members = build_pruning_filter(windows, "window")(
            txn.base.rows_near(WINDOW_MEMBERS, windows)
        )
        new_members = _find_new_members(
            batch_df, existing_members
        ).sortWithinPartitions("window")
        appended_members = txn.append(WINDOW_MEMBERS, new_members).rows
        agg_exprs = [
            expr(f"sum(if(kind = '{k}', bit_count(bits), 0)) AS {k}")
            for k in MEMBER_KINDS
        ]
        window_start = from_interval_index(col("window"), SECOND)
        increments = (
            appended_members.groupBy("window")
            .agg(*agg_exprs)
            .withColumn("window_start", window_start)
        )
        txn.append(WINDOW_INCREMENTS, increments)

    window = (to_interval_index(col("delivered_ts"), width) * (width // SECOND)).alias(
        "window"
    )
    stream_df = staged.select(window, "delivery_id", "pos", "post_id", "user_id")
    return start_exactly_once(
        stream_df, warehouse, "delivery_windows", apply_batch, schedule
    )


def read_delivery_window_totals(warehouse: Warehouse) -> DataFrame:
    """Return the current totals for each delivery window."""
    increments = warehouse.read(WINDOW_INCREMENTS).groupBy("window_start")
    return increments.agg(*[F.sum(kind).alias(kind) for kind in MEMBER_KINDS])
