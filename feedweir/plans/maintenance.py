"""Table maintenance jobs: data repair, history retention and compaction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from feedweir.defaults import RETENTION
from feedweir.operators.history import get_retained_snapshots, get_retained_versions
from feedweir.operators.posts import deduplicate_posts
from feedweir.operators.skew import salted_join
from feedweir.operators.users import get_missing_author_profiles
from feedweir.schemas import POST_VERSIONS, POSTS, USER_SNAPSHOTS, USERS, Table
from feedweir.scratch import materialize
from feedweir.session import run_concurrently
from feedweir.sources.warehouse import Warehouse


def collapse_post_keys(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Deduplicate the posts table by key and return it with a `merged_rows` count for each row.

    The history of removed duplicates is also deleted, so they don't reappear in time travel reads.
    """
    with warehouse.change(now) as txn:
        snapshot = txn.base
        deduplicated = txn.replace(
            POSTS, deduplicate_posts(snapshot.read(POSTS)), ["merged_rows"]
        ).rows
        if snapshot.parts(POST_VERSIONS):
            history = snapshot.read(POST_VERSIONS)
            txn.replace(
                POST_VERSIONS,
                salted_join(history, deduplicated.select("sl_no"), ["sl_no"]),
            )
        return deduplicated


def recover_missing_authors(
    warehouse: Warehouse, staged: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Insert missing authors found in `staged` into the users table. Return all missing authors."""
    with warehouse.change(now) as txn:
        snapshot = txn.base
        missing_authors = materialize(
            get_missing_author_profiles(
                snapshot.read(POSTS), snapshot.read(USERS), staged
            )
        )
        txn.append(USERS, missing_authors.where("recovered"))
        return missing_authors


def snapshot_users(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Append a snapshot of the users table to its history."""
    with warehouse.change(now) as txn:
        txn.append(USER_SNAPSHOTS, txn.base.read(USERS))


def expire_history(
    warehouse: Warehouse, now: datetime | None = None, retention: timedelta = RETENTION
) -> DataFrame:
    """Delete post versions and user snapshots not needed for time travel within `retention`.

    Returns the retained post versions, each with the time it was superseded as `replaced_ts`.
    """
    with warehouse.change(now) as txn:
        snapshot, cutoff = txn.base, txn.now - retention
        post_versions = get_retained_versions(
            snapshot.read(POST_VERSIONS), snapshot.read(POSTS), cutoff
        )
        user_snapshots = get_retained_snapshots(snapshot.read(USER_SNAPSHOTS), cutoff)
        written_versions, _ = run_concurrently(
            txn.spark,
            lambda: txn.replace(POST_VERSIONS, post_versions, keep=["replaced_ts"]),
            lambda: txn.replace(USER_SNAPSHOTS, user_snapshots),
        )
        return written_versions.rows


def compact_small_folders(warehouse: Warehouse, *tables: Table) -> None:
    """Compact the small folders left by incremental writes, without changing any rows."""
    for table in tables:
        with warehouse.change() as txn:
            min_rows = txn.range_rows(table) // 2
            small_parts = [
                part for part in txn.base.parts(table) if part.rows < min_rows
            ]
            if len(small_parts) > 1:
                txn.rewrite(
                    table,
                    small_parts,
                    txn.base.rows_in(table, small_parts).hint("rebalance"),
                )
