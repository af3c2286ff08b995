"""Merge a batch of staging rows into the users and posts tables.

`batch_rows` is the batch's row count, if known. Small batches are broadcast to avoid a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from feedweir.functions.times import timestamp_ntz_lit
from feedweir.operators.ordering import number_rows
from feedweir.operators.posts import find_matched_posts, get_posts_to_insert
from feedweir.operators.skew import fits_broadcast
from feedweir.operators.users import find_new_users
from feedweir.schemas import POST_KEY, POST_VERSIONS, POSTS, USERS
from feedweir.sources.snapshot import Part
from feedweir.sources.warehouse import Transaction, WriteResult


@dataclass(frozen=True)
class MergeResult:
    updated: int
    inserted: int


def insert_users(
    txn: Transaction,
    staged: DataFrame,
    one_per_key: bool = False,
    batch_rows: int | None = None,
) -> WriteResult:
    """Insert users whose id is not in the users table. Existing users are never updated.

    A new id gets one row per distinct name and city or, if `one_per_key` is set, only its first
    row.
    """
    new_users = find_new_users(staged, txn.base.read(USERS), one_per_key, batch_rows)
    return txn.append(USERS, new_users)


def upsert_posts(
    txn: Transaction,
    staged: DataFrame,
    one_per_key: bool = False,
    batch_rows: int | None = None,
) -> MergeResult:
    """Update matched posts with the batch's latest title and the current time; insert the rest.

    Every distinct row of a new key is inserted or, if `one_per_key` is set, only the last one.
    Serial numbers are assigned in key order, so replays are deterministic. Only the parts whose
    range contains a post id from the batch are read and rewritten. Overwritten versions are
    appended to the history table.
    """
    affected_parts = txn.base.parts_near(POSTS, staged)
    existing_posts = txn.base.rows_in(POSTS, affected_parts)
    matched = txn.append(
        POST_VERSIONS,
        find_matched_posts(existing_posts, staged, batch_rows),
        ["new_title"],
    )

    new_posts = get_posts_to_insert(staged, matched.rows, one_per_key, matched.count)
    inserted = number_rows(
        new_posts, new_posts.columns, "sl_no", after=txn.base.last_serial(POSTS)
    )
    updated = matched.rows.selectExpr("sl_no", *POST_KEY, "new_title AS post_title")
    upserts = updated.unionByName(inserted).withColumn(
        "process_ts", timestamp_ntz_lit(txn.now)
    )
    result = MergeResult(matched.count, inserted.count())
    rewrite_posts(txn, affected_parts, matched, upserts, result.inserted)
    return result


def rewrite_posts(
    txn: Transaction,
    affected_parts: list[Part],
    matched: WriteResult,
    upserts: DataFrame,
    insert_count: int,
) -> None:
    """Rewrite `affected_parts`, removing the `matched` rows and adding `upserts`."""
    if not matched.count:
        affected_parts = []
    matched_serials = matched.rows.select("sl_no")
    matched_serials = (
        broadcast(matched_serials) if fits_broadcast(matched.count) else matched_serials
    )
    unchanged = txn.base.rows_in(POSTS, affected_parts).join(
        matched_serials, "sl_no", "left_anti"
    )
    txn.rewrite(POSTS, affected_parts, unchanged.unionByName(upserts), insert_count)
