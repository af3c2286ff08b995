"""Operators for the insert-only users table. Users are stored as first seen and never updated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, lit

from feedweir.operators.ordering import get_first_per_key
from feedweir.operators.skew import anti_join, fits_broadcast, salted_join
from feedweir.schemas import ARRIVAL_ORDER, USER_COLUMNS


def get_distinct_user_ids(users: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids."""
    return users.select("user_id").dropna().distinct()


def get_distinct_users(staged: DataFrame) -> DataFrame:
    """Return the distinct (id, name, city) rows in a batch. An id may appear more than once."""
    return staged.select(*USER_COLUMNS).distinct()


def get_first_seen_users(
    staged: DataFrame, order_by: Sequence[str] = tuple(ARRIVAL_ORDER)
) -> DataFrame:
    """Return the name, city and `order_by` columns of the first row for each non-null user id."""
    return get_first_per_key(
        staged.dropna(subset="user_id"), ["user_id"], order_by, USER_COLUMNS[1:]
    )


def find_new_users(
    staged: DataFrame,
    users: DataFrame,
    first_only: bool = False,
    batch_size: int | None = None,
) -> DataFrame:
    """Return the distinct or first-seen users in a batch whose id is `NOT IN` the users table.

    Under SQL null semantics, a null id is inserted only into an empty table and then blocks all
    further inserts. Spark's native `NOT IN` broadcasts the existing ids regardless of size, so this
    handles nulls with one count and then uses a regular anti join. If `batch_size` is small enough
    to broadcast, a large users table is pruned to the batch's ids before any shuffle.
    """
    candidates = (
        get_first_seen_users(staged) if first_only else get_distinct_users(staged)
    )
    user_count, non_null_id_count = users.agg(count("*"), count("user_id")).first()
    if user_count == 0:
        return candidates
    if non_null_id_count < user_count:
        return candidates.limit(0)
    if fits_broadcast(batch_size) and not fits_broadcast(user_count):
        users = users.join(broadcast(staged.select("user_id")), "user_id", "left_semi")
    candidates_with_id = candidates.dropna(subset="user_id")
    return salted_join(
        candidates_with_id,
        get_distinct_user_ids(users),
        ["user_id"],
        "left_anti",
        sized_by=staged,
    )


def exclude_existing_users(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """Return the `candidates` (one row per id) not in `users`. Null ids in `users` are ignored."""
    return anti_join(candidates, get_distinct_user_ids(users), ["user_id"])


def find_orphan_authors(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Return the authors missing from the users table, each with an `orphan_posts` count."""
    posts_with_author = posts.dropna(subset="user_id")
    return exclude_existing_users(
        posts_with_author.groupBy("user_id").agg(count("*").alias("orphan_posts")),
        users,
    )


def get_missing_author_profiles(
    posts: DataFrame, users: DataFrame, staged: DataFrame
) -> DataFrame:
    """Enrich the result of `find_orphan_authors` with each author's first profile in `staged`."""
    profiles = get_first_seen_users(staged).withColumn("found", lit(True))
    return (
        find_orphan_authors(posts, users)
        .join(profiles, "user_id", "left")
        .selectExpr(
            "user_id",
            "orphan_posts",
            "found IS NOT NULL AS recovered",
            "user_name",
            "user_city",
        )
    )
