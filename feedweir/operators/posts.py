"""Merge a batch of staging rows into the posts table.

The merge key is (post_id, user_id), and null keys never match. A batch is deduplicated on all five
element columns rather than on the key, so one key may have several conflicting variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct, when

from feedweir.operators.elements import BAD_ID_REASONS
from feedweir.operators.ordering import get_last_per_key, number_rows
from feedweir.operators.skew import (
    anti_join,
    fits_broadcast,
    build_hot_key_filter,
    salted_join,
)
from feedweir.schemas import ARRIVAL_ORDER, ELEMENT_COLUMNS, POST_KEY

BAD_ID = "bad_id"
CONFLICT = "conflicting_update"


def has_complete_key() -> Column:
    return expr("post_id IS NOT NULL AND user_id IS NOT NULL")


def get_distinct_post_keys(df: DataFrame) -> DataFrame:
    """Return the distinct post keys in which neither column is null."""
    return df.where(has_complete_key()).select(*POST_KEY).distinct()


def get_distinct_variants(staged: DataFrame) -> DataFrame:
    """Return the distinct combinations of the five element columns in a batch."""
    return staged.select(*ELEMENT_COLUMNS).distinct()


def get_latest_titles(staged: DataFrame) -> DataFrame:
    """Return the latest title by arrival order for each complete key, even if the title is null."""
    return get_last_per_key(
        staged.where(has_complete_key()), POST_KEY, ARRIVAL_ORDER, ["post_title"]
    )


def find_matched_posts(
    posts: DataFrame, staged: DataFrame, batch_size: int | None = None
) -> DataFrame:
    """Return the existing posts that match the batch, each with its `new_title`.

    If `batch_size` is small enough, the batch keys are broadcast so that unmatched posts are
    filtered out before the shuffle.
    """
    target = posts.where(has_complete_key())
    if fits_broadcast(batch_size):
        target = target.join(broadcast(staged.select(*POST_KEY)), POST_KEY, "left_semi")
    titles = get_latest_titles(staged).selectExpr(*POST_KEY, "post_title AS new_title")
    return salted_join(target, titles, POST_KEY)


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return the `source` rows whose key is not in `target`, including rows with a null key."""
    return salted_join(
        source, get_distinct_post_keys(target), POST_KEY, "left_anti", sized_by
    )


def get_posts_to_insert(
    staged: DataFrame,
    matched: DataFrame,
    latest_only: bool = False,
    matched_count: int | None = None,
) -> DataFrame:
    """Return the key and title of the staged rows whose key is not in `matched`.

    A new key yields one row per variant, or only the latest if `latest_only` is set. If
    `matched_count` is small enough, the matched keys are broadcast to filter before the shuffle.
    """
    can_broadcast = fits_broadcast(matched_count)
    if can_broadcast:
        staged = staged.join(
            broadcast(matched.select(*POST_KEY)), POST_KEY, "left_anti"
        )
    candidates = get_distinct_variants(staged)
    if latest_only:
        candidates = get_latest_titles(staged).unionByName(
            candidates.where(~has_complete_key()), allowMissingColumns=True
        )
    return (
        candidates
        if can_broadcast
        else find_unmatched_rows(candidates, matched, staged)
    ).select(*POST_KEY, "post_title")


def number_new_keys(posts: DataFrame, staged: DataFrame) -> DataFrame:
    """Assign `sl_no` values to the complete keys not in `posts`, continuing from its maximum."""
    new_keys = anti_join(
        get_distinct_post_keys(staged), get_distinct_post_keys(posts), POST_KEY
    )
    return number_rows(
        new_keys, POST_KEY, "sl_no", after=posts.agg(F.max("sl_no")).first()[0] or 0
    )


def merge_actions(posts: DataFrame, staged: DataFrame) -> DataFrame:
    """Classify each key as 'update', 'insert' or 'keep', with its source and target row counts.

    Both sides are counted in a single aggregation, which avoids join skew from hot keys and null
    keys.
    """
    source = get_distinct_variants(staged).select(
        *POST_KEY, lit(True).alias("in_source")
    )
    target = posts.select(*POST_KEY, lit(False).alias("in_source"))
    null_key_side = when(~has_complete_key(), col("in_source")).alias("side")
    return (
        source.unionByName(target)
        .groupBy(*POST_KEY, null_key_side)
        .agg(
            expr("count_if(in_source) AS source_rows"),
            expr("count_if(NOT in_source) AS target_rows"),
        )
        .selectExpr(
            *POST_KEY,
            """CASE WHEN target_rows = 0 THEN 'insert' WHEN source_rows = 0 THEN 'keep'
                    ELSE 'update' END AS merge_action""",
            "source_rows",
            "target_rows",
        )
    )


def merge_conflicts(posts: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the keys with multiple variants in the batch and their effect on a strict merge.

    Both counts and the join reuse a single shuffle by key. Hot keys are pre-aggregated to one row
    each, so that no task receives all variants of a hot key.
    """
    keyed_rows = staged.where(has_complete_key())
    counts = get_last_per_key(
        keyed_rows, ELEMENT_COLUMNS, ARRIVAL_ORDER, []
    ).selectExpr(
        *POST_KEY, "1L AS variants", "1L AS titles", *ARRIVAL_ORDER, "post_title"
    )
    if (is_hot_key := build_hot_key_filter(keyed_rows, POST_KEY)) is not None:
        counts = counts.where(~is_hot_key).unionByName(
            _sum_by_key(counts.where(is_hot_key))
        )
    existing_keys = get_distinct_post_keys(posts).withColumn("stored", lit(True))
    return (
        _sum_by_key(counts.repartition(*POST_KEY))
        .where("variants > 1")
        .join(existing_keys, POST_KEY, "left")
        .selectExpr(
            *POST_KEY,
            "variants",
            "titles",
            "if(stored, 'fails_merge', 'inserts_duplicates') AS effect",
            "post_title AS latest_title",
        )
    )


def _sum_by_key(counts: DataFrame) -> DataFrame:
    """Return the latest row per key with `variants` and `titles` summed, counting titles once."""
    by_title = counts.groupBy(*POST_KEY, "post_title").agg(
        F.sum("variants").alias("variants"),
        F.max("titles").alias("titles"),
        F.max(struct(*ARRIVAL_ORDER)).alias("arrival"),
    )
    by_key = by_title.groupBy(*POST_KEY).agg(
        F.sum("variants").alias("variants"),
        F.sum("titles").alias("titles"),
        F.max(struct("arrival.*", "post_title")).alias("latest"),
    )
    return by_key.select(*POST_KEY, "variants", "titles", "latest.*")


def find_document_faults(
    staged: DataFrame, quarantined: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return (id, reason) for each document in the batch that would fail a strict run.

    A document fails if it contains an unparseable id or one of several conflicting variants of an
    existing post. If both apply, the unparseable id is reported.
    """
    bad_id_rows = quarantined.where(col("reason").isin(*BAD_ID_REASONS))
    conflicting_keys = (
        get_distinct_variants(staged)
        .groupBy(*POST_KEY)
        .count()
        .where("count > 1")
        .join(get_distinct_post_keys(posts), POST_KEY)
    )
    conflicting_rows = salted_join(
        staged.select(*POST_KEY, *ARRIVAL_ORDER), conflicting_keys, POST_KEY
    )
    return (
        bad_id_rows.select(col("raw_id").alias("id"), lit(BAD_ID).alias("reason"))
        .union(conflicting_rows.select("delivery_id", lit(CONFLICT)))
        .groupBy("id")
        .agg(F.min("reason").alias("reason"))
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts by key, keeping the lowest `sl_no` and the latest title and timestamp.

    Rows with a null key column are left unchanged. `merged_rows` counts the input rows per group.
    """
    null_key_group = when(~has_complete_key(), col("sl_no")).alias("own_group")
    return (
        posts.groupBy(*POST_KEY, null_key_group)
        .agg(
            F.min("sl_no").alias("sl_no"),
            F.max(struct("process_ts", "sl_no", "post_title")).alias("latest"),
            count("*").alias("merged_rows"),
        )
        .select(
            "sl_no",
            "post_id",
            "latest.post_title",
            "user_id",
            "latest.process_ts",
            "merged_rows",
        )
    )
