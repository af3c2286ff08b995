"""Test repairs, compaction and retention by checking the persisted tables."""

from collections import Counter
from datetime import timedelta

import pytest

from feedweir.defaults import RETENTION
from feedweir.operators.history import OutsideRetention
from feedweir.operators.users import find_orphan_authors
from feedweir.plans import maintenance
from feedweir.plans.backfill import rebuild_tables
from feedweir.plans.queries import (
    history_expiry,
    orphan_users_backfill,
    posts_key_compaction,
)
from feedweir.plans.sync import sync_documents
from feedweir.reports.queries import posts_as_of, title_edit_history, users_as_of
from feedweir.schemas import POST_VERSIONS, POSTS, USER_SNAPSHOTS, USERS
from feedweir.sources.tables import read_table, read_tables
from tests.helpers import (
    NOW,
    T0,
    append_raw_documents,
    collect_multiset,
    create_df,
    minutes_after_t0,
    post,
    collect_tuples,
)


@pytest.mark.parametrize("look_back", [posts_as_of, users_as_of])
def test_as_of_queries_reject_timestamps_outside_retention(spark, odd_dir, look_back):
    look_back(spark, odd_dir, at=NOW - RETENTION)
    with pytest.raises(OutsideRetention):
        look_back(spark, odd_dir, at=NOW - RETENTION - timedelta(microseconds=1))


def test_history_expiry_preserves_as_of_results_within_retention(
    spark, odd_dir, tmp_path
):
    history_expiry(spark, odd_dir, str(tmp_path))
    for table in (POST_VERSIONS, USER_SNAPSHOTS):
        before_df, after_df = (
            read_table(spark, folder, table) for folder in (odd_dir, str(tmp_path))
        )
        assert after_df.count() < before_df.count()
    for as_of_query in (posts_as_of, users_as_of):
        for as_of_ts in (NOW - RETENTION, NOW - timedelta(45)):
            before_df, after_df = (
                as_of_query(spark, folder, as_of_ts)
                for folder in (odd_dir, str(tmp_path))
            )
            assert collect_multiset(after_df) == collect_multiset(before_df)


def test_key_compaction_persists_deduplicated_posts(spark, odd_dir, tmp_path):
    deduplicated_df = posts_key_compaction(spark, odd_dir, str(tmp_path))
    assert collect_multiset(
        read_table(spark, str(tmp_path), POSTS)
    ) == collect_multiset(deduplicated_df.drop("merged_rows"))


@pytest.mark.parametrize("repair", [maintenance.collapse_post_keys, rebuild_tables])
def test_as_of_query_excludes_rows_removed_by_repair(spark, warehouse, repair):
    append_raw_documents(warehouse, [post(1)])
    with warehouse.change() as transaction:
        transaction.append(
            POSTS,
            create_df(
                spark, POSTS, [(n, 1, "new", 1, minutes_after_t0(5)) for n in (1, 2)]
            ),
        )
        transaction.append(
            POST_VERSIONS,
            create_df(spark, POSTS, [(n, 1, "old", 1, T0) for n in (1, 2)]),
        )
    repair(warehouse)
    as_of_df = posts_as_of(spark, warehouse.root.path, minutes_after_t0(9), T0)
    assert collect_tuples(as_of_df) == collect_tuples(warehouse.read(POSTS))


def test_backfill_leaves_only_unrecovered_authors_orphaned(spark, odd_dir, tmp_path):
    orphans_df = orphan_users_backfill(spark, odd_dir, str(tmp_path))
    remaining_orphans_df = find_orphan_authors(
        *read_tables(spark, str(tmp_path), POSTS, USERS)
    )
    assert not orphans_df.where("recovered").isEmpty()
    assert collect_multiset(remaining_orphans_df, "user_id") == collect_multiset(
        orphans_df.where("NOT recovered"), "user_id"
    )


def test_compaction_preserves_version_history(spark, warehouse):
    for run_index, title in enumerate(["a", "b", None]):
        append_raw_documents(warehouse, [post(1, title=title)])
        sync_documents(warehouse, now=minutes_after_t0(5 * run_index))
    maintenance.snapshot_users(warehouse, minutes_after_t0(11))
    root = warehouse.root.path
    for _ in range(2):
        assert collect_tuples(warehouse.read(POSTS)) == [
            (1, 1, None, 1, minutes_after_t0(10))
        ]
        edits = collect_multiset(
            title_edit_history(spark, root), "edit_no", "old_title", "new_title"
        )
        assert edits == Counter([(1, "a", "b"), (2, "b", None)])
        assert collect_tuples(
            posts_as_of(spark, root, minutes_after_t0(7), T0), "post_title"
        ) == [("b",)]
        assert read_table(spark, root, POST_VERSIONS).count() == 2
        maintenance.compact_small_folders(warehouse, USERS, POSTS, POST_VERSIONS)
    assert len(warehouse.snapshot().parts(POSTS)) == 1
    assert len(warehouse.read(POST_VERSIONS).inputFiles()) == 1
    assert collect_tuples(
        users_as_of(spark, root, minutes_after_t0(12), T0), "user_id"
    ) == [(1,)]
