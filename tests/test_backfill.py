"""Test that backfills match sequential runs and that exports round-trip to their input."""

import json
from collections import Counter
from datetime import datetime, time, timedelta

import pytest

from feedweir.operators.elements import flatten_documents
from feedweir.operators.nesting import nest_documents
from feedweir.plans.backfill import rebuild_tables
from feedweir.plans.load import load_stage
from feedweir.plans.publishing import restage_deliveries
from feedweir.plans.queries import (
    backlog_replay_daily,
    export_feed_documents,
    success_log_entries,
)
from feedweir.schemas import (
    ELEMENT_COLUMNS,
    POSTS,
    QUARANTINED_ELEMENTS,
    RAW_DOCUMENTS,
    RUN_LOG,
    STAGED_POSTS,
    UNKEYED_POSTS,
    USERS,
)
from feedweir.sources.tables import read_table
from feedweir.sources.warehouse import Warehouse
from tests.helpers import (
    T0,
    append_raw_documents,
    collect_multiset,
    minutes_after_t0,
    post,
    collect_tuples,
)
from tests.odd_tables import EdgeCaseRowGenerator, write_tables


def replay_daily_runs(staged_rows, users, posts):
    """Apply daily runs in order, updating `users` and `posts` in place; return per-run counts."""
    report = []
    for day in sorted({row[7].date() for row in staged_rows}):
        rows = [row for row in staged_rows if row[7].date() == day]
        keyed = sorted(
            (row for row in rows if None not in (row[0], row[2])), key=lambda r: r[5:7]
        )
        titles = {(row[0], row[2]): row[1] for row in keyed}
        run_time = datetime.combine(day + timedelta(1), time())
        matched = [stored for stored in posts if (stored[0], stored[2]) in titles]
        for stored in matched:
            stored[1], stored[3] = titles[stored[0], stored[2]], run_time
        existing_user_ids, existing_post_keys = {u[0] for u in users}, {
            (p[0], p[2]) for p in posts
        }
        new_users = {row[2:5] for row in keyed if row[2] not in existing_user_ids}
        new_posts = {
            row[:5] for row in keyed if (row[0], row[2]) not in existing_post_keys
        }
        users += new_users
        posts += [[*row[:3], run_time] for row in new_posts]
        counts = (
            len(rows),
            len(rows) - len(keyed),
            len(new_users),
            len(new_posts),
            len(matched),
        )
        report.append((day, *counts, len(users), len(posts)))
    return report


@pytest.mark.parametrize("seed", [0, 1])
def test_backlog_replay_matches_sequential_daily_runs(spark, hot_keys, tmp_path, seed):
    rows = EdgeCaseRowGenerator(seed).tables()
    rows["feed_users"].append((None, "no id", None))
    users = list(rows["feed_users"])
    posts = [list(row[1:]) for row in rows["feed_posts"]]
    expected = replay_daily_runs(rows["staged_posts"], users, posts)

    root = str(tmp_path / "out")
    report_df = backlog_replay_daily(spark, write_tables(tmp_path, rows), root)
    assert sorted(collect_tuples(report_df)) == expected
    warehouse = Warehouse(spark, root)
    assert collect_multiset(warehouse.read(USERS)) == Counter(users)
    assert collect_multiset(warehouse.read(POSTS).drop("sl_no")) == Counter(
        map(tuple, posts)
    )
    assert len(collect_multiset(warehouse.read(POSTS), "sl_no")) == len(posts)
    assert warehouse.read(UNKEYED_POSTS).count() == sum(run[2] for run in expected)


def test_rebuild_orders_by_run_time_and_overwrites_tables(warehouse):
    append_raw_documents(
        warehouse,
        [post(1, title="second run", city="b"), post(None)],
        now=minutes_after_t0(5),
    )
    append_raw_documents(warehouse, [post(1, title="first run", city="z")], now=T0)
    for sl_no in (1, 2):
        assert collect_tuples(rebuild_tables(warehouse), "first_run_ts") == [
            (minutes_after_t0(5),)
        ]
        assert collect_tuples(warehouse.read(POSTS)) == [
            (sl_no, 1, "second run", 1, minutes_after_t0(10))
        ]
        assert collect_tuples(warehouse.read(USERS)) == [(1, "user 1", "z")]
        assert collect_tuples(
            warehouse.read(QUARANTINED_ELEMENTS), "raw_id", "pos"
        ) == [(1, 1)]


def test_backlog_entries_are_appended_with_unique_ids(spark, odd_dir, tmp_path):
    run_count = sum(
        success_log_entries(spark, odd_dir, str(tmp_path)).count() for _ in range(2)
    )
    log_ids = sorted(
        collect_tuples(Warehouse(spark, str(tmp_path)).read(RUN_LOG), "log_id")
    )
    assert log_ids == [(n + 1,) for n in range(run_count)]


def assert_documents_match_staged(documents_df, staged_rows):
    expected = {}
    for row in sorted(set(staged_rows), key=lambda row: row[6]):
        user = dict(zip(("userId", "name", "city"), row[2:5]))
        expected.setdefault(row[5], []).append(
            {"postId": row[0], "title": row[1], "user": user}
        )
    rows = documents_df.collect()
    assert {row.delivery_id: json.loads(row.document) for row in rows} == expected
    assert [row.elements for row in rows] == [
        len(expected[row.delivery_id]) for row in rows
    ]


def test_exported_documents_round_trip_to_staged_rows(spark, odd_dir, odd_rows):
    assert_documents_match_staged(
        export_feed_documents(spark, odd_dir), odd_rows["staged_posts"]
    )


def test_skewed_deliveries_are_assembled_from_chunks(
    spark, odd_dir, odd_rows, hot_keys
):
    documents_df = nest_documents(
        read_table(spark, odd_dir, STAGED_POSTS), part_elements=5
    )
    assert_documents_match_staged(documents_df, odd_rows["staged_posts"])


def test_restaging_backlog_preserves_values(spark, odd_dir, warehouse):
    backlog_df = read_table(spark, odd_dir, STAGED_POSTS)
    assert restage_deliveries(backlog_df, warehouse.stage_dir) == len(
        collect_multiset(backlog_df, "delivery_id")
    )
    load_stage(warehouse, warehouse.stage_dir)
    restaged_df = flatten_documents(warehouse.read(RAW_DOCUMENTS))
    columns = [*ELEMENT_COLUMNS, "pos"]
    assert collect_multiset(restaged_df, *columns) == collect_multiset(
        backlog_df.distinct(), *columns
    )
