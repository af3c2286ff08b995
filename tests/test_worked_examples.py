"""Tests for reports and monitors on small synthetic datasets with hand-computed expected results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from feedweir.monitoring import integrity, loads, runs
from feedweir.monitoring.latency import poll_latency
from feedweir.operators.posts import merge_conflicts
from feedweir.reports import activity, dashboard, titles
from feedweir.reports.deliveries import (
    late_deliveries_daily,
    build_profile_history,
    redelivery_daily,
)
from feedweir.schemas import (
    POLL_FILES,
    POSTS,
    RAW_DOCUMENTS,
    RUN_LOG,
    STAGE_FILES,
    STAGED_POSTS,
    USERS,
)
from tests.helpers import (
    T0,
    collect_multiset,
    create_df,
    minutes_after_t0,
    collect_tuples,
)

MINUTES_PER_DAY = 24 * 60
NEXT_DAY = minutes_after_t0(MINUTES_PER_DAY)
NEXT_WEEK = minutes_after_t0(7 * MINUTES_PER_DAY)
MONDAY = date(2026, 3, 30)


@pytest.fixture(scope="module")
def users(spark):
    """Return sample users: user 1 is duplicated, user 3 has no posts, and author 9 is missing."""
    return create_df(
        spark, USERS, [(1, "a", "X"), (1, "a", "X"), (2, "b", "X"), (3, "c", None)]
    )


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        (10, "red fox", 1, T0),
        (11, "Red", 1, NEXT_DAY),
        (11, "fox fox", 2, NEXT_DAY),
    ]
    rows += [
        (None, "fox", 2, NEXT_WEEK),
        (12, "owl", 2, NEXT_WEEK),
        (12, "undated", 9, None),
    ]
    return create_df(spark, POSTS, [(n, *row) for n, row in enumerate(rows)])


def create_run_log_df(spark, *entries):
    """Build a run log DataFrame from (minute, status) or (minute, status, procedure) tuples."""
    rows = [
        (
            log_id,
            rest[0] if rest else "sync_posts",
            minutes_after_t0(minute),
            log_id,
            status,
            f"error {log_id}",
            [],
            1.0,
        )
        for log_id, (minute, status, *rest) in enumerate(entries, 1)
    ]
    return create_df(spark, RUN_LOG, rows)


def test_duplicate_user_fans_out_posts_without_inflating_user_count(users, posts):
    assert collect_tuples(dashboard.headline_kpis(users, posts)) == [(2, 6, 1)]
    assert collect_tuples(integrity.duplicate_user_impact(users, posts)) == [
        (1, 2, 1, 2, 2)
    ]
    ranks = collect_tuples(dashboard.recent_posts(users, posts), "recency_rank")
    assert [rank for (rank,) in ranks] == [1, 1, 3, 3, 3, 6, 6]
    top_posters = collect_multiset(activity.top_posters_per_city(users, posts))
    assert top_posters == Counter([("X", 1, 1, 4, 4 / 6), ("X", 2, 2, 2, 2 / 6)])


def test_rolling_seven_day_window_counts_distinct_users(users, posts):
    expected_counts = [
        (T0, 2, 1, 2, 1),
        (NEXT_DAY, 3, 2, 5, 2),
        (NEXT_WEEK, 1, 1, 4, 2),
    ]
    trend = collect_multiset(activity.city_daily_trend(users, posts))
    assert trend == Counter(
        ("X", timestamp.date(), *counts) for timestamp, *counts in expected_counts
    )


def test_user_streaks_cohort_retention_and_linked_accounts(users, posts):
    assert sorted(collect_tuples(activity.user_activity_summary(users, posts))) == [
        (1, 2, 2, 2, 2, T0, NEXT_DAY),
        (2, 3, 2, 2, 1, NEXT_DAY, NEXT_WEEK),
        (3, 0, 0, 0, 0, None, None),
    ]
    retention = sorted(collect_tuples(activity.weekly_cohort_retention(posts)))
    assert retention == [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 1, 2, 0.5)]
    assert sorted(collect_tuples(activity.linked_accounts(posts))) == [
        (1, 1, 3),
        (2, 1, 3),
        (9, 1, 3),
    ]


def test_trending_words_require_increasing_frequency(posts):
    assert sorted(collect_tuples(titles.find_trending_words(posts))) == [
        (MONDAY, 1, "fox", 2, 2),
        (MONDAY, 2, "red", 2, 2),
        (MONDAY + timedelta(7), 1, "owl", 1, 1),
    ]


def test_late_delivery_is_ordered_by_timestamp_in_title_and_profile_history(spark):
    deliveries = [("old", "X", 0), ("old", "X", 2), ("old", "X", 3), ("new", "Y", 1)]
    rows = [
        (1, title, 7, "a", city, n, 0, minutes_after_t0(minute))
        for n, (title, city, minute) in enumerate(deliveries)
    ]
    staged_df = create_df(
        spark, STAGED_POSTS, [*rows, rows[0], (1, "", None, "", "", 9, 0, T0)]
    )
    assert collect_tuples(redelivery_daily(staged_df)) == [(T0.date(), 5, 1, 1, 2, 1)]
    assert sorted(collect_tuples(build_profile_history(staged_df))) == [
        (7, 1, "a", "X", T0, minutes_after_t0(1), 1),
        (7, 2, "a", "Y", minutes_after_t0(1), minutes_after_t0(2), 1),
        (7, 3, "a", "X", minutes_after_t0(2), None, 2),
    ]


def test_out_of_order_delivery_is_late_regardless_of_delay(spark):
    minute_offsets = [10, 10, 9.99, 5, 4, MINUTES_PER_DAY, 0]
    rows = [
        (1, "t", 1, "n", "c", n, pos, minutes_after_t0(minute))
        for n, minute in enumerate(minute_offsets)
        for pos in (0, 1)
    ]
    assert collect_multiset(
        late_deliveries_daily(create_df(spark, STAGED_POSTS, rows))
    ) == Counter(
        [(T0.date(), 6, 4, 2, 8, 86400), (T0.date() + timedelta(1), 1, 0, 0, 0, 0)]
    )


def test_duplicate_files_map_to_oldest_file(spark):
    files = [
        ("b", T0, "[1]"),
        ("a", minutes_after_t0(1), "[1]"),
        ("c", T0, "[1]"),
        ("d", T0, "[1] "),
    ]
    files += [("empty", T0, ""), ("empty too", T0, "")]
    duplicates = collect_multiset(
        loads.duplicate_files(create_df(spark, STAGE_FILES, files))
    )
    assert duplicates == Counter([("a", minutes_after_t0(1), "b"), ("c", T0, "b")])


def test_city_variants_map_to_most_frequent_spelling(spark):
    cities = ["Ulm", "Ulm", "ULM", " ulm", "Ulms", "bonn", "Bonn", None]
    users_df = create_df(spark, USERS, [(1, "name", city) for city in cities])
    assert collect_multiset(integrity.city_spellings(users_df)) == Counter(
        [("ULM", 1, "Ulm", 2), (" ulm", 1, "Ulm", 2), ("bonn", 1, "Bonn", 1)]
    )


def test_schedule_gap_counts_missed_runs(spark):
    start_entries = [(minute, "STARTED") for minute in (0, 5, 12, 27)]
    run_log_df = create_run_log_df(
        spark, *start_entries, (20, "SUCCESS"), (20, "STARTED", "other")
    )
    assert collect_tuples(runs.find_schedule_gaps(run_log_df)) == [
        ("sync_posts", minutes_after_t0(12), minutes_after_t0(27), 900, 2)
    ]


def test_failure_streak_ends_at_next_success(spark):
    entries = [
        (0, "FAILED"),
        (4, "STARTED"),
        (5, "FAILED"),
        (10, "SUCCESS"),
        (15, "FAILED"),
    ]
    assert collect_multiset(
        runs.failure_streaks(create_run_log_df(spark, *entries))
    ) == Counter(
        [
            ("sync_posts", 1, T0, "error 1", 2, 3, minutes_after_t0(10), 600),
            ("sync_posts", 5, minutes_after_t0(15), "error 5", 1, 5, None, None),
        ]
    )


def test_poll_latency_reports_furthest_pipeline_stage_reached(spark):
    paths = [None, "gone", "waiting", "new", "empty", "twice"]
    polls_df = create_df(
        spark, POLL_FILES, [(n, "feed", T0, path) for n, path in enumerate(paths)]
    )
    files_df = create_df(
        spark,
        STAGE_FILES,
        [("waiting", minutes_after_t0(1), ""), ("twice", minutes_after_t0(1), "[1]")],
    )
    raw_rows = [
        (1, "[1]", "new", "N", minutes_after_t0(2)),
        (2, "[]", "empty", "Y", minutes_after_t0(2)),
    ]
    raw_rows += [
        (3, "[1]", "twice", "P", minutes_after_t0(2)),
        (4, "[1]", "twice", "Y", minutes_after_t0(5)),
    ]
    run_log_df = create_run_log_df(
        spark, (5, "SUCCESS"), (6, "SUCCESS", "other"), (7, "FAILED"), (9, "SUCCESS")
    )
    latency_df = poll_latency(
        polls_df, files_df, create_df(spark, RAW_DOCUMENTS, raw_rows), run_log_df
    )
    assert [row[3:] for row in collect_tuples(latency_df.orderBy("poll_id"))] == [
        (None, None, None, None, "not_saved", None),
        (None, None, None, None, "lost", None),
        (minutes_after_t0(1), None, None, None, "staged", None),
        (None, 1, minutes_after_t0(2), None, "loaded", None),
        (None, 2, minutes_after_t0(2), minutes_after_t0(5), "no_posts", None),
        (
            minutes_after_t0(1),
            4,
            minutes_after_t0(5),
            minutes_after_t0(9),
            "visible",
            540,
        ),
    ]


@pytest.fixture(params=["whole", "split"])
def with_and_without_hot_keys(request):
    if request.param == "split":
        request.getfixturevalue("hot_keys")


def test_merge_conflicts_with_nulls_and_duplicate_rows(
    spark, with_and_without_hot_keys
):
    elements = [
        *[(1, title, 1, "Ada", "Ulm") for title in ("b", "B", "b ", None, "b")],
        (1, "b", 1, "Ada", "Bonn"),
        (1, "a", 2, "Ulm", None),
        (1, "a", 2, None, "Ulm"),
        *[(2, title, 1, None, None) for title in ("", None)],
        *[(3, None, 1, None, None)] * 5,
        *[(None, title, 1, "Ada", "Ulm") for title in "abcd"],
        *[(4, title, None, None, None) for title in "ab"],
    ]
    rows = [(*element, *divmod(index, 3), T0) for index, element in enumerate(elements)]
    null_position_row = (2, "z", 1, None, None, None, None, None)
    staged_df = create_df(spark, STAGED_POSTS, [*rows, *rows[:2], null_position_row])
    merge_keys = [(1, 1), (1, 1), (2, 2), (3, 1), (None, 1), (4, None)]
    posts_df = create_df(
        spark,
        POSTS,
        [
            (n, post_id, "", user_id, T0)
            for n, (post_id, user_id) in enumerate(merge_keys)
        ],
    )
    assert collect_multiset(merge_conflicts(posts_df, staged_df)) == Counter(
        [
            (1, 1, 5, 4, "fails_merge", "b"),
            (1, 2, 2, 1, "inserts_duplicates", "a"),
            (2, 1, 3, 3, "inserts_duplicates", None),
        ]
    )


def test_title_edits_with_tied_timestamps_nulls_and_duplicate_versions(
    spark, with_and_without_hot_keys
):
    def create_history_df(histories):
        rows = [
            (sl_no, 7, title, 8, None if minute is None else minutes_after_t0(minute))
            for sl_no, history in histories.items()
            for minute, title in history
        ]
        return create_df(spark, POSTS, rows)

    previous_versions = {
        1: [
            (0, "a"),
            (1, "a"),
            (2, None),
            (2, None),
            (3, "A"),
            *[(4, "tied")] * 6,
            (5, "a"),
        ],
        2: [(0, "tied"), (None, "undated")],
        3: [(0, None), (1, "")],
        4: [(0, "tied"), (1, "tied")],
        None: [(0, "a"), (1, "b")],
    }
    current_posts = {
        1: [(4, "A")],
        2: [(0, "a")],
        3: [(None, "undated")],
        4: [(0, "a"), (1, "b"), (1, "b")],
        5: [(0, "a"), (1, "b")],
        None: [(1, "c")],
    }
    expected_edits = [
        (1, 1, 2, "a", None),
        (1, 2, 3, None, "A"),
        (1, 3, 5, "A", "a"),
        (3, 1, 1, None, ""),
        (4, 1, 1, "a", "b"),
        (5, 1, 1, "a", "b"),
        (None, 1, 1, "a", "b"),
        (None, 2, 1, "b", "c"),
    ]
    assert collect_multiset(
        titles.find_title_edits(
            create_history_df(previous_versions), create_history_df(current_posts)
        )
    ) == Counter(
        (sl_no, edit_number, 7, 8, minutes_after_t0(minute), old_title, new_title)
        for sl_no, edit_number, minute, old_title, new_title in expected_edits
    )


def collect_lineage(spark, entries):
    rows = [
        (
            log_id,
            "sync",
            None if minute is None else minutes_after_t0(minute),
            1,
            status,
            None,
            post_ids,
            1.0,
        )
        for log_id, minute, status, post_ids in entries
    ]
    posts_df = create_df(
        spark, POSTS, [(1, 1, "", None, T0), (2, 1, "", 2, T0), (3, None, "", 2, T0)]
    )
    return collect_multiset(
        runs.post_run_lineage(create_df(spark, RUN_LOG, rows), posts_df)
    )


def test_lineage_with_null_and_duplicate_post_ids(spark):
    entries = [
        (9, 0, "SUCCESS", [1, None, 2, 1, None, 1]),
        (3, 5, "SUCCESS", [1]),
        (2, 5, "SUCCESS", [2, 1, 2]),
        (4, 6, "SUCCESS", None),
        (5, 6, "SUCCESS", []),
        (6, 6, "SUCCESS", [None]),
        (7, 7, "FAILED", [1, 4]),
        (8, None, "SUCCESS", [3, 2, 3]),
    ]
    assert collect_lineage(spark, entries) == Counter(
        [
            (1, 5, 3, T0, minutes_after_t0(5), 3, True),
            (2, 4, 3, T0, minutes_after_t0(5), 2, False),
            (3, 2, 1, None, None, 8, False),
        ]
    )


@pytest.mark.parametrize("log_id", [1, None])
def test_lineage_counts_entries_with_same_log_id_and_timestamp_as_one_run(
    spark, log_id
):
    entries = [(0, [1, 1]), (0, [1, 1]), (0, [2, 1]), (5, [2])]
    assert collect_lineage(
        spark, [(log_id, minute, "SUCCESS", post_ids) for minute, post_ids in entries]
    ) == Counter(
        [
            (1, 5, 1, T0, T0, log_id, True),
            (2, 2, 2, T0, minutes_after_t0(5), log_id, False),
        ]
    )
