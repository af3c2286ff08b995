"""Test the view's lenient input parsing and the user filter's effect on each dashboard panel."""

from collections import Counter
from datetime import timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedweir.plans.publishing import export_dashboard
from feedweir.reports import dashboard
from feedweir.reports.queries import user_posts_view
from feedweir.reports.view import VIEW_COLUMNS
from feedweir.schemas import POSTS, USERS
from feedweir.sources.exports import read_export
from tests.helpers import (
    T0,
    collect_multiset,
    create_df,
    minutes_after_t0,
    collect_tuples,
)


@pytest.fixture(scope="module")
def tables(spark):
    users = [
        (1, "ann", "x"),
        (2, "ann", "y"),
        (3, "All", None),
        (4, None, "x"),
        (5, "silent", "z"),
    ]
    posts = [
        (n, n, "title", user_id, minutes_after_t0(n))
        for n, user_id in enumerate([1, 1, 2, 3, 4, 9])
    ]
    return create_df(spark, USERS, users), create_df(spark, POSTS, posts)


@pytest.mark.parametrize(
    "valid, invalid",
    [
        (
            [str(T0), "2026-04-01T12:00Z", "2026-04-01 14:00:00.0+02:00"],
            ["soon", "2026-02-30", ""],
        ),
        ([T0.replace(tzinfo=timezone.utc)], [None]),
    ],
)
def test_view_normalizes_column_case_and_timestamp_formats(
    spark, tmp_path, valid, invalid
):
    users = [{"USER_ID": 1, "User_Name": "ann", "USER_CITY": "x"}]
    posts = [
        {"POST_ID": n, "POST_TITLE": "t", "USER_ID": 1, "PROCESS_TS": timestamp}
        for n, timestamp in enumerate(valid + invalid)
    ]
    pq.write_table(pa.Table.from_pylist(users), tmp_path / "feed_users.parquet")
    pq.write_table(pa.Table.from_pylist(posts), tmp_path / "feed_posts.parquet")
    view_df = user_posts_view(spark, str(tmp_path))
    assert view_df.columns == VIEW_COLUMNS
    assert collect_multiset(view_df) == Counter(
        (1, "ann", "x", n, "t", T0) for n in range(len(valid))
    )


@pytest.mark.parametrize(
    "name, post_ids, cities",
    [
        (None, [4, 3, 2, 1, 0], {"x": 2, "y": 1}),
        ("ann", [2, 1, 0], {"x": 1, "y": 1}),
        ("All", [3], {}),
    ],
)
def test_user_filter_applies_to_all_panels_except_kpis_and_options(
    spark, tables, tmp_path, name, post_ids, cities
):
    published = export_dashboard(*tables, str(tmp_path), name)
    panels = {panel: read_export(spark, f"{tmp_path}/{panel}") for panel in published}
    assert collect_tuples(panels["headline_kpis"]) == [(4, 5, 2)]
    assert collect_tuples(panels["user_options"]) == [("All", 1), ("ann", 2)]
    assert [row.post_id for row in panels["recent_posts"].collect()] == post_ids
    assert dict(collect_tuples(panels["users_by_city"])) == cities
    assert sum(row.posts for row in panels["posts_over_time"].collect()) == len(
        post_ids
    )


def test_identical_timestamps_fall_into_first_bin(spark, tables):
    posts_df = create_df(spark, POSTS, [(n, n, "title", 1, T0) for n in range(3)])
    assert collect_tuples(dashboard.posts_over_time(tables[0], posts_df)) == [
        (0, T0, "ann", 3)
    ]


def test_max_timestamp_falls_into_last_bin(tables):
    histogram = collect_multiset(
        dashboard.posts_over_time(*tables, bins=2), "bin", "bin_start", "posts"
    )
    assert histogram == Counter([(0, T0, 2)] + [(1, minutes_after_t0(2), 1)] * 3)


@pytest.mark.parametrize("rows", [1, 3, 4, 5, 6])
def test_first_page_is_prefix_of_full_ranking(tables, rows):
    page = collect_tuples(
        dashboard.get_first_page(*tables, rows), "list_position", "post_id"
    )
    assert page == list(enumerate([4, 3, 2, 1, 0], 1))[:rows]
