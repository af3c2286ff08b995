"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from feedweir.catalog import get_query_registry
from feedweir.operators import ordering
from feedweir.operators.elements import flatten_documents, get_staging_rows
from feedweir.operators.posts import (
    find_matched_posts,
    find_unmatched_rows,
    get_distinct_variants,
)
from feedweir.operators.skew import BROADCAST_ROWS
from feedweir.operators.states import filter_pending
from feedweir.reports.view import build_user_posts
from feedweir.schemas import (
    ELEMENT_COLUMNS,
    POST_KEY,
    POSTS,
    RAW_DOCUMENTS,
    STAGED_POSTS,
    USERS,
)
from feedweir.scratch import materialize
from feedweir.sources.stage import read_stage, with_load_outcome
from feedweir.sources.tables import read_table, read_tables
from tests.helpers import T0, create_df, write_file, settings, collect_tuples

QUERIES = get_query_registry()


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def parse_scanned_columns(plan_text):
    return set(
        re.findall(r"(\w+):\w", " ".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )


def parse_shuffle_keys(plan_text):
    key_lists = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan_text)
    return [re.findall(r"(\w+)#", keys) for keys in key_lists]


@pytest.mark.parametrize(
    "name, unread",
    [
        ("headline_kpis", "post_title"),
        ("posts_over_time", "post_title"),
        ("user_histograms", "post_title"),
        ("approx_post_age_by_city", "post_title"),
        ("raw_change_feed", "json_file"),
        ("file_load_delay", "json_file"),
        ("validate_tables", "json_file"),
        ("failure_causes", "affected_post_ids"),
    ],
)
def test_unused_wide_columns_are_pruned(spark, odd_dir, hot_keys, plan, name, unread):
    scanned_columns = parse_scanned_columns(plan(QUERIES[name](spark, odd_dir)))
    assert scanned_columns and unread not in scanned_columns


def test_files_are_opened_after_the_last_shuffle(spark, tmp_path, plan):
    write_file(tmp_path, "a.json", "[]")
    plan_text = plan(with_load_outcome(read_stage(spark, str(tmp_path))), "simple")
    assert plan_text.index("MapInArrow") < plan_text.index("Exchange")


def test_flattening_pushes_down_filter_and_parses_json_once(spark, odd_dir, plan):
    plan_text = plan(
        get_staging_rows(
            flatten_documents(filter_pending(read_table(spark, odd_dir, RAW_DOCUMENTS)))
        )
    )
    assert "PushedFilters: [In(sync_ind, [N,P])]" in plan_text
    assert plan_text.count("parseJson") == 1 and "Exchange" not in plan_text


@pytest.mark.parametrize(
    "name, costly",
    [("poll_payload_changes", "parseJson"), ("trending_title_words", "regexp_extract")],
)
def test_expensive_expressions_are_evaluated_once(spark, odd_dir, plan, name, costly):
    assert plan(QUERIES[name](spark, odd_dir)).count(costly) == 1


@pytest.mark.parametrize("name", ["top_posters_per_city", "trending_title_words"])
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan(QUERIES[name](spark, odd_dir), "simple")
    )


@pytest.mark.parametrize(
    "rows, broadcast", [(None, False), (9, True), (BROADCAST_ROWS + 1, False)]
)
def test_merge_broadcasts_only_batches_known_to_be_small(
    spark, odd_dir, plan, rows, broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(
            find_matched_posts(*read_tables(spark, odd_dir, POSTS, STAGED_POSTS), rows)
        )
    assert ("BroadcastExchange" in plan_text) == broadcast
    assert not {"user_name", "user_city"} & parse_scanned_columns(plan_text)


def test_rows_are_deduplicated_before_join(spark, odd_dir, plan):
    posts_df, staged_df = read_tables(spark, odd_dir, POSTS, STAGED_POSTS)
    plan_text = plan(
        find_unmatched_rows(get_distinct_variants(staged_df), posts_df), "simple"
    )
    assert plan_text.index("Join") < plan_text.index("Aggregate")


def test_conflicts_are_counted_and_joined_after_one_shuffle_by_key(
    spark, odd_dir, plan
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(QUERIES["merge_conflicts"](spark, odd_dir), "simple")
    assert parse_shuffle_keys(plan_text) == [POST_KEY, ELEMENT_COLUMNS, POST_KEY]


def test_hot_key_variants_are_partitioned_by_title(spark, odd_dir, hot_keys, plan):
    plan_text = plan(QUERIES["merge_conflicts"](spark, odd_dir), "simple")
    assert [*POST_KEY, "post_title"] in parse_shuffle_keys(plan_text)


def test_title_edit_history_shuffles_once(spark, odd_dir, plan):
    plan_text = plan(QUERIES["title_edit_history"](spark, odd_dir), "simple")
    assert parse_shuffle_keys(plan_text) == [["sl_no"]]
    assert "Join" not in plan_text and plan_text.count("FileScan") == 2


def test_lineage_aggregates_per_post_before_shuffle(spark, odd_dir, plan):
    plan_text = plan(QUERIES["post_run_lineage"](spark, odd_dir), "simple")
    assert parse_shuffle_keys(plan_text) == [["post_id"], ["post_id"]]
    assert plan_text.count("sort_array") == 1


def test_recent_posts_are_joined_and_sorted_once(spark, odd_dir, plan, monkeypatch):
    materialized_plans = []

    def materialize_spy(df):
        materialized_plans.append(plan(df, "simple"))
        return materialize(df)

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    final_plan = plan(QUERIES["recent_posts"](spark, odd_dir), "simple")
    [materialized_plan] = materialized_plans
    assert (
        materialized_plan.count("Join ")
        == materialized_plan.count("Exchange rangepartitioning")
        == 1
    )
    assert "feed_users" not in final_plan and not re.search(
        r"\bSort\b|\bExchange\b", final_plan
    )


def test_key_skewed_by_join_fanout_is_distributed_across_partitions(spark):
    users_df = create_df(spark, USERS, [(1, "same", "same")] * 1000).coalesce(1)
    posts_df = create_df(
        spark, POSTS, [(n, n, "", 1, T0) for n in range(1000)]
    ).coalesce(1)
    partition_sizes = collect_tuples(
        build_user_posts(users_df, posts_df).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert (
        sum(size for (size,) in partition_sizes) == 10**6
        and max(partition_sizes)[0] < 0.6 * 10**6
    )
