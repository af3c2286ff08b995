"""Tests for sync rules, failure handling and recovery. All posts are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from feedweir.monitoring.queries import post_run_lineage, run_health_daily
from feedweir.operators import skew
from feedweir.operators.states import build_state_updates
from feedweir.plans import sync
from feedweir.plans.documents import (
    read_marked_documents,
    get_pending_states,
    requeue,
    quarantine_faulty_documents,
    upsert_states,
)
from feedweir.plans.queries import quarantine_elements, sync_step_counts
from feedweir.plans.run_log import affected_post_ids
from feedweir.plans.sync import SyncRules, SyncRun, sync_documents
from feedweir.schemas import (
    POSTS,
    QUARANTINED_DOCUMENTS,
    QUARANTINED_ELEMENTS,
    RAW_DOCUMENTS,
    REQUEUE_REQUESTS,
    RUN_LOG,
    STAGED_POSTS,
    USERS,
)
from feedweir.sources.warehouse import Warehouse
from tests.helpers import (
    T0,
    append_raw_documents,
    collect_multiset,
    create_df,
    minutes_after_t0,
    post,
    settings,
    collect_tuples,
)

AUTHOR_IDS = [1, 2, 3, 4, 5, 6, 1, 2, 3, 5]
TEN_POSTS = [post(post_id, user_id) for post_id, user_id in enumerate(AUTHOR_IDS, 1)]
EXPECTED_POST_ROWS = [
    (n, n, f"post {n}", user_id, T0) for n, user_id in enumerate(AUTHOR_IDS, 1)
]
EXPECTED_USER_ROWS = [(n, f"user {n}", f"city {n}") for n in range(1, 7)]
STRICT_RULES = SyncRules(strict=True)
LATER = minutes_after_t0(5)


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse seeded with the users and posts produced by syncing `TEN_POSTS` once."""
    with warehouse.change(T0) as txn:
        txn.append(USERS, create_df(spark, USERS, EXPECTED_USER_ROWS))
        txn.append(POSTS, create_df(spark, POSTS, EXPECTED_POST_ROWS))
    return warehouse


def read_sync_states(warehouse):
    return "".join(
        row.sync_ind for row in warehouse.read(RAW_DOCUMENTS).orderBy("id").collect()
    )


def read_run_log(warehouse):
    return warehouse.read(RUN_LOG).orderBy("log_id").collect()


def assert_tables(warehouse, expected_users, expected_posts):
    assert collect_multiset(warehouse.read(USERS)) == Counter(expected_users)
    assert collect_multiset(warehouse.read(POSTS)) == Counter(expected_posts)


def test_sync_counts_documents_and_logs_all_delivered_post_ids(warehouse):
    append_raw_documents(warehouse, TEN_POSTS, TEN_POSTS[::-1])
    assert sync_documents(warehouse, STRICT_RULES, T0).message == "Processed 2 rows"
    assert_tables(warehouse, EXPECTED_USER_ROWS, EXPECTED_POST_ROWS)
    assert (read_sync_states(warehouse), warehouse.read(STAGED_POSTS).count()) == (
        "YY",
        20,
    )
    started, success = read_run_log(warehouse)
    assert tuple(started) == (1, "sync_posts", T0, None, "STARTED", None, None, None)
    assert (success.log_id, success.status, success.rows_processed) == (2, "SUCCESS", 2)
    assert success.affected_post_ids == sorted([*range(1, 11)] * 2)
    assert success.duration_seconds == (success.run_timestamp - T0).seconds

    noop_result = sync_documents(warehouse, now=LATER)
    assert (noop_result.status, noop_result.message) == ("STARTED", "")
    assert [entry.status for entry in read_run_log(warehouse)] == [
        "STARTED",
        "SUCCESS",
        "STARTED",
    ]
    assert warehouse.read(STAGED_POSTS).isEmpty()
    assert get_pending_states(warehouse.snapshot()).inputFiles() == []


def test_documents_without_elements_succeed_with_no_affected_post_ids(warehouse):
    append_raw_documents(warehouse, [], {"notice": "no array"})
    assert sync_documents(warehouse, STRICT_RULES, T0).documents == 2
    assert read_run_log(warehouse)[-1].affected_post_ids == []
    assert_tables(warehouse, [], [])


def test_merge_rules(stocked):
    first_doc = [
        post(12),
        post(1, title=None),
        post(2, 2),
        post(3, 3, "early"),
        post(1, 2),
    ]
    second_doc = [post(3, 3, "late", city="moved")]
    second_doc += [post(11, 7, "a", city="x"), post(11, 7, "b", city="y")]
    append_raw_documents(stocked, first_doc, second_doc)
    result = sync_documents(stocked, now=LATER)
    updated = [
        (1, 1, None, 1, LATER),
        (2, 2, "post 2", 2, LATER),
        (3, 3, "late", 3, LATER),
    ]
    inserted = [
        (11, 1, "post 1", 2),
        (12, 11, "a", 7),
        (13, 11, "b", 7),
        (14, 12, "post 12", 1),
    ]
    assert_tables(
        stocked,
        EXPECTED_USER_ROWS + [(7, "user 7", "x"), (7, "user 7", "y")],
        updated + EXPECTED_POST_ROWS[3:] + [(*row, LATER) for row in inserted],
    )
    assert list(result.affected_rows.values()) == [0, 2, 8, 0, 2, 3, 4, 2]


def test_small_batch_inserts_new_users_when_table_exceeds_broadcast_threshold(
    stocked, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)
    append_raw_documents(stocked, [post(11, 6), post(12, 7), post(13, None)])
    sync_documents(stocked, now=LATER)
    assert collect_multiset(stocked.read(USERS)) == Counter(
        [*EXPECTED_USER_ROWS, (7, "user 7", "city 7")]
    )


def test_one_per_key_deduplicates_users_and_posts(warehouse):
    append_raw_documents(
        warehouse, [post(1, 7, "a", city="x"), post(1, 7, "b", city="a"), post(None, 7)]
    )
    sync_documents(warehouse, SyncRules(one_per_key=True), T0)
    expected_posts = [(1, None, "post None", 7, T0), (2, 1, "b", 7, T0)]
    assert_tables(warehouse, [(7, "user 7", "x")], expected_posts)


def test_null_keys_never_match_and_stored_null_user_id_blocks_user_inserts(warehouse):
    post_without_user = {"postId": 1, "title": "alone"}
    append_raw_documents(warehouse, [post_without_user])
    sync_documents(warehouse, now=T0)
    append_raw_documents(warehouse, [post_without_user, post(2)])
    sync_documents(warehouse, now=LATER)
    expected_posts = [
        (1, 1, "alone", None, T0),
        (2, 1, "alone", None, LATER),
        (3, 2, "post 2", 1, LATER),
    ]
    assert_tables(warehouse, [(None, None, None)], expected_posts)


def test_invalid_elements_are_quarantined_with_first_failure_reason(spark, warehouse):
    invalid_cases = [
        ("not_object", None),
        ("not_object", json.dumps(post(1))),
        ("bad_post_id", post("abc", "guest")),
        ("bad_post_id", post(2**64)),
        ("bad_post_id", post(True)),
        ("bad_user_id", post(None, {"value": 1})),
        ("missing_post_id", {"postid": 1}),
        ("missing_user_id", {"postId": 1, "user": "ann"}),
    ]
    append_raw_documents(
        warehouse, [element for _, element in invalid_cases] + [post("12", 2.5, 7)]
    )
    preview = collect_multiset(quarantine_elements(spark, warehouse.root.path))
    sync_documents(warehouse, SyncRules(require_keys=True), T0)
    quarantined_df = warehouse.read(QUARANTINED_ELEMENTS).orderBy("pos")
    assert [
        (row.reason, json.loads(row.element)) for row in quarantined_df.collect()
    ] == invalid_cases
    assert collect_multiset(quarantined_df) == preview
    assert collect_tuples(warehouse.read(POSTS)) == [(1, 12, "7", 3, T0)]


@pytest.mark.parametrize(
    "faulty, sql_state",
    [([post("abc")], "22018"), ([post(1, title="a"), post(1, title="b")], "21000")],
)
def test_strict_sync_fails_until_faulty_document_is_quarantined(
    stocked, faulty, sql_state
):
    append_raw_documents(stocked, [post(11, 7)], faulty)
    result = sync_documents(stocked, STRICT_RULES, LATER)
    entry = read_run_log(stocked)[-1]
    assert (entry.status, entry.rows_processed, entry.duration_seconds >= 0) == (
        "FAILED",
        2,
        True,
    )
    assert entry.error_message.startswith(f"SQLSTATE: {sql_state} | Error: document 2 ")
    assert result.message == f"Failed: {entry.error_message}"
    assert read_sync_states(stocked) == "PP"
    assert_tables(stocked, EXPECTED_USER_ROWS, EXPECTED_POST_ROWS)

    assert quarantine_faulty_documents(stocked) == 1
    assert quarantine_faulty_documents(stocked) == 0
    quarantined = collect_tuples(stocked.read(QUARANTINED_DOCUMENTS), "id", "json_file")
    assert quarantined == [(2, json.dumps(faulty))]
    assert sync_documents(stocked, STRICT_RULES, LATER).message == "Processed 1 rows"
    assert read_sync_states(stocked) == "YQ"
    assert stocked.read(POSTS).count() == 11


def test_spark_error_is_logged_with_sql_state(stocked, monkeypatch):
    def divide_by_zero(txn, staged_df, *_):
        staged_df.select(col("post_id") / col("pos")).collect()

    monkeypatch.setattr(sync, "upsert_posts", divide_by_zero)
    append_raw_documents(stocked, [post(11, 7)])
    result = sync_documents(stocked, now=LATER)
    assert result.message.startswith("Failed: SQLSTATE: 22012 | Error: ")
    assert read_sync_states(stocked) == "P"
    assert_tables(stocked, EXPECTED_USER_ROWS, EXPECTED_POST_ROWS)


def test_run_interrupted_before_final_commit_exposes_no_partial_writes_and_is_retried(
    spark, stocked
):
    append_raw_documents(stocked, [post(11, 7), post(None, 7), post("abc")])
    run = SyncRun(stocked, now=minutes_after_t0(1))
    run.start()
    for step in (run.claim, run.stage, run.write_users, run.write_posts, run.mark_done):
        step()
        assert read_sync_states(stocked) == "P"
        assert_tables(stocked, EXPECTED_USER_ROWS, EXPECTED_POST_ROWS)

    reopened = Warehouse(spark, stocked.root.path)
    sync_documents(reopened, now=LATER)
    new_posts = [(11, None, "post None", 7, LATER), (12, 11, "post 11", 7, LATER)]
    assert_tables(
        reopened,
        EXPECTED_USER_ROWS + [(7, "user 7", "city 7")],
        EXPECTED_POST_ROWS + new_posts,
    )
    assert (
        read_sync_states(reopened),
        reopened.read(QUARANTINED_ELEMENTS).count(),
    ) == ("Y", 1)
    assert [entry.status for entry in read_run_log(reopened)] == [
        "STARTED",
        "STARTED",
        "SUCCESS",
    ]


def test_documents_arriving_mid_run_are_deferred_to_next_run(warehouse):
    append_raw_documents(warehouse, [post(1)])
    run = SyncRun(warehouse, now=T0)
    run.start()
    run.claim()
    append_raw_documents(warehouse, [post(2)])
    for step in (
        run.stage,
        run.write_users,
        run.write_posts,
        run.mark_done,
        run.succeed,
    ):
        step()
    assert (
        read_sync_states(warehouse),
        collect_tuples(warehouse.read(POSTS), "post_id"),
    ) == ("YN", [(1,)])
    assert collect_tuples(get_pending_states(warehouse.snapshot()), "id") == [(2,)]


def test_requeued_document_is_reprocessed(spark, warehouse):
    append_raw_documents(warehouse, [post(1, title="old")], [post(1, title="new")])
    sync_documents(warehouse, SyncRules(one_per_key=True), T0)
    assert (
        requeue(
            warehouse, create_df(spark, REQUEUE_REQUESTS, [(1, 0, None), (2, 1, None)])
        )
        == 1
    )
    assert read_sync_states(warehouse) == "NY"
    sync_documents(warehouse, now=LATER)
    assert (read_sync_states(warehouse), collect_tuples(warehouse.read(POSTS))) == (
        "YY",
        [(1, 1, "old", 1, LATER)],
    )


def test_requeue_replaces_payload_with_latest_valid_json_array(spark, warehouse):
    for _ in range(3):
        append_raw_documents(warehouse, ["as loaded"])
    unaffected_partitions = warehouse.snapshot().parts(RAW_DOCUMENTS)[::2]
    requests = [
        (1, 2, "[1]"),
        (2, 2, " [2]"),
        (3, 2, "[3"),
        (4, 2, "{}"),
        (5, 3, "[][]"),
    ]
    requests += [(6, None, "[]"), (7, 99, "[]")]
    assert requeue(warehouse, create_df(spark, REQUEUE_REQUESTS, requests), LATER) == 2
    payloads = {1: '["as loaded"]', 2: " [2]", 3: '["as loaded"]'}
    expected = [(n, payload, f"{n}.json", "N", T0) for n, payload in payloads.items()]
    assert collect_multiset(warehouse.read(RAW_DOCUMENTS)) == Counter(expected)
    assert set(unaffected_partitions) < set(warehouse.snapshot().parts(RAW_DOCUMENTS))


@pytest.mark.parametrize("broadcast_rows", [1000, 5])
def test_reading_marked_documents_does_not_shuffle_payloads(
    spark, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    append_raw_documents(warehouse, *[[]] * 200)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with warehouse.change() as txn:
            claimed = upsert_states(
                txn, build_state_updates(spark.range(5, 190, 3), "P")
            )
        marked_df = read_marked_documents(warehouse.snapshot(), claimed)
        pending_df = get_pending_states(warehouse.snapshot())
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in (marked_df, pending_df)
        ]
    assert "hashpartitioning" not in plans[0] and "json_file" not in plans[1]
    assert sorted(collect_tuples(marked_df, "id")) == [(n,) for n in range(5, 190, 3)]


def test_retry_claims_only_new_documents_and_completes_all_pending(spark, stocked):
    append_raw_documents(stocked, [post(1), post(2, 2), post(3, 3)])
    sync_documents(stocked, now=T0)
    append_raw_documents(
        stocked, [post(1), post("abc")], [post(11, 7)], [post(11, 7), post(12, 7)]
    )
    with stocked.change() as txn:
        upsert_states(txn, build_state_updates(spark.range(2, 3), "P"))
    assert dict(collect_tuples(sync_step_counts(spark, stocked.root.path))) == {
        "staging_cleared": 3,
        "claimed": 2,
        "staged": 4,
        "quarantined": 1,
        "users_inserted": 1,
        "posts_updated": 1,
        "posts_inserted": 2,
        "completed": 3,
    }


def test_large_run_logs_all_post_ids_and_sorts_with_range_partitioning(
    spark, warehouse, hot_keys
):
    post_ids = [7] * 30 + list(range(40, -20, -1))
    append_raw_documents(warehouse, [post(n) for n in [*post_ids, None]])
    sync_documents(warehouse, now=T0)
    assert read_run_log(warehouse)[-1].affected_post_ids == sorted(post_ids)
    lineage_df = post_run_lineage(spark, warehouse.root.path)
    assert collect_multiset(lineage_df, "post_id", "last_log_id") == Counter(
        (n, 2) for n in set(post_ids)
    )
    assert collect_tuples(run_health_daily(spark, warehouse.root.path), "post_ids") == [
        (90,)
    ]
    staged_df = warehouse.read(STAGED_POSTS).withColumn("run_timestamp", lit(0))
    plan = (
        affected_post_ids(staged_df, staged_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "rangepartitioning" in plan
