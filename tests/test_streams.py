"""Test streaming queries with late data, duplicates, restarts and replays. All input is synthetic."""

import json
import os
import time
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedweir.plans.documents import quarantine_faulty_documents
from feedweir.plans.polls import create_live_poller
from feedweir.plans.sync import SyncRules
from feedweir.schemas import (
    API_RESPONSES,
    POSTS,
    RAW_DOCUMENTS,
    REJECTED_FILES,
    RUN_LOG,
    STAGED_POSTS,
    USERS,
)
from feedweir.sources.api import FetchOptions
from feedweir.sources.snapshot import Snapshot
from feedweir.sources.warehouse import Transaction
from feedweir.streaming import activity, inserts, runs
from feedweir.streaming.batches import CATCH_UP, Schedule
from feedweir.streaming.ingest import start_ingest
from feedweir.streaming.polling import start_polling
from feedweir.streaming.sync import start_sync
from tests.helpers import (
    T0,
    append_raw_documents,
    collect_multiset,
    create_df,
    minutes_after_t0,
    post,
    write_file,
    collect_tuples,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes each list of rows as a batch and restarts the stream to process it."""

    def run_batches(table, start_query, *batches):
        source_dir = str(tmp_path / "inbox")
        for rows in batches:
            create_df(spark, table, rows).write.mode("append").parquet(source_dir)
            start_query(
                spark.readStream.schema(table.schema).parquet(source_dir)
            ).awaitTermination()

    return run_batches


def crash_once_after_commit(monkeypatch):
    """Make the next batch fail after its warehouse commit but before its checkpoint commit."""
    original_commit = Transaction.commit

    def commit_then_fail(txn):
        original_commit(txn)
        monkeypatch.setattr(Transaction, "commit", original_commit)
        raise ConnectionError("made-up crash")

    monkeypatch.setattr(Transaction, "commit", commit_then_fail)
    return pytest.raises(StreamingQueryException, match="made-up crash")


def make_staged_row(delivery_id, pos, user_id, delivered_ts=T0, post_id=1, name="name"):
    return post_id, "title", user_id, name, "city", delivery_id, pos, delivered_ts


def test_default_trigger_interval_is_five_minutes():
    assert Schedule().trigger() == {"processingTime": "300000 milliseconds"}


def test_ingest_is_exactly_once_after_crash_regardless_of_file_age(
    warehouse, monkeypatch
):
    stage_dir = warehouse.stage_dir
    os.utime(write_file(stage_dir, "feed 1/a.json", "[1]"), (10**9, 10**9))
    write_file(stage_dir, "cut.json", "[1,")
    with crash_once_after_commit(monkeypatch):
        start_ingest(warehouse, stage_dir, CATCH_UP).awaitTermination()
    os.utime(write_file(stage_dir, "late/old.json", "[1]"), (1, 1))
    start_ingest(warehouse, stage_dir, CATCH_UP).awaitTermination()
    raw_documents = collect_multiset(
        warehouse.read(RAW_DOCUMENTS), "id", "filename", "sync_ind"
    )
    assert raw_documents == Counter(
        [(1, "feed 1/a.json", "N"), (2, "late/old.json", "N")]
    )
    assert collect_tuples(warehouse.read(REJECTED_FILES), "filename") == [("cut.json",)]


@pytest.mark.parametrize("newest_first", [False, True])
def test_synced_titles_are_independent_of_batch_order(warehouse, newest_first):
    append_raw_documents(warehouse, [post(2, title="old", city="first"), post(None)])
    append_raw_documents(
        warehouse, [post(1), post(2, title="newer", city="a"), post(2, title=None)]
    )
    root = Path(warehouse.root.path.removeprefix("file:"))
    commit_files = sorted(root.glob("_commits/*.json"))
    for age, commit_file in enumerate(
        commit_files if newest_first else commit_files[::-1]
    ):
        os.utime(commit_file, (1000 - age, 1000 - age))
    start_sync(warehouse, CATCH_UP, max_commits=1).awaitTermination()
    assert dict(collect_tuples(warehouse.read(POSTS), "post_id", "post_title")) == {
        1: "post 1",
        2: None,
    }
    assert collect_tuples(warehouse.read(USERS), "user_city") == [("first",)]
    assert collect_multiset(warehouse.read(RAW_DOCUMENTS), "sync_ind") == {("Y",): 2}
    start_sync(warehouse, CATCH_UP).awaitTermination()
    assert warehouse.read(RUN_LOG).count() == (2 if newest_first else 4)


def test_delayed_commit_is_synced_without_new_data_files(spark, warehouse):
    txn = Transaction(warehouse)
    document = 1, json.dumps([post(1)]), "slow.json", "N", T0
    txn.append(RAW_DOCUMENTS, create_df(spark, RAW_DOCUMENTS, [document]))
    start_sync(warehouse, CATCH_UP).awaitTermination()
    assert warehouse.read(RUN_LOG).isEmpty()
    txn.commit()
    start_sync(warehouse, CATCH_UP).awaitTermination()
    assert collect_tuples(warehouse.read(POSTS), "post_id") == [(1,)]


def test_sync_stream_stops_on_failure_and_retries_on_restart(warehouse):
    append_raw_documents(warehouse, [post("abc")], [post(1)])
    with pytest.raises(StreamingQueryException, match="document 1 holds"):
        start_sync(warehouse, CATCH_UP, SyncRules(strict=True)).awaitTermination()
    quarantine_faulty_documents(warehouse)
    start_sync(warehouse, CATCH_UP, SyncRules(strict=True)).awaitTermination()
    assert collect_tuples(warehouse.read(POSTS), "post_id") == [(1,)]


def test_polling_ingest_and_sync_run_concurrently(spark, warehouse, tmp_path):
    feed_path = write_file(tmp_path, "feed", json.dumps([post(1, title="first")]))
    urls_df = create_df(
        spark, "url string", [(feed_path.as_uri(),), ((tmp_path / "down").as_uri(),)]
    )
    poller = create_live_poller(urls_df, FetchOptions(schemes=("file",), tasks=1))
    schedule = Schedule(timedelta(seconds=1))
    stage_dir = warehouse.stage_dir
    queries = [
        start_polling(warehouse, poller, stage_dir, schedule),
        start_ingest(warehouse, stage_dir, schedule),
        start_sync(warehouse, schedule),
    ]

    def await_title(title):
        deadline = time.monotonic() + 180
        while collect_tuples(warehouse.read(POSTS), "sl_no", "post_title") != [
            (1, title)
        ]:
            assert [query.exception() for query in queries] == [None] * 3
            assert time.monotonic() < deadline
            time.sleep(0.5)

    try:
        await_title("first")
        feed_path.write_text(json.dumps([post(1, title="second")]))
        await_title("second")
    finally:
        for query in queries:
            query.stop()
    status_counts = collect_multiset(warehouse.read(API_RESPONSES), "http_status")
    assert status_counts[(200,)] == status_counts[(None,)] >= 2


def test_new_users_are_inserted_once_with_first_seen_values(spark, warehouse, deliver):
    with warehouse.change() as txn:
        txn.append(
            USERS, create_df(spark, USERS, [(1, "stored", None), (None, "no id", None)])
        )
    deliver(
        STAGED_POSTS,
        lambda stream_df: inserts.start_first_seen_users(
            stream_df, warehouse, CATCH_UP
        ),
        [
            make_staged_row(1, 0, 1),
            make_staged_row(2, 0, 2),
            make_staged_row(1, 1, 2, name=None),
            make_staged_row(1, 2, None),
        ],
        [make_staged_row(3, 0, 2), make_staged_row(3, 1, 3), make_staged_row(3, 1, 3)],
    )
    arrivals = collect_multiset(warehouse.read(inserts.USER_ARRIVALS))
    assert arrivals == Counter([(2, None, "city", 1), (3, "name", "city", 3)])
    assert warehouse.read(USERS).count() == 4


def test_redelivered_documents_are_deduplicated(spark, warehouse, deliver):
    def make_documents(*ids):
        return [(n, "[]", "same.json", "N", T0) for n in ids]

    deliver(
        RAW_DOCUMENTS,
        lambda stream_df: inserts.start_raw_inserts(
            stream_df, spark.range(1, 2), warehouse, CATCH_UP
        ),
        make_documents(1, 5, 5, 7),
        make_documents(7, 5, 2),
    )
    assert collect_multiset(warehouse.read(inserts.RAW_INSERTS)) == Counter(
        make_documents(2, 5, 7)
    )


def test_city_activity_does_not_double_count_users_or_batches(
    spark, warehouse, deliver, monkeypatch
):
    users_df = create_df(
        spark, USERS, [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, "b", "x")]
    )

    def start_query(stream_df):
        return activity.start_city_activity(stream_df, users_df, warehouse, CATCH_UP)

    with crash_once_after_commit(monkeypatch):
        deliver(
            POSTS,
            start_query,
            [(1, 1, "t", 1, minutes_after_t0(9)), (2, 2, "t", 2, None)],
        )
    counts_after_crash = collect_tuples(
        warehouse.read(activity.CITY_ACTIVITY), "user_city", "posts"
    )
    assert dict(counts_after_crash) == {"x": 2, "y": 1}
    deliver(
        POSTS,
        start_query,
        [(3, 3, "t", 1, T0), (4, None, "t", 2, T0), (5, 5, "t", 9, T0)],
    )
    expected = [("x", 2, 4, minutes_after_t0(9)), ("y", 1, 2, minutes_after_t0(9))]
    assert collect_multiset(warehouse.read(activity.CITY_ACTIVITY)) == Counter(expected)


def test_delivery_windows_accept_late_data_and_deduplicate(warehouse, deliver):
    month_later = minutes_after_t0(30 * 24 * 60)
    deliver(
        STAGED_POSTS,
        lambda stream_df: activity.start_delivery_windows(
            stream_df, warehouse, CATCH_UP
        ),
        [make_staged_row(1, 0, 1)] * 2
        + [
            make_staged_row(2, 0, None, minutes_after_t0(5), None),
            make_staged_row(3, 0, 1, month_later),
        ],
        [
            make_staged_row(1, 0, 1),
            make_staged_row(1, 1, 2),
            make_staged_row(4, 0, 1, minutes_after_t0(4.999)),
        ],
    )
    expected = [(T0, 3, 2, 2), (minutes_after_t0(5), 0, 1, 0), (month_later, 1, 1, 1)]
    assert collect_multiset(activity.read_delivery_window_totals(warehouse)) == Counter(
        expected
    )


def test_delivery_windows_count_ids_and_positions_without_collisions(
    warehouse, deliver
):
    user_ids = [-(2**63), 2**63 - 1, *range(-70, 70)]
    rows = [make_staged_row(-1, pos, user_id) for pos, user_id in enumerate(user_ids)]
    deliver(
        STAGED_POSTS,
        lambda stream_df: activity.start_delivery_windows(
            stream_df, warehouse, CATCH_UP
        ),
        rows[::2],
        rows[::3],
        rows,
    )
    assert collect_tuples(activity.read_delivery_window_totals(warehouse)) == [
        (T0, 142, 1, 142)
    ]


def test_run_end_events_match_start_events_regardless_of_arrival_order(
    warehouse, deliver
):
    def make_entry(log_id, minute, status="STARTED", procedure="sync"):
        return (
            log_id,
            procedure,
            minutes_after_t0(minute),
            None,
            status,
            None,
            None,
            None,
        )

    def start_query(stream_df):
        return runs.start_run_watch(stream_df, warehouse, CATCH_UP)

    def get_unfinished_ids(due_by=None):
        return sorted(
            row.log_id for row in runs.find_unfinished_runs(warehouse, due_by).collect()
        )

    deliver(
        RUN_LOG,
        start_query,
        [
            make_entry(1, 3),
            make_entry(2, 4),
            make_entry(3, 21),
            make_entry(90, 41, "FAILED"),
        ],
    )
    assert (get_unfinished_ids(), get_unfinished_ids(minutes_after_t0(8))) == (
        [1, 2, 3],
        [1],
    )
    end_entries = [
        make_entry(91, 7, "SUCCESS"),
        make_entry(92, 26, "SUCCESS"),
        make_entry(93, 22, "FAILED", "other"),
    ]
    deliver(
        RUN_LOG,
        start_query,
        end_entries,
        [make_entry(4, 37), make_entry(5, 41), make_entry(6, 42)],
    )
    assert get_unfinished_ids() == [3, 6]


def hourly_deliveries(hour):
    return [
        make_staged_row(hour, n, 100 * hour + n, minutes_after_t0(60 * hour + 5 * n))
        for n in range(12)
    ]


def hourly_runs(hour):
    """Return log rows for twelve runs started in the given hour, of which only the first finishes."""
    entries = [(5 * n, "STARTED") for n in range(12)] + [(1, "SUCCESS")]
    rows = [
        (60 * hour + minute, "sync", minutes_after_t0(60 * hour + minute), None, status)
        for minute, status in entries
    ]
    return [(*row, None, None, None) for row in rows]


@pytest.mark.parametrize(
    "start, table, batch",
    [
        (inserts.start_first_seen_users, STAGED_POSTS, hourly_deliveries),
        (activity.start_delivery_windows, STAGED_POSTS, hourly_deliveries),
        (runs.start_run_watch, RUN_LOG, hourly_runs),
    ],
)
def test_batch_io_cost_stays_constant_as_history_grows(
    warehouse, deliver, monkeypatch, small_ranges, start, table, batch
):
    scanned_parts = []
    original_rows_in = Snapshot.rows_in
    io_costs = []

    def rows_in_spy(snapshot, table, parts):
        scanned_parts.extend(parts)
        return original_rows_in(snapshot, table, parts)

    def get_committed_parts():
        return {
            part
            for parts in warehouse.snapshot().commit.parts.values()
            for part in parts
        }

    monkeypatch.setattr(Snapshot, "rows_in", rows_in_spy)
    for hour in range(7):
        scanned_parts.clear()
        parts_before = get_committed_parts()
        deliver(
            table, lambda stream_df: start(stream_df, warehouse, CATCH_UP), batch(hour)
        )
        io_costs.append(
            (
                len(scanned_parts),
                sum(part.rows for part in get_committed_parts() - parts_before),
            )
        )
    assert (
        len(set(io_costs[2:])) == 1
        and io_costs[-1][0] <= 1
        and io_costs[-1][1] == io_costs[0][1]
    )
