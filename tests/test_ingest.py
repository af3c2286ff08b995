"""Test ingestion from URLs to the raw table. All payloads, valid or malformed, are synthetic."""

import gzip
import json
import os
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from feedweir.functions.polls import polled_seconds
from feedweir.monitoring.queries import ingest_status
from feedweir.plans import load
from feedweir.plans.end_to_end import run_feed
from feedweir.plans.load import LoadResult, load_stage
from feedweir.plans.polls import (
    create_live_poller,
    poll_feeds,
    stage_responses,
    read_staged_responses,
)
from feedweir.plans.queries import compressed_upload_load, poll_to_stage
from feedweir.schemas import (
    API_RESPONSES,
    POSTS,
    RAW_DOCUMENTS,
    REJECTED_FILES,
    RUN_LOG,
    USERS,
)
from feedweir.sources import transfers
from feedweir.sources.api import FetchOptions, fetch_json
from feedweir.sources.stage import list_stage, write_files
from feedweir.sources.tables import read_table
from tests.helpers import (
    T0,
    collect_multiset,
    create_df,
    minutes_after_t0,
    post,
    write_file,
    parse_strict_json,
    collect_tuples,
)

LOCAL_FETCH_OPTIONS = FetchOptions(schemes=("file",), tasks=2)
UNUSUAL_NAMES = [
    "_b.json",
    ".c.json",
    "_feed/d.json",
    "data_10:00.json",
    "*[x]{y}._COPYING_",
]


def test_fetch_persists_responses_and_returns_empty_array_on_failure(spark, tmp_path):
    payload = ' [{"title": "é 🌱"}]\r\n'
    valid_path = write_file(tmp_path, "good", payload)
    failing_paths = [
        write_file(tmp_path, "cut", "[1,"),
        write_file(tmp_path, "bytes", b'"\xff"'),
    ]
    failing_paths += [tmp_path / "missing"]
    urls = [path.as_uri() for path in (valid_path, *failing_paths)] + ["no url", None]
    endpoints_df = create_df(spark, "url string", [(url,) for url in urls])
    responses_df = fetch_json(
        endpoints_df, str(tmp_path / "answers"), options=LOCAL_FETCH_OPTIONS
    )
    valid_path.write_text("[2]")
    rows = {row.url: row for row in responses_df.collect()}
    assert (rows[urls[0]].ok, rows[urls[0]].body, rows[urls[0]].error) == (
        True,
        payload,
        None,
    )
    for url in urls[1:]:
        assert (rows[url].ok, rows[url].body) == (False, "[]") and rows[url].error


def test_local_files_are_not_fetched_by_default(tmp_path):
    url = write_file(tmp_path, "a", "1").as_uri()
    status, error, body = transfers.get(url, 1, FetchOptions.schemes)
    assert status is None and body is None and "http" in error


@pytest.mark.parametrize(
    "failure, expected",
    [
        (
            HTTPError("https://feeds.example", 503, "busy", None, None),
            (503, None, None),
        ),
        (TimeoutError("timed out"), (None, "TimeoutError: timed out", None)),
    ],
)
def test_http_failures_are_returned_instead_of_raised(monkeypatch, failure, expected):
    monkeypatch.setattr(transfers, "urlopen", Mock(side_effect=failure))
    assert transfers.get("https://feeds.example", 1, FetchOptions.schemes) == expected


def test_valid_responses_round_trip_through_stage(spark, odd_dir, odd_rows):
    expected = {}
    for poll_id, _, polled_ts, status, _, body in odd_rows["api_responses"]:
        value = parse_strict_json(body)[1]
        if status is not None and not 400 <= status <= 599 and value:
            epoch_seconds = int(
                polled_ts.replace(tzinfo=timezone.utc, microsecond=0).timestamp()
            )
            length = len(value) if isinstance(value, list) else None
            expected[poll_id] = (f"data_{epoch_seconds}.json", length, body)
    files = poll_to_stage(spark, odd_dir).collect()
    assert {
        row.poll_id: (row.base_name, row.elements, row.payload) for row in files
    } == expected
    assert len({row.path for row in files}) == len(files) == len(expected)


def test_polls_in_same_second_get_separate_files_without_overwriting(spark, tmp_path):
    def create_responses_df(body):
        return create_df(
            spark, API_RESPONSES, [(n, "feed", T0, 200, None, body) for n in (1, 2)]
        )

    assert stage_responses(create_responses_df("[1]"), str(tmp_path)) == 2
    assert stage_responses(create_responses_df("[2]"), str(tmp_path)) == 0
    assert (
        collect_tuples(read_staged_responses(spark, str(tmp_path)), "payload")
        == [("[1]",)] * 2
    )


def test_staged_polls_share_directories_and_encode_time_in_file_names(spark, tmp_path):
    polls = [
        (n, f"feed {n % 7}", minutes_after_t0(n), 200, None, "[1]")
        for n in range(900, 1100)
    ]
    stage_responses(create_df(spark, API_RESPONSES, polls), str(tmp_path))
    assert len([path for path in tmp_path.rglob("*") if path.is_dir()]) == 3
    poll_times_df = list_stage(spark, str(tmp_path)).select(
        polled_seconds(col("filename"))
    )
    expected = [(poll[2].replace(tzinfo=timezone.utc).timestamp(),) for poll in polls]
    assert sorted(collect_tuples(poll_times_df)) == expected


def test_write_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = create_df(
        spark, "filename string, content string", [("../outside", "[]")]
    )
    with pytest.raises(PythonException, match="outside the folder"):
        write_files(traversal_df, str(tmp_path / "stage"))
    assert not (tmp_path / "outside").exists()


def test_list_stage_returns_relative_paths_byte_sizes_and_utc_timestamps(
    spark, tmp_path
):
    stage_dir = tmp_path / "my stage+1"
    names = ["top.json", "a b/day=1/100% #1+é.json", *UNUSUAL_NAMES]
    names += [f"wide/{n}/and/deep.json" for n in range(40)]
    for name in names:
        os.utime(write_file(stage_dir, name, '"é"'), (1772937000, 1772937000))
    write_file(stage_dir, "empty.json", "")
    expected = [(name, 4, datetime(2026, 3, 8, 2, 30)) for name in names]
    assert collect_multiset(list_stage(spark, str(stage_dir))) == Counter(expected)


def test_load_accepts_only_single_json_arrays_and_is_idempotent(warehouse):
    indented_json = json.dumps([{**post(1), "unknown": [1]}], indent=4).replace(
        "\n", "\r\n"
    )
    documents = {"feed 1/data_20.json": indented_json, "feed 2/data_10.json": " [] "}
    malformed = {"cut": "[1,", "two": "[1][2]", "tail": "[1] done", "blank": " \n"}
    malformed["bytes"] = b'["\xff"]'
    for name, content in {**documents, **malformed, "object": "{}"}.items():
        write_file(warehouse.stage_dir, name, content)

    assert load_stage(warehouse, warehouse.stage_dir, T0) == LoadResult(2, 6)
    assert collect_multiset(warehouse.read(RAW_DOCUMENTS)) == Counter(
        [
            (1, " [] ", "feed 2/data_10.json", "N", T0),
            (2, indented_json, "feed 1/data_20.json", "N", T0),
        ]
    )
    rejected = {row.filename: row for row in warehouse.read(REJECTED_FILES).collect()}
    reasons = dict.fromkeys(malformed, "malformed") | {"object": "not_array"}
    assert {name: row.reason for name, row in rejected.items()} == reasons
    assert rejected["bytes"].content == malformed["bytes"]

    assert load_stage(warehouse, warehouse.stage_dir) == LoadResult(0, 0)
    write_file(warehouse.stage_dir, "cut", "[1, 2]")
    assert load_stage(warehouse, warehouse.stage_dir) == LoadResult(1, 0)


def test_load_reads_plain_and_gzip_files_regardless_of_name(warehouse):
    compressed = gzip.compress(b"[\n1\n]")
    files = dict.fromkeys(UNUSUAL_NAMES, "[\n1\n]") | {
        "a.json.gz": compressed,
        "packed": compressed,
    }
    for name, content in (files | {"cut.json.gz": compressed[:-3]}).items():
        write_file(warehouse.stage_dir, name, content)
    assert load_stage(warehouse, warehouse.stage_dir, max_files=3) == LoadResult(
        len(files), 1
    )
    loaded = collect_multiset(warehouse.read(RAW_DOCUMENTS), "filename", "json_file")
    assert loaded == Counter((name, "[\n1\n]") for name in files)
    rejected = collect_tuples(
        warehouse.read(REJECTED_FILES), "filename", "reason", "content"
    )
    assert rejected == [("cut.json.gz", "malformed", compressed[:-3])]


def test_repeated_load_and_ingest_status_do_not_read_files(
    spark, warehouse, monkeypatch
):
    for name, content in {"good": "[]", "cut": "["}.items():
        write_file(warehouse.stage_dir, name, content)
    load_stage(warehouse, warehouse.stage_dir)
    monkeypatch.delattr(transfers, "read_all")
    assert load_stage(warehouse, warehouse.stage_dir) == LoadResult(0, 0)
    assert collect_tuples(ingest_status(spark, warehouse.root.path))[0][:3] == (2, 1, 1)


def test_unreadable_file_is_reported_once_and_retried(spark, warehouse, monkeypatch):
    listing_schema = "filename string, size_bytes long, modified_ts timestamp_ntz"
    monkeypatch.setattr(
        load,
        "list_stage",
        lambda *_: create_df(spark, listing_schema, [("away", 2, T0)]),
    )
    assert load_stage(warehouse, warehouse.stage_dir) == LoadResult(0, 1)
    assert load_stage(warehouse, warehouse.stage_dir) == LoadResult(0, 0)
    assert collect_tuples(warehouse.read(REJECTED_FILES), "reason") == [("unreadable",)]
    write_file(warehouse.stage_dir, "away", "[]")
    assert load_stage(warehouse, warehouse.stage_dir) == LoadResult(1, 0)


def test_compressed_uploads_round_trip_and_load(spark, odd_dir, odd_rows, tmp_path):
    actual = collect_multiset(compressed_upload_load(spark, odd_dir, str(tmp_path)))
    expected = Counter()
    for name, _, content in odd_rows["stage_files"]:
        compressed = (tmp_path / "stage" / f"{name}.gz").read_bytes()
        assert gzip.decompress(compressed) == content.encode()
        is_valid, value = parse_strict_json(content)
        rejection = "not_array" if is_valid else "malformed", None, None
        outcome = (
            ("loaded", len(value), content) if isinstance(value, list) else rejection
        )
        expected[(f"{name}.gz", len(content.encode()), len(compressed), *outcome)] += 1
    assert actual == expected


def test_next_poll_stages_pending_responses_from_failed_poll(
    spark, warehouse, tmp_path
):
    feed_path = write_file(tmp_path, "feed", "[1]")
    poller = create_live_poller(
        create_df(spark, "url string", [(feed_path.as_uri(),)] * 2), LOCAL_FETCH_OPTIONS
    )
    with pytest.raises(Exception, match="feed"):
        poll_feeds(warehouse, poller, f"{feed_path}/no folder", T0)
    feed_path.write_text("[2]")
    assert poll_feeds(warehouse, poller, warehouse.stage_dir, minutes_after_t0(5)) == 2
    staged = collect_multiset(
        read_staged_responses(spark, warehouse.stage_dir), "poll_id", "payload"
    )
    assert staged == Counter([(1, "[1]"), (2, "[2]")])


def test_run_feed_is_idempotent(spark, odd_dir, tmp_path):
    responses_df = read_table(spark, odd_dir, API_RESPONSES)
    first_run = run_feed(responses_df, str(tmp_path), now=T0)
    before = [
        collect_multiset(first_run.warehouse.read(table)) for table in (USERS, POSTS)
    ]
    files = [path for path in Path(tmp_path, "stage").rglob("*") if path.is_file()]
    assert (
        first_run.staged_files
        == len(files)
        == first_run.load.loaded + first_run.load.rejected
    )
    assert collect_multiset(first_run.warehouse.read(RAW_DOCUMENTS), "sync_ind") == {
        ("Y",): first_run.load.loaded
    }

    rerun = run_feed(responses_df, str(tmp_path), now=minutes_after_t0(5))
    assert (rerun.staged_files, rerun.load, rerun.sync.message) == (
        0,
        LoadResult(0, 0),
        "",
    )
    assert [
        collect_multiset(rerun.warehouse.read(table)) for table in (USERS, POSTS)
    ] == before
    assert collect_multiset(rerun.warehouse.read(RUN_LOG), "status") == {
        ("STARTED",): 2,
        ("SUCCESS",): 1,
    }
