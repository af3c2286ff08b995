"""End-to-end CLI tests, from initialization to dashboard export, using synthetic feeds."""

import json

import pytest

from feedweir.catalog import get_query_registry
from feedweir.cli import main
from feedweir.sources.exports import read_export
from tests.helpers import post, write_file, collect_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, *args, exit_code=0):
        assert main([command, str(tmp_path / "tables"), *map(str, args)]) == exit_code
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_from_feeds_to_dashboard(spark, run, tmp_path):
    valid_feed = write_file(tmp_path, "good", json.dumps([post(1), post(2, 2)]))
    invalid_feed = write_file(tmp_path, "bad", json.dumps([post("abc"), post(3)]))
    feeds_file = write_file(
        tmp_path, "feeds.txt", f"{valid_feed.as_uri()}\n\n {invalid_feed.as_uri()}\n"
    )
    run("init")
    assert run("poll", feeds_file, "--schemes", "file") == "Staged 2 files\n"
    assert run("load") == "Loaded 2 files, rejected 0\n"
    assert run("sync", "--strict", exit_code=1).startswith("Failed: SQLSTATE: 22018")
    assert run("set-aside") == "Set aside 1 documents\n"
    assert run("sync", "--strict") == "Processed 1 rows\n"
    assert run("requeue", "sync_ind = 'Q'") == "Requeued 1 documents\n"
    valid_feed.write_text(json.dumps([post(1, title="edited")]))
    run("follow", "--once", "--feeds", feeds_file, "--schemes", "file")
    run("maintain")

    assert "failed_runs" in run("status")
    assert (
        run("query", "ingest_status")
        .splitlines()[3]
        .replace(" ", "")
        .startswith("|4|4|0|")
    )
    assert run("changes", tmp_path / "changes").count("INSERT") == 4
    assert "INSERT" not in run("changes", tmp_path / "changes")
    assert "edited" in run("show", "feed_posts")
    assert "post 1" in run("query", "title_edit_history")
    run("dashboard", tmp_path / "panels", "--user", "user 2")
    assert collect_tuples(read_export(spark, f"{tmp_path}/panels/headline_kpis")) == [
        (2, 3, 2)
    ]
    assert run("share", tmp_path / "export") == "Published 3 posts\n"
    assert run("rebuild") == "Rebuilt 3 posts\n"


def test_init_imports_existing_tables(run, odd_dir):
    run("init", "--tables", odd_dir)
    assert "2026-03-15" in run(
        "query", "users_as_of", "--at", "2026-03-16", "--now", "2026-05-01"
    )
    with pytest.raises(SystemExit, match="needs --at"):
        run("query", "users_as_of")
    with pytest.raises(SystemExit, match="has rows already"):
        run("init", "--tables", odd_dir)
    assert "true" in run("query", "pending_backlog")
    run("follow", "--once")
    assert "true" not in run("query", "pending_backlog")


def test_repair_deduplicates_posts_and_recovers_authors_after_lenient_sync(
    run, tmp_path
):
    run("init")
    for name, posts in [
        ("a", [{"postId": 9}]),
        ("b", [post(1, title="x"), post(1, title="y")]),
    ]:
        write_file(tmp_path / "tables" / "stage", name, json.dumps(posts))
        run("load")
        run("sync")
    assert run("repair") == "Collapsed 1 post keys, recovered 1 authors\n"
    assert run("repair") == "Collapsed 0 post keys, recovered 0 authors\n"


def test_missing_warehouse_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="there is no warehouse"):
        run("sync")


def test_queries_command_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_query_registry())
    assert all(line.endswith(".") for line in lines)
