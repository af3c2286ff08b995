"""Turn polled JSON feeds of posts into tables and reports."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedweir.catalog import get_query_registry
from feedweir.defaults import INTERVAL
from feedweir.functions.times import utc_now, to_naive_utc
from feedweir.monitoring import integrity, loads, runs
from feedweir.operators.elements import flatten_documents, get_staging_rows
from feedweir.operators.history import OutsideRetention
from feedweir.plans import backfill, documents, maintenance, publishing
from feedweir.plans.load import load_stage
from feedweir.plans.polls import FeedPoller, create_live_poller, poll_feeds
from feedweir.plans.purge import VERIFIED, verify_staged_files
from feedweir.plans.sync import SyncRules, sync_documents
from feedweir.schemas import (
    CORE_TABLES,
    DOCUMENT_STATES,
    FAILED,
    POST_VERSIONS,
    POSTS,
    RAW_DOCUMENTS,
    REQUEUE_REQUESTS,
    RUN_LOG,
    TABLES,
    USERS,
)
from feedweir.session import get_session
from feedweir.sources.api import FetchOptions
from feedweir.sources.exports import publish
from feedweir.sources.stage import list_stage
from feedweir.sources.tables import create_shallow_clone, open_tables, read_tables
from feedweir.sources.warehouse import ConcurrentChange, Warehouse, conform_to_schema
from feedweir.streaming import activity, inserts
from feedweir.streaming.batches import Schedule
from feedweir.streaming.ingest import start_ingest
from feedweir.streaming.polling import start_polling
from feedweir.streaming.runs import OPEN_STARTS, RUN_SLOT_ENDS
from feedweir.streaming.sync import start_sync

Command = Callable[[SparkSession, Namespace], int | None]

# What the sync and the streams keep between their runs.
STATE_TABLES = (
    DOCUMENT_STATES,
    activity.COUNTED_USERS,
    activity.WINDOW_INCREMENTS,
    activity.WINDOW_MEMBERS,
    inserts.RAW_INSERTS,
    inserts.USER_ARRIVALS,
    OPEN_STARTS,
    RUN_SLOT_ENDS,
)


def init(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse: empty, or from a folder of existing tables."""
    if args.tables is None:
        warehouse = Warehouse.create(spark, args.warehouse)
    else:
        source = open_tables(spark, args.tables)
        present = [table for table in TABLES.values() if source.has(table)]
        warehouse = create_shallow_clone(
            spark, args.tables, *present, root=args.warehouse
        )
    print(f"Warehouse at {warehouse.root.path}")


def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll each feed once and stage the usable answers."""
    warehouse = Warehouse(spark, args.warehouse)
    staged = poll_feeds(
        warehouse, _build_feeds(spark, args), _resolve_stage_dir(warehouse, args)
    )
    print(f"Staged {staged} files")


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the staged files that aren't in the raw table yet."""
    warehouse = Warehouse(spark, args.warehouse)
    result = load_stage(warehouse, _resolve_stage_dir(warehouse, args))
    print(f"Loaded {result.loaded} files, rejected {result.rejected}")


def sync(spark: SparkSession, args: Namespace) -> int:
    """Merge the pending raw documents into the users and posts tables."""
    result = sync_documents(Warehouse(spark, args.warehouse), _build_sync_rules(args))
    print(result.message or "Nothing is pending")
    return int(result.status == FAILED)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep polling (if feeds are given), loading and syncing until stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    stage_dir = _resolve_stage_dir(warehouse, args)
    schedule = Schedule(timedelta(seconds=args.interval), until_caught_up=args.once)
    starts: list[Callable[[], StreamingQuery]] = [
        lambda: start_ingest(warehouse, stage_dir, schedule, args.max_files),
        lambda: start_sync(warehouse, schedule),
    ]
    if args.feeds is not None:
        feeds = _build_feeds(spark, args)
        starts.insert(0, lambda: start_polling(warehouse, feeds, stage_dir, schedule))
    queries = []
    try:
        for start in starts:
            queries.append(start())
            if args.once:
                queries[-1].awaitTermination()
        if not args.once:
            spark.streams.awaitAnyTermination()
    finally:
        for running in queries:
            running.stop()


def set_aside(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the documents that failed the last strict sync."""
    count = documents.quarantine_faulty_documents(Warehouse(spark, args.warehouse))
    print(f"Set aside {count} documents")


def requeue(spark: SparkSession, args: Namespace) -> None:
    """Set raw documents back to new, so that the next sync takes them again."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.requests is None:
        chosen = (
            warehouse.read(RAW_DOCUMENTS)
            .where(args.condition)
            .selectExpr("id AS raw_id")
        )
    else:
        chosen = spark.read.parquet(args.requests)
    count = documents.requeue(
        warehouse, conform_to_schema(chosen, REQUEUE_REQUESTS, utc_now())
    )
    print(f"Requeued {count} documents")


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Replace the users and posts tables by what all raw documents give."""
    print(
        f"Rebuilt {backfill.rebuild_tables(Warehouse(spark, args.warehouse)).count()} posts"
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Collapse the posts that share a key, and recover missing authors from the raw documents."""
    warehouse = Warehouse(spark, args.warehouse)
    collapsed = (
        maintenance.collapse_post_keys(warehouse).where("merged_rows > 1").count()
    )
    delivered = get_staging_rows(
        flatten_documents(warehouse.snapshot().as_written(RAW_DOCUMENTS))
    )
    recovered = (
        maintenance.recover_missing_authors(warehouse, delivered)
        .where("recovered")
        .count()
    )
    print(f"Collapsed {collapsed} post keys, recovered {recovered} authors")


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Gather small folders, copy the users to their history, and expire old history."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.compact_small_folders(warehouse, *TABLES.values(), *STATE_TABLES)
    maintenance.snapshot_users(warehouse)
    maintenance.expire_history(warehouse)


def verify_stage(spark: SparkSession, args: Namespace) -> None:
    """Publish the staged files that can be removed, as they are stored and synced."""
    warehouse = Warehouse(spark, args.warehouse)
    files = verify_staged_files(
        warehouse.snapshot(), _resolve_stage_dir(warehouse, args)
    )
    verified = publish(
        files.where(files["outcome"] == VERIFIED).drop("outcome"), args.export
    )
    print(f"{verified.count()} files can be removed")


def status(spark: SparkSession, args: Namespace) -> None:
    """Show the loader's state, the last hour's runs and the table checks."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = warehouse.snapshot()
    listing = list_stage(spark, _resolve_stage_dir(warehouse, args))
    recent = runs.get_recent_log_entries(tables.read(RUN_LOG), utc_now()).drop(
        "affected_post_ids"
    )
    _show(loads.ingest_status(listing, tables.read(RAW_DOCUMENTS)), args)
    _show(recent.orderBy("log_id", ascending=False), args)
    _show(integrity.validate_tables(*map(tables.read, CORE_TABLES)), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show a table."""
    _show(Warehouse(spark, args.warehouse).read(TABLES[args.table]), args)


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's panels, for all users or for one name."""
    users, posts = read_tables(spark, args.warehouse, USERS, POSTS)
    for name, rows in publishing.export_dashboard(
        users, posts, args.export, args.user
    ).items():
        print(name)
        _show(rows, args)


def share(spark: SparkSession, args: Namespace) -> None:
    """Publish the posts table, or its changes since a time, for an outside reader."""
    versions, posts = read_tables(spark, args.warehouse, POST_VERSIONS, POSTS)
    if args.since is None:
        published = publishing.export_posts(posts, args.export)
    else:
        published = publishing.export_post_changes(
            versions, posts, args.since, args.export
        )
    print(f"Published {published.count()} posts")


def changes(spark: SparkSession, args: Namespace) -> None:
    """Publish what has changed in the raw table since this command last ran."""
    _show(
        publishing.export_raw_changes(Warehouse(spark, args.warehouse), args.export),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a warehouse or a folder of Parquet tables, which it never changes."""
    function = get_query_registry()[args.name]
    takes = inspect.signature(function).parameters
    if "at" in takes and args.at is None:
        raise SystemExit(f"{args.name} needs --at")
    times = {"now": args.now or utc_now(), "at": args.at}
    given = {name: time for name, time in times.items() if name in takes}
    result = function(spark, args.warehouse, **given)
    _show(result if args.export is None else publish(result, args.export), args)


def _resolve_stage_dir(warehouse: Warehouse, args: Namespace) -> str:
    return args.stage or warehouse.stage_dir


def _build_feeds(spark: SparkSession, args: Namespace) -> FeedPoller:
    urls = (
        spark.read.text(args.feeds).selectExpr("trim(value) AS url").where("url <> ''")
    )
    return create_live_poller(
        urls, FetchOptions(timeout_seconds=args.timeout, schemes=tuple(args.schemes))
    )


def _build_sync_rules(args: Namespace) -> SyncRules:
    return SyncRules(args.strict, args.require_keys, args.one_per_key)


def _show(rows: DataFrame, args: Namespace) -> None:
    rows.show(args.rows, truncate=60)


def timestamp(text: str) -> datetime:
    return to_naive_utc(datetime.fromisoformat(text))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedweir", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("queries", help="List the named queries.")

    staging, fetching, showing = (ArgumentParser(add_help=False) for _ in range(3))
    staging.add_argument(
        "--stage", help="the stage folder (default: stage in the warehouse)"
    )
    fetching.add_argument("--timeout", type=float, default=FetchOptions.timeout_seconds)
    fetching.add_argument("--schemes", nargs="+", default=FetchOptions.schemes)
    showing.add_argument("--rows", type=int, default=20, help="how many rows to print")

    def add(run: Command, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        command = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        command.add_argument("warehouse", help="the root folder of the tables")
        command.set_defaults(run=run)
        return command

    add(init).add_argument(
        "--tables", help="a folder with one <table>.parquet per table"
    )
    add(poll, staging, fetching).add_argument(
        "feeds", help="a text file with one URL per line"
    )
    add(load, staging)

    command = add(sync)
    command.add_argument(
        "--strict", action="store_true", help="fail on bad ids and conflicts"
    )
    command.add_argument(
        "--require-keys", action="store_true", help="quarantine missing ids too"
    )
    command.add_argument(
        "--one-per-key", action="store_true", help="insert one row per new key"
    )

    command = add(follow, staging, fetching)
    command.add_argument("--feeds", help="a text file with one URL per line")
    command.add_argument(
        "--interval", type=float, default=INTERVAL.total_seconds(), help="seconds"
    )
    command.add_argument(
        "--max-files", type=int, help="the most files to load in one commit"
    )
    command.add_argument("--once", action="store_true", help="catch up, then stop")

    add(set_aside)
    which = add(requeue).add_mutually_exclusive_group(required=True)
    which.add_argument(
        "condition", nargs="?", help="SQL over the raw table, as in sync_ind = 'Q'"
    )
    which.add_argument(
        "--requests", help="Parquet rows of request_id, raw_id and repaired_json"
    )
    add(rebuild)
    add(repair)
    add(maintain)
    add(verify_stage, staging).add_argument("export", help="the folder to publish to")
    add(status, staging, showing)
    add(show, showing).add_argument("table", choices=TABLES, metavar="table")

    command = add(dashboard, showing)
    command.add_argument("export", help="the folder to publish to")
    command.add_argument("--user", help="the user name to filter by")

    command = add(share)
    command.add_argument("export", help="the folder to publish to")
    command.add_argument(
        "--since", type=timestamp, help="the time of the reader's copy, in UTC"
    )

    add(changes, showing).add_argument("export", help="the folder to publish to")

    command = add(query, showing)
    command.add_argument("name", choices=get_query_registry(), metavar="name")
    command.add_argument(
        "--now", type=timestamp, help="the time to take as now, in UTC"
    )
    command.add_argument(
        "--at", type=timestamp, help="the earlier time that the query is about"
    )
    command.add_argument("--export", help="a folder to publish the whole result to")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, function in get_query_registry().items():
            print(f"{name:26}{function.__doc__}")
        return 0
    try:
        return args.run(get_session(), args) or 0
    except (
        FileNotFoundError,
        FileExistsError,
        OutsideRetention,
        ConcurrentChange,
    ) as error:
        raise SystemExit(f"feedweir: {error}") from error
