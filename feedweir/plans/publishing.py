"""Export data to downstream consumers."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from feedweir.functions.polls import poll_file_name
from feedweir.operators.history import get_post_changes_since
from feedweir.operators.nesting import nest_documents
from feedweir.operators.states import compute_net_changes
from feedweir.reports.dashboard import build_panels
from feedweir.schemas import POSTS, RAW_DOCUMENTS, RAW_SNAPSHOT
from feedweir.session import run_concurrently
from feedweir.sources.exports import publish
from feedweir.sources.stage import write_files
from feedweir.sources.warehouse import Warehouse


def export_posts(posts: DataFrame, export_dir: str) -> DataFrame:
    """Publish the five columns of the posts schema, dropping any extra columns."""
    return publish(posts.select(*POSTS.columns), export_dir)


def export_post_changes(
    versions: DataFrame, posts: DataFrame, since: datetime, export_dir: str
) -> DataFrame:
    """Publish the incremental changes needed to update a copy of the posts taken at `since`."""
    return publish(get_post_changes_since(versions, posts, since), export_dir)


def export_raw_changes(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Publish the raw table's net changes since the last call; update the baseline on success."""
    with warehouse.change() as txn:
        raw_documents = txn.base.read(RAW_DOCUMENTS)
        published = publish(
            compute_net_changes(txn.base.read(RAW_SNAPSHOT), raw_documents), export_dir
        )
        txn.replace(RAW_SNAPSHOT, raw_documents)
        return published


def export_documents(staged: DataFrame, export_dir: str) -> DataFrame:
    """Publish staging rows as nested documents in the feed's schema, one per delivery."""
    return publish(nest_documents(staged), export_dir)


def restage_deliveries(staged: DataFrame, stage_dir: str) -> int:
    """Write staging rows to a stage as one file per delivery; return the new file count.

    Files are named like poll files, using the delivery timestamp, and are loaded in that order.
    """
    file_names = staged.groupBy("delivery_id").agg(
        poll_file_name(F.max("delivered_ts")).alias("name")
    )
    files = nest_documents(staged).join(file_names, "delivery_id")
    path = format_string("delivery_%d/%s", "delivery_id", "name").alias("filename")
    return write_files(files.select(path, col("document").alias("content")), stage_dir)


def export_dashboard(
    users: DataFrame, posts: DataFrame, export_dir: str, user_name: str | None = None
) -> dict[str, DataFrame]:
    """Publish each dashboard panel to a subdirectory named after it; return the stored panels."""
    panels = build_panels(users, posts, user_name)
    write_tasks = [
        partial(publish, df, f"{export_dir}/{name}") for name, df in panels.items()
    ]
    return dict(zip(panels, run_concurrently(users.sparkSession, *write_tasks)))
