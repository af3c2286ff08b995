"""Load staged files into the raw table, one row per file, with the payload unmodified.

New files are identified and assigned ids from the listing first. Each is then read once, in place.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, regexp_replace

from feedweir.functions.polls import polled_seconds
from feedweir.functions.times import epoch_seconds
from feedweir.operators.ordering import number_rows
from feedweir.schemas import RAW_DOCUMENTS, REJECTED_FILES
from feedweir.scratch import cached
from feedweir.session import run_concurrently
from feedweir.sources.snapshot import Snapshot
from feedweir.sources.stage import (
    LOADED,
    UNREADABLE,
    list_stage,
    with_content,
    with_load_outcome,
)
from feedweir.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class LoadResult:
    loaded: int
    rejected: int


def load_stage(
    warehouse: Warehouse,
    stage_dir: str,
    now: datetime | None = None,
    max_files: int | None = None,
) -> LoadResult:
    """Load new files containing exactly one JSON array into the raw table and reject the rest.

    A file is skipped if its name is in the raw table, or if its content was rejected at the same
    size and modification time. Reruns therefore don't reread these files, but do load repaired
    ones. A rejected file leaves a gap in the ids. `max_files` limits the files per commit.
    """
    tables = warehouse.snapshot()
    last_id = tables.last_serial(RAW_DOCUMENTS)
    new_files = _find_new_files(list_stage(warehouse.spark, stage_dir), tables)
    numbered_files = number_rows(new_files, [_poll_time(), "filename"], "id", last_id)
    file_count = numbered_files.count()
    loaded = 0
    rejected = 0
    batch_size = max_files or max(file_count, 1)
    for start_id in range(last_id + 1, last_id + file_count + 1, batch_size):
        batch_files = numbered_files.where(
            col("id").between(start_id, start_id + batch_size - 1)
        )
        with warehouse.change(now) as txn:
            batch_result = _append_documents_and_rejects(
                txn, with_content(batch_files, stage_dir)
            )
        loaded = loaded + batch_result.loaded
        rejected = rejected + batch_result.rejected
    return LoadResult(loaded, rejected)


def _find_new_files(listing: DataFrame, tables: Snapshot) -> DataFrame:
    # Filter loaded filenames to the current listing first to avoid shuffling those of purged files.
    loaded = (
        tables.as_written(RAW_DOCUMENTS)
        .select("filename")
        .join(listing, "filename", "semi")
    )
    rejected = tables.read(REJECTED_FILES).where(col("reason") != UNREADABLE)
    not_loaded = listing.join(loaded.distinct(), "filename", "left_anti")
    return not_loaded.join(
        rejected.select(*listing.columns), listing.columns, "left_anti"
    )


def _poll_time() -> Column:
    """Return the poll time from the filename, falling back to the modification time.

    Higher ids take precedence in a merge, so ids must follow poll order rather than upload order.
    """
    filename_seconds = polled_seconds(regexp_replace("filename", r"\.gz\z", ""))
    return coalesce(filename_seconds, epoch_seconds(col("modified_ts")))


def _append_documents_and_rejects(txn: Transaction, files: DataFrame) -> LoadResult:
    reason = col("reason")
    with cached(
        with_load_outcome(files).withColumnRenamed("outcome", "reason")
    ) as batch:
        documents = batch.where(reason == LOADED).withColumnRenamed(
            "content", "json_file"
        )
        # A file that stays unreadable is reported only once.
        reported = (
            txn.base.read(REJECTED_FILES).where(reason == UNREADABLE).select("filename")
        )
        unreadable = batch.where(reason == UNREADABLE).join(
            reported, "filename", "left_anti"
        )
        rejects = batch.where(~reason.isin(LOADED, UNREADABLE)).unionByName(unreadable)
        write_results = run_concurrently(
            txn.spark,
            lambda: txn.append(RAW_DOCUMENTS, documents),
            lambda: txn.append(REJECTED_FILES, rejects),
        )
    return LoadResult(*(result.count for result in write_results))
