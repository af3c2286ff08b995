"""Incremental ingestion of files from the staging directory."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from feedweir.plans.load import load_stage
from feedweir.sources.warehouse import Warehouse
from feedweir.streaming.batches import Schedule, start_periodic_query


def start_ingest(
    warehouse: Warehouse,
    stage_dir: str,
    schedule: Schedule = Schedule(),
    max_files: int | None = None,
) -> StreamingQuery:
    """Load each new file into the raw or rejects table exactly once, regardless of its timestamp.

    On each trigger, executors list the staging directory and compare it with the stored filenames.
    Those names track progress, so no separate log of processed files is needed. `max_files` limits
    the files per commit; the rest are loaded in subsequent commits.
    """

    def load_new_files() -> None:
        load_stage(warehouse, stage_dir, max_files=max_files)

    return start_periodic_query(warehouse, "ingest", load_new_files, schedule)
