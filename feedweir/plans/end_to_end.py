"""End-to-end pipeline from API responses through the stage and raw table to users and posts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from feedweir.plans.load import LoadResult, load_stage
from feedweir.plans.polls import stage_responses
from feedweir.plans.sync import SyncResult, SyncRules, sync_documents
from feedweir.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FeedResult:
    warehouse: Warehouse
    staged_files: int
    load: LoadResult
    sync: SyncResult


def run_feed(
    responses: DataFrame,
    root: str,
    rules: SyncRules = SyncRules(require_keys=True),
    now: datetime | None = None,
) -> FeedResult:
    """Stage, load and sync `responses` into the warehouse at `root`, creating it if needed.

    Each step is idempotent, so the call can be repeated after a failure or a success without
    applying any user or post change twice.
    """
    warehouse = Warehouse.create(responses.sparkSession, root)
    staged_files = stage_responses(responses, warehouse.stage_dir)
    load_result = load_stage(warehouse, warehouse.stage_dir, now)
    return FeedResult(
        warehouse, staged_files, load_result, sync_documents(warehouse, rules, now)
    )
