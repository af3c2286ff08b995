"""Sync state transitions for raw documents: new (N), claimed by a run (P), done (Y)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from feedweir.functions.times import timestamp_ntz_lit
from feedweir.schemas import CLAIMED, DONE, NEW


def is_pending() -> Column:
    """Match the documents the next run will process: new, or claimed by an unfinished run."""
    return col("sync_ind").isin(NEW, CLAIMED)


def filter_pending(documents: DataFrame) -> DataFrame:
    return documents.where(is_pending())


def filter_by_state(documents: DataFrame, state: str) -> DataFrame:
    return documents.where(col("sync_ind") == state)


def build_state_updates(documents: DataFrame, state: str) -> DataFrame:
    """Build (id, sync_ind) updates that set `documents` to `state`, without their payloads."""
    return documents.select("id", lit(state).alias("sync_ind"))


def apply_state_updates(documents: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite each document's `sync_ind` with its value in `updates`, if there is one."""
    joined = documents.join(updates.withColumnRenamed("sync_ind", "mark"), "id", "left")
    return joined.withColumn("sync_ind", coalesce("mark", "sync_ind")).select(
        *documents.columns
    )


def build_claim_updates(
    documents: DataFrame, load_cutoff: datetime | None = None
) -> DataFrame:
    """Build updates that claim new documents, optionally only those loaded by `load_cutoff`."""
    new_documents = filter_by_state(documents, NEW)
    if load_cutoff is not None:
        new_documents = new_documents.where(
            col("insert_ts") <= timestamp_ntz_lit(load_cutoff)
        )
    return build_state_updates(new_documents, CLAIMED)


def build_completion_updates(documents: DataFrame) -> DataFrame:
    """Build updates that mark all claimed documents as done. Later arrivals remain new."""
    return build_state_updates(filter_by_state(documents, CLAIMED), DONE)


def compute_net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the net inserts, deletes and updates between two snapshots of the raw table.

    Only id, filename and state are read, because payloads are treated as immutable.
    """
    old = before.select("id", struct("filename", "sync_ind").alias("old"))
    new = after.select("id", struct("filename", "sync_ind").alias("new"))
    return (
        old.join(new, "id", "full_outer")
        .where("NOT old <=> new")
        .selectExpr(
            "id",
            """CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE'
               END AS change_type""",
            "coalesce(new, old).filename AS filename",
            "old.sync_ind AS old_sync_ind",
            "new.sync_ind AS new_sync_ind",
        )
    )
