"""Find pending raw documents and update their sync states and payloads.

States are stored in a separate narrow table, so updating them never rewrites or shuffles payloads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from feedweir.functions.documents import array_length
from feedweir.operators.ordering import get_last_per_key
from feedweir.operators.pruning import filter_by_ids
from feedweir.operators.skew import fits_broadcast
from feedweir.operators.states import build_state_updates, filter_pending
from feedweir.schemas import (
    DOCUMENT_FAULTS,
    DOCUMENT_STATES,
    NEW,
    QUARANTINED_DOCUMENTS,
    RAW_DOCUMENTS,
    SET_ASIDE,
)
from feedweir.scratch import materialize_as_parquet
from feedweir.sources.snapshot import Snapshot
from feedweir.sources.warehouse import Transaction, Warehouse, WriteResult

# No document with an id at or below this watermark is pending, so runs skip those raw rows.
DOCUMENT_WATERMARK_KEY = "documents settled through"


def get_pending_states(snapshot: Snapshot, max_id: int | None = None) -> DataFrame:
    """Return (id, sync_ind) for pending documents, optionally up to and including `max_id`."""
    recent_documents = snapshot.read(
        RAW_DOCUMENTS, after=snapshot.counter(DOCUMENT_WATERMARK_KEY)
    )
    pending_states = filter_pending(recent_documents.select(*DOCUMENT_STATES.columns))
    return (
        pending_states if max_id is None else pending_states.where(col("id") <= max_id)
    )


def upsert_states(txn: Transaction, updates: DataFrame) -> WriteResult:
    """Upsert (id, sync_ind) rows into the document states table. Ids must be unique."""
    written_states = txn.append(DOCUMENT_STATES, updates)
    for part in written_states.parts:
        candidate_parts = txn.base.parts(DOCUMENT_STATES, after=part.low - 1)
        if overlapping_parts := [
            candidate for candidate in candidate_parts if candidate.low <= part.high
        ]:
            unchanged = txn.base.rows_in(DOCUMENT_STATES, overlapping_parts).join(
                written_states.rows, "id", "left_anti"
            )
            txn.rewrite(DOCUMENT_STATES, overlapping_parts, unchanged)
    return written_states


def read_marked_documents(snapshot: Snapshot, written_states: WriteResult) -> DataFrame:
    """Read the raw documents whose states `upsert_states` just wrote, without `sync_ind`."""
    if not written_states.count:
        return snapshot.rows_in(RAW_DOCUMENTS, []).drop("sync_ind")
    (part,) = written_states.parts
    rows_in_range = snapshot.as_written(RAW_DOCUMENTS, after=part.low - 1).where(
        col("id") <= part.high
    )
    is_contiguous = part.rows == part.high - part.low + 1
    return (
        rows_in_range
        if is_contiguous
        else filter_by_ids(rows_in_range, written_states.rows, part.rows)
    ).drop("sync_ind")


def requeue(
    warehouse: Warehouse, requests: DataFrame, now: datetime | None = None
) -> int:
    """Reset the requested documents to the new state and return the number requeued.

    Each request is a (request_id, raw_id, repaired_json) row. A document's payload is replaced by
    its latest `repaired_json` that is exactly one JSON array, if any. Unknown ids are ignored.
    """
    keyed_requests = requests.withColumnRenamed("raw_id", "id").dropna(subset="id")
    valid_repairs = keyed_requests.where(array_length(col("repaired_json")).isNotNull())
    repairs = materialize_as_parquet(
        get_last_per_key(valid_repairs, ["id"], ["request_id"], ["repaired_json"]),
        "repairs",
    )
    with warehouse.change(now) as txn:
        candidate_ids = txn.base.rows_near(RAW_DOCUMENTS, keyed_requests).select("id")
        requeued = upsert_states(
            txn,
            build_state_updates(
                candidate_ids.join(keyed_requests.select("id").distinct(), "id"), NEW
            ),
        )
        if (
            requeued.count
            and (watermark := txn.base.counter(DOCUMENT_WATERMARK_KEY)) is not None
        ):
            txn.counters[DOCUMENT_WATERMARK_KEY] = min(
                watermark, requeued.parts[0].low - 1
            )
        _replace_payloads(txn, repairs)
        return requeued.count


def _replace_payloads(txn: Transaction, repairs: DataFrame) -> None:
    if repair_count := repairs.count():
        affected_parts = txn.base.parts_near(RAW_DOCUMENTS, repairs)
        documents = txn.base.rows_in(RAW_DOCUMENTS, affected_parts)
        ids = repairs.select("id")
        unchanged = documents.join(
            broadcast(ids) if fits_broadcast(repair_count) else ids, "id", "anti"
        )
        payloads = repairs.selectExpr("id", "repaired_json AS json_file")
        repaired = documents.drop("json_file").join(payloads, "id")
        txn.rewrite(RAW_DOCUMENTS, affected_parts, unchanged.unionByName(repaired))


def quarantine_faulty_documents(
    warehouse: Warehouse, now: datetime | None = None
) -> int:
    """Quarantine the documents that caused the last run to fail and return their count.

    Their state is set to 'Q', so retries and later runs skip them.
    """
    with warehouse.change(now) as txn:
        faults = txn.base.read(DOCUMENT_FAULTS)
        pending_faults = get_pending_states(txn.base).join(faults, "id")
        documents = read_marked_documents(
            txn.base, upsert_states(txn, build_state_updates(pending_faults, SET_ASIDE))
        )
        return txn.append(QUARANTINED_DOCUMENTS, documents.join(faults, "id")).count
