"""Sync pending raw documents into the users and posts tables.

A run commits three times: the STARTED log entry, the claim, and then all remaining writes
atomically. If it fails or crashes in between, its documents stay claimed, no partial results are
visible, and the next run reprocesses them.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from feedweir.defaults import SYNC_PROCEDURE
from feedweir.functions.messages import ERROR_FORMAT, FAILED_FORMAT, PROCESSED_FORMAT
from feedweir.functions.times import utc_now
from feedweir.operators.elements import (
    flatten_documents,
    get_quarantine_rows,
    get_staging_rows,
)
from feedweir.operators.posts import BAD_ID, CONFLICT, find_document_faults
from feedweir.operators.states import build_state_updates
from feedweir.plans.documents import (
    DOCUMENT_WATERMARK_KEY,
    read_marked_documents,
    get_pending_states,
    upsert_states,
)
from feedweir.plans.run_log import log_failed, log_started, log_success
from feedweir.plans.upsert import insert_users, upsert_posts
from feedweir.schemas import (
    CLAIMED,
    DOCUMENT_FAULTS,
    DOCUMENT_STATES,
    DONE,
    FAILED,
    NEW,
    POSTS,
    QUARANTINED_ELEMENTS,
    STAGED_POSTS,
    STARTED,
    SUCCESS,
)
from feedweir.scratch import cached
from feedweir.session import run_concurrently
from feedweir.sources.warehouse import Transaction, Warehouse, WriteResult

# Standard SQLSTATE code and description for each fault, and the fallback code for other errors.
FAULT_DETAILS = {
    BAD_ID: ("22018", "an id that is no 64-bit number"),
    CONFLICT: ("21000", "one of several different rows for the same stored post"),
}
UNKNOWN_SQL_STATE = "XX000"

# Steps that report an affected row count. "claimed" counts only new documents, while "completed"
# also includes those left claimed by an earlier run.
COUNTED_STEPS = (
    "staging_cleared",
    "claimed",
    "staged",
    "quarantined",
    "users_inserted",
    "posts_updated",
    "posts_inserted",
    "completed",
)


@dataclass(frozen=True)
class SyncRules:
    """Data quality rules for a sync run.

    strict: fail the run on an unparseable id or on conflicting rows for an existing post.
        Otherwise unparseable ids are quarantined and conflicts resolve to the last row.
    require_keys: also quarantine elements with a null post id or user id. Otherwise they are
        inserted on every delivery, because null join keys never match.
    one_per_key: deduplicate new users and posts by key. Otherwise insert each distinct row.
    """

    strict: bool = False
    require_keys: bool = False
    one_per_key: bool = False


@dataclass(frozen=True)
class SyncResult:
    """Outcome of a sync run. The status is SUCCESS, FAILED, or STARTED if nothing was pending."""

    status: str
    documents: int = 0
    message: str = ""
    affected_rows: dict[str, int] = field(default_factory=dict)
    error: Exception | None = None

    def raise_if_failed(self) -> None:
        if self.error is not None:
            raise self.error


class FaultyDocumentsError(ValueError):
    """Raised when a strict run finds invalid data. See `document_faults` for the documents."""

    def __init__(self, reason: str, first_id: int, count: int) -> None:
        self.sql_state, description = FAULT_DETAILS[reason]
        super().__init__(
            f"document {first_id} holds {description}; documents at fault: {count}"
        )


class SyncRun:
    """The steps of a single sync run, in execution order. Orchestrated by `sync_documents`."""

    # Set by `claim`: the claimed documents' state rows, and the transaction for the run's writes.
    _claimed: WriteResult
    _change: Transaction
    # Set by `stage`.
    _staged: WriteResult

    def __init__(
        self,
        warehouse: Warehouse,
        rules: SyncRules = SyncRules(),
        now: datetime | None = None,
        procedure: str = SYNC_PROCEDURE,
    ) -> None:
        self.warehouse = warehouse
        self.rules = rules
        self.procedure = procedure
        self.started = now or utc_now()
        self.affected_rows = dict.fromkeys(COUNTED_STEPS, 0)
        self.documents = 0
        self._began = time.monotonic()

    def start(self) -> None:
        """Log the start, and truncate the staging and fault tables left by the previous run."""
        with self.warehouse.change(self.started) as txn:
            log_started(txn, self.procedure, self.started)
            self.affected_rows["staging_cleared"] = txn.clear(STAGED_POSTS)
            txn.clear(DOCUMENT_FAULTS)

    def claim(self, through_id: int | None = None) -> int:
        """Claim the pending documents and return the count. Later arrivals wait for another run."""
        observation = Observation()
        new_count = count_if(col("sync_ind") == NEW).alias("new")
        with self.warehouse.change(self.started) as txn:
            pending = get_pending_states(txn.base, through_id).observe(
                observation, new_count
            )
            self._claimed = upsert_states(txn, build_state_updates(pending, CLAIMED))
        self._change = Transaction(self.warehouse, self.started)
        self.documents = self._claimed.count
        self.affected_rows["claimed"] = observation.get["new"] if self.documents else 0
        return self.documents

    def stage(self) -> None:
        """Flatten the claimed documents into the staging and quarantine tables."""
        txn = self._change
        require_keys = self.rules.require_keys
        with cached(
            flatten_documents(read_marked_documents(txn.base, self._claimed))
        ) as elements:
            valid_rows = get_staging_rows(elements, require_keys)
            invalid_rows = get_quarantine_rows(elements, require_keys)
            self._staged, quarantined = run_concurrently(
                txn.spark,
                lambda: txn.replace(STAGED_POSTS, valid_rows),
                lambda: txn.append(QUARANTINED_ELEMENTS, invalid_rows),
            )
        self.affected_rows.update(
            staged=self._staged.count, quarantined=quarantined.count
        )
        if self.rules.strict:
            self._refuse_faults(quarantined.rows)

    def write_users(self) -> None:
        staged = self._staged
        inserted = insert_users(
            self._change, staged.rows, self.rules.one_per_key, staged.count
        )
        self.affected_rows["users_inserted"] = inserted.count

    def write_posts(self) -> None:
        staged = self._staged
        merged = upsert_posts(
            self._change, staged.rows, self.rules.one_per_key, staged.count
        )
        self.affected_rows.update(
            posts_updated=merged.updated, posts_inserted=merged.inserted
        )

    def mark_done(self) -> None:
        claimed = self._claimed
        completed = self._change.rewrite(
            DOCUMENT_STATES, claimed.parts, build_state_updates(claimed.rows, DONE)
        )
        self._change.counters[DOCUMENT_WATERMARK_KEY] = max(
            part.high for part in completed.parts
        )
        self.affected_rows["completed"] = completed.count

    def succeed(self) -> SyncResult:
        """Log the success and commit it atomically with the run's other writes."""
        count = self.documents
        log_success(
            self._change,
            self.procedure,
            self.started,
            self._clock(),
            count,
            self._staged,
        )
        self._change.commit()
        return SyncResult(SUCCESS, count, PROCESSED_FORMAT % count, self.affected_rows)

    def fail(self, error: Exception) -> SyncResult:
        """Log the failure and discard the uncommitted writes made since the claim."""
        count = self.documents
        error_message = ERROR_FORMAT % (_get_sql_state(error), error)
        with self.warehouse.change(self.started) as txn:
            log_failed(
                txn, self.procedure, self.started, self._clock(), count, error_message
            )
        return SyncResult(FAILED, count, FAILED_FORMAT % error_message, error=error)

    def _clock(self) -> datetime:
        return self.started + timedelta(seconds=time.monotonic() - self._began)

    def _refuse_faults(self, quarantined: DataFrame) -> None:
        with self.warehouse.change(self.started) as txn:
            staged = self._staged.rows
            fault_rows = find_document_faults(
                staged, quarantined, txn.base.rows_near(POSTS, staged)
            )
            faults = txn.replace(DOCUMENT_FAULTS, fault_rows)
        if faults.count:
            first_fault = faults.rows.orderBy("reason", "id").first()
            raise FaultyDocumentsError(first_fault.reason, first_fault.id, faults.count)


def _get_sql_state(error: Exception) -> str:
    if isinstance(error, FaultyDocumentsError):
        return error.sql_state
    return (
        isinstance(error, PySparkException) and error.getSqlState()
    ) or UNKNOWN_SQL_STATE


def sync_documents(
    warehouse: Warehouse,
    rules: SyncRules = SyncRules(),
    now: datetime | None = None,
    procedure: str = SYNC_PROCEDURE,
    through_id: int | None = None,
) -> SyncResult:
    """Run one sync. Errors are logged and returned in the result instead of being raised."""
    run = SyncRun(warehouse, rules, now, procedure)
    run.start()
    try:
        if not run.claim(through_id):
            return SyncResult(STARTED, affected_rows=run.affected_rows)
        run.stage()
        run_concurrently(
            warehouse.spark, run.write_users, run.write_posts, run.mark_done
        )
        return run.succeed()
    except Exception as error:
        return run.fail(error)
