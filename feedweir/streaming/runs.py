"""Monitor the run log for runs that started but did not finish before their deadline."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feedweir.defaults import INTERVAL
from feedweir.functions.times import (
    timestamp_ntz_lit,
    shift_timestamp,
    to_interval_index,
)
from feedweir.monitoring.runs import has_status
from feedweir.operators.pruning import build_pruning_filter
from feedweir.operators.skew import salted_join
from feedweir.schemas import (
    FAILED,
    LONG,
    STARTED,
    SUCCESS,
    TEXT,
    TIME,
    Table,
    build_schema,
)
from feedweir.sources.warehouse import Transaction, Warehouse
from feedweir.streaming.batches import Schedule, start_exactly_once

# Start events with no matching end event yet.
OPEN_STARTS = Table(
    "open_run_starts",
    build_schema(
        log_id=LONG, procedure_name=TEXT, started_ts=TIME, deadline_ts=TIME, slot=LONG
    ),
    ranged_by="slot",
)

# Time is bucketed into slots of the maximum run duration. Matching a start event only requires
# the last end event in its own slot and the first one in the next slot.
RUN_SLOT_ENDS = Table(
    "run_slot_ends",
    build_schema(procedure_name=TEXT, slot=LONG, last_end=TIME, next_end=TIME),
    ranged_by="slot",
)
SLOT_KEYS = ["procedure_name", "slot"]


def _merged(slot_ends: DataFrame) -> DataFrame:
    return slot_ends.groupBy(*SLOT_KEYS).agg(
        F.max("last_end").alias("last_end"), F.min("next_end").alias("next_end")
    )


def _filter_unmatched_starts(starts: DataFrame, slot_ends: DataFrame) -> DataFrame:
    joined_df = salted_join(starts, slot_ends, SLOT_KEYS, "left")
    return joined_df.where(
        "(last_end >= started_ts OR next_end < deadline_ts) IS NOT TRUE"
    )


def start_run_watch(
    run_log: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule = Schedule(),
    allowed: timedelta = INTERVAL,
) -> StreamingQuery:
    """Track start events with no end event within `allowed`. Events may arrive out of order.

    Read the result with `find_unfinished_runs`.
    """
    event_time = col("run_timestamp")

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        ends = batch_df.where(has_status(SUCCESS, FAILED)).selectExpr(
            "procedure_name",
            """stack(2, slot, run_timestamp, NULL, slot - 1, NULL, run_timestamp)
               AS (slot, last_end, next_end)""",
        )
        new_ends = txn.append(RUN_SLOT_ENDS, _merged(ends)).rows
        # Open starts were already checked against the stored ends, so only new starts need them.
        stored_ends = build_pruning_filter(batch_df, "slot")(
            txn.base.rows_near(RUN_SLOT_ENDS, batch_df)
        )
        new_starts = batch_df.where(has_status(STARTED)).withColumns(
            {
                "started_ts": event_time,
                "deadline_ts": shift_timestamp(event_time, allowed),
            }
        )
        txn.append(
            OPEN_STARTS,
            _filter_unmatched_starts(new_starts, _merged(new_ends.union(stored_ends))),
        )

        # Read only the parts that overlap the new ends, and rewrite them only if a start is matched.
        if overlapping_parts := txn.base.parts_near(OPEN_STARTS, new_ends):
            unmatched_starts = _filter_unmatched_starts(
                txn.base.rows_in(OPEN_STARTS, overlapping_parts), new_ends
            )
            if unmatched_starts.count() < sum(part.rows for part in overlapping_parts):
                txn.rewrite(OPEN_STARTS, overlapping_parts, unmatched_starts)

    slot = to_interval_index(event_time, allowed).alias("slot")
    stream_df = run_log.select(
        "log_id", "procedure_name", "run_timestamp", "status", slot
    )
    return start_exactly_once(stream_df, warehouse, "run_watch", apply_batch, schedule)


def find_unfinished_runs(
    warehouse: Warehouse, due_by: datetime | None = None
) -> DataFrame:
    """Return unmatched start events, optionally only those with a deadline at or before `due_by`."""
    starts = warehouse.read(OPEN_STARTS).drop("slot")
    return (
        starts
        if due_by is None
        else starts.where(col("deadline_ts") <= timestamp_ntz_lit(due_by))
    )
