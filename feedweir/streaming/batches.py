"""Helpers for running streaming queries against the warehouse.

Streams must never drop late rows, so a state store could never evict a key.
State is kept in warehouse tables instead, where it uses no executor memory, can be queried,
and is updated in the same commit as the results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedweir.defaults import INTERVAL
from feedweir.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: run at startup and every `interval`, or process available data and stop."""

    interval: timedelta = INTERVAL
    until_caught_up: bool = False

    def trigger(self) -> dict[str, object]:
        if self.until_caught_up:
            return {"availableNow": True}
        return {
            "processingTime": f"{self.interval // timedelta(milliseconds=1)} milliseconds"
        }


CATCH_UP = Schedule(until_caught_up=True)


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    schedule: Schedule,
) -> StreamingQuery:
    """Call `process_batch` for each micro-batch. The last batch may be replayed after a crash.

    The checkpoint is stored under `name` in the warehouse, so a restarted query resumes from it.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.root / f"_streams/{name}"
    )
    return writer.foreachBatch(process_batch).trigger(**schedule.trigger()).start()


def start_periodic_query(
    warehouse: Warehouse, name: str, callback: Callable[[], object], schedule: Schedule
) -> StreamingQuery:
    """Call `callback` once per trigger. The callback is responsible for discovering its input.

    Triggers missed during downtime do not cause a burst of calls afterwards. A catch-up schedule
    invokes the callback exactly once.
    """
    rate_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(
        rate_df, warehouse, name, lambda batch_df, batch_id: callback(), schedule
    )


def start_exactly_once(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    schedule: Schedule,
) -> StreamingQuery:
    """Apply each micro-batch in a single commit that records its id, so replays are skipped."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # If the checkpoint is lost, batch ids restart from 0 under a new query id.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        counter_key = f"last batch of {name} {query_id}"
        last_batch_id = warehouse.snapshot().counter(counter_key)
        if last_batch_id is None or batch_id > last_batch_id:
            with warehouse.change() as txn:
                apply_batch(txn, batch_df)
                txn.counters[counter_key] = batch_id

    return start(stream_df, warehouse, name, process_batch, schedule)
