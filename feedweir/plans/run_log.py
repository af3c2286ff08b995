"""Write the run log: one entry when a run starts, and another when it succeeds or fails."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
)

from feedweir.defaults import INTERVAL, SYNC_PROCEDURE
from feedweir.functions.times import timestamp_ntz_lit, next_interval_boundary
from feedweir.operators.ordering import number_rows
from feedweir.operators.skew import build_hot_key_filter
from feedweir.schemas import ARRIVAL_ORDER, FAILED, RUN_LOG, STARTED, SUCCESS
from feedweir.sources.warehouse import Transaction, WriteResult


def _build_log_entry(
    txn: Transaction, procedure: str, logged_at: datetime, **values: object
) -> DataFrame:
    log_id = txn.base.last_serial(RUN_LOG) + 1
    fields = {"log_id": log_id, "procedure_name": procedure, **values}
    columns = {
        "run_timestamp": timestamp_ntz_lit(logged_at),
        **{name: lit(v) for name, v in fields.items()},
    }
    return txn.spark.range(0, 1, numPartitions=1).withColumns(columns)


def _elapsed_whole_seconds(started_at: datetime, ended_at: datetime) -> float:
    return (
        ended_at.replace(microsecond=0) - started_at.replace(microsecond=0)
    ).total_seconds()


def log_started(txn: Transaction, procedure: str, started_at: datetime) -> None:
    txn.append(RUN_LOG, _build_log_entry(txn, procedure, started_at, status=STARTED))


def log_failed(
    txn: Transaction,
    procedure: str,
    started_at: datetime,
    ended_at: datetime,
    document_count: int,
    error: str,
) -> None:
    entry = _build_log_entry(
        txn,
        procedure,
        ended_at,
        status=FAILED,
        rows_processed=document_count,
        error_message=error,
        duration_seconds=_elapsed_whole_seconds(started_at, ended_at),
    )
    txn.append(RUN_LOG, entry)


def log_success(
    txn: Transaction,
    procedure: str,
    started_at: datetime,
    ended_at: datetime,
    document_count: int,
    staged: WriteResult,
) -> None:
    entry = _build_log_entry(
        txn,
        procedure,
        ended_at,
        rows_processed=document_count,
        duration_seconds=_elapsed_whole_seconds(started_at, ended_at),
    )
    run_posts = staged.rows.withColumn("run_timestamp", timestamp_ntz_lit(ended_at))
    _append_successes(txn, entry, affected_post_ids(run_posts, run_posts))


def log_backlog_runs(
    txn: Transaction,
    staged: DataFrame,
    procedure: str = SYNC_PROCEDURE,
    interval: timedelta = INTERVAL,
) -> WriteResult:
    """Log a SUCCESS entry for each scheduled run that would have processed any staging rows."""
    bucketed = staged.withColumn(
        "run_timestamp", next_interval_boundary(col("delivered_ts"), interval)
    )
    runs = bucketed.groupBy("run_timestamp").agg(
        count_distinct("delivery_id").alias("rows_processed"),
        lit(procedure).alias("procedure_name"),
    )
    numbered_runs = number_rows(
        runs, ["run_timestamp"], "log_id", txn.base.last_serial(RUN_LOG)
    )
    run_posts = bucketed.select("run_timestamp", *ARRIVAL_ORDER, "post_id").distinct()
    return _append_successes(txn, numbered_runs, affected_post_ids(run_posts, bucketed))


def affected_post_ids(staged: DataFrame, skew_check_df: DataFrame) -> DataFrame:
    """Collect the post ids of each `run_timestamp` into a sorted `ids` array, keeping duplicates.

    Each array is a single value and must fit in memory, or the job fails. If `skew_check_df` has a
    large run, the ids are range-partitioned and sorted in parallel, and the final aggregation
    concatenates the sorted ranges.
    """
    ids = staged.dropna(subset="post_id")
    partition_cols = []
    if build_hot_key_filter(skew_check_df, ["run_timestamp"]) is not None:
        ids = ids.repartitionByRange("run_timestamp", "post_id", *ARRIVAL_ORDER)
        ids = ids.withColumn("piece", spark_partition_id())
        partition_cols = ["piece"]
    sorted_ids = expr("sort_array(collect_list(post_id)) AS ids")
    ranges = ids.groupBy("run_timestamp", *partition_cols).agg(sorted_ids)
    concatenated_ids = expr("flatten(sort_array(collect_list(ids))) AS ids")
    return ranges.groupBy("run_timestamp").agg(concatenated_ids)


def _append_successes(
    txn: Transaction, runs: DataFrame, post_ids_by_run: DataFrame
) -> WriteResult:
    entries = runs.join(post_ids_by_run, "run_timestamp", "left").withColumns(
        {"status": lit(SUCCESS), "affected_post_ids": coalesce("ids", array())}
    )
    return txn.append(RUN_LOG, entries)
