"""Run log reports. The log has no run id, so runs are reconstructed from the order of entries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from feedweir.defaults import INTERVAL, SYNC_PROCEDURE
from feedweir.functions.messages import (
    error_text,
    failed_message,
    processed_message,
    sql_state,
)
from feedweir.functions.times import (
    HOUR,
    SECOND,
    day_of,
    timestamp_ntz_lit,
    seconds_between,
    shift_timestamp,
)
from feedweir.operators.ordering import SkewAwareWindow
from feedweir.operators.states import filter_by_state
from feedweir.schemas import DONE, FAILED, STARTED, SUCCESS

LOG_ORDER = ["run_timestamp", "log_id"]
NO_END = "NO_END"


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def has_finite_duration() -> Column:
    """True for a finite duration. Also excludes NaN, which Spark orders above infinity."""
    return expr("abs(duration_seconds) < double('infinity')")


def get_recent_log_entries(
    run_log: DataFrame,
    now: datetime,
    procedure: str = SYNC_PROCEDURE,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return the entries logged by `procedure` at or after `now - lookback`."""
    since = shift_timestamp(timestamp_ntz_lit(now), -lookback)
    return run_log.where(
        (col("procedure_name") == procedure) & (col("run_timestamp") >= since)
    )


def run_outcomes(run_log: DataFrame) -> DataFrame:
    """Pair each STARTED entry with the procedure's next entry, if that is SUCCESS or FAILED."""
    entry = struct(*LOG_ORDER, "status", "rows_processed", "error_message")
    starts = (
        SkewAwareWindow.of(
            run_log.drop("affected_post_ids"), ["procedure_name"], LOG_ORDER
        )
        .with_next("next", entry)
        .rows()
        .where(has_status(STARTED))
        .withColumn("end", when(col("next.status").isin(SUCCESS, FAILED), col("next")))
    )
    outcome = coalesce("end.status", lit(NO_END))
    elapsed = seconds_between(col("run_timestamp"), col("end.run_timestamp"))
    message = (
        when(outcome == SUCCESS, processed_message(col("end.rows_processed")))
        .when(outcome == FAILED, failed_message(col("end.error_message")))
        .otherwise("")
    )
    return starts.select(
        col("log_id").alias("start_log_id"),
        "procedure_name",
        col("run_timestamp").alias("started_ts"),
        col("end.log_id").alias("end_log_id"),
        outcome.alias("outcome"),
        elapsed.alias("elapsed_seconds"),
        message.alias("message"),
    )


def find_schedule_gaps(run_log: DataFrame, interval: timedelta = INTERVAL) -> DataFrame:
    """Find gaps in which a procedure missed at least one scheduled run.

    A run that never started has no log entry, so it appears in no other report.
    """
    starts = run_log.where(has_status(STARTED)).select("procedure_name", *LOG_ORDER)
    interval_secs = interval // SECOND
    return (
        SkewAwareWindow.of(starts, ["procedure_name"], LOG_ORDER)
        .with_next("resumed_ts", col("run_timestamp"))
        .rows()
        .selectExpr("procedure_name", "run_timestamp AS last_start_ts", "resumed_ts")
        .withColumn(
            "gap_seconds", seconds_between(col("last_start_ts"), col("resumed_ts"))
        )
        .withColumn(
            "missed_runs",
            expr(f"(gap_seconds - {interval_secs // 2}) div {interval_secs}"),
        )
        .where("missed_runs > 0")
    )


def run_health_daily(run_log: DataFrame) -> DataFrame:
    """Aggregate run counts, failures, processed volume and durations per procedure and day.

    Volume and durations cover successful runs only, so retried documents are counted once.
    """
    entries = run_log.withColumn("ids", array_size("affected_post_ids"))
    is_success = has_status(SUCCESS)
    duration = when(is_success & has_finite_duration(), col("duration_seconds"))
    failure_count = count_if(has_status(FAILED))
    return entries.groupBy(
        "procedure_name", day_of("run_timestamp").alias("run_day")
    ).agg(
        count_if(has_status(STARTED)).alias("started"),
        count_if(is_success).alias("succeeded"),
        failure_count.alias("failed"),
        try_divide(failure_count, count_if(has_status(SUCCESS, FAILED))).alias(
            "failure_rate"
        ),
        zeroifnull(F.sum(when(is_success, col("rows_processed")))).alias("documents"),
        zeroifnull(F.sum(when(is_success, col("ids")))).alias("post_ids"),
        avg(duration).alias("mean_seconds"),
        F.max(duration).alias("max_seconds"),
    )


def failure_streaks(run_log: DataFrame) -> DataFrame:
    """Find each streak of consecutive failures, with its first error, backlog and recovery time."""
    finished_runs = run_log.where(has_status(SUCCESS, FAILED)).drop("affected_post_ids")
    streaks = (
        SkewAwareWindow.of(finished_runs, ["procedure_name"], LOG_ORDER)
        .with_next("recovery", when(has_status(SUCCESS), struct(*LOG_ORDER)))
        .rows()
        .where(has_status(FAILED))
        .groupBy("procedure_name", "recovery")
        .agg(
            F.min(struct(*LOG_ORDER, "error_message")).alias("first"),
            count("*").alias("failures"),
            F.max("rows_processed").alias("max_backlog"),
        )
    )
    first_failed_ts = col("first.run_timestamp")
    recovered_ts = col("recovery.run_timestamp")
    return streaks.select(
        "procedure_name",
        col("first.log_id").alias("first_log_id"),
        first_failed_ts.alias("first_failed_ts"),
        col("first.error_message").alias("first_error"),
        "failures",
        "max_backlog",
        recovered_ts.alias("recovered_ts"),
        seconds_between(first_failed_ts, recovered_ts).alias("outage_seconds"),
    )


def failure_causes(run_log: DataFrame) -> DataFrame:
    """Aggregate failed runs by SQLSTATE, including the latest error message for each."""
    error_code = coalesce(sql_state(col("error_message")), lit("unknown"))
    return (
        run_log.where(has_status(FAILED))
        .groupBy(error_code.alias("sql_state"))
        .agg(
            count("*").alias("failures"),
            count_distinct("procedure_name").alias("procedures"),
            F.min("run_timestamp").alias("first_ts"),
            F.max("run_timestamp").alias("last_ts"),
            error_text(max_by("error_message", struct(*LOG_ORDER))).alias(
                "latest_error"
            ),
        )
    )


def post_run_lineage(run_log: DataFrame, posts: DataFrame) -> DataFrame:
    """Summarize the successful runs that affected each post id, and flag ids found in `posts`."""
    successful_runs = run_log.where(has_status(SUCCESS))
    per_run = _count_listed_ids(successful_runs)
    # Entries with the same id and timestamp are one run. Combining their counts needs a shuffle.
    if not successful_runs.groupBy(*LOG_ORDER).count().where("count > 1").isEmpty():
        per_run = per_run.groupBy("post_id", *LOG_ORDER).agg(
            F.sum("count").alias("count")
        )
    last_run = F.max(struct(*LOG_ORDER))
    per_post = per_run.groupBy("post_id").agg(
        F.sum("count").alias("mentions"),
        count("*").alias("runs"),
        F.min("run_timestamp").alias("first_run_ts"),
        last_run["run_timestamp"].alias("last_run_ts"),
        last_run["log_id"].alias("last_log_id"),
    )
    stored_ids = posts.select("post_id").distinct().withColumn("is_stored", lit(True))
    return per_post.join(stored_ids, "post_id", "left").fillna({"is_stored": False})


def _count_listed_ids(entries: DataFrame) -> DataFrame:
    """Count the occurrences of each post id in each log entry, without a shuffle.

    In a sorted array, an id's `count` is its last index minus the last index of the previous id.
    """
    indices_sql = "sequence(0, size(ids) - 1)"
    last_indices = expr(
        f"filter({indices_sql}, i -> NOT get(ids, i) <=> get(ids, i + 1))"
    )
    # With an inner explode or IS NOT NULL, Spark would push down a filter and re-sort each array.
    return (
        entries.select(*LOG_ORDER, sort_array("affected_post_ids").alias("ids"))
        .withColumn("last_places", last_indices)
        .select("*", posexplode_outer("last_places").alias("nth", "place"))
        .selectExpr(
            "ids[place] AS post_id",
            *LOG_ORDER,
            "place - coalesce(get(last_places, nth - 1), -1) AS count",
        )
        .dropna(subset="post_id")
    )


def document_sync_wait(
    raw_documents: DataFrame, run_log: DataFrame, procedure: str = SYNC_PROCEDURE
) -> DataFrame:
    """Compute the time from each processed document's load to the next successful run.

    This is a forward as-of join: loads and runs are unioned, and each load takes the next run.
    """
    loads = filter_by_state(raw_documents, DONE).select(
        col("insert_ts").alias("run_timestamp"), "id"
    )
    runs = run_log.where(has_status(SUCCESS) & (col("procedure_name") == procedure))
    timeline = loads.unionByName(runs.select(*LOG_ORDER), allowMissingColumns=True)
    # Runs have a null `id` and sort first, so a load never matches a run with the same timestamp.
    waits = (
        SkewAwareWindow.of(timeline, [], ["run_timestamp", "id", "log_id"])
        .with_next("run", when(col("id").isNull(), struct(*LOG_ORDER)))
        .rows()
        .where("id IS NOT NULL")
        .select("id", "run_timestamp", "run.log_id", "run.run_timestamp")
        .toDF("id", "insert_ts", "log_id", "synced_ts")
    )
    return waits.withColumn(
        "wait_seconds", seconds_between(col("insert_ts"), col("synced_ts"))
    )
