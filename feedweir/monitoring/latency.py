"""End-to-end latency of each poll through the stage, the raw table and the sync."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from feedweir.defaults import SYNC_PROCEDURE
from feedweir.functions.documents import array_length
from feedweir.functions.times import seconds_between
from feedweir.monitoring.runs import document_sync_wait
from feedweir.operators.ordering import get_first_per_key
from feedweir.operators.skew import salted_join
from feedweir.schemas import DONE
from feedweir.scratch import materialize_as_parquet


def poll_latency(
    polls: DataFrame,
    listing: DataFrame,
    raw: DataFrame,
    run_log: DataFrame,
    procedure: str = SYNC_PROCEDURE,
) -> DataFrame:
    """Return each poll's pipeline outcome and the seconds until its posts became visible.

    Each poll is matched to the first document loaded from its `stage_path`, preferring those marked
    done. The sync is attributed to the first successful run after the load. `outcome` is the last
    step reached: 'not_saved', 'lost', 'staged', 'loaded', then 'no_posts' or 'visible'. Payloads
    are reduced to a `has_posts` flag at scan time.
    """
    flagged = raw.withColumns(
        {
            "waits": col("sync_ind") != DONE,
            "has_posts": array_length(col("json_file")) > 0,
        }
    )
    order_cols = ["waits", "insert_ts", "id"]
    value_cols = ["sync_ind", "has_posts"]
    documents = materialize_as_parquet(
        get_first_per_key(flagged, ["filename"], order_cols, value_cols), "documents"
    )
    sync_times = document_sync_wait(documents, run_log, procedure).select(
        "id", "synced_ts"
    )
    file_status = documents.join(sync_times, "id", "left").join(
        listing.selectExpr("filename", "modified_ts AS staged_ts"),
        "filename",
        "full_outer",
    )
    poll_status = salted_join(
        polls,
        file_status.withColumnRenamed("filename", "stage_path"),
        ["stage_path"],
        "left",
    )
    outcome = expr(
        """CASE WHEN synced_ts IS NOT NULL THEN if(has_posts, 'visible', 'no_posts')
                WHEN id IS NOT NULL THEN 'loaded' WHEN staged_ts IS NOT NULL THEN 'staged'
                WHEN stage_path IS NOT NULL THEN 'lost' ELSE 'not_saved' END"""
    )
    latency = seconds_between(col("polled_ts"), col("synced_ts"))
    return poll_status.select(
        "poll_id",
        "url",
        "polled_ts",
        "staged_ts",
        col("id").alias("raw_id"),
        col("insert_ts").alias("loaded_ts"),
        "synced_ts",
        outcome.alias("outcome"),
        when(outcome == "visible", latency).alias("latency_seconds"),
    )
