"""Ingestion monitoring: staged files, load outcomes and the sync backlog."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from feedweir.defaults import INTERVAL
from feedweir.functions.documents import array_length
from feedweir.functions.polls import polled_seconds
from feedweir.functions.times import SECOND, day_of, epoch_seconds, floor_time
from feedweir.operators.skew import salted_join
from feedweir.operators.states import is_pending
from feedweir.scratch import cached, materialize
from feedweir.sources.stage import LOADED


def _with_last_load(listing: DataFrame, raw: DataFrame) -> DataFrame:
    latest_loads = raw.groupBy("filename").agg(F.max("insert_ts").alias("load_ts"))
    return listing.join(latest_loads, "filename", "left")


def files_with_status(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each listed file's size, modification time (truncated to seconds) and load status."""
    return _with_last_load(listing, raw).select(
        "filename",
        "size_bytes",
        floor_time(col("modified_ts"), SECOND).alias("modified_ts"),
        expr("load_ts IS NOT NULL AS loaded"),
    )


def ingest_status(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row with file counts by status and the last load and oldest pending timestamps."""
    return _with_last_load(listing, raw).selectExpr(
        "count(*) AS staged_files",
        "count(load_ts) AS loaded_files",
        "count(*) - count(load_ts) AS pending_files",
        "max(load_ts) AS last_load_ts",
        "min(if(load_ts IS NULL, modified_ts, NULL)) AS oldest_pending_ts",
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty files that duplicate an older file's content, with the original's name.

    The loader deduplicates by filename, so their posts are loaded again. Content is hashed before
    the shuffle.
    """
    digests = files.where("content <> ''").selectExpr(
        "filename", "modified_ts", "unhex(sha2(content, 256)) AS digest"
    )
    with cached(digests):
        originals = (
            digests.groupBy("digest")
            .agg(
                F.min(struct("modified_ts", "filename")).alias("first"),
                expr("count(*) AS n"),
            )
            .where("n > 1")
        )
        duplicates = salted_join(digests, originals, ["digest"]).where(
            "filename <> first.filename"
        )
        return materialize(
            duplicates.selectExpr(
                "filename", "modified_ts", "first.filename AS original_filename"
            )
        )


def describe_documents(raw: DataFrame) -> DataFrame:
    """Replace each payload with its array length, `elements` (null if it is not an array)."""
    return raw.withColumn("elements", array_length(col("json_file"))).drop("json_file")


def get_load_outcomes(raw: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the outcome of every loaded or rejected file."""
    loaded = describe_documents(raw).select(
        "filename", lit(LOADED).alias("outcome"), "elements", "sync_ind", "id"
    )
    rejected = rejects.selectExpr("filename", "reason AS outcome")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def get_upload_outcomes(
    listing: DataFrame, raw: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Return each listed file's uncompressed size, staged size and load outcome."""
    payload = col("json_file")
    loaded = raw.select(
        "filename",
        octet_length(payload).cast("long").alias("size_bytes"),
        lit(LOADED).alias("outcome"),
        array_length(payload).alias("elements"),
        payload,
    )
    rejected = rejects.selectExpr(
        "filename", "bigint(octet_length(content)) AS size_bytes", "reason AS outcome"
    )
    staged_sizes = listing.selectExpr("filename", "size_bytes AS staged_bytes")
    files = loaded.unionByName(rejected, allowMissingColumns=True).join(
        staged_sizes, "filename"
    )
    return files.select("filename", "size_bytes", "staged_bytes", *loaded.columns[2:])


def pending_backlog(raw: DataFrame) -> DataFrame:
    """Count documents and elements per sync state. A sync run is due if any row is `pending`."""
    return (
        describe_documents(raw)
        .groupBy("sync_ind", is_pending().alias("pending"))
        .agg(
            count("*").alias("documents"),
            zeroifnull(F.sum("elements")).alias("elements"),
            F.min("insert_ts").alias("oldest_insert_ts"),
            F.max("insert_ts").alias("newest_insert_ts"),
        )
    )


def file_load_delay(raw: DataFrame, late_threshold: timedelta = INTERVAL) -> DataFrame:
    """Summarize poll-to-load delay per day. Files that exceed `late_threshold` count as late."""
    delay = epoch_seconds(col("insert_ts")) - polled_seconds(col("filename"))
    return (
        raw.withColumn("delay", delay)
        .groupBy(day_of("insert_ts").alias("load_day"))
        .agg(
            count("*").alias("files"),
            expr("count_if(delay IS NULL) AS undated_files"),
            count_if(col("delay") > late_threshold // SECOND).alias("late_files"),
            avg("delay").alias("mean_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
