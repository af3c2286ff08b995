"""Poll the feeds, store the API responses, and write the valid ones to the stage as files."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    format_string,
    regexp_extract,
    when,
)

from feedweir.functions.documents import array_length, root_type
from feedweir.functions.polls import SAVED, poll_file_name, poll_outcome
from feedweir.operators.ordering import number_rows
from feedweir.schemas import API_RESPONSES, POLL_FILES
from feedweir.sources.api import FetchOptions, request_urls
from feedweir.sources.stage import read_stage, write_files
from feedweir.sources.warehouse import Warehouse

# Stage path layout: two directory levels from the millions and thousands of the poll id, then the
# feed URL hash, poll id and file name. This limits a directory to a thousand entries regardless of
# feed count or skew, and the id prevents collisions between polls in the same second.
POLL_PATH_TEMPLATE = "%d/%03d/feed_%08x_poll_%d_%s"
POLL_PATH_PATTERN = r"_poll_(-?\d+)_([^/]*)\z"

POLL_WATERMARK_KEY = "polls staged through"

# Polls every feed once and returns rows for the responses table, with poll ids starting after the
# given id.
FeedPoller = Callable[[int], DataFrame]


def create_live_poller(
    urls: DataFrame, options: FetchOptions = FetchOptions()
) -> FeedPoller:
    """Return a poller that requests each distinct, non-null `url`."""

    def poll(last_poll_id: int) -> DataFrame:
        polls = number_rows(
            urls.select("url").dropna().distinct(), ["url"], "poll_id", last_poll_id
        )
        return request_urls(polls, options=options)

    return poll


def stage_path() -> Column:
    """Return the stage path for a response, or null unless it has a non-empty JSON payload."""
    dir_parts = expr("poll_id div 1000000"), expr("pmod(poll_id div 1000, 1000)")
    name_parts = F.hash("url"), "poll_id", poll_file_name(col("polled_ts"))
    is_saved = poll_outcome(col("http_status"), col("body")) == SAVED
    return when(is_saved, format_string(POLL_PATH_TEMPLATE, *dir_parts, *name_parts))


def stage_responses(responses: DataFrame, stage_dir: str) -> int:
    """Write each response with a non-empty JSON payload to a file; return the new file count.

    Idempotent, because a poll always maps to the same path.
    """
    # Explode a zero- or one-element array to drop skipped responses; a filter would parse twice.
    filename = explode(array_compact(array(stage_path()))).alias("filename")
    return write_files(
        responses.select(filename, col("body").alias("content")), stage_dir
    )


def read_staged_responses(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read each staged response's poll id, file name, path, root type, array length and payload."""
    return read_stage(spark, stage_dir).select(
        regexp_extract("filename", POLL_PATH_PATTERN, 1)
        .try_cast("bigint")
        .alias("poll_id"),
        regexp_extract("filename", POLL_PATH_PATTERN, 2).alias("base_name"),
        col("filename").alias("path"),
        root_type(col("content")).alias("root_type"),
        array_length(col("content")).alias("elements"),
        col("content").alias("payload"),
    )


def poll_feeds(
    warehouse: Warehouse, feeds: FeedPoller, stage_dir: str, now: datetime | None = None
) -> int:
    """Poll each feed once; return the number of files added to the stage.

    Responses are committed to the responses table before any is staged. If the job crashes in
    between, the next call stages them along with its own. Each path is recorded in `poll_files`.
    """
    with warehouse.change(now) as txn:
        txn.append(API_RESPONSES, feeds(txn.base.last_serial(API_RESPONSES)))
    with warehouse.change(now) as txn:
        snapshot = txn.base
        unstaged = snapshot.read(
            API_RESPONSES, after=snapshot.counter(POLL_WATERMARK_KEY)
        )
        txn.counters[POLL_WATERMARK_KEY] = snapshot.last_serial(API_RESPONSES)
        txn.append(POLL_FILES, unstaged.withColumn("stage_path", stage_path()))
        return stage_responses(unstaged, stage_dir)
