"""Identify staged files that are safe to purge because they are in the raw table and synced.

The library never deletes input files. Remove the verified files with your own storage tooling.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, unhex, when

from feedweir.functions.documents import is_json
from feedweir.functions.exact_json import value_digest, map_valid_json
from feedweir.operators.pruning import filter_by_ids
from feedweir.operators.skew import salted_join
from feedweir.schemas import DONE, RAW_DOCUMENTS
from feedweir.scratch import materialize_as_parquet
from feedweir.sources.snapshot import Snapshot
from feedweir.sources.stage import list_stage, with_content

NOT_LOADED = "not_loaded"
PENDING = "pending"
DIFFERS = "differs"
VERIFIED = "verified"


def verify_staged_files(snapshot: Snapshot, stage_dir: str) -> DataFrame:
    """Return the stage listing with each file's `outcome`, the first of these that applies.

    not_loaded: no raw document has this filename.
    pending: no raw document with this filename is synced.
    differs: no synced document with this filename has the same JSON value. Whitespace, escapes and
        key order are ignored, and numbers are compared by exact value.
    verified: the file is safe to delete.
    """
    listing = list_stage(snapshot.spark, stage_dir)
    states = snapshot.read(RAW_DOCUMENTS).select("id", "filename", "sync_ind")
    documents = materialize_as_parquet(
        salted_join(states, listing, ["filename"]), "staged-documents"
    )
    unverified = documents.where(col("sync_ind") == DONE)
    verified = listing.select("filename").limit(0)
    # Documents are stored verbatim, so the content hash verifies nearly all without an exact parse.
    for hash_fn in (_content_hash, _json_value_hash):
        matched = _find_matching_files(snapshot, stage_dir, unverified, hash_fn)
        unverified = salted_join(unverified, matched, ["filename"], "left_anti")
        verified = verified.union(matched)

    sync_status = documents.groupBy("filename").agg(
        F.max(col("sync_ind") == DONE).alias("synced")
    )
    file_status = listing.join(sync_status, "filename", "left")
    file_status = file_status.join(
        verified.withColumn("equal", lit(True)), "filename", "left"
    )
    outcome = when(col("equal"), VERIFIED).when(col("synced"), DIFFERS)
    outcome = outcome.when(~col("synced"), PENDING).otherwise(NOT_LOADED)
    return file_status.select(*listing.columns, outcome.alias("outcome"))


def _content_hash(text: Column) -> Column:
    return when(is_json(text), unhex(sha2(text, 256)))


def _json_value_hash(text: Column) -> Column:
    return map_valid_json(value_digest, pa.binary(), text)


def _find_matching_files(
    snapshot: Snapshot,
    stage_dir: str,
    documents: DataFrame,
    hash_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return names of files whose hash matches one of their `documents`. No content is shuffled."""
    files = with_content(
        documents.select("filename", "size_bytes").distinct(), stage_dir
    )
    payloads = filter_by_ids(
        snapshot.as_written(RAW_DOCUMENTS), documents, documents.count()
    )
    staged_hashes = files.select("filename", hash_fn(col("content")), lit(0))
    raw_hashes = payloads.select("filename", hash_fn(col("json_file")), lit(1))
    all_hashes = staged_hashes.union(raw_hashes).toDF("filename", "digest", "raw")
    grouped = (
        materialize_as_parquet(all_hashes, "digests")
        .dropna()
        .groupBy("filename", "digest")
    )
    matched = grouped.agg((F.min("raw") < F.max("raw")).alias("equal")).where("equal")
    return materialize_as_parquet(matched.select("filename").distinct(), "equal-files")
