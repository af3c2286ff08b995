"""Read and write the stage: a directory tree with one plain or gzipped JSON document per file.

Files are identified by their path relative to the stage, and any filename is allowed. Spark's file
sources skip names starting with `_` or `.`, fail on colons, and collect the full listing on the
driver, so the executors list and read the stage directly instead. Empty files are not loaded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, is_valid_utf8, when, zeroifnull

from feedweir.functions.documents import first_non_whitespace_char, is_json
from feedweir.functions.times import EPOCH, add_micros, timestamp_ntz_lit
from feedweir.operators.skew import repartition_small_input
from feedweir.scratch import materialize_as_parquet
from feedweir.session import configure_session, get_shuffle_partitions
from feedweir.sources import transfers
from feedweir.sources.files import Folder

# Load outcomes for staged files. Unreadable files are retried on every load.
LOADED = "loaded"
NOT_ARRAY = "not_array"
MALFORMED = "malformed"
UNREADABLE = "unreadable"

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 64 << 10
TASK_BYTES = 128 << 20


def write_files(files_df: DataFrame, folder: str, compress: bool = False) -> int:
    """Write each row's `content` to its `filename` in `folder` and return the new file count.

    With `compress`, content is gzipped and the filename gets a `.gz` suffix. Existing files are
    never overwritten. Temporary files go to a hidden sibling directory of `folder`.
    """
    target_dir = Folder(configure_session(files_df.sparkSession), folder)
    target_dir.create()
    write_partition = partial(
        transfers.put_all, folder=target_dir.path, compress=compress
    )
    counts_df = repartition_small_input(
        files_df.select("filename", "content")
    ).mapInArrow(write_partition, "new long")
    return counts_df.agg(F.sum("new")).first()[0] or 0


def list_stage(
    spark: SparkSession, stage_dir: str, with_empty: bool = False
) -> DataFrame:
    """Return a point-in-time listing of `filename`, `size_bytes` and `modified_ts`.

    No files are opened. Subdirectories are repartitioned across all tasks at the first two levels
    where the directory tree branches.
    """
    num_partitions = get_shuffle_partitions(spark)
    schema = "filename string, size_bytes long, micros long"
    list_partition = partial(transfers.list_all, folder=Folder(spark, stage_dir).path)
    root_exprs = (
        "'' AS filename",
        "bigint(NULL) AS size_bytes",
        "bigint(NULL) AS micros",
    )
    root_df = configure_session(spark).range(0, 1, 1, 1).selectExpr(*root_exprs)
    files_df = root_df.mapInArrow(partial(list_partition, to_the_end=False), schema)
    for is_last_pass in (False, True):
        repartitioned_df = files_df.repartition(num_partitions, "filename")
        files_df = repartitioned_df.mapInArrow(
            partial(list_partition, to_the_end=is_last_pass), schema
        )
    files_df = files_df if with_empty else files_df.where("size_bytes > 0")
    modified_ts = add_micros(timestamp_ntz_lit(EPOCH), col("micros")).alias(
        "modified_ts"
    )
    return materialize_as_parquet(
        files_df.select("filename", "size_bytes", modified_ts), "listing"
    )


def with_content(listing_df: DataFrame, stage_dir: str) -> DataFrame:
    """Read each listed file once and add its full `content`, or null if it is unreadable.

    Gzip files are decompressed regardless of extension; corrupt ones are returned as is. The
    listing is repartitioned based on total file size before reading to avoid shuffling content.
    """
    spark = listing_df.sparkSession
    file_count, total_bytes = listing_df.agg(
        count("*"), zeroifnull(F.sum("size_bytes"))
    ).first()
    min_partitions = min(file_count, spark.sparkContext.defaultParallelism)
    num_partitions = max(
        min_partitions,
        (total_bytes + file_count * FILE_OPEN_COST_BYTES) // TASK_BYTES + 1,
    )
    read_partition = partial(transfers.read_all, folder=Folder(spark, stage_dir).path)
    schema = f"{listing_df.schema.toDDL()}, content binary"
    files_df = listing_df.repartition(num_partitions, "filename").mapInArrow(
        read_partition, schema
    )
    return files_df.withColumn("content", col("content").cast("string"))


def read_stage(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Return one row per staged file with `filename`, `size_bytes`, `modified_ts` and `content`."""
    return with_content(list_stage(spark, stage_dir), stage_dir)


def with_load_outcome(files_df: DataFrame) -> DataFrame:
    """Add an `outcome` column: 'loaded' for a single JSON array, otherwise the rejection reason."""
    content = col("content")
    outcome = (
        when(content.isNull(), UNREADABLE)
        .when(~(is_valid_utf8(content) & is_json(content)), MALFORMED)
        .when(first_non_whitespace_char(content) == "[", LOADED)
        .otherwise(NOT_ARRAY)
    )
    return files_df.withColumn("outcome", outcome)
