"""SparkSession helpers and the configuration the library requires in every session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults for sessions created by the library. They don't affect results.
DEFAULT_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A sync run generates more classes than the default cache holds, forcing recompiles every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Text processing uses many times its input size in memory, so Spark's 64 MB default is too large.
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def get_session(
    app_name: str = "feedweir", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `settings` or spark-submit."""
    options = {**DEFAULT_SESSION_SETTINGS, **(settings or {})}
    return configure_session(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the readers require, without overriding user-configured values.

    * Allow duplicate keys in JSON objects, keeping the last value. By default Spark treats the
      whole document as malformed.
    * Limit file listing to two tasks per core. By default Spark launches one task per path, which
      takes ten times longer than the read itself for tables made of small directories.
    * Limit the Arrow batch size so Python worker memory doesn't grow with partition size.
    """
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    limit_arrow_batch_size(spark)
    return spark


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `ARROW_BATCH_BYTES` unless a size is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_SETTING, str(ARROW_BATCH_BYTES))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Each action can use cores the others leave idle. If one fails, its exception is raised only
    after the remaining actions finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
