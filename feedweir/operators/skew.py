"""Detect hot keys and mitigate join skew with salting.

Aggregations don't need this, as partial aggregation reduces a hot key before the shuffle. Joins and
windows send all rows of a key to one task. AQE splits a skewed join only if both sides come
directly from a shuffle, which excludes the most common case here: joining rows to their aggregate.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedweir.session import get_shuffle_partitions

# A key is hot if its row count exceeds this threshold. The session config overrides the default.
HOT_KEY_SETTING = "spark.feedweir.hotKeyRows"
HOT_KEY_ROWS = 100_000

# Expected sample count for a key at the threshold, which estimates its size to within about 10%.
SAMPLES_PER_HOT_KEY = 100

# Keys with more rows than this on the smaller side of a join are checked for output fan-out.
FEW_REPEATS = 8

# Assumed row size, used to skip hot key detection for inputs too small to contain one.
ESTIMATED_ROW_BYTES = 64

# Maximum number of narrow, fixed-width rows to broadcast: about 100 MB as a hash table.
BROADCAST_ROWS = 2_000_000

# With less input per core than this, a scan has too few row groups to keep all cores busy.
SPLIT_BYTES = 8 << 20

# Minimum input size that justifies the overhead of a task.
MIN_TASK_BYTES = 512 << 10


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, as shown by `explain("cost")`."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def build_hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate that matches the hot keys of `rows`, or return None if there are none.

    Key counts are estimated from a sample. The number of hot keys is capped at the shuffle
    partition count, as no further key can exceed one partition's share. The predicate only selects
    an execution strategy, so a misclassified key affects performance but never results.
    """
    spark = rows.sparkSession
    threshold = _get_hot_key_threshold(spark)
    if estimate_size_bytes(rows) < threshold * ESTIMATED_ROW_BYTES:
        return None
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / threshold)
    key_hash = _key_hash(rows, keys)
    top_keys = (
        rows.select(key_hash.alias("digest"))
        .sample(fraction, seed=0)
        .groupBy("digest")
        .count()
        .where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .take(get_shuffle_partitions(spark))
    )
    return key_hash.isin([row.digest for row in top_keys]) if top_keys else None


def build_fanout_key_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Like `build_hot_key_filter`, but for keys that become hot only through join fan-out."""
    spark = left.sparkSession
    key_hash = _key_hash(left, keys)
    counts = right.dropna(subset=list(keys)).groupBy(key_hash).count()
    top_keys = counts.where(col("count") > FEW_REPEATS).orderBy(desc("count"))
    if not (right_counts := dict(top_keys.take(get_shuffle_partitions(spark)))):
        return None
    left_counts = (
        left.where(key_hash.isin(*right_counts)).groupBy(key_hash).count().collect()
    )
    threshold = _get_hot_key_threshold(spark)
    # A key with fewer rows than salt buckets can't be distributed across them.
    hot_hashes = [
        key
        for key, n in left_counts
        if n > _get_num_salts(spark) and n * right_counts[key] > threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


def _get_num_salts(spark: SparkSession) -> int:
    return 4 * get_shuffle_partitions(spark)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])


def anti_join(
    rows: DataFrame, distinct_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the aggregated `rows` whose key is not in `distinct_keys`.

    Spark may push a native anti join below the aggregation, where a hot key still has all its
    rows. This uses a left outer join instead, which is not pushed down.
    """
    flagged_keys = distinct_keys.select(*keys, lit(True).alias("_matched"))
    return (
        rows.join(flagged_keys, list(keys), "left")
        .where("_matched IS NULL")
        .select(*rows.columns)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
    few_repeats: bool = False,
) -> DataFrame:
    """Run an inner, left or left_anti equi-join, salting the hot keys of `left` across all tasks.

    Rows of `right` with a hot key are replicated for each salt. The salt is a hash of the whole
    row, so partitioning is deterministic across task retries; `left` should therefore have a
    column that distinguishes its rows. If `left` comes from a shuffle, pass the pre-shuffle input
    as `sized_by` so that hot key detection doesn't also run that shuffle. Set `few_repeats` if
    `right` may have any number of rows per key.
    """
    if how not in ("inner", "left", "left_anti"):
        raise ValueError(f"a {how} join can't be salted")
    # Make the name longer than any existing column name to avoid collisions.
    salt_column = "salt_".ljust(max(map(len, left.columns + right.columns)) + 1, "_")
    is_hot_key = build_hot_key_filter(left if sized_by is None else sized_by, keys)
    is_fanout_key = build_fanout_key_filter(left, right, keys) if few_repeats else None
    if is_fanout_key is not None:
        is_hot_key = is_fanout_key if is_hot_key is None else is_hot_key | is_fanout_key
    if is_hot_key is not None:
        num_salts = when(is_hot_key, _get_num_salts(left.sparkSession)).otherwise(1)
        left = left.withColumn(salt_column, pmod(_row_hash(left), num_salts))
        right = right.withColumn(salt_column, explode(sequence(lit(0), num_salts - 1)))
        keys = [*keys, salt_column]
    if is_fanout_key is not None:
        # The input is small relative to the output, so AQE would otherwise coalesce its partitions.
        left = left.repartition(get_shuffle_partitions(left.sparkSession), *keys)
    joined = (
        anti_join(left, right, keys)
        if how == "left_anti"
        else left.join(right, list(keys), how)
    )
    return joined.drop(salt_column)


def _row_hash(rows: DataFrame) -> Column:
    """Hash all columns except those containing map or variant types, which Spark can't hash."""
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    return F.hash(
        *["`{}`".format(name.replace("`", "``")) for name in hashable_columns]
    )


def fits_broadcast(row_count: int | None) -> bool:
    """Return True if the count of fixed-width rows is known and within the broadcast limit."""
    return row_count is not None and row_count <= BROADCAST_ROWS


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input too small for Spark to split, to parallelize expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * SPLIT_BYTES
        else rows
    )
