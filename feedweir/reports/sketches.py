"""Estimates from fixed-size sketches, for when exact distinct counts or sorts are too expensive."""

from __future__ import annotations

from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from feedweir.functions.times import timestamp_ntz_lit, seconds_between, week_of
from feedweir.reports.view import build_user_posts_without_titles

# 2^13 HyperLogLog registers: a standard error of about 1.2%, in at most 8 KB.
HLL_LG_CONFIG_K = 13

# Each map task builds a frequent-items sketch. These are merged in this many groups, then globally.
MERGE_GROUPS = 512

# Post age quantiles and their accuracy (the inverse of the maximum relative rank error).
AGE_QUANTILES = {"p50_age": 0.5, "p90_age": 0.9, "p99_age": 0.99}
QUANTILE_ACCURACY = 2000


def build_audience_sketches(staged_posts: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of user and post IDs per city and week.

    Sketches from later batches can be appended; `roll_up_audience_sketches` merges them.
    """
    return (
        staged_posts.where("user_city IS NOT NULL")
        .groupBy("user_city", week_of("delivered_ts").alias("week_start"))
        .agg(
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
            hll_sketch_agg("post_id", HLL_LG_CONFIG_K).alias("posts"),
        )
    )


def roll_up_audience_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and posts per city and week, per city, per week and overall.

    A null grouping column marks a total across all of its values.
    """
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("users", "posts")
    ]
    grouping_sets = [("user_city", "week_start"), ("user_city",), ("week_start",)]
    subtotals = sketches.groupingSets(grouping_sets, "user_city", "week_start").agg(
        *estimates
    )
    # Compute the grand total separately, because a grouping set would omit it on empty input.
    return subtotals.unionByName(sketches.agg(*estimates), allowMissingColumns=True)


def estimate_heavy_posters(
    staged_posts: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all users with at least `min_share` of the rows, none below half of that.

    Runs in one pass without shuffling input rows. The error is less than a tenth of `min_share`.
    """
    max_items_tracked = ceil(40 / min_share)
    top_k = ceil(2 / min_share)
    partial_sketches = (
        staged_posts.where("user_id IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {max_items_tracked}) AS summary"),
            count("*").alias("total_rows"),
        )
    )
    # Group by a constant so empty input returns no rows; a global merge would fail on it.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {max_items_tracked}) AS summary"),
        F.sum("total_rows").alias("total_rows"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(summary, {top_k}))", "total_rows"
        )
        .where(col("count") >= col("total_rows") * (0.75 * min_share))
        .selectExpr("item AS user_id", "count AS approx_rows", "total_rows")
    )


def estimate_post_age_by_city(
    users: DataFrame, posts: DataFrame, now: datetime
) -> DataFrame:
    """Estimate post age quantiles per city, in seconds since each post was last delivered."""
    age_seconds = seconds_between(col("process_ts"), timestamp_ntz_lit(now))
    quantiles = percentile_approx(
        age_seconds, list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        build_user_posts_without_titles(users.where("user_city IS NOT NULL"), posts)
        .groupBy("user_city")
        .agg(count("*").alias("view_rows"), quantiles.alias("ages"))
        .selectExpr(
            "user_city",
            "view_rows",
            *[f"ages[{index}] AS {name}" for index, name in enumerate(AGE_QUANTILES)],
        )
    )
