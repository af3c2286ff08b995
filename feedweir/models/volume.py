"""Hourly post volume forecast: a linear trend with multiplicative daily and weekly seasonality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from feedweir.functions.times import (
    EPOCH,
    HOUR,
    timestamp_ntz_lit,
    to_interval_index,
    from_interval_index,
)

HORIZON = timedelta(weeks=2)

# Hour of day and day of week, derived from the number of hours since the epoch.
SEASONALITY_EXPRS = ("pmod(hour, 24)", "pmod(floor(hour / 24), 7)")


def count_hourly_posts(posts: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Count posts per `hour` (since the epoch) in [`start`, `end`), filling gaps with zero."""
    process_ts = col("process_ts")
    counts = (
        posts.where(
            (process_ts >= timestamp_ntz_lit(start))
            & (process_ts < timestamp_ntz_lit(end))
        )
        .groupBy(to_interval_index(process_ts, HOUR).alias("hour"))
        .agg(count("*").alias("actual_posts"))
    )
    hours = posts.sparkSession.range(
        (start - EPOCH) // HOUR, (end - EPOCH) // HOUR, 1, 1
    )
    return hours.toDF("hour").join(counts, "hour", "left").fillna(0)


def forecast_volume(
    posts: DataFrame,
    train_start: datetime,
    cutoff: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Train on the hours before `cutoff` and return forecast and actual counts over `horizon`.

    Posts are scanned once for the hourly counts, so the windows process one row per hour. Each
    seasonal factor scales the forecast to match the observed total for its training hours.
    """
    hourly_counts = count_hourly_posts(posts, train_start, cutoff + horizon).withColumn(
        "observed", when(col("hour") < (cutoff - EPOCH) // HOUR, col("actual_posts"))
    )
    trend = "regr_intercept(observed, hour) OVER () + hour * regr_slope(observed, hour) OVER ()"
    fitted = hourly_counts.withColumn(
        "forecast_posts", expr(f"greatest(coalesce({trend}, avg(observed) OVER ()), 0)")
    )
    for season_expr in SEASONALITY_EXPRS:
        observed_total = f"sum(observed) OVER (PARTITION BY {season_expr})"
        fitted_total = (
            f"sum(nvl2(observed, forecast_posts, 0)) OVER (PARTITION BY {season_expr})"
        )
        seasonal_factor = expr(
            f"coalesce(try_divide({observed_total}, {fitted_total}), 1)"
        )
        fitted = fitted.withColumn(
            "forecast_posts", col("forecast_posts") * seasonal_factor
        )
    return fitted.where("observed IS NULL").select(
        from_interval_index(col("hour"), HOUR).alias("hour_start"),
        "actual_posts",
        "forecast_posts",
    )
