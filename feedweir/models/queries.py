"""Named queries for the models. Each takes a SparkSession and a directory of tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedweir.clock import resolve_query_time
from feedweir.models import durations, lapse, segments, topics, volume
from feedweir.schemas import POSTS, RUN_LOG
from feedweir.sources.tables import read_table

# Lookback window for the forecast: the training period followed by the forecast horizon.
FORECAST_PERIOD = timedelta(days=120)


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each successful run's duration from its workload and flag abnormally slow runs."""
    return durations.flag_slow_runs(read_table(spark, data_dir, RUN_LOG))


def post_volume_forecast(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Backtest the hourly post volume forecast against actual counts for the last two weeks."""
    end = resolve_query_time(now).replace(minute=0, second=0, microsecond=0)
    posts = read_table(spark, data_dir, POSTS)
    return volume.forecast_volume(posts, end - FORECAST_PERIOD, end - volume.HORIZON)


def user_lapse_scores(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return each user's churn probability as of four weeks ago, with the observed outcome."""
    cutoff = resolve_query_time(now) - timedelta(days=lapse.PERIOD_DAYS)
    return lapse.lapse_scores(read_table(spark, data_dir, POSTS), cutoff)


def user_activity_segments(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Group users into five segments by post volume, regularity and recency."""
    return segments.activity_segments(
        read_table(spark, data_dir, POSTS), resolve_query_time(now)
    )


def title_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the titles and return each topic's words and weekly share of posts."""
    return topics.title_topics(read_table(spark, data_dir, POSTS))
