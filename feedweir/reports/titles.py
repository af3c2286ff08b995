"""Post title reports: trending words and edit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, desc, explode_outer, expr

from feedweir.functions.text import words
from feedweir.functions.times import week_of
from feedweir.operators.history import get_all_post_versions
from feedweir.operators.ordering import SkewAwareWindow, get_top_n_per_key
from feedweir.operators.skew import repartition_small_input


def tokenize_titles(posts: DataFrame) -> DataFrame:
    """Return the week and distinct title words for each post with a title and a timestamp."""
    titled_posts = repartition_small_input(
        posts.select("post_title", "process_ts").dropna()
    )
    return titled_posts.select(
        week_of("process_ts").alias("week_start"),
        array_distinct(words(col("post_title"))).alias("words"),
    )


def find_trending_words(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's `top_n` words by week-over-week increase in post count."""
    # An inner explode would make Spark tokenize each title a second time to filter empty arrays.
    tokens = (
        tokenize_titles(posts)
        .select("week_start", explode_outer("words").alias("word"))
        .dropna()
    )
    weekly_counts = tokens.groupBy("word", "week_start").agg(count("*").alias("posts"))
    previous_week_sql = """sum(posts) OVER (
        PARTITION BY word ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"""
    gain = expr(f"posts - coalesce({previous_week_sql}, 0)")
    trending_words = weekly_counts.withColumn("gain", gain).where("gain > 0")
    top_words = get_top_n_per_key(
        trending_words, ["week_start"], [desc("gain"), "word"], top_n, "trend_rank"
    )
    return top_words.select("week_start", "trend_rank", "word", "posts", "gain")


def find_title_edits(versions: DataFrame, posts: DataFrame) -> DataFrame:
    """Return every title change in each post row's retained history, numbered from 1.

    Historical versions with the same timestamp as the current version are ignored.
    """
    all_versions = get_all_post_versions(versions, posts)
    return (
        SkewAwareWindow.of(
            all_versions,
            ["sl_no"],
            ["process_ts"],
            drop_ties=_prefer_current,
            sized_by=versions,
        )
        .with_stretches(["post_title"])
        .rows()
        .where("previous IS NOT NULL AND NOT previous.post_title <=> post_title")
        .selectExpr(
            "sl_no",
            "stretch_no - 1 AS edit_no",
            "post_id",
            "user_id",
            "process_ts AS edited_ts",
            "previous.post_title AS old_title",
            "post_title AS new_title",
        )
    )


def _prefer_current(states: DataFrame) -> DataFrame:
    """Drop historical versions that share the current one's timestamp, unless `sl_no` is null."""
    has_current = F.max("is_current").over(Window.partitionBy("sl_no", "process_ts"))
    return (
        states.withColumn("has_current", has_current)
        .where("is_current OR NOT has_current OR sl_no IS NULL")
        .drop("has_current")
    )
