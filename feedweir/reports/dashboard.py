"""Dashboard panels: headline KPIs, user filter, time histogram, users by city and recent posts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    row_number,
    struct,
)

from feedweir.functions.times import add_micros, micros_between, integer_divide
from feedweir.operators.ordering import number_rows, rank_rows
from feedweir.operators.skew import salted_join
from feedweir.operators.users import get_distinct_user_ids
from feedweir.reports.view import (
    filter_dated_posts,
    filter_by_user,
    join_profiles,
    build_user_posts,
    join_authors,
)

NUM_BINS = 10
PAGE_SIZE = 100
DISPLAY_COLUMNS = ["post_id", "post_title", "user_name", "user_city", "process_ts"]


def headline_kpis(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row with exact counts of the users, posts and cities in the view."""
    post_counts = (
        filter_dated_posts(posts)
        .groupBy("user_id")
        .agg(count("post_id").alias("posts"))
    )
    return join_profiles(post_counts, users, "user_city").selectExpr(
        "count(DISTINCT user_id) AS total_users",
        "coalesce(sum(posts * copies), 0) AS total_posts",
        "count(DISTINCT user_city) AS active_cities",
    )


def users_by_city(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the users with posts in each city, sorted by city."""
    users_with_city = users.where("user_city IS NOT NULL")
    active_users = join_profiles(
        get_distinct_user_ids(filter_dated_posts(posts)), users_with_city, "user_city"
    )
    return (
        active_users.groupBy("user_city")
        .agg(count("*").alias("users"))
        .orderBy("user_city")
    )


def user_options(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the names for the user filter, sorted by code point and numbered from 1."""
    active_users = join_profiles(
        get_distinct_user_ids(filter_dated_posts(posts)), users, "user_name"
    )
    user_names = active_users.select("user_name").dropna().distinct()
    return number_rows(user_names, ["user_name"], "list_position")


def get_most_active_user_name(users: DataFrame, posts: DataFrame) -> str | None:
    """Return the name with the most view rows (ties broken by name), or None if no names exist."""
    post_counts = filter_dated_posts(posts).groupBy("user_id").count()
    top_row = (
        join_profiles(post_counts, users.where("user_name IS NOT NULL"), "user_name")
        .groupBy("user_name")
        .agg(expr("sum(count * copies) AS view_rows"))
        .orderBy(desc("view_rows"), "user_name")
        .first()
    )
    return None if top_row is None else top_row.user_name


def _get_user_time_spans(dated_posts: DataFrame) -> DataFrame:
    return dated_posts.groupBy("user_id").agg(
        F.min("process_ts").alias("lo"), F.max("process_ts").alias("hi")
    )


def _merge_time_spans() -> Column:
    """Aggregate user time spans into a struct of start timestamp and width in microseconds."""
    min_ts = F.min("lo")
    return struct(
        min_ts.alias("lo"), micros_between(min_ts, F.max("hi")).alias("width")
    ).alias("span")


def _with_time_bin(df: DataFrame, bins: int) -> DataFrame:
    """Add each row's `bin` index within its `span`. Integer arithmetic keeps bin edges exact."""
    offset_micros = micros_between(col("span.lo"), col("process_ts"))
    bin_index = integer_divide(offset_micros * bins, expr("greatest(span.width, 1)"))
    return df.withColumn("bin", least(bin_index, lit(bins - 1)).cast("int"))


def _bin_start(bins: int) -> Column:
    return add_micros(col("span.lo"), expr(f"bin * span.width div {bins}")).alias(
        "bin_start"
    )


def posts_over_time(
    users: DataFrame, posts: DataFrame, bins: int = NUM_BINS
) -> DataFrame:
    """Count view rows per user name in equal-width bins across the view's time range."""
    dated_posts = filter_dated_posts(posts)
    time_span = (
        _get_user_time_spans(dated_posts)
        .join(get_distinct_user_ids(users), "user_id")
        .agg(_merge_time_spans())
    )
    binned_posts = _with_time_bin(
        dated_posts.withColumn("span", time_span.scalar()), bins
    )
    bin_counts = binned_posts.groupBy("user_id", "bin", _bin_start(bins)).count()
    return (
        join_profiles(bin_counts, users, "user_name")
        .groupBy("bin", "bin_start", "user_name")
        .agg(expr("sum(count * copies) AS posts"))
    )


def user_histograms(
    users: DataFrame, posts: DataFrame, bins: int = NUM_BINS
) -> DataFrame:
    """Compute `posts_over_time` for all user names at once, each over its own time range."""
    dated_posts = filter_dated_posts(posts).drop("post_title")
    user_spans = join_profiles(
        _get_user_time_spans(dated_posts),
        users.where("user_name IS NOT NULL"),
        "user_name",
    )
    name_spans = user_spans.groupBy("user_name").agg(_merge_time_spans())
    span_lookup = salted_join(
        user_spans.drop("lo", "hi"), name_spans, ["user_name"], sized_by=users
    )
    return (
        _with_time_bin(salted_join(dated_posts, span_lookup, ["user_id"]), bins)
        .groupBy("user_name", "bin", _bin_start(bins))
        .agg(F.sum("copies").alias("posts"))
    )


def recent_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Rank all view rows, newest first. Rows with equal timestamps share a `recency_rank`.

    The view is built and sorted once. Secondary sort keys spread large groups of ties across tasks.
    """
    user_posts = build_user_posts(users, posts).select(*DISPLAY_COLUMNS)
    sort_order = [desc("process_ts"), "post_id", "post_title"]
    ranked_posts = rank_rows(user_posts, sort_order, "process_ts", "recency_rank")
    return ranked_posts.select("recency_rank", *DISPLAY_COLUMNS)


def get_first_page(
    users: DataFrame, posts: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest `page_size` view rows, numbered from 1. The other columns break ties.

    If `page_size` users have posted since a cutoff timestamp, no older post can be on the page,
    so older posts are filtered out before the join.
    """
    dated_posts = filter_dated_posts(posts)
    cutoff = (
        _get_user_time_spans(dated_posts)
        .join(get_distinct_user_ids(users), "user_id")
        .orderBy(desc("hi"))
        .limit(page_size)
        .selectExpr(f"if(count(*) = {page_size}, min(hi), min(lo))")
    )
    sort_order = [
        desc("process_ts"),
        *[asc_nulls_last(name) for name in DISPLAY_COLUMNS[:-1]],
    ]
    candidates = join_authors(
        users, dated_posts.where(col("process_ts") >= cutoff.scalar())
    )
    position = (
        row_number()
        .over(Window.orderBy(*sort_order))
        .cast("long")
        .alias("list_position")
    )
    return (
        candidates.orderBy(*sort_order)
        .limit(page_size)
        .select(position, *DISPLAY_COLUMNS)
    )


def build_panels(
    users: DataFrame, posts: DataFrame, user_name: str | None = None
) -> dict[str, DataFrame]:
    """Build all panels, keyed by name. Headline KPIs and filter options ignore the user filter."""
    filtered_tables = filter_by_user(users, posts, user_name)
    return {
        "headline_kpis": headline_kpis(users, posts),
        "user_options": user_options(users, posts),
        "posts_over_time": posts_over_time(*filtered_tables),
        "users_by_city": users_by_city(*filtered_tables),
        "recent_posts": recent_posts(*filtered_tables),
    }


def compute_panel_totals(panels: dict[str, DataFrame]) -> DataFrame:
    """Summarize the output of `build_panels` as one DataFrame of (panel, label, total)."""
    kpis = panels["headline_kpis"]
    histogram = panels["posts_over_time"]
    totals_by_panel = {
        "kpi": kpis.unpivot([], kpis.columns, "label", "total"),
        "filter": histogram.groupBy("user_name").sum("posts"),
        "city": panels["users_by_city"],
        "time": histogram.groupBy(col("bin").cast("string")).sum("posts"),
    }
    labelled_totals = [
        df.select(lit(panel), "*") for panel, df in totals_by_panel.items()
    ]
    return reduce(DataFrame.union, labelled_totals).toDF("panel", "label", "total")
