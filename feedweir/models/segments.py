"""User segmentation by posting volume, frequency and recency."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
)

from feedweir.functions.times import day_of
from feedweir.reports.view import filter_dated_posts
from feedweir.scratch import materialize

METRIC_COLUMNS = ["post_rows", "active_days", "idle_days"]


def compute_user_metrics(posts: DataFrame, now: datetime) -> DataFrame:
    daily_counts = (
        filter_dated_posts(posts)
        .groupBy("user_id", day_of("process_ts").alias("day"))
        .count()
    )
    idle_days = greatest(datediff(lit(now.date()), F.max("day")), lit(0))
    return daily_counts.groupBy("user_id").agg(
        F.sum("count").alias("post_rows"),
        count("*").alias("active_days"),
        idle_days.cast("long").alias("idle_days"),
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow(log1p({name}) - {coord!r}D, 2)"
            for name, coord in zip(METRIC_COLUMNS, centroid)
        )
        for centroid in centroids
    ]
    distances = expr(f"array({', '.join(distance_exprs)})")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def activity_segments(
    posts: DataFrame, now: datetime, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's metrics and k-means `segment`, numbered by ascending post volume.

    The features are the log-transformed metrics. Many users share a feature vector, so the model
    is trained on the distinct vectors, weighted by user count.
    """
    user_metrics = materialize(compute_user_metrics(posts, now))
    if user_metrics.isEmpty():
        return user_metrics.withColumn("segment", lit(0))
    features = array_to_vector(array(*[log1p(name) for name in METRIC_COLUMNS]))
    training_data = materialize(
        user_metrics.groupBy(*METRIC_COLUMNS)
        .count()
        .select(features.alias("features"), "count")
    )
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=100, tol=5e-3, seed=seed
    ).fit(training_data)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return user_metrics.withColumn("segment", _nearest_centroid(centroids))
