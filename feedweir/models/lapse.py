"""Churn prediction: score how likely each user is to stop posting.

The model is trained on the period before the cutoff, with features from earlier activity and labels
from whether the user posted in that period. No data at or after the cutoff can leak into a score.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expr, lit

from feedweir.functions.times import DAY, EPOCH, shift_timestamp, to_interval_index
from feedweir.reports.view import filter_dated_posts
from feedweir.scratch import materialize

PERIOD_DAYS = 28

# SQL aggregates over a user's active days, where `ago` is the number of days before the cutoff.
FEATURES = {
    "idle_days": "min(ago) - 1",
    "tenure_days": "max(ago)",
    "active_days": "count(*)",
    "active_days_7": "count_if(ago <= 7)",
    "active_days_28": "count_if(ago <= 28)",
    "post_rows": "sum(post_rows)",
}


def _build_features(user_days: DataFrame, cutoff_day: int) -> DataFrame:
    """Compute log-scaled features from each user's activity before `cutoff_day`."""
    history = user_days.where(col("day") < cutoff_day).withColumn(
        "ago", cutoff_day - col("day")
    )
    return history.groupBy("user_id").agg(
        *[expr(f"log1p({agg_expr}) AS {name}") for name, agg_expr in FEATURES.items()]
    )


def _build_labelled_examples(user_days: DataFrame, cutoff_day: int) -> DataFrame:
    """Add a `lapsed` label to `_build_features`: true if the user has no rows from `cutoff_day` on."""
    labels = user_days.groupBy("user_id").agg(
        (F.max("day") < cutoff_day).alias("lapsed")
    )
    return _build_features(user_days, cutoff_day).join(labels, "user_id")


def _prior_examples(spark: SparkSession, period_days: int) -> DataFrame:
    """Build two synthetic examples: a lapsed user with one old post and a retained daily poster.

    They ensure both classes are present in small datasets and have negligible effect on large ones.
    """
    retained_user = spark.range(-period_days, 1, 1, 1).selectExpr(
        "0 AS user_id", "id AS day"
    )
    lapsed_user = spark.range(0, 1, 1, 1).selectExpr(
        "1 AS user_id", f"{-2 * period_days} AS day"
    )
    return _build_labelled_examples(
        retained_user.union(lapsed_user).withColumn("post_rows", lit(1)).coalesce(1), 0
    )


def _fit_log_odds(examples: DataFrame, period_days: int) -> Column:
    """Fit a logistic regression and return its log-odds as an expression over the feature columns."""
    features = array_to_vector(array(*FEATURES)).alias("features")
    examples = examples.unionByName(_prior_examples(examples.sparkSession, period_days))
    training = materialize(examples.select(features, expr("double(lapsed) AS label")))
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3).fit(
        training
    )
    effects = [
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    ]
    return sum(effects, lit(model.intercept))


def lapse_scores(
    posts: DataFrame, cutoff: datetime, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Predict the probability that each user active before `cutoff` won't post in the next period.

    `lapsed` is the observed outcome: true if the user has no posts at or after the cutoff.
    """
    day = to_interval_index(
        shift_timestamp(col("process_ts"), EPOCH - cutoff), DAY
    ).alias("day")
    user_days = materialize(
        filter_dated_posts(posts)
        .groupBy("user_id", day)
        .agg(count("*").alias("post_rows"))
    )
    log_odds = _fit_log_odds(
        _build_labelled_examples(user_days.where("day < 0"), -period_days), period_days
    )
    score = 1 / (1 + exp(-log_odds))
    return _build_labelled_examples(user_days, 0).select(
        "user_id", "lapsed", score.alias("lapse_score")
    )
