"""Test models and sketches against exact results, held-out data and synthetic patterns."""

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, translate

from feedweir.functions.times import timestamp_ntz_lit
from feedweir.models import durations, lapse, queries, topics, volume
from feedweir.operators.sql import NOW_SQL, USER_POSTS_CTE
from feedweir.reports import sketches
from feedweir.reports.queries import approx_audience_rollup, approx_post_age_by_city
from feedweir.reports.titles import tokenize_titles
from feedweir.schemas import POSTS, RUN_LOG, STAGED_POSTS
from feedweir.sources.tables import read_table
from tests.comparison import to_row_multiset, run_sql
from tests.helpers import NOW, T0, collect_multiset, create_df, collect_tuples


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_matches_least_squares(result_df):
    runs = result_df.toPandas()
    features = np.c_[np.ones(len(runs)), runs.rows_processed, runs.post_ids]
    fitted = features @ np.linalg.lstsq(features, runs.duration_seconds, rcond=None)[0]
    residuals = runs.duration_seconds - fitted
    assert len(runs) and np.allclose(
        runs.expected_seconds, fitted, rtol=1e-9, atol=1e-9
    )
    assert list(runs.is_slow) == list(
        residuals > 3 * np.sqrt(np.mean(residuals**2)) + 1e-9
    )


def test_duration_model_matches_least_squares(spark, data_dir):
    assert_matches_least_squares(queries.run_duration_model(spark, data_dir))


@pytest.mark.parametrize(
    "runs",
    [
        pytest.param(
            [(n, 3 * n, n + n % 3 + 99 * (n == 7)) for n in range(30)], id="collinear"
        ),
        pytest.param([(4, 2, n) for n in range(5)], id="constant work"),
        pytest.param(
            [(n, n % 7, 0.1 * n + 0.3 * (n % 7)) for n in range(99)], id="perfect fit"
        ),
        pytest.param([(1, 0, 5)], id="one run"),
    ],
)
def test_duration_model_handles_degenerate_inputs(spark, runs):
    log_rows = [
        (
            log_id,
            "sync",
            T0,
            document_count,
            "SUCCESS",
            None,
            [None] * id_count,
            float(seconds),
        )
        for log_id, (document_count, id_count, seconds) in enumerate(runs)
    ]
    assert_matches_least_squares(
        durations.flag_slow_runs(create_df(spark, RUN_LOG, log_rows))
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    posts_df = read_table(spark, sample_dir, POSTS)
    start = datetime(2026, 1, 1)
    cutoff = datetime(2026, 4, 17)
    train_df = posts_df.where(col("process_ts") < timestamp_ntz_lit(cutoff))
    forecast = (
        queries.post_volume_forecast(spark, sample_dir).orderBy("hour_start").toPandas()
    )
    assert list(forecast.hour_start) == [
        cutoff + timedelta(hours=n) for n in range(336)
    ]
    assert (
        forecast.actual_posts.sum()
        == posts_df.where(col("process_ts") >= timestamp_ntz_lit(cutoff)).count()
    )

    hourly_mean = train_df.count() / ((cutoff - start) / timedelta(hours=1))
    squared_error = ((forecast.actual_posts - forecast.forecast_posts) ** 2).sum()
    assert squared_error <= 0.7 * ((forecast.actual_posts - hourly_mean) ** 2).sum()
    train_only_forecast = (
        volume.forecast_volume(train_df, start, cutoff).orderBy("hour_start").toPandas()
    )
    assert list(train_only_forecast.forecast_posts) == list(forecast.forecast_posts)


def test_forecast_is_non_negative_for_declining_volume(spark):
    timestamps = [T0 + timedelta(hours=n // 9) for n in range(99)]
    posts_df = create_df(
        spark, POSTS, [(n, n, None, None, ts) for n, ts in enumerate(timestamps)]
    )
    forecast = (
        volume.forecast_volume(posts_df, T0, T0 + timedelta(days=3))
        .toPandas()
        .forecast_posts
    )
    assert np.isfinite(forecast).all() and (forecast >= 0).all()


def test_lapse_scores_meet_holdout_auc_without_data_leakage(spark, sample_dir):
    cutoff = datetime(2026, 4, 3)
    scores = queries.user_lapse_scores(spark, sample_dir).orderBy("user_id").toPandas()
    lapsed, retained = (
        scores.lapse_score[scores.lapsed == label].to_numpy() for label in (True, False)
    )
    assert np.mean(np.sign(lapsed[:, None] - retained) + 1) / 2 >= 0.75
    train_df = read_table(spark, sample_dir, POSTS).where(
        col("process_ts") < timestamp_ntz_lit(cutoff)
    )
    train_only_scores = (
        lapse.lapse_scores(train_df, cutoff).orderBy("user_id").toPandas()
    )
    assert train_only_scores.lapsed.all() and np.allclose(
        train_only_scores.lapse_score, scores.lapse_score, atol=1e-12
    )


def test_lapse_scores_cover_all_pre_cutoff_users_with_insufficient_training_data(
    spark, odd_dir
):
    scores_df = queries.user_lapse_scores(spark, odd_dir)
    expected_sql = """SELECT user_id, max(process_ts) < '2026-04-03' FROM feed_posts
                  WHERE user_id IS NOT NULL GROUP BY ALL HAVING min(process_ts) < '2026-04-03'"""
    assert collect_multiset(scores_df, "user_id", "lapsed") == to_row_multiset(
        run_sql(expected_sql, odd_dir)
    )
    assert all(0 <= row.lapse_score <= 1 for row in scores_df.collect())


def test_lapse_model_learns_from_small_training_set(spark):
    """The training data inverts the usual pattern: the longest-idle users are the ones who return."""
    day_offsets = {
        user_id: [-90, -10] if user_id < 6 else [-31] for user_id in range(12)
    } | {20: [-62], 21: [-3]}
    rows = [
        (0, 0, "", user_id, T0 + timedelta(offset))
        for user_id in day_offsets
        for offset in day_offsets[user_id]
    ]
    scores_df = lapse.lapse_scores(create_df(spark, POSTS, rows), T0)
    scores = dict(collect_tuples(scores_df, "user_id", "lapse_score"))
    assert scores[20] < 0.5 < scores[21]


def test_activity_segments_form_compact_clusters(spark, data_dir):
    segments_df = queries.user_activity_segments(spark, data_dir)
    features_sql = f"""SELECT user_id, count(*), count(DISTINCT process_ts::DATE),
                          greatest({NOW_SQL}::DATE - max(process_ts)::DATE, 0)
                   FROM feed_posts WHERE user_id IS NOT NULL AND process_ts IS NOT NULL
                   GROUP BY user_id"""
    assert collect_multiset(segments_df.drop("segment")) == to_row_multiset(
        run_sql(features_sql, data_dir)
    )
    users = segments_df.toPandas()
    points = np.log1p(users[["post_rows", "active_days", "idle_days"]].to_numpy())
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), users.segment]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.97
    assert assigned_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()


def test_topic_model_recovers_synthetic_topics_in_unseen_titles(spark):
    rng = Random(0)
    vocabularies = [
        [f"{stem}{letter}" for letter in "abcdefghij"] for stem in ("sea", "ёж", "hill")
    ]

    def generate_tokenized_posts(count):
        """Generate tokenized titles mixing one topic's words with common words, one topic per week."""
        titles = [
            "Of all the " + " ".join(rng.sample(vocabularies[n % 3], 4))
            for n in range(count)
        ]
        rows = [
            (n, n, title, 1, T0 + timedelta(weeks=n % 3))
            for n, title in enumerate(titles)
        ]
        edge_case_rows = [
            (0, 0, "12 🌱", 1, T0),
            (0, 0, "", 1, T0),
            (0, 0, None, 1, T0),
            (0, 0, "a", 1, None),
        ]
        return tokenize_titles(create_df(spark, POSTS, rows + edge_case_rows))

    train_df = generate_tokenized_posts(1500)
    holdout_df = generate_tokenized_posts(300)
    model = topics.fit_topics(topics.encode_titles(train_df))
    shares = topics.weekly_shares(topics.encode_titles(holdout_df), model).collect()
    labels = [row.top_words for row in shares if row.topic is not None]
    stems = sorted(sorted({word[:-1] for word in label.split()}) for label in labels)
    assert len(model) == 3 and stems == [["hill"], ["sea"], ["ёж"]]
    assert sorted(row.posts for row in shares) == [2, 100, 100, 100]
    assert {row.topic for row in shares} == {None, 0, 1, 2}
    assert sum(row.post_share for row in shares) == pytest.approx(3)


def test_every_title_gets_a_topic_with_large_vocabulary(spark):
    word_col = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    posts_df = spark.range(30_000).select(
        word_col.alias("post_title"), timestamp_ntz_lit(T0).alias("process_ts")
    )
    shares = topics.title_topics(posts_df).collect()
    assert (
        sum(row.posts for row in shares if row.topic is not None and row.top_words)
        == 30_000
    )


def test_topic_counts_include_every_titled_post(spark, odd_dir, odd_rows):
    titled_posts = [
        row for row in odd_rows["feed_posts"] if None not in (row[2], row[4])
    ]
    assert sum(
        row.posts for row in queries.title_topics(spark, odd_dir).collect()
    ) == len(titled_posts)


def test_audience_estimates_are_within_tolerance_at_every_rollup_level(spark, data_dir):
    expected_sql = """SELECT user_city, date_trunc('week', delivered_ts)::DATE AS week,
                      count(DISTINCT user_id), count(DISTINCT post_id)
               FROM staged_posts WHERE user_city IS NOT NULL GROUP BY CUBE (user_city, week)"""
    exact_counts = {
        row[:2]: row[2:] for row in to_row_multiset(run_sql(expected_sql, data_dir))
    }
    estimates = collect_tuples(approx_audience_rollup(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[2:] == pytest.approx(exact_counts[row[:2]], rel=0.05, abs=1)


def test_audience_sketches_merge_across_overlapping_batches(spark, odd_dir):
    staged_df = read_table(spark, odd_dir, STAGED_POSTS)
    first_sketches_df = sketches.build_audience_sketches(staged_df.where("pos < 5"))
    second_sketches_df = sketches.build_audience_sketches(staged_df.where("pos > 1"))
    expected_df = sketches.roll_up_audience_sketches(
        sketches.build_audience_sketches(staged_df)
    )
    assert collect_multiset(
        sketches.roll_up_audience_sketches(first_sketches_df.union(second_sketches_df))
    ) == collect_multiset(expected_df)


def test_heavy_poster_estimates_exclude_long_tail_users(spark):
    staged_df = spark.range(0, 220_000, 1, 7).selectExpr(
        """CASE WHEN id >= 200000 THEN NULL WHEN id % 100 = 0 THEN -1 WHEN id % 4 = 1 THEN -2
                WHEN id % 250 = 2 THEN -3 ELSE id END AS user_id"""
    )
    heavy_posters = {
        row.user_id: row for row in sketches.estimate_heavy_posters(staged_df).collect()
    }
    assert {row.total_rows for row in heavy_posters.values()} == {200_000}
    estimates = {user_id: row.approx_rows for user_id, row in heavy_posters.items()}
    assert estimates == pytest.approx({-1: 2_000, -2: 50_000}, abs=200)


def test_age_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    expected_sql = f"""WITH {USER_POSTS_CTE} SELECT user_city, list_sort(list(date_diff('s', process_ts, {NOW_SQL})))
                FROM user_posts WHERE user_city IS NOT NULL GROUP BY user_city"""
    ages_by_city = dict(list(to_row_multiset(run_sql(expected_sql, data_dir))))
    city_rows = approx_post_age_by_city(spark, data_dir, NOW).collect()
    assert {row.user_city: row.view_rows for row in city_rows} == {
        city: len(ages) for city, ages in ages_by_city.items()
    }
    for row in city_rows:
        for column, quantile in sketches.AGE_QUANTILES.items():
            min_rank = bisect_left(ages_by_city[row.user_city], row[column]) + 1
            max_rank = bisect_right(ages_by_city[row.user_city], row[column])
            tolerance = 0.01 * row.view_rows + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.view_rows
                <= max_rank + tolerance
            )
