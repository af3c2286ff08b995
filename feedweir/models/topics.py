"""Topic modelling for post titles, with each topic's weekly share of posts.

Titles are too short to mix topics, so the model is a mixture of unigrams (Nigam, McCallum, Thrun
and Mitchell, 2000): each title has one topic, and each topic has its own word distribution.
It is trained by expectation-maximisation (EM). In each iteration, tasks score all titles against
the topics and Spark sums the expected word counts. Only the model is collected to the driver.
Words are hashed to a fixed number of features, so its size doesn't depend on the input.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrow_udf,
    collect_list,
    desc,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from feedweir.operators.ordering import get_top_n_per_key
from feedweir.reports.titles import tokenize_titles
from feedweir.scratch import materialize_as_parquet

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_FEATURES = 1 << 15
SMOOTHING = 0.05
LABEL_WORDS = 5

# EM finds a local optimum and needs many iterations from a random start. Those run inside the
# tasks, on each block of titles, and the resulting topics initialise EM on the full dataset.
BLOCK_TITLES = 5_000
BLOCK_STEPS = 30
MODELS_PER_TASK = 16

# Training starts with more topics than expected and merges those whose cosine similarity exceeds
# `ALIKE`. An extra topic is cheap, whereas a topic that covers two themes is never split.
MAX_TOPICS, ALIKE = 24, 0.4

# Convergence threshold for the relative change in log-likelihood between iterations.
TOLERANCE = 1e-3

# A constant feature added to every title. Its expected counts are the number of titles per topic.
PRIOR_COLUMN = 0


def _log_weights(counts: np.ndarray) -> np.ndarray:
    """Convert expected counts to log topic priors (column 0) and log word probabilities."""
    topic_sizes = counts[:, :1] + SMOOTHING
    word_counts = counts[:, 1:] + SMOOTHING
    totals = (
        word_counts.sum(axis=1, keepdims=True, where=counts[:, 1:].any(axis=0))
        + SMOOTHING
    )
    return np.log(np.hstack([topic_sizes / topic_sizes.sum(), word_counts / totals]))


def _e_step(
    titles: pa.ListArray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each title's topic posteriors, the expected counts, and the log-likelihood."""
    word_idx = titles.flatten().to_numpy()
    title_idx = pc.list_parent_indices(titles).to_numpy()
    scores = np.array(
        [np.bincount(title_idx, topic[word_idx], len(titles)) for topic in weights]
    )
    max_scores = scores.max(axis=0)
    posteriors = np.exp(scores - max_scores)
    totals = posteriors.sum(axis=0)
    posteriors /= totals
    counts = np.array(
        [
            np.bincount(word_idx, topic[title_idx], weights.shape[1])
            for topic in posteriors
        ]
    )
    return posteriors, counts, float((max_scores + np.log(totals)).sum())


def _merge_similar_topics(counts: np.ndarray, max_topics: int) -> np.ndarray:
    """Merge the closest topics while a pair exceeds `ALIKE`, one is empty, or too many remain."""
    active_features = np.flatnonzero(counts.any(axis=0))[1:]
    while len(counts) > 1:
        word_counts = counts[:, active_features] + SMOOTHING
        # Subtract average word usage, or stop words like "the" would make all topics similar.
        residuals = word_counts - np.outer(
            word_counts.sum(axis=1), word_counts.sum(axis=0) / word_counts.sum()
        )
        residuals /= np.linalg.norm(residuals, axis=1, keepdims=True) + SMOOTHING
        pairs = np.transpose(np.triu_indices(len(counts), 1))
        is_empty = counts[:, PRIOR_COLUMN] < 0.5
        similarity = (residuals @ residuals.T)[tuple(pairs.T)] + 2 * is_empty[
            pairs
        ].any(axis=1)
        if similarity.max() <= ALIKE and len(counts) <= max_topics:
            break
        pair = pairs[similarity.argmax()]
        counts[pair[0]], counts[pair[1]] = counts[pair].sum(axis=0), counts[-1]
        counts = counts[:-1]
    return counts


def _fit_block(titles: pa.ListArray, max_topics: int, seed: int) -> np.ndarray:
    active_features, local_indices = np.unique(
        titles.flatten().to_numpy(), return_inverse=True
    )
    reindexed = pa.ListArray.from_arrays(
        pc.subtract(titles.offsets, titles.offsets[0]), local_indices
    )
    local_counts = np.random.default_rng(seed).uniform(
        1, 2, (max_topics, len(active_features))
    )
    for _ in range(BLOCK_STEPS):
        _, local_counts, _ = _e_step(reindexed, _log_weights(local_counts))
    counts = np.zeros((max_topics, NUM_FEATURES))
    counts[:, active_features] = local_counts
    return counts


def _pool_topic_models(
    batches: Iterator[pa.RecordBatch], max_topics: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Merge a partition's models into one. If given titles, first fit a model to each block."""

    def iter_models() -> Iterator[np.ndarray]:
        for batch in batches:
            if "counts" in batch.column_names:
                yield from (
                    row.values.to_numpy().reshape(-1, NUM_FEATURES)
                    for row in batch["counts"]
                )
            else:
                block_size = -(
                    -batch.num_rows // max(batch.num_rows // BLOCK_TITLES, 1)
                )
                for start in range(0, batch.num_rows, block_size):
                    yield _fit_block(
                        batch["columns"].slice(start, block_size), max_topics, seed
                    )

    def merge_models(acc: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _merge_similar_topics(np.vstack([acc, counts]), max_topics)

    yield pa.record_batch(
        {
            "counts": [
                reduce(merge_models, iter_models(), np.zeros((0, NUM_FEATURES))).ravel()
            ]
        }
    )


def _e_step_partition(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield sparse expected counts as (cell, amount), with the log-likelihood in an extra cell."""
    stats = np.zeros(weights.size + 1)
    for batch in batches:
        _, counts, log_likelihood = _e_step(batch["columns"], weights)
        stats += np.append(counts, log_likelihood)
    nonzero_idx = np.flatnonzero(stats)
    yield pa.record_batch({"cell": nonzero_idx, "amount": stats[nonzero_idx]})


def encode_titles(titles: DataFrame) -> DataFrame:
    """Hash each title's `words` to feature indices, stored in `columns`."""
    feature_indices = transform(
        "words", lambda word: pmod(F.hash(word), NUM_FEATURES - 1) + 1
    )
    return titles.withColumn("columns", array_prepend(feature_indices, PRIOR_COLUMN))


def fit_topics(
    encoded: DataFrame, max_topics: int = MAX_TOPICS, seed: int = 0
) -> np.ndarray:
    """Fit up to `max_topics` distinct topics to all encoded titles.

    The model has one row per topic, largest first: its title count, then its feature counts.
    """
    titles = encoded.select("columns").where(size("columns") > 1)
    pool_models = partial(_pool_topic_models, max_topics=max_topics, seed=seed)
    models = titles.mapInArrow(pool_models, "counts array<double>")
    num_partitions = titles.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = -(-num_partitions // MODELS_PER_TASK)
        models = models.repartition(num_partitions).mapInArrow(
            pool_models, "counts array<double>"
        )
    counts = (
        pc.list_flatten(models.toArrow()["counts"]).to_numpy().reshape(-1, NUM_FEATURES)
    )
    if not len(counts):
        return np.zeros((1, NUM_FEATURES))

    log_likelihood, delta = 0.0, np.inf
    while delta > TOLERANCE * abs(log_likelihood):
        run_e_step = partial(_e_step_partition, weights=_log_weights(counts))
        partition_stats = titles.mapInArrow(run_e_step, "cell long, amount double")
        totals = (
            partition_stats.groupBy("cell")
            .agg(F.sum("amount").alias("amount"))
            .toArrow()
        )
        stats = np.bincount(totals["cell"], totals["amount"], counts.size + 1)
        counts = _merge_similar_topics(stats[:-1].reshape(counts.shape), max_topics)
        delta = abs(stats[-1] - log_likelihood)
        log_likelihood = stats[-1]
    return counts[np.argsort(-counts[:, PRIOR_COLUMN], kind="stable")]


def _build_topic_labels(assignments: DataFrame) -> DataFrame:
    """Label each topic with the `top_words` that are frequent in it and rare in other topics."""
    word_counts = (
        assignments.selectExpr("topic", "explode(words) AS word")
        .groupBy("topic", "word")
        .count()
    )
    word_scores = word_counts.selectExpr(
        "*", "count / sum(count) OVER (PARTITION BY word) * count AS merit"
    )
    top_words = get_top_n_per_key(
        word_scores, ["topic"], [desc("merit"), "word"], LABEL_WORDS, "rank"
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(sorted_words, " ").alias("top_words")
    )


def weekly_shares(encoded: DataFrame, model: np.ndarray) -> DataFrame:
    """Return weekly post counts and shares by predicted topic (null for titles with no words)."""
    weights = _log_weights(model)

    def predict_topic(titles: pa.Array) -> pa.Array:
        return pa.array(_e_step(titles, weights)[0].argmax(axis=0), pa.int32())

    topic = when(size("words") > 0, arrow_udf(predict_topic, "int")("columns"))
    assignments = materialize_as_parquet(
        encoded.select("week_start", "words", topic.alias("topic")), "topics"
    )
    weekly_counts = assignments.groupBy("week_start", "topic").count()
    return weekly_counts.join(
        _build_topic_labels(assignments), "topic", "left"
    ).selectExpr(
        "week_start",
        "topic",
        "top_words",
        "count AS posts",
        "count / sum(count) OVER (PARTITION BY week_start) AS post_share",
    )


def title_topics(
    posts: DataFrame, max_topics: int = MAX_TOPICS, seed: int = 0
) -> DataFrame:
    """Fit a topic model to all titles and return its `weekly_shares`."""
    encoded = materialize_as_parquet(encode_titles(tokenize_titles(posts)), "titles")
    return weekly_shares(encoded, fit_topics(encoded, max_topics, seed))
