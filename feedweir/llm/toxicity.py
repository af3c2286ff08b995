"""Toxicity scoring with a factorization machine over hashed terms.

Unlike a linear model, a factorization machine also learns pairwise interactions, such as an insult
that is only toxic alongside the name of a group. Terms are a text's words and their prefix stems,
so that inflected forms of a word share weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, zeroifnull

from feedweir.llm.batches import map_batches, to_struct_array
from feedweir.llm.factorization import FactorizationMachine, SparseRows
from feedweir.llm.training import labelled_sample
from feedweir.llm.words import (
    RaggedArray,
    TokenizedBatch,
    hash_strings,
    split_alphabetic_words,
    mix64,
)
from feedweir.scratch import materialize_as_parquet
from feedweir.session import limit_arrow_batch_size

STEM_LENGTHS = (4, 6)
HASH_BITS = 30

# The most discriminative terms and the most frequent ones (which may matter only in interactions)
# get dedicated features. All other terms are hashed into the shared features.
TELLING_TERMS, COMMON_TERMS = 2048, 1024
SHARED_FEATURES = 1 << 18

# Smoothing pseudocounts added to each text's word count and each term's document frequency, to
# avoid extreme values for short texts and rare terms.
PRIOR_WORDS, PRIOR_DOCUMENTS = 20, 4

LEARNING_STEPS = 2000
STEP_DOCUMENTS = 64
PENALTY = 0.01


@dataclass(frozen=True)
class TermFeatures:
    """Text vectorizer defined by the hashed `terms` with dedicated features and per-feature `scales`.

    Dedicated features are indexed after the shared ones. A feature value is the square root of the
    term's relative frequency, which normalizes for text length. Its scale grows with the term's
    log-count ratio between the classes (Wang and Manning, "Baselines and Bigrams", 2012).
    """

    terms: np.ndarray
    scales: np.ndarray

    def sparse(self, texts: pa.Array) -> pa.StructArray:
        """Return a sparse feature vector for each text, as a struct of `columns` and `values`."""
        words = split_alphabetic_words(texts)
        terms = _hash_terms(words.vocabulary)
        term_indices = (
            pc.index_in(terms.ravel(), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        term_indices = term_indices.reshape(terms.shape)
        feature_ids = np.where(
            term_indices >= 0, SHARED_FEATURES + term_indices, terms % SHARED_FEATURES
        )
        columns, counts = _count_per_text(words, np.where(terms >= 0, feature_ids, -1))
        frequencies = counts / (words.ids.sizes() + PRIOR_WORDS)[columns.owners()]
        values = RaggedArray(
            np.float32(np.sqrt(frequencies) * self.scales[columns.values]),
            columns.offsets,
        )
        return to_struct_array(columns=columns.to_arrow(), values=values.to_arrow())


@dataclass(frozen=True)
class ToxicityModel:
    features: TermFeatures
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.machine.probabilities(_to_sparse_rows(self.features.sparse(texts)))
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, computed only from each row's `text`.

    The model is trained on balanced classes, so 0.5 is the natural threshold even when toxic texts
    are rare. Null and empty texts are scored as having no terms. Texts are never truncated, and
    identical texts get identical scores. All input rows, including duplicates, and all other columns
    are preserved; an existing `score` is overwritten. Empty input produces empty output.
    """
    return documents.withColumn("score", map_batches(model.score, "double", "text"))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 10_000,
    sample_bytes: int = 64 << 20,
    rank: int = 8,
) -> ToxicityModel:
    """Fit a model on `labels` of (doc_id, toxic), where 1 means toxic. Null labels are ignored.

    The training sample is capped at `sample_documents` untruncated texts and `sample_bytes`, with
    equal class quotas. If either class is missing, the model predicts the smoothed toxic base rate.
    """
    binary_labels = labels.select("doc_id", (col("toxic") == 1).alias("label"))
    sample = labelled_sample(documents, binary_labels, sample_documents, sample_bytes)
    features = _select_terms(sample)
    vectors = map_batches(
        features.sparse, "columns array<int>, values array<float>", "text"
    )
    examples = sample.select("draw", "label", vectors.alias("vector")).toArrow()
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    is_toxic = examples["label"].to_numpy()
    sparse_vectors = examples["vector"].combine_chunks()

    def iter_balanced_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(0)
        class_indices = (np.flatnonzero(is_toxic), np.flatnonzero(~is_toxic))
        for _ in range(LEARNING_STEPS):
            rows = np.concatenate(
                [rng.choice(indices, STEP_DOCUMENTS // 2) for indices in class_indices]
            )
            yield _to_sparse_rows(sparse_vectors.take(rows)), is_toxic[rows]

    prior = (is_toxic.sum() + 0.1) / (len(is_toxic) + 1)
    machine = FactorizationMachine.untrained(len(features.scales), rank, prior)
    if len(features.terms):
        machine.fit(iter_balanced_batches(), PENALTY)
    return ToxicityModel(features, machine)


def _to_sparse_rows(vectors: pa.StructArray) -> SparseRows:
    values = vectors.field("values").flatten().to_numpy()
    return SparseRows(RaggedArray.from_arrow(vectors.field("columns")), values)


def _hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return a row of word hashes and a row per stem length, with -1 where a word is too short."""

    def to_bucket(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - HASH_BITS).view(np.int64)

    lengths = pc.utf8_length(vocabulary).to_numpy()
    rows = [to_bucket(hash_strings(vocabulary))]
    for stem_length in STEM_LENGTHS:
        stem_hashes = mix64(
            hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, stem_length))
        )
        rows.append(np.where(lengths >= stem_length, to_bucket(stem_hashes), -1))
    return np.array(rows)


def _count_per_text(
    words: TokenizedBatch, term_ids: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct non-negative `term_ids` in each text and their occurrence counts."""
    token_terms = term_ids.take(words.ids.values, axis=1)
    keys, counts = np.unique(
        (words.ids.owners() << 32 | token_terms)[token_terms >= 0], return_counts=True
    )
    offsets = np.searchsorted(keys >> 32, np.arange(len(words.ids) + 1))
    return RaggedArray(keys & 0xFFFFFFFF, offsets), counts


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and clean texts, per batch."""
    for batch in batches:
        words = split_alphabetic_words(batch["text"])
        doc_terms, _ = _count_per_text(words, _hash_terms(words.vocabulary))
        terms, term_indices, totals = np.unique(
            doc_terms.values, return_inverse=True, return_counts=True
        )
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[doc_terms.owners()]
        toxic_counts = np.bincount(term_indices[is_toxic], minlength=len(terms))
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "clean": totals - toxic_counts}
        )


def _select_terms(sample: DataFrame) -> TermFeatures:
    limit_arrow_batch_size(sample.sparkSession)
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    batch_counts = sample.select("label", "text").mapInArrow(
        _count_document_frequencies, "term long, toxic long, clean long"
    )
    counts = materialize_as_parquet(batch_counts.groupBy("term").agg(*sums), "terms")
    totals = counts.agg(*sums).first()
    if not all(totals):
        return TermFeatures(np.zeros(0, np.int64), np.zeros(SHARED_FEATURES))

    doc_freq = col("toxic") + col("clean")
    shares = {name: totals[name] / sum(totals) for name in ("toxic", "clean")}
    # G-test of independence between the term and the label.
    g_score = sum(
        zeroifnull(col(name) * log(col(name) / doc_freq / share))
        for name, share in shares.items()
    )
    log_toxic, log_clean = (
        log(col(name) / share + PRIOR_DOCUMENTS) for name, share in shares.items()
    )
    discriminative_terms = counts.orderBy(g_score.desc(), "term").limit(TELLING_TERMS)
    common_terms = counts.orderBy(doc_freq.desc(), "term").limit(COMMON_TERMS)
    scale = (1 + 2 * F.abs(log_toxic - log_clean)).alias("scale")
    selected_terms = discriminative_terms.unionByName(common_terms)
    term_scales = selected_terms.select("term", scale).toArrow()
    terms, first_indices = np.unique(term_scales["term"].to_numpy(), return_index=True)
    remaining_terms = counts.join(broadcast(selected_terms), "term", "anti")
    shared_counts = remaining_terms.groupBy(
        (col("term") % SHARED_FEATURES).alias("feature")
    ).agg(*sums)
    # Shrink the scales of rare terms, which are numerous enough to cause overfitting.
    shrunk_scale = (scale * doc_freq / (doc_freq + PRIOR_DOCUMENTS)).alias("scale")
    observed = shared_counts.select("feature", shrunk_scale).toArrow()
    scales = np.zeros(SHARED_FEATURES)
    scales[observed["feature"].to_numpy()] = observed["scale"].to_numpy()
    return TermFeatures(
        terms, np.append(scales, term_scales["scale"].to_numpy()[first_indices])
    )
