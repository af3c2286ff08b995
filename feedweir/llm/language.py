"""Word-level language identification with a linear-chain conditional random field.

Each word is scored on its character n-grams, affixes and lexicon membership. Learned transitions
resolve ambiguous words from context while still allowing a text to switch language. Corpora only
have document-level labels, so the model is trained on synthetic code-switched sequences built by
concatenating phrases from different documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit

from feedweir.llm.adagrad import AdaGrad
from feedweir.llm.batches import map_batches, to_struct_array, with_struct_fields
from feedweir.llm.crf import forward_backward
from feedweir.llm.training import stratified_sample
from feedweir.llm.words import (
    RaggedArray,
    TokenizedBatch,
    is_continuation_byte,
    hash_strings,
    split_alphabetic_words,
    mix64,
    to_utf8_bytes,
)
from feedweir.scratch import materialize_as_parquet
from feedweir.session import limit_arrow_batch_size

UNDETERMINED = "und"

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:int, end:int, lang:string>>"

# Lengths in characters, including the word boundary markers.
LONGEST_GRAM, LONGEST_AFFIX = 3, 5
NGRAM_BUCKETS = 1 << 17

# Lexicon words need a relative frequency of at least 1 / LEXICON_WORDS, which caps lexicon size.
LEXICON_WORDS = 5000

# Mean phrase length, mean sequence length and training batch size, all in words.
PHRASE_WORDS = 16
CHAIN_WORDS = 64
STEP_WORDS = 4096
LEARNING_STEPS, LEARNING_RATE = 120, 0.2

# To bound memory, prediction uses one sub-batch per this many languages.
LANGUAGES_PER_BATCH_SPLIT = 8


@dataclass(frozen=True)
class LanguageModel:
    """Per-language lexicons (as word hashes), feature weights and transition scores."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the features of all words as (word indices, feature indices) array pairs."""
        delimited = "".join(
            f"<{word}>" for word in vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
        chars = RaggedArray(
            code_points,
            np.append(0, np.cumsum(pc.utf8_length(vocabulary).to_numpy() + 2)),
        )
        word_idx = chars.owners()
        remaining = chars.remaining()
        is_start = chars.is_first()
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, LONGEST_AFFIX + 1):
            ngram_hashes = mix64(ngram_hashes + np.roll(code_points, 1 - length))
            is_feature = (length <= LONGEST_GRAM) | is_start | (remaining == length)
            positions = np.flatnonzero(is_feature & (remaining >= length))
            yield word_idx[positions], (
                ngram_hashes[positions] & (NGRAM_BUCKETS - 1)
            ).view(np.int64)
        word_hashes = pa.array(hash_strings(vocabulary))
        for lang_id, lexicon in enumerate(self.lexicons):
            matches = np.flatnonzero(pc.is_in(word_hashes, pa.array(lexicon)))
            yield matches, np.full(len(matches), NGRAM_BUCKETS + lang_id)

    def word_scores(
        self, word_idx: np.ndarray, feature_idx: np.ndarray, num_words: int
    ) -> np.ndarray:
        """Sum the given features' weights into a (languages, `num_words`) score matrix."""
        sums = [
            np.bincount(word_idx, weights[feature_idx], num_words)
            for weights in self.weights
        ]
        return np.array(sums, np.float32)

    def predict(self, texts: pa.Array) -> pa.Array:
        batch_size = max(
            1, len(texts) * LANGUAGES_PER_BATCH_SPLIT // len(self.languages)
        )
        batches = (
            texts.slice(start, batch_size) for start in range(0, len(texts), batch_size)
        )
        return pa.concat_arrays([self._predict_piece(batch) for batch in batches])

    def _predict_piece(self, texts: pa.Array) -> pa.Array:
        words = split_alphabetic_words(texts)
        vocab_size = len(words.vocabulary)
        scores = sum(
            self.word_scores(*indices, vocab_size)
            for indices in self.features(words.vocabulary)
        )
        posterior = forward_backward(
            scores.take(words.ids.values, axis=1),
            self.transitions,
            words.ids.is_first(),
        )
        marginals = posterior.marginals()
        text_idx = words.ids.owners()
        word_counts = words.ids.sizes()
        expected_counts = np.array(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals]
        )
        best_lang = pa.array(self.languages).take(expected_counts.argmax(axis=0))
        lang = pc.if_else(word_counts > 0, best_lang, UNDETERMINED)
        word_fraction = np.minimum(
            expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1.0
        )
        return to_struct_array(
            lang_pred=lang,
            score=pc.if_else(pc.equal(lang, UNDETERMINED), 0.0, word_fraction),
            spans=self._spans(to_utf8_bytes(texts), words, marginals.argmax(axis=0)),
        )

    def _spans(
        self, text_bytes: RaggedArray, words: TokenizedBatch, labels: np.ndarray
    ) -> pa.Array:
        """Return each text's spans of consecutive words with the same label."""
        is_run_start = words.ids.is_first() | (labels != np.roll(labels, 1))
        runs = RaggedArray(labels, words.ids.offsets).where(is_run_start)
        continuation_offsets = np.flatnonzero(is_continuation_byte(text_bytes.values))
        text_starts, starts, ends = (
            (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).astype(
                np.int32
            )
            for byte_offsets in (
                text_bytes.offsets[runs.owners()],
                words.starts[is_run_start],
                words.ends[np.roll(is_run_start, -1)],
            )
        )
        span_langs = pa.array(self.languages).take(runs.values)
        spans = to_struct_array(
            start=starts - text_starts, end=ends - text_starts, lang=span_langs
        )
        return pa.ListArray.from_arrays(runs.offsets.astype(np.int32), spans)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `spans`, based only on each row's full `text`.

    `lang_pred` is the language with the largest expected fraction of the words, and `score` is that
    fraction. Ties are broken alphabetically. `spans` lists the single-language segments as
    (start, end, lang), with offsets in code points.

    A null text, or one without letters, gets `und` with score 0 and no spans. All input rows are
    preserved, including duplicates, as are their other columns; existing columns with an output
    column's name are overwritten. Empty input returns no rows.
    """
    return with_struct_fields(
        documents, map_batches(model.predict, PREDICTION_SCHEMA, "text")
    )


def fit_language_model(
    documents: DataFrame, sample_documents: int = 2000, sample_bytes: int = 4 << 20
) -> LanguageModel:
    """Train a model on the (doc_id, text, lang) rows that have a language label.

    Lexicons are built from all labelled rows. The weights are fitted on a stratified sample of at
    most `sample_documents` full texts and `sample_bytes`, with an equal quota per language. Every
    language gets at least one text, even if that exceeds its quota. With no training data, the
    model predicts `und` for every text.
    """
    labelled_df = documents.select(
        "doc_id", "text", col("lang").alias("label")
    ).dropna()
    sample = stratified_sample(labelled_df, sample_documents, sample_bytes).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    languages = sorted(set(sample["label"].to_pylist())) or [UNDETERMINED]
    model = LanguageModel(
        languages,
        _build_lexicons(labelled_df, languages),
        np.zeros((len(languages), NGRAM_BUCKETS + len(languages)), np.float32),
        np.zeros((len(languages), len(languages))),
    )
    words = split_alphabetic_words(sample["text"].combine_chunks())
    if len(words.ids.values):
        lang_ids = pc.index_in(sample["label"], pa.array(languages)).to_numpy()
        _maximize_likelihood(model, words, lang_ids[words.ids.owners()])
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to (language, word, count) to avoid emitting every occurrence."""
    for batch in batches:
        words = split_alphabetic_words(batch["text"])
        lang_ids = batch["language"].to_numpy()[words.ids.owners()]
        packed_keys, counts = np.unique(
            lang_ids << 32 | words.ids.values, return_counts=True
        )
        hashes = hash_strings(words.vocabulary).view(np.int64)[packed_keys & 0xFFFFFFFF]
        yield pa.record_batch(
            {"language": packed_keys >> 32, "word": hashes, "count": counts}
        )


def _build_lexicons(labelled_df: DataFrame, languages: list[str]) -> list[np.ndarray]:
    limit_arrow_batch_size(labelled_df.sparkSession)
    lang_id = array_position(lit(languages), col("label")) - 1
    texts_df = labelled_df.select(lang_id.alias("language"), "text").where(
        "language >= 0"
    )
    batch_counts_df = texts_df.mapInArrow(
        _count_words, "language long, word long, count long"
    )
    counts_df = materialize_as_parquet(
        batch_counts_df.groupBy("language", "word").agg(F.sum("count").alias("count")),
        "words",
    )
    totals_df = broadcast(
        counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    )
    frequent_df = counts_df.join(totals_df, "language").where(
        col("count") * LEXICON_WORDS >= col("total")
    )
    entries = frequent_df.select("language", "word").toArrow()
    lang_ids = entries["language"].to_numpy()
    hashes = entries["word"].to_numpy().view(np.uint64)
    return [hashes[lang_ids == lang_id] for lang_id in range(len(languages))]


def _sample_training_chains(
    labels: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word positions of random phrases and a sequence start mask for each training step.

    Languages are sampled uniformly, and each phrase comes from a single language.
    """
    rng = np.random.default_rng(0)
    sorted_positions = np.argsort(labels, kind="stable")
    _, starts, sizes = np.unique(
        labels[sorted_positions], return_index=True, return_counts=True
    )
    for _ in range(LEARNING_STEPS):
        phrase_idx = np.cumsum(rng.random(STEP_WORDS) < 1 / PHRASE_WORDS)
        lang_idx = rng.integers(len(sizes), size=STEP_WORDS + 1)[phrase_idx]
        offsets = rng.integers(len(labels), size=STEP_WORDS + 1)[
            phrase_idx
        ] + np.arange(STEP_WORDS)
        is_start = np.append(True, rng.random(STEP_WORDS - 1) < 1 / CHAIN_WORDS)
        yield sorted_positions[starts[lang_idx] + offsets % sizes[lang_idx]], is_start


def _maximize_likelihood(
    model: LanguageModel, words: TokenizedBatch, labels: np.ndarray
) -> None:
    """Fit the model in place. The gradient is each feature's expected minus observed count."""
    weight_optimizer = AdaGrad(model.weights, LEARNING_RATE)
    transition_optimizer = AdaGrad(model.transitions, 2 * LEARNING_RATE)
    for positions, is_start in _sample_training_chains(labels):
        vocab_ids, local_ids = np.unique(
            words.ids.values[positions], return_inverse=True
        )
        word_idx, feature_idx = map(
            np.concatenate, zip(*model.features(words.vocabulary.take(vocab_ids)))
        )
        scores = model.word_scores(word_idx, feature_idx, len(vocab_ids))
        posterior = forward_backward(
            scores.take(local_ids, axis=1), model.transitions, is_start
        )

        targets = np.eye(len(model.languages))[:, labels[positions]]
        errors = [
            np.bincount(local_ids, error) for error in posterior.marginals() - targets
        ]
        num_features = model.weights.shape[1]
        weight_optimizer.descend(
            np.float32(
                [np.bincount(feature_idx, e[word_idx], num_features) for e in errors]
            )
        )
        observed_transitions = (targets[:, :-1] * ~is_start[1:]) @ targets[:, 1:].T
        transition_optimizer.descend(
            posterior.expected_transitions() - observed_transitions
        )
