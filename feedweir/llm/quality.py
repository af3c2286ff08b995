"""Evaluate document quality with two fixed rules and interpretable rules learned from labels."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when, zeroifnull

from feedweir.llm.batches import map_batches, to_struct_array, with_struct_fields
from feedweir.llm.decision_list import (
    TrainingExamples,
    Rule,
    first_matching_rule,
    learn_rules,
)
from feedweir.llm.training import labelled_sample
from feedweir.llm.words import (
    RaggedArray,
    is_continuation_byte,
    split_words,
    to_utf8_bytes,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": string.punctuation,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
}
STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    *COUNTED_CHARACTERS,
)

# Features available to the learned rules, each a (numerator, denominator) pair of statistics.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over the full `text`, and `base_failed`.

    Words are delimited by ASCII whitespace.

    word_chars: code points in words.
    n_lines: non-blank lines; n_dup_lines: those that duplicate an earlier line.
    n_repeat_words: words covered by a trigram that occurs more than once in the text.
    base_failed: the text has fewer than 50 words, or over half are in repeated trigrams.
    """
    result_schema = ", ".join(f"{name} long" for name in STATISTICS)
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    stats_df = with_struct_fields(
        documents, map_batches(_compute_statistics, result_schema, "text")
    )
    return stats_df.withColumn("base_failed", base_failed)


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics and the `base_failed`, `rejected_by` and `kept` columns.

    `rules` are applied in order to documents that pass the base checks; `rejected_by` names the
    first match. Null or empty text has all-zero statistics and fails the base checks. Texts are
    never truncated. Every input row is returned once, including duplicates. Other columns are
    preserved unless a new column has the same name. Empty input yields empty output.
    """
    base_passed = ~col("base_failed")
    rejected_by = when(base_passed, first_matching_rule(rules, _feature_columns()))
    evaluated = with_statistics(documents).withColumn("rejected_by", rejected_by)
    return evaluated.withColumn("kept", base_passed & col("rejected_by").isNull())


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 20_000,
    sample_bytes: int = 256 << 20,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rejection rules from `labels` (doc_id, quality), where 0 means low quality.

    Training uses full-text statistics from a sample capped at `sample_documents` documents and
    `sample_bytes` bytes, reweighted to the true class sizes. Each rule must reach `min_precision`
    on the documents it rejects. Null labels are ignored. No rules are returned unless both classes
    appear among the documents that pass the base checks.
    """
    binary_labels = labels.select("doc_id", (col("quality") == 0).alias("label"))
    sample = with_statistics(
        labelled_sample(documents, binary_labels, sample_documents, sample_bytes)
    )
    features = [column.alias(name) for name, column in _feature_columns().items()]
    arrow_table = sample.select(
        "draw", "label", "class_size", "base_failed", *features
    ).toArrow()
    sample_pdf = arrow_table.to_pandas().sort_values(["draw", "label"])
    weights = sample_pdf["class_size"] / sample_pdf.groupby("label")["label"].transform(
        "size"
    )
    examples = TrainingExamples(
        {name: sample_pdf[name].to_numpy() for name in RATIOS},
        sample_pdf["label"].to_numpy(bool),
        weights.to_numpy(float),
    )
    base_passed = ~sample_pdf["base_failed"].to_numpy(bool)
    return learn_rules(examples.where(base_passed), min_precision)


def _feature_columns() -> dict[str, Column]:
    return {
        name: zeroifnull(try_divide(*operands)) for name, operands in RATIOS.items()
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    utf8 = to_utf8_bytes(texts)
    words = split_words(texts)
    buffer = utf8.values.tobytes()
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.ids.offsets]
    )
    n_distinct_words, n_repeat_words = _count_word_repeats(words.ids)
    lines_per_text = [
        list(filter(bytes.strip, text.tobytes().split(b"\n"))) for text in utf8.lists()
    ]

    def count_chars(characters: str) -> np.ndarray:
        table = bytes(chr(byte) in characters for byte in range(256))
        return utf8.count(np.frombuffer(buffer.translate(table), bool))

    return to_struct_array(
        n_words=words.ids.sizes(),
        n_distinct_words=n_distinct_words,
        n_repeat_words=n_repeat_words,
        word_chars=word_bytes - utf8.count(is_continuation_byte(utf8.values)),
        n_lines=[len(lines) for lines in lines_per_text],
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_text],
        **{
            name: count_chars(characters)
            for name, characters in COUNTED_CHARACTERS.items()
        },
    )


def _count_word_repeats(word_ids: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct words and the words in repeated trigrams for each text."""
    # Factorize n-grams one word at a time, so equal codes mean the same n-gram in the same text.
    unigrams, distinct_keys = pd.factorize(word_ids.owners() << 32 | word_ids.values)
    bigrams, _ = pd.factorize(unigrams << 32 | np.roll(word_ids.values, -1))
    starts_trigram = word_ids.remaining() >= 3
    trigrams, _ = pd.factorize(
        (bigrams << 32 | np.roll(word_ids.values, -2))[starts_trigram]
    )
    starts_repeat = np.zeros(len(starts_trigram), bool)
    starts_repeat[starts_trigram] = np.bincount(trigrams)[trigrams] > 1
    in_repeat = starts_repeat | np.roll(starts_repeat, 1) | np.roll(starts_repeat, 2)
    return np.bincount(distinct_keys >> 32, minlength=len(word_ids)), word_ids.count(
        in_repeat
    )
