import random
from collections import Counter

import numpy as np

from feedweir.llm.decision_list import Condition, TrainingExamples, Rule, learn_rules
from feedweir.llm.quality import evaluate_quality, learn_quality_rules
from feedweir.llm.queries import document_quality
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id long, quality int"


def compute_reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_statistics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "é#", "b", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)]
    half_repeated = (
        f"{generate_text(25, 1)} {generate_text(50, 2)} {generate_text(25, 1)}"
    )
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(49, 3),
        generate_text(50, 3),
        half_repeated,
        generate_text(200_000, 4),
    ]
    results = collect_by_id(
        evaluate_quality(
            add_conflicting_columns(documents(spark, texts), "n_words", "KEPT"), []
        )
    )
    for doc_id, text in enumerate(texts):
        expected = compute_reference_counts(text)
        assert (
            results[doc_id].items()
            >= (expected | {"kept": not expected["base_failed"]}).items()
        )


def test_learn_rules_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(3000) for name in ("a", "b", "c", "noise")}
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(3000) < 0.01)
    rules = learn_rules(TrainingExamples(features, noisy_labels, np.ones(3000)), 0.8)
    covered = np.any([rule.holds(features) for rule in rules], axis=0)
    assert np.mean(covered == true_labels) > 0.99 and len(rules) <= 4
    assert any(
        {"a", "b"} <= {condition.feature for condition in rule.conditions}
        for rule in rules
    )


def test_learns_no_rules_from_random_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(2000) for name in "abcdefgh"}
    assert (
        learn_rules(
            TrainingExamples(features, rng.random(2000) < 0.3, np.ones(2000)), 0.8
        )
        == []
    )


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        Rule(
            (
                Condition("digit_share", True, 0.5),
                Condition("mean_word_length", False, 9),
            )
        ),
        Rule((Condition("words_per_line", True, 60),)),
    ]
    texts = [
        generate_text(70, 0, "0123456789"),
        generate_text(70, 0),
        generate_text(60, 0),
        "1 2 3",
        None,
    ]
    docs_df = documents(spark, texts)
    assert collect_multiset(
        evaluate_quality(docs_df.union(docs_df), rules), "doc_id", "rejected_by", "kept"
    ) == {
        (0, "digit_share > 0.5 AND mean_word_length <= 9", False): 2,
        (1, "words_per_line > 60", False): 2,
        (2, None, True): 2,
        (3, None, False): 2,
        (4, None, False): 2,
    }


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = [
        (row["doc_id"], row["quality"])
        for row in read_sample_rows(sample_dir, "labels")
    ]
    train = labels[: len(labels) * 2 // 3]
    held_out = labels[len(labels) * 2 // 3 :]
    results = collect_by_id(
        evaluate_quality(
            docs_df,
            learn_quality_rules(docs_df, create_df(spark, LABELS_SCHEMA, train)),
        )
    )
    is_correct = [
        results[n]["kept"] == bool(label)
        for n, label in held_out
        if results[n]["n_words"] >= 50
    ]
    assert np.mean(is_correct) > 0.98


def test_query_computes_statistics_for_every_document(spark, sample_dir):
    results = collect_by_id(document_quality(spark, sample_dir))
    for row in read_sample_rows(sample_dir, "documents"):
        assert (
            results[row["doc_id"]].items()
            >= compute_reference_counts(row["text"]).items()
        )
    assert any(row["rejected_by"] for row in results.values())


def test_learns_no_rules_without_both_classes(spark):
    docs_df = documents(spark, [generate_text(80, n) for n in range(4)])
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(0, 0), (1, 0), (2, None), (None, 1), (9, 1)]
    )
    assert learn_quality_rules(docs_df, labels_df) == []
    assert learn_quality_rules(documents(spark, []), labels_df) == []
    assert evaluate_quality(documents(spark, []), []).isEmpty()
