"""Tests for toxicity scoring. All insults and group names are synthetic nonsense words."""

from itertools import product

import numpy as np
import pytest

from feedweir.llm.factorization import FactorizationMachine
from feedweir.llm.queries import toxicity_scores
from feedweir.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def post(number):
    """Return a (text, label) example where only the word pair, not any single word, predicts toxicity."""
    insult, group = number % 2, number // 2 % 2
    words = ["blorp", "snarv"][insult], ["wugs", "zibs"][group]
    return f"{words[0]} {generate_text(8, number // 4, 'abc')} {words[1]}", int(
        insult == group
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(post, range(400)))
    labels_df = create_df(
        spark, LABELS_SCHEMA, [*enumerate(labels), (0, None), (None, 1), (999, 1)]
    )
    return fit_toxicity_model(documents(spark, [*texts, None]), labels_df)


def test_factorization_machine_sums_pairwise_interactions():
    rng = np.random.default_rng(0)
    bias, weights, factors = (rng.normal(size=shape) for shape in (1, 5, (5, 3)))
    features = rng.random(5)
    interactions = sum(
        factors[i] @ factors[j] * features[i] * features[j]
        for i in range(5)
        for j in range(i)
    )
    actual = FactorizationMachine(bias, weights, factors).probabilities(features[None])
    assert actual == pytest.approx(
        1 / (1 + np.exp(-(bias + weights @ features + interactions)))
    )


def test_learns_nonlinear_word_interactions(spark, model):
    texts, labels = zip(*map(post, range(400, 500)))
    results = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert [int(results[n]["score"] >= 0.5) for n in range(100)] == list(labels)


def test_learns_long_tail_of_insults(spark):
    vocabulary = np.array(
        ["".join(letters) for letters in product("abcdefghijklmnopqrst", repeat=3)]
    )
    rng = np.random.default_rng(0)

    def generate_examples():
        """Return labelled five-word texts that use each of 4,000 benign words and 4,000 insults once."""
        groups = (
            rng.permutation(vocabulary[label::2]).reshape(-1, 5) for label in (0, 1)
        )
        return [
            (" ".join(tokens), label)
            for label, group in enumerate(groups)
            for tokens in group
        ]

    texts, labels = zip(*(example for _ in range(4) for example in generate_examples()))
    model = fit_toxicity_model(
        documents(spark, texts), create_df(spark, LABELS_SCHEMA, [*enumerate(labels)])
    )
    texts, labels = zip(*generate_examples())
    results = collect_by_id(score_toxicity(documents(spark, texts), model))
    assert (
        np.mean(
            [(results[n]["score"] >= 0.5) == label for n, label in enumerate(labels)]
        )
        > 0.99
    )


def test_handles_edge_case_rows(spark, model):
    input_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(200_000, 0)]),
        "score",
        "toxic",
    )
    results = collect_multiset(
        score_toxicity(input_df.union(input_df), model), "doc_id", "toxic", "score"
    )
    scores = {doc_id: score for doc_id, _, score in results}
    assert results.total() == 2 * len(scores) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2]


def test_held_out_toxic_documents_score_higher(spark, sample_dir):
    results = collect_by_id(toxicity_scores(spark, sample_dir))
    labelled = [
        (results[row["doc_id"]], row["toxic"])
        for row in read_sample_rows(sample_dir, "labels")
    ]
    held_out = [(row, label) for row, label in labelled if row["held_out"]]
    clean_scores, toxic_scores = (
        [row["score"] for row, label in held_out if label == target]
        for target in (0, 1)
    )
    assert np.mean(np.array(toxic_scores)[:, None] > clean_scores) > 0.95
    assert np.mean([row["predicted"] == label for row, label in held_out]) > 0.93


def test_predicts_non_toxic_without_toxic_training_examples(spark):
    docs_df = documents(spark, ["some words", None])
    for labels in ([], [(0, 0)]):
        model = fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
        assert all(
            row["score"] < 0.5
            for row in collect_by_id(score_toxicity(docs_df, model)).values()
        )
    assert score_toxicity(documents(spark, []), model).isEmpty()
