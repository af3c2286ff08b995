import zlib
from itertools import product

import numpy as np
import pytest

from feedweir.llm.crf import forward_backward
from feedweir.llm.language import fit_language_model, identify_languages
from feedweir.llm.queries import document_languages
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

# Alphabets for three synthetic languages. The word "zu" appears in all three.
ALPHABETS = {"aa": "abcdefg", "nn": "nopqrsé", "ru": "абвгдеж"}
LABELLED_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            " zu ".join(generate_text(6, 10 * n + part, letters) for part in range(10)),
            lang,
        )
        for n, (lang, letters) in enumerate(list(ALPHABETS.items()) * 20)
    ]
    edge_case_rows = [
        (100, None, "aa"),
        (101, "abc", None),
        (None, "abc", "aa"),
        rows[0],
    ]
    return fit_language_model(
        create_df(spark, LABELLED_DOCUMENTS_SCHEMA, rows + edge_case_rows)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(3, 3))
    is_start = np.array([1, 0, 0, 1, 1, 0, 0], bool)
    marginals = np.zeros((3, 7))
    transition_counts = np.zeros((3, 3))
    for labels in map(np.array, product(range(3), repeat=7)):
        label_pairs = labels[:-1][~is_start[1:]], labels[1:][~is_start[1:]]
        weight = np.exp(scores[labels, range(7)].sum() + transitions[label_pairs].sum())
        marginals[labels, range(7)] += weight
        np.add.at(transition_counts, label_pairs, weight)
    posterior = forward_backward(scores, transitions, is_start)
    normalizer = marginals[:, 0].sum()
    assert np.allclose(posterior.marginals(), marginals / normalizer)
    assert np.allclose(posterior.expected_transitions(), transition_counts / normalizer)


def test_forward_backward_propagates_evidence_across_long_sequence():
    scores = np.zeros((2, 1000))
    scores[0, 0] = 30
    stay_prob = 0.999
    transitions = np.log([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]])
    marginals = forward_backward(scores, transitions, np.arange(1000) == 0).marginals()
    assert np.allclose(marginals[0], (1 + (2 * stay_prob - 1) ** np.arange(1000)) / 2)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    results = collect_by_id(document_languages(spark, sample_dir))
    rows = read_sample_rows(sample_dir, "documents")
    held_out = [row for row in rows if zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0]
    assert {n for n, row in results.items() if row["held_out"]} == {
        r["doc_id"] for r in held_out
    }
    assert (
        np.mean(
            [results[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.97
    )
    assert len(results) == len(rows) and all(
        0 <= row["score"] <= 1 for row in results.values()
    )


def test_splits_code_switched_text_into_language_spans(spark, model):
    ru_text = generate_text(10, 1, ALPHABETS["ru"])
    nn_text = generate_text(15, 2, ALPHABETS["nn"])
    text = f"😀 {ru_text.upper()}, {nn_text} zu {nn_text}."
    result = collect_by_id(
        identify_languages(documents(spark, ["é " * 9, text]), model)
    )[1]
    spans = [
        (text[span["start"] : span["end"]], span["lang"]) for span in result["spans"]
    ]
    assert spans == [(ru_text.upper(), "ru"), (f"{nn_text} zu {nn_text}", "nn")]
    assert (result["lang_pred"], result["score"]) == (
        "nn",
        pytest.approx(31 / 41, abs=0.02),
    )


@pytest.mark.parametrize("bounds", [(2000, 6000), (2000, 300), (4, 4 << 20)])
def test_small_training_sample_covers_all_languages(spark, bounds):
    alphabets = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx"]
    rows = [
        (n, generate_text(120, n, letters), letters)
        for n, letters in enumerate(alphabets * 20)
    ]
    model = fit_language_model(
        create_df(spark, LABELLED_DOCUMENTS_SCHEMA, [*rows, (-1, "123", "abc")]),
        *bounds,
    )
    held_out_df = documents(
        spark, [generate_text(30, 999, letters) for letters in alphabets]
    )
    results = collect_by_id(identify_languages(held_out_df, model))
    assert [results[n]["lang_pred"] for n in range(len(alphabets))] == alphabets


def test_handles_edge_case_rows(spark, model):
    long_text = (
        generate_text(1000, 3, ALPHABETS["aa"])
        + " "
        + generate_text(150_000, 4, ALPHABETS["nn"])
    )
    input_df = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text]), "score", "SPANS", "lang"
    )
    results = collect_by_id(identify_languages(input_df, model))
    undetermined_ids = [
        n for n, row in sorted(results.items()) if row["lang_pred"] == "und"
    ]
    assert undetermined_ids == [0, 1, 2, 5]
    assert all(
        (results[n]["score"], results[n]["spans"]) == (0, []) for n in undetermined_ids
    )
    assert (results[len(EDGE_CASE_TEXTS)]["lang_pred"], results[0]["lang"]) == (
        "nn",
        "clash",
    )
    duplicates_df = create_df(spark, "doc_id long, text string", [(None, "abc")] * 2)
    assert collect_multiset(identify_languages(duplicates_df, model), "lang_pred") == {
        ("aa",): 2
    }


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = create_df(spark, LABELLED_DOCUMENTS_SCHEMA, [])
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    result_df = identify_languages(documents(spark, ["some words", None]), model)
    assert collect_multiset(result_df, "lang_pred", "score") == {("und", 0.0): 2}
