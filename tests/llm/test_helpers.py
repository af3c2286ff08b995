"""Tests for the word splitting, lookup and sampling helpers shared by several operators."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length

from feedweir.llm import key_filter, lookups
from feedweir.llm.lookups import ROW_BYTES, LookupTable
from feedweir.llm.training import labelled_sample
from feedweir.llm.words import split_alphabetic_words, shingle_sets, split_words
from tests.helpers import collect_multiset, create_df, collect_tuples
from tests.llm.corpus import documents, get_shingles, words_of

text_batches = st.lists(
    st.none() | st.text("aAbé漢 \t\n\u00a0", max_size=30), max_size=6
)


def decode_words(words):
    return [words.vocabulary.take(ids).to_pylist() for ids in words.ids.lists()]


@given(text_batches)
def test_split_words_respects_text_boundaries(texts):
    sliced = pa.array(["before", *texts], pa.string()).slice(1)
    assert decode_words(split_words(sliced)) == [words_of(text) for text in texts]


@given(text_batches, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    def get_intersection_sizes(sets):
        return [len(set(a) & set(b)) for a in sets for b in sets]

    shingle_hashes = shingle_sets(pa.array(texts, pa.string()), width).lists()
    assert get_intersection_sizes(shingle_hashes) == get_intersection_sizes(
        [get_shingles(text, width) for text in texts]
    )


def test_alphabetic_words_are_lowercased_across_scripts():
    texts = pa.array(["«Élan», 42 x-RAY — ПРИВЕТ!", None, "😀 \u0301 7"])
    assert decode_words(split_alphabetic_words(texts)) == [
        ["élan", "x", "ray", "привет"],
        [],
        [],
    ]


@pytest.mark.parametrize(
    "limits", [(10**6, 0), (0, 1), (0, 0)], ids=["whole", "keys", "nothing"]
)
def test_lookup_join_is_consistent_across_broadcast_strategies(
    spark, hot_keys, monkeypatch, limits
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", limits[0])
    monkeypatch.setattr(key_filter, "MAX_KEYS_PER_WORD", limits[1])
    names_df = create_df(spark, "key long, name string", [(1, "one"), (3, "three")])
    fact_df = create_df(
        spark, "key long, n long", [(1, n) for n in range(6)] + [(2, 0), (None, 0)]
    )
    lookup = LookupTable.store(names_df, "names", length("name"))
    matched_rows = Counter((1, n, "one") for n in range(6))
    assert (lookup.count, lookup.size) == (2, 2 * ROW_BYTES + 8)
    assert collect_multiset(lookup.join_to(fact_df, "key", "inner")) == matched_rows
    unmatched_rows = Counter([(2, 0, None), (None, 0, None)])
    assert (
        collect_multiset(lookup.join_to(fact_df, "key"))
        == matched_rows + unmatched_rows
    )


def test_sample_respects_row_and_byte_limits_and_keeps_entire_minority_class(spark):
    documents_df = documents(spark, ["x" * 100] * 500 + ["y" * 2000])
    labels_df = spark.range(600).selectExpr(
        "id AS doc_id", "id < 5 OR id = 500 AS label"
    )
    label_counts = collect_multiset(
        labelled_sample(documents_df.union(documents_df), labels_df, 100, 10**6),
        "label",
    )
    byte_limited_rows = collect_tuples(
        labelled_sample(documents_df, labels_df, 100, 3000), "text"
    )
    assert label_counts[(True,)] == 6 and 30 <= label_counts[(False,)] <= 94
    assert byte_limited_rows == [("x" * 100,)] * 30
