"""Tests for the Bloom filter that avoids shuffling unmatched rows, and the joins that use it."""

from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from feedweir.llm import key_filter
from feedweir.llm.bpe import encode_documents
from feedweir.llm.key_filter import split_by_bloom_filter
from feedweir.llm.lookups import LookupTable
from feedweir.llm.queries import default_tokenizer_file
from feedweir.llm.secret_scan import SecretLedger
from tests.helpers import collect_multiset, create_df, collect_tuples
from tests.llm.corpus import documents


@pytest.mark.parametrize(
    "per_word, passing", [(8, 0.04), (key_filter.MAX_KEYS_PER_WORD, 0.5)]
)
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, per_word, passing
):
    monkeypatch.setattr(key_filter, "WORDS", 1000)
    num_keys, num_unmatched = 1000 * per_word, 50_000
    keys_df = spark.range(num_keys).select(col("id").cast("int"))
    candidates_df, rejected_df = split_by_bloom_filter(
        spark.range(num_keys + num_unmatched), keys_df, "id"
    )
    assert candidates_df.where(col("id") < num_keys).count() == num_keys
    assert (
        0
        < candidates_df.count() - num_keys
        == num_unmatched - rejected_df.count()
        < passing * num_unmatched
    )


def test_empty_filter_rejects_all_rows(spark):
    df = create_df(
        spark, "key long, word string, bits string", [(1, "a", "b"), (None, None, None)]
    )
    candidates_df, rejected_df = split_by_bloom_filter(df, df.limit(0), "key")
    assert candidates_df.isEmpty() and collect_multiset(
        rejected_df
    ) == collect_multiset(df)


def test_join_treats_false_positives_as_unmatched(spark, full_filters):
    lookup = LookupTable.store(
        create_df(spark, "key long, name string", [(1, "one")]), "names"
    )
    fact_df = create_df(spark, "key long", [(1,), (2,), (2,), (None,)])
    assert collect_tuples(lookup.join_to(fact_df, "key", "inner")) == [(1, "one")]
    expected = Counter({(1, "one"): 1, (2, None): 2, (None, None): 1})
    assert collect_multiset(lookup.join_to(fact_df, "key")) == expected


def test_ledger_scans_only_new_blobs_despite_false_positives(
    spark, full_filters, tmp_path
):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    assert ledger.update(documents(spark, ["a", "a", "b"])) == 2 * len(ledger.rules)
    assert ledger.update(documents(spark, ["a", "b", "c", "c"])) == len(ledger.rules)


def test_false_positives_do_not_affect_encoding(spark, full_filters):
    passage = " ".join(f"word{n}" for n in range(400))
    texts = [f"one {passage}", f"another {passage} too", "nothing shared here", None]
    encoded_df = encode_documents(documents(spark, texts), default_tokenizer_file())
    ids, reused_bytes = zip(
        *collect_tuples(encoded_df.orderBy("doc_id"), "token_ids", "reused_bytes")
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert list(map(list, ids)) == expected
    assert [count > 0 for count in reused_bytes] == [True, True, False, False]
