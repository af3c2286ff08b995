import random
from collections import Counter

import pytest

from feedweir.llm.mixing import assign_cyclic_weights, plan_mix
from feedweir.llm.queries import source_mix
from tests.helpers import collect_multiset, create_df, settings, collect_tuples
from tests.llm.corpus import (
    collect_by_id,
    read_sample_rows,
    add_conflicting_columns,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 3 * source_sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_follows_targets(report, rows):
    source_sizes, sampled_words = Counter(), Counter()
    for doc_id, source, text in rows:
        source_sizes[source] += len(words_of(text))
        sampled_words[source] += report[doc_id]["taken"]
    targets = compute_redistributed_targets(source_sizes)
    max_doc_size = max(row["size"] for row in report.values())
    for doc_id, source, text in rows:
        row = report[doc_id]
        assert (row["size"], row["source_size"]) == (
            len(words_of(text)),
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 3
    assert all(
        abs(sampled_words[name] - targets[name]) <= max_doc_size
        for name in source_sizes
    )
    assert 0 <= source_sizes.total() - sampled_words.total() < max_doc_size


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 600
        + ["Z"] * 150
        + ["é"] * 200
        + ["tiny"] * 3
        + [None] * 100
        + ["😀"] * 40
    )
    texts = [(source, "w " * rng.randint(0, 40)) for source in sources] + [
        ("blank", None)
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def test_query_meets_source_targets(spark, sample_dir):
    rows = [
        (r["doc_id"], r["source"], r["text"])
        for r in read_sample_rows(sample_dir, "documents")
    ]
    assert_follows_targets(collect_by_id(source_mix(spark, sample_dir)), rows)


def test_mix_is_deterministic_across_row_order_and_partitioning(spark, request, rows):
    def collect_report(df):
        return collect_by_id(
            plan_mix(df, assign_cyclic_weights(df, (1, 2, 3))).report()
        )

    baseline = collect_report(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert_follows_targets(baseline, rows)
    request.getfixturevalue("no_broadcasts")
    assert (
        collect_report(create_df(spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(3))
        == baseline
    )


def test_every_prefix_of_mix_matches_source_weights(spark, hot_keys, rows):
    input_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    mix = plan_mix(
        input_df,
        create_df(spark, WEIGHTS_SCHEMA, [("hot", 1), ("é", 3)]),
        budget_share=0.5,
    )
    mixed_rows = collect_tuples(mix.apply_to(input_df))
    word_counts = Counter()
    for _, source, text in mixed_rows:
        word_counts[source] += len(words_of(text))
        assert abs(word_counts["hot"] - word_counts["é"] / 3) <= 40
    copies = {
        doc_id: row["copies"]
        for doc_id, row in collect_by_id(mix.report()).items()
        if row["copies"]
    }
    assert (
        word_counts.keys() == {"hot", "é"}
        and Counter(row[0] for row in mixed_rows) == copies
    )


def test_shuffles_texts_once_for_join_and_once_for_sort(spark, rows):
    input_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = plan_mix(input_df, assign_cyclic_weights(input_df, (1,))).apply_to(
            input_df
        )
        plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(identity") == 2


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "a", "z"),
        (None, "a", "w " * 200_000),
    ]
    input_df = add_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "size", "position", "identity", "row"
    )
    mix = plan_mix(input_df, assign_cyclic_weights(input_df, (1,)))
    mixed_df = mix.apply_to(input_df)
    assert mixed_df.columns == input_df.columns
    assert collect_multiset(mixed_df, "doc_id", "source", "text") == Counter(rows)
    assert collect_multiset(mix.report(), "doc_id", "taken") == {
        (1, 2): 2,
        (1, 1): 1,
        (None, 200_000): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    input_df = create_df(spark, DOCUMENTS_SCHEMA, rows)
    mix = plan_mix(input_df, assign_cyclic_weights(input_df, (1, 2, 3)))
    assert mix.apply_to(input_df).isEmpty()
    assert collect_tuples(mix.report(), "size", "target", "taken") == [(0, 0, 0)] * len(
        rows
    )
