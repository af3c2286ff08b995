import pytest
from pyspark.sql.functions import col

from feedweir.llm.fingerprints import (
    FINGERPRINT_SIZE,
    to_hex,
    estimate_containment,
    distinct_shingles,
    merge_fingerprints,
    merge_fingerprints_by_key,
    estimate_jaccard,
    with_fingerprints,
)
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    get_shingles,
    add_conflicting_columns,
)


def estimate_similarity_metrics(spark, pairs):
    df = create_df(
        spark,
        "n long, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    a, b = col("a"), col("b")
    fingerprints_df = with_fingerprints(df, {"a": "a", "b": "b"}).orderBy("n")
    return collect_tuples(
        fingerprints_df.select(
            estimate_jaccard(a, b), estimate_containment(a, b), distinct_shingles(a)
        )
    )


def compute_exact_metrics(text_a, text_b):
    a = get_shingles(text_a, 5)
    b = get_shingles(text_b, 5)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_metrics_are_exact_for_short_texts(spark):
    short_text = generate_text(60, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        short_text,
        short_text.upper(),
        replace_random_words(short_text, 3, 0),
        f"{short_text} {short_text}",
    ]
    pairs = [(text_a, text_b) for text_a in texts for text_b in texts]
    assert estimate_similarity_metrics(spark, pairs) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]


def test_long_text_estimates_are_within_three_standard_errors(spark):
    pairs = [
        (text := generate_text(3000, n), replace_random_words(text, 60 * n, n))
        for n in range(8)
    ]
    pairs += [
        (
            generate_text(100_000, 9),
            f"{generate_text(100_000, 9)} {generate_text(100_000, 10)}",
        )
    ]
    for pair, (jaccard, containment, distinct_count) in zip(
        pairs, estimate_similarity_metrics(spark, pairs)
    ):
        expected = compute_exact_metrics(*pair)
        assert (jaccard, containment) == pytest.approx(expected[:2], abs=0.14)
        assert distinct_count == pytest.approx(expected[2], rel=0.27)


def test_merged_fingerprints_of_overlapping_chunks_match_full_text(spark):
    words = generate_text(3000, 1).split()
    chunks = [("parts", " ".join(words[i : i + 504])) for i in range(0, 3000, 500)]
    rows = chunks + chunks[:1] + [("whole", " ".join(words)), (None, None)]
    merged_df = merge_fingerprints_by_key(
        with_fingerprints(create_df(spark, "key string, text string", rows)), ["key"]
    )
    actual = dict(collect_tuples(merged_df))
    assert (
        actual["parts"] == actual["whole"]
        and len(actual["whole"]) == FINGERPRINT_SIZE
        and actual[None] == []
    )

    pair_df = create_df(
        spark, "a string, b string", [(" ".join(words[:904]), " ".join(words[900:]))]
    )
    fingerprints_df = with_fingerprints(pair_df, {"a": "a", "b": "b"})
    assert (
        fingerprints_df.select(merge_fingerprints(col("a"), col("b"))).first()[0]
        == actual["whole"]
    )


def test_handles_edge_case_inputs(spark):
    df = add_conflicting_columns(
        documents(spark, [None, "a b", "a b"]), "fingerprint", "size"
    )
    actual = collect_by_id(
        with_fingerprints(df).withColumn("hex", to_hex(col("fingerprint")))
    )
    assert (actual[0]["fingerprint"], actual[0]["hex"], actual[0]["size"]) == (
        [],
        "",
        "clash",
    )
    assert (
        actual[1]["hex"]
        == actual[2]["hex"]
        == f"{actual[1]['fingerprint'][0] % 2**64:016x}"
    )
    assert with_fingerprints(documents(spark, [])).isEmpty()
