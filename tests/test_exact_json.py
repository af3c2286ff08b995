"""Test parsing of synthetic documents that exceed the limits of Spark's JSON parser."""

import json
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from feedweir.functions import exact_json
from feedweir.functions.documents import array_length, is_json
from feedweir.monitoring.fields import field_profile
from feedweir.operators import elements
from feedweir.operators.elements import flatten_documents
from feedweir.plans.sync import SyncRules, sync_documents
from feedweir.schemas import POSTS, QUARANTINED_ELEMENTS, RAW_DOCUMENTS
from feedweir.sources.tables import read_table
from tests.helpers import T0, collect_multiset, create_df, post, collect_tuples

LONG_ID = "7" * 1001
DEEPLY_NESTED_JSON = "[" * 50_000 + "]" * 50_000

values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a "\\,:]é'),
    lambda children: st.lists(children) | st.dictionaries(st.text('a"}'), children),
    max_leaves=8,
)


def element(post_id, title='"t"'):
    return f'{{"postId": {post_id}, "title": {title}, "user": {{"userId": 1}}}}'


def create_raw_documents_df(spark, *texts):
    return create_df(
        spark, RAW_DOCUMENTS, [(n, t, "f", "N", T0) for n, t in enumerate(texts, 1)]
    )


@given(st.lists(values), st.sampled_from([None, 2]))
def test_items_splits_array_into_complete_elements(array, indent):
    element_texts = exact_json.items(json.dumps(array, indent=indent))
    expected = [json.dumps(value, separators=(",", ":")) for value in array]
    assert list(map(exact_json.compact, element_texts)) == expected


def test_json_validation_handles_documents_exceeding_parser_limits(spark):
    expected = {
        f"[{LONG_ID}, 2] ": (True, 2),
        LONG_ID: (True, None),
        f"[1, {DEEPLY_NESTED_JSON}]": (True, 2),
    }
    malformed = [
        f"[{LONG_ID},]",
        f"[{LONG_ID}, NaN]",
        DEEPLY_NESTED_JSON[:-1],
        f"{DEEPLY_NESTED_JSON}]",
        DEEPLY_NESTED_JSON.replace("[]", "[}"),
    ]
    expected |= dict.fromkeys(malformed, (False, None))
    json_col = col("json_file")
    actual = collect_tuples(
        create_raw_documents_df(spark, *expected).select(
            is_json(json_col), array_length(json_col)
        )
    )
    assert actual == list(expected.values())


def test_flatten_preserves_original_json_literals(spark):
    titles = ["2.0", "1e3", "-0", "0.0000001", '{"b": [1, "x y"], "a": 1.50}']
    texts = [element("9007199254740993e0"), *(element(1, title) for title in titles)]
    texts += [element("1" * 43), element("1e400")]
    flattened_df = flatten_documents(
        create_raw_documents_df(spark, *(f"[{text}]" for text in texts))
    ).orderBy("delivery_id")
    post_ids, actual_titles, rejected = zip(
        *collect_tuples(flattened_df, "post_id", "post_title", "element")
    )
    assert post_ids[0] == 9007199254740993
    assert list(actual_titles[1:6]) == [*titles[:4], '{"b":[1,"x y"],"a":1.50}']
    assert list(rejected[6:]) == [text.replace(" ", "") for text in texts[6:]]


def test_spark_and_exact_parsers_return_same_rows(spark, odd_dir, monkeypatch):
    def collect_flattened_rows():
        flattened_df = flatten_documents(read_table(spark, odd_dir, RAW_DOCUMENTS))
        rows = collect_tuples(flattened_df.orderBy("delivery_id", "pos"))
        return [(*row[:-1], row[-1] and json.loads(row[-1])) for row in rows]

    baseline_rows = collect_flattened_rows()
    monkeypatch.setattr(elements, "ALTERED_BY_SPARK", "")
    assert collect_flattened_rows() == baseline_rows


def test_sync_keeps_valid_posts_in_documents_exceeding_parser_limits(spark, warehouse):
    long_title_json = json.dumps([post(2), post(3, title="x" * 20_000_001)])
    texts = (
        f"[{element(1)}, {element(LONG_ID)}]",
        long_title_json,
        f"[{element(4, DEEPLY_NESTED_JSON)}]",
    )
    with warehouse.change() as transaction:
        transaction.append(RAW_DOCUMENTS, create_raw_documents_df(spark, *texts))
    assert (
        "document 1 holds an id"
        in sync_documents(warehouse, SyncRules(strict=True)).message
    )
    assert sync_documents(warehouse).message == "Processed 3 rows"
    title_lengths_df = warehouse.read(POSTS).select("post_id", length("post_title"))
    assert dict(collect_tuples(title_lengths_df)) == {
        1: 1,
        2: 6,
        3: 20_000_001,
        4: len(DEEPLY_NESTED_JSON),
    }
    quarantined = collect_tuples(
        warehouse.read(QUARANTINED_ELEMENTS), "reason", "element"
    )
    assert quarantined == [("bad_post_id", element(LONG_ID).replace(" ", ""))]


def test_field_profile_includes_documents_exceeding_parser_limits(spark):
    profile_df = field_profile(
        create_raw_documents_df(
            spark, f"[{element(LONG_ID)}, 5, {element(1)}]", f"[{element(2)}]"
        )
    )
    field_types = {
        "postId": "number",
        "title": "string",
        "user": "object",
        "user.userId": "number",
    }
    actual = collect_multiset(
        profile_df, "field_path", "json_type", "occurrences", "documents"
    )
    assert actual == Counter(
        (path, json_type, 3, 2) for path, json_type in field_types.items()
    )


def test_field_profile_handles_very_long_keys(spark):
    key = "k" * 50_001
    profile_df = field_profile(
        create_raw_documents_df(spark, json.dumps([{key: {"inner": [1]}}]))
    )
    actual = dict(collect_tuples(profile_df, "field_path", "json_type"))
    assert actual == {key: "object", f"{key}.inner": "array"}
