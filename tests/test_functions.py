"""Test the column functions. The malformed JSON inputs are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from functools import partial

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql.functions import col, to_json

from feedweir.functions import documents, messages, polls, times
from feedweir.functions.text import words
from tests.helpers import create_df, settings, parse_strict_json

JSON_TYPES = {
    list: "array",
    dict: "object",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
FRAGMENTS = [
    "[",
    "]",
    "{",
    "}",
    ",",
    ":",
    '"a"',
    '"',
    "1",
    "0",
    "-",
    ".",
    "e",
    " ",
    "\n",
    "null",
]


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def assert_function_outputs(spark, column_fn, expected, data_type="string"):
    assert (
        dict(
            zip(expected, apply_column_function(spark, column_fn, expected, data_type))
        )
        == expected
    )


def get_reference_root_type(text):
    is_valid, value = parse_strict_json(text)
    return JSON_TYPES.get(type(value), "number") if is_valid else None


def test_is_json_requires_exactly_one_valid_value(spark):
    valid = ["[1]", " \r\n[1]\t", "null", '""', "-0.5e3", '{"a": 1, "a": 2}', '["]]"]']
    invalid = [
        None,
        "",
        " ",
        "[1][2]",
        "[1] x",
        "[1]] x",
        "1,2",
        "1],[2",
        "[1,]",
        "NaN",
        "['a']",
        "01",
    ]
    assert_function_outputs(
        spark,
        documents.is_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


@search(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join), min_size=300
    )
)
def test_root_type_matches_strict_parser(spark, texts):
    assert apply_column_function(spark, documents.root_type, texts) == [
        get_reference_root_type(text) for text in texts
    ]


def test_variant_type_matches_json_root_type(spark):
    texts = ["[{}]", '{"a": []}', '"1"', "true", "null", "1", "1.5", "1e400", "9" * 50]
    actual = apply_column_function(
        spark, lambda text: documents.variant_type(documents.parse_json_as(text)), texts
    )
    assert actual == [get_reference_root_type(text) for text in texts]


def test_duplicate_json_keys_keep_last_value(spark):
    [text] = apply_column_function(
        spark, lambda t: to_json(documents.parse_json_as(t)), ['{"a": 1, "a": 2}']
    )
    assert json.loads(text) == {"a": 2}


def test_array_length(spark):
    expected = {
        "[]": 0,
        "[[1, 2], null]": 2,
        "{}": None,
        '"[1]"': None,
        "[1] [2]": None,
    }
    assert_function_outputs(spark, documents.array_length, expected)


def test_is_empty_payload_matches_falsy_json_values(spark):
    texts = ["[]", "[ \n]", "{ }", "null ", '""', "0", "-0.00", "0E+5", "false"]
    texts += ["[0]", "[[]]", '" "', '"0"', "0.01", "true", '{"a": null}']
    assert_function_outputs(
        spark,
        documents.is_empty_payload,
        {text: not json.loads(text) for text in texts},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ids_are_rounded_half_away_from_zero_within_64_bits(spark, ansi):
    expected = {
        "12": 12,
        " 12 ": 12,
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "1e3": 1000,
        "1.0E-7": 0,
    }
    expected |= {
        str(2**53 + 1): 2**53 + 1,
        f"{2**63 - 1}.4": 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        ".",
        "abc",
        "true",
        "[1]",
        "0x10",
        "١٢",
        "1e999999999",
        f"{2**63 - 1}.5",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_outputs(
            spark, documents.whole_number, expected | dict.fromkeys(invalid)
        )


def test_poll_outcome_returns_first_matching_category(spark):
    cases = {
        (None, "[1]"): polls.UNREACHABLE,
        (400, "[1]"): polls.HTTP_ERROR,
        (599, None): polls.HTTP_ERROR,
        (200, None): polls.INVALID_JSON,
        (200, "[] x"): polls.INVALID_JSON,
        (200, "{}"): polls.EMPTY,
        (399, "7"): polls.SAVED,
        (600, "[1]"): polls.SAVED,
    }
    responses_df = create_df(spark, "status int, body string", list(cases))
    outcomes = responses_df.select(
        polls.poll_outcome(col("status"), col("body"))
    ).collect()
    assert [outcome for (outcome,) in outcomes] == list(cases.values())


def test_file_names_encode_poll_time_as_epoch_seconds(spark):
    expected = {datetime(2026, 3, 8, 2, 30, 0, 999999): "data_1772937000.json"}
    assert_function_outputs(spark, polls.poll_file_name, expected, "timestamp_ntz")
    invalid_names = ["xdata_5.json", "data_5.json\n", "data_5.json/a", "data_.json"]
    invalid_names += ["data_123456789012.json"]
    seconds_by_name = {"data_5.json": 5, "a b/data_007.json": 7}
    assert_function_outputs(
        spark, polls.polled_seconds, seconds_by_name | dict.fromkeys(invalid_names)
    )


def test_interval_boundaries_ignore_session_time_zone(spark):
    interval = timedelta(minutes=5)
    in_dst_gap = datetime(2026, 3, 8, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000)
    floors = {in_dst_gap: in_dst_gap, before_epoch: datetime(1969, 12, 31, 23, 55)}
    assert_function_outputs(
        spark, lambda t: times.floor_time(t, interval), floors, "timestamp_ntz"
    )
    next_boundaries = {
        timestamp: floor + interval for timestamp, floor in floors.items()
    }
    assert_function_outputs(
        spark,
        lambda t: times.next_interval_boundary(t, interval),
        next_boundaries,
        "timestamp_ntz",
    )


def test_seconds_between_counts_second_boundaries_crossed(spark):
    start = datetime(2026, 1, 1, 0, 0, 0, 900000)
    expected = {
        start + timedelta(seconds=s): n
        for s, n in [(0.09, 0), (0.2, 1), (1.09, 1), (-1, -1)]
    }
    seconds_since_start = partial(times.seconds_between, times.timestamp_ntz_lit(start))
    assert_function_outputs(spark, seconds_since_start, expected, "timestamp_ntz")


def test_aware_datetimes_convert_to_naive_utc():
    aware_datetime = datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert times.to_naive_utc(aware_datetime) == datetime(2026, 1, 1)


def test_logged_errors_split_into_sqlstate_and_text(spark):
    logged_error = messages.ERROR_FORMAT % ("22018", "a | b\nSQLSTATE: 1")
    assert_function_outputs(
        spark, messages.sql_state, {logged_error: "22018", "oops": None, None: None}
    )
    assert_function_outputs(
        spark, messages.error_text, {logged_error: "a | b\nSQLSTATE: 1", "oops": "oops"}
    )


def test_run_messages(spark):
    expected = {1: "Processed 1 rows", None: "Processed 0 rows"}
    assert_function_outputs(spark, messages.processed_message, expected, "long")
    assert_function_outputs(
        spark, messages.failed_message, {"100%": "Failed: 100%", None: None}
    )


def test_words_tokenizes_into_lowercase_letter_sequences(spark):
    assert_function_outputs(
        spark,
        words,
        {"Éa-b2c 🌱ЁЖ_d": ["éa", "b", "c", "ёж", "d"], "12": [], None: None},
    )
