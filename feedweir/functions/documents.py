"""Strict JSON parsing and validation.

Parsing stays in the JVM unless Spark rejects the input. Rejected input may be valid JSON that
exceeds a parser limit, so it falls back to `exact_json`.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    json_array_length,
    lit,
    regexp_substr,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from feedweir.functions.exact_json import items, map_valid_json

# JSON values treated as empty payloads: [], {}, null, "", false and zero.
EMPTY_PAYLOAD_PATTERN = (
    r'\A\s*+(\[\s*+\]|\{\s*+\}|null|""|false|-?0(\.0++)?([eE][+-]?\d++)?)\s*+\z'
)

# A decimal number. The exponent is capped because rounding time grows in proportion to it.
NUMBER_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?0*\d{1,4})?\s*+\z"

# JSON type by a value's first character; any other character starts a number.
TYPE_BY_FIRST_CHARACTER = {
    "[": "array",
    "{": "object",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# JSON type by the prefix of the schema that Spark infers for a variant.
TYPE_BY_SCHEMA_PREFIX = {
    "ARRA": "array",
    "OBJE": "object",
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
}


def _parse_with_checksum(text: Column) -> tuple[Column, Column]:
    """Parse `[<text>,<checksum>]`, where the checksum is a hash of the text.

    Spark ignores everything after the first JSON value, so a file with duplicated or partially
    overwritten content would look valid. The checksum is the second element only if the text is
    exactly one value, and a text can't forge this by containing its own hash.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    return try_parse_json(wrapped), checksum


def _checksum_matches(parsed: Column, checksum: Column) -> Column:
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(checksum)


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value, ignoring whitespace. Never null."""
    # Replace text that Spark accepted with a minimal JSON placeholder to avoid sending it to Python.
    fallback_input = when(
        _checksum_matches(*_parse_with_checksum(text)), "0"
    ).otherwise(text)
    return map_valid_json(bool, pa.bool_(), fallback_input).isNotNull()


def parse_json_as(text: Column, data_type: str = "variant") -> Column:
    """Parse `text` as a single JSON value of `data_type`; null if Spark can't parse or cast it."""
    parsed, checksum = _parse_with_checksum(text)
    # The one-element array binds the parsed value to a lambda variable, so it is parsed only once.
    return transform(
        array(parsed),
        lambda value: when(
            _checksum_matches(value, checksum),
            try_variant_get(value, "$[0]", data_type),
        ),
    )[0]


def array_length(text: Column) -> Column:
    """Return the element count, or null if `text` is not exactly one JSON array."""
    native_length = when(
        _checksum_matches(*_parse_with_checksum(text)),
        json_array_length(text).cast("string"),
    )
    # If Spark has already counted the elements, send only the count to Python.
    fallback_input = when(
        first_non_whitespace_char(text) == "[", coalesce(native_length, text)
    )

    def get_length(value: str) -> int:
        return sum(1 for _ in items(value)) if value[0] == "[" else int(value)

    return map_valid_json(get_length, pa.int64(), fallback_input)


def get_unparsed_array(text: Column, parsed: Column) -> Column:
    """Return `text` if it starts like an array but `parsed` is null; otherwise return null."""
    return when(parsed.isNull() & (first_non_whitespace_char(text) == "["), text)


def first_non_whitespace_char(text: Column) -> Column:
    """Return the first non-whitespace character."""
    return regexp_substr(text, lit(r"\S"))


def _lookup_json_type(prefix: Column, type_by_prefix: dict[str, str]) -> Column:
    type_map = create_map(
        *[lit(text) for pair in type_by_prefix.items() for text in pair]
    )
    return coalesce(try_element_at(type_map, prefix), lit("number"))


def root_type(text: Column) -> Column:
    """Return 'array', 'object', 'string', 'number', 'boolean' or 'null'; null for invalid JSON."""
    return when(
        is_json(text),
        _lookup_json_type(first_non_whitespace_char(text), TYPE_BY_FIRST_CHARACTER),
    )


def variant_type(value: Column) -> Column:
    """Return the JSON type of a non-null variant, using the same names as `root_type`."""
    return _lookup_json_type(
        substring(schema_of_variant(value), 1, 4), TYPE_BY_SCHEMA_PREFIX
    )


def is_empty_payload(text: Column) -> Column:
    """Return whether `text` is an empty JSON payload that should not be staged."""
    return text.rlike(EMPTY_PAYLOAD_PATTERN)


def whole_number(text: Column) -> Column:
    """Parse `text` as a bigint, rounding half away from zero; null if non-numeric or on overflow."""
    rounded = when(
        text.rlike(NUMBER_PATTERN), text.try_cast("decimal(20,0)").try_cast("bigint")
    )
    return coalesce(text.try_cast("bigint"), rounded)
