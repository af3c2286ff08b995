"""Executor-side fallback parser for the rare JSON that Spark rejects or would alter.

Spark rejects very long numbers, strings and keys as well as deep nesting, and converts some
numbers to doubles. This module slices values directly from the source text, so there are no size
limits and no rounding. The functions are pickled by value and shipped with the task, so executors
don't need the package installed.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITESPACE = " \t\n\r"
STRING_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*"'
STRING_OR_BRACKET_PATTERN = re.compile(rf"{STRING_PATTERN}|[][{{}}]")
STRING_OR_WHITESPACE_PATTERN = re.compile(rf"({STRING_PATTERN})|[{WHITESPACE}]+")
SEPARATOR_PATTERN = re.compile(f"[{WHITESPACE},:]*")

# Input bytes per chunk. Python objects are many times larger than their JSON text, so results are
# converted to Arrow after each chunk.
CHUNK_BYTES = 128 << 10


def map_valid_json(
    func: Callable[[str], object], return_type: pa.DataType, column: Column
) -> Column:
    """Apply `func` to each text that is exactly one JSON value; null for invalid or null input."""

    def process_chunk(chunk: pa.Array) -> pa.Array:
        encoded = chunk.dictionary_encode()
        texts = map(_extract_single_value, encoded.dictionary.to_pylist())
        return pa.array([text and func(text) for text in texts], return_type).take(
            encoded.indices
        )

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([process_chunk(chunk) for chunk in _pieces(batch)])

    return arrow_udf(apply, from_arrow_type(return_type))(column.cast("binary"))


def items(container: str) -> Iterator[str]:
    """Yield the raw text of a valid array's elements, or a valid object's alternating keys and values."""
    pos = SEPARATOR_PATTERN.match(container, 1).end()
    while pos < len(container) - 1:
        end = _find_value_end(container, pos)
        yield container[pos:end]
        pos = SEPARATOR_PATTERN.match(container, end).end()


def parse_object_members(value: str | None) -> dict[str, str] | None:
    """Map an object's keys to raw JSON values, keeping the last duplicate; None for non-objects."""
    if value is None or value[0] != "{":
        return None
    parts = items(value)
    return {as_text(key): text for key, text in zip(parts, parts)}


def as_text(value: str | None) -> str | None:
    """Return a JSON string unescaped, null as None, and any other value as compact JSON."""
    if value is None or value == "null":
        return None
    if value[0] != '"':
        return compact(value)
    # Replace unpaired surrogates with a question mark to match Spark.
    return json.loads(value).encode(errors="replace").decode()


def compact(value: str) -> str:
    return STRING_OR_WHITESPACE_PATTERN.sub(r"\1", value)


def value_digest(value: str) -> bytes | None:
    """Hash the canonical form of a JSON value; return None if it can't be canonicalized."""

    def normalize_number(text: str) -> tuple:
        mantissa, _, exponent = text.lower().partition("e")
        integer_part, _, fraction = mantissa.lstrip("-").partition(".")
        digits = (integer_part + fraction).lstrip("0")
        magnitude = len(digits) - len(fraction) + int(exponent or 0)
        return (text[0] == "-", digits.rstrip("0"), magnitude) if digits else ()

    def sort_keys(members: dict) -> dict:
        return dict(sorted(members.items()))

    try:
        canonical = json.loads(
            value,
            parse_int=normalize_number,
            parse_float=normalize_number,
            object_hook=sort_keys,
        )
        return hashlib.sha256(ascii(canonical).encode()).digest()
    except (RecursionError, ValueError):
        return None


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield `texts` in order, in one or more chunks of about `CHUNK_BYTES`, never splitting a value."""
    start, size = 0, 0
    for index, length in enumerate(pc.binary_length(texts).to_pylist()):
        if size >= CHUNK_BYTES:
            yield texts[start:index]
            start, size = index, 0
        size += length or 0
    yield texts[start:]


def _extract_single_value(data: bytes) -> str | None:
    try:
        text = data.decode().strip(WHITESPACE)
        return text if _find_value_end(text, 0) == len(text) else None
    except ValueError:
        return None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _find_value_end(text: str, start: int) -> int:
    """Return the end offset of the JSON value at `start`, or raise ValueError if there is none."""
    decoder = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=_reject_constant
    )
    try:
        return decoder.raw_decode(text, start)[1]
    except RecursionError:
        pass
    # Past Python's recursion limit: validate each container separately, replacing nested ones with [].
    stack, pos = [[]], start
    for token in STRING_OR_BRACKET_PATTERN.finditer(text, start):
        if token[0] in "[{":
            stack[-1] += [text[pos : token.start()], "[]"]
            stack.append([])
            pos = token.start()
        elif token[0] in "]}":
            decoder.decode("".join(stack.pop()) + text[pos : token.end()])
            pos = token.end()
            if len(stack) == 1:
                return pos
    raise ValueError("a container is not closed")
