"""Payload field profiling, to detect schema drift that the fixed extraction ignores."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    inline,
    lit,
    parse_json,
    struct,
    to_json,
    transform,
    when,
)

from feedweir.functions.documents import (
    TYPE_BY_FIRST_CHARACTER,
    parse_json_as,
    get_unparsed_array,
    variant_type,
)
from feedweir.functions.exact_json import items, parse_object_members, map_valid_json
from feedweir.operators.skew import repartition_small_input
from feedweir.scratch import materialize

# The fields that the extraction reads.
KNOWN_FIELDS = ("postId", "title", "user", "user.userId", "user.name", "user.city")

# Nesting levels flattened per pass. The feed has two.
LEVELS_PER_PASS = 3

OBJECT_SCHEMA = "map<string,variant>"
ENTRIES_SCHEMA = (
    f"array<struct<field_path:string, json_type:string, object:{OBJECT_SCHEMA}>>"
)
FIELD_TYPES_SCHEMA = pa.list_(
    pa.struct({"field_path": pa.string(), "json_type": pa.string()})
)


def _extract_fields_fallback(documents: Column) -> Column:
    """Extract field paths and types, at any depth, from documents that Spark can't parse."""

    def extract_fields(document: str) -> list[tuple[str, str]]:
        stack = [("", element) for element in items(document)]
        fields = []
        while stack:
            prefix, parent = stack.pop()
            for key, value in (parse_object_members(parent) or {}).items():
                fields.append(
                    (prefix + key, TYPE_BY_FIRST_CHARACTER.get(value[0], "number"))
                )
                stack.append((f"{prefix}{key}.", value))
        return fields

    return map_valid_json(extract_fields, FIELD_TYPES_SCHEMA, documents)


def _parse_root_elements(raw: DataFrame) -> DataFrame:
    """Explode each document into one `object` per element, or its fields if Spark can't parse it."""
    payload = col("json_file")
    parsed = repartition_small_input(raw).withColumn(
        "objects", parse_json_as(payload, f"array<{OBJECT_SCHEMA}>")
    )
    parsed = parsed.withColumn(
        "exact", _extract_fields_fallback(get_unparsed_array(payload, col("objects")))
    )
    object_entries = transform("objects", lambda obj: struct(lit(None), lit(None), obj))
    fallback_entries = transform(
        "exact", lambda f: struct(f.field_path, f.json_type, lit(None))
    )
    entries = inline(
        coalesce(
            object_entries.cast(ENTRIES_SCHEMA), fallback_entries.cast(ENTRIES_SCHEMA)
        )
    )
    return parsed.select("id", "insert_ts", lit(1).alias("occurrences"), entries)


def _expand_objects(fields: DataFrame) -> DataFrame:
    """Flatten one nesting level: keep each field and add a row per member of its `object`."""
    parent_entry = "array((string(NULL) AS key, CAST(NULL AS variant) AS value))"
    entries = f"inline(concat({parent_entry}, coalesce(map_entries(object), array())))"
    json_type = when(col("key").isNull(), col("json_type")).otherwise(
        variant_type(col("value"))
    )
    return fields.selectExpr("*", entries).select(
        "id",
        "insert_ts",
        "occurrences",
        expr("coalesce(field_path || '.' || key, field_path, key) AS field_path"),
        json_type.alias("json_type"),
        col("value").try_cast(OBJECT_SCHEMA).alias("object"),
    )


def count_document_fields(raw: DataFrame) -> DataFrame:
    """Count the `occurrences` of each `field_path` and `json_type` per document, at any depth.

    Arrays inside an element are not traversed. Documents are parsed once; objects nested too
    deeply for one pass are serialised to JSON for the next.
    """
    fields = _parse_root_elements(raw)
    pass_results = []
    while not pass_results or not fields.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            fields = _expand_objects(fields)
        field_counts = (
            fields.where("json_type IS NOT NULL")
            .withColumn("rest", to_json("object"))
            .groupBy("id", "insert_ts", "field_path", "json_type", "rest")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        pass_results.append(materialize(field_counts))
        unexpanded = pass_results[-1].where("rest IS NOT NULL")
        fields = unexpanded.withColumns(
            {
                "json_type": expr("string(NULL)"),
                "object": parse_json("rest").cast(OBJECT_SCHEMA),
            }
        )
    return reduce(DataFrame.union, pass_results).drop("rest")


def field_profile(raw: DataFrame) -> DataFrame:
    """Return occurrences, document counts and first and last seen times per field and JSON type."""
    return (
        count_document_fields(raw)
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count_distinct("id").alias("documents"),
            F.min("insert_ts").alias("first_seen_ts"),
            F.max("insert_ts").alias("last_seen_ts"),
        )
        .withColumn("known_field", col("field_path").isin(*KNOWN_FIELDS))
    )
