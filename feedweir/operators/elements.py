"""Flatten raw documents into one typed row per post."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedweir.functions.documents import parse_json_as, get_unparsed_array, whole_number
from feedweir.functions.exact_json import (
    as_text,
    compact,
    items,
    parse_object_members,
    map_valid_json,
)
from feedweir.operators.skew import repartition_small_input
from feedweir.schemas import STAGED_POSTS

# Fields extracted from each element. Keys are case-sensitive and unknown keys are ignored. Ids are
# read as strings first, because a direct cast would truncate fractions and convert `true` to 1.
POST_FIELDS = dict.fromkeys(("postId", "title"), pa.string())
USER_FIELDS = dict.fromkeys(("userId", "name", "city"), pa.string())
ELEMENT_FIELDS = pa.struct(POST_FIELDS | {"user": pa.struct(USER_FIELDS)})

# Matches JSON that Spark does not round-trip: numbers with an exponent, too many digits, many
# leading or any trailing decimal zeros; negative zero; and arrays or objects in string fields.
ALTERED_BY_SPARK = (
    r"[:,\[]\s*+(?:-?\d(?:[\d.]*+[eE]|[\d.]{37}|\d*+\.(?:0{6}|\d*0(?!\d)))|-0(?![\d.]))"
    r'|"(?:title|name|city)"\s*+:\s*+[\[{]'
)

BAD_ID_REASONS = ("bad_post_id", "bad_user_id")


def with_parsed_elements(rows: DataFrame, text: Column) -> DataFrame:
    """Parse `text` into an `elements` array of structs, or null if it is not a single JSON array.

    Each struct holds the element's `fields` as strings, or null for a non-object. The full element
    is in `value` if Spark parsed the document, or in `json` if the exact fallback parser did.
    """

    def parse_exact(document: str) -> list[dict]:
        return [
            {"fields": extract_fields(item), "json": compact(item)}
            for item in items(document)
        ]

    def extract_fields(element: str) -> dict | None:
        if (post := parse_object_members(element)) is None:
            return None
        user = parse_object_members(post.get("user")) or {}
        post_fields = {name: as_text(post.get(name)) for name in POST_FIELDS}
        return post_fields | {
            "user": {name: as_text(user.get(name)) for name in USER_FIELDS}
        }

    def build_element(
        fields: Column, value: Column | None = None, json: Column | None = None
    ) -> Column:
        value = lit(value).cast("variant")
        json = lit(json).cast("string")
        return struct(fields.alias("fields"), value.alias("value"), json.alias("json"))

    spark_parsed = when(
        ~text.rlike(ALTERED_BY_SPARK), parse_json_as(text, "array<variant>")
    )
    return_type = pa.list_(pa.struct({"fields": ELEMENT_FIELDS, "json": pa.string()}))
    exact_parsed = map_valid_json(
        parse_exact, return_type, get_unparsed_array(text, col("elements"))
    )
    fields_type = from_arrow_type(ELEMENT_FIELDS)
    elements = coalesce(
        transform(
            "elements",
            lambda value: build_element(value.try_cast(fields_type), value=value),
        ),
        transform(
            exact_parsed, lambda item: build_element(item["fields"], json=item["json"])
        ),
    )
    return rows.withColumn("elements", spark_parsed).withColumn("elements", elements)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Explode raw documents that are JSON arrays, of any size or depth, into one row per element.

    The output has the staging table columns plus `filename`, with the document's `id` as
    `delivery_id` and `insert_ts` as `delivered_ts`. Elements with a missing or invalid id get a
    `reason` and their JSON text in `element`. Both columns are null for valid elements.
    """
    parsed = with_parsed_elements(repartition_small_input(documents), col("json_file"))
    # Exploding a bare column would make Spark infer a filter on it, which re-parses the JSON.
    explode_expr = posexplode(coalesce("elements", array()))
    exploded = parsed.select("id", "filename", "insert_ts", explode_expr)
    elements = exploded.select("*", "col.*").withColumns(
        {
            "post_id": whole_number(col("fields.postId")),
            "user_id": whole_number(col("fields.user.userId")),
        }
    )
    validated = elements.selectExpr(
        "post_id",
        "fields.title AS post_title",
        "user_id",
        "fields.user.name AS user_name",
        "fields.user.city AS user_city",
        "id AS delivery_id",
        "pos",
        "insert_ts AS delivered_ts",
        "filename",
        "value",
        "json",
        """CASE WHEN fields IS NULL THEN 'not_object'
                WHEN post_id IS NULL AND fields.postId IS NOT NULL THEN 'bad_post_id'
                WHEN user_id IS NULL AND fields.user.userId IS NOT NULL THEN 'bad_user_id'
                WHEN post_id IS NULL THEN 'missing_post_id'
                WHEN user_id IS NULL THEN 'missing_user_id'
           END AS reason""",
    )
    element_json = expr("if(reason IS NULL, NULL, coalesce(json, to_json(value)))")
    return validated.withColumn("element", element_json).drop("value", "json")


def is_rejected(require_keys: bool) -> Column:
    """True for an element with an invalid id or, if `require_keys` is set, a missing id."""
    reason = col("reason")
    return (
        reason.isNotNull()
        if require_keys
        else reason.isin(*BAD_ID_REASONS).eqNullSafe(True)
    )


def get_staging_rows(elements: DataFrame, require_keys: bool = False) -> DataFrame:
    """Return the accepted elements to load into the users and posts tables."""
    return elements.where(~is_rejected(require_keys)).select(*STAGED_POSTS.columns)


def get_quarantine_rows(elements: DataFrame, require_keys: bool = False) -> DataFrame:
    """Return the elements `get_staging_rows` rejects, as JSON text with their source and reason."""
    return elements.where(is_rejected(require_keys)).selectExpr(
        "delivery_id AS raw_id", "pos", "filename", "reason", "element"
    )
