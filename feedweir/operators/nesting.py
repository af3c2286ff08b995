"""Rebuild nested JSON documents in the feed's schema from flat staging rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, to_json

from feedweir.operators.skew import build_hot_key_filter, repartition_small_input

# Maps a staging row to a feed element.
ELEMENT_STRUCT_SQL = """named_struct(
    'postId', post_id,
    'title', post_title,
    'user', named_struct('userId', user_id, 'name', user_name, 'city', user_city))"""

# Very large deliveries are assembled in parallel, in chunks of this many positions.
ELEMENTS_PER_CHUNK = 10_000


def _concat_in_order(fragments: DataFrame, *keys: Column | str) -> DataFrame:
    """Concatenate each group's distinct `text` fragments with commas, ordered by `place`."""
    sorted_fragments = expr(
        "sort_array(collect_set(struct(place, elements, text))) AS pieces"
    )
    return (
        fragments.groupBy(*keys)
        .agg(sorted_fragments)
        .withColumn(
            "elements", expr("aggregate(pieces.elements, 0L, (sum, n) -> sum + n)")
        )
        .withColumn("text", expr("array_join(pieces.text, ',')"))
    )


def nest_documents(
    staged: DataFrame, part_elements: int = ELEMENTS_PER_CHUNK
) -> DataFrame:
    """Build one JSON array per delivery from its deduplicated rows, ordered by position.

    Each document is a single value, so it must fit in memory. If a delivery is a hot key, its
    elements are sorted and concatenated in parallel chunks, which are combined in the last step.
    """
    element_json = to_json(expr(ELEMENT_STRUCT_SQL), {"ignoreNullFields": "false"})
    fragments = repartition_small_input(staged).withColumns(
        {"place": col("pos"), "elements": lit(1), "text": element_json}
    )
    if build_hot_key_filter(staged, ["delivery_id"]) is not None:
        chunk_index = expr(f"pos div {part_elements} AS place")
        fragments = _concat_in_order(fragments, "delivery_id", chunk_index)
    return _concat_in_order(fragments, "delivery_id").selectExpr(
        "delivery_id", "elements", "concat('[', text, ']') AS document"
    )
