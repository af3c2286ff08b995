"""Count how many of a host's pages contain the same text at the same location.

Slots are only defined for pages that are aligned together, so locations here are identified by
their DOM path, which can be computed from a single page. Only hashes are counted, and all sums use
partial aggregation, so a large host or a common text never causes task skew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    inline,
    min_by,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedweir.llm.batches import map_batches, with_struct_fields
from feedweir.llm.lookups import LookupTable
from feedweir.llm.page_outline import HEADINGS, Node, parse_outline
from feedweir.llm.wrappers import MIN_REPEAT_PAGES, RepeatStats, PageContent
from feedweir.scratch import materialize_as_parquet

# Optional elements may precede or follow a text, and names may be auto-generated. A location is
# therefore encoded three ways: by sibling index from the start, from the end, and by names only.
LOCATION_KINDS = 3

SUMMARY_SCHEMA = pa.struct(
    {
        "names": pa.int64(),
        "body": pa.int64(),
        "chars": pa.int64(),
        "blocks": pa.list_(pa.struct({"block": pa.int64(), "length": pa.int64()})),
        "leaves": pa.list_(
            pa.struct({"text": pa.int64(), "places": pa.list_(pa.int64())})
        ),
    }
)


def find_repeated_leaves(pages: DataFrame) -> DataFrame:
    """Return `repeats` for each distinct page that shares text with another page on its site.

    `pages` has columns `site`, `html` and `draw` (a hash of the whole page). All columns except
    `html` are returned. Each entry in `repeats` has a `leaf` index in document order and the
    fields of its `RepeatStats`.
    """
    keys = [name for name in pages.columns if name != "html"]
    summary = map_batches(
        _summarize_pages, from_arrow_type(SUMMARY_SCHEMA).simpleString(), "html"
    )
    summaries = materialize_as_parquet(
        with_struct_fields(pages, summary).drop("html"), "page-summaries"
    )
    repeats = LookupTable.store(_repeats(_deduplicate_pages(summaries)), "repeats")
    leaves = summaries.select(*keys, posexplode("leaves.text").alias("leaf", "text"))
    repeated_leaves = repeats.join_to(
        leaves.withColumn("key", xxhash64("site", "text")), "key", "inner"
    )
    leaf_stats = collect_set(struct("leaf", *RepeatStats._fields))
    return repeated_leaves.groupBy(*keys).agg(leaf_stats.alias("repeats"))


def _deduplicate_pages(summaries: DataFrame) -> DataFrame:
    """Return (site, leaves) for each page left after removing exact and near duplicates.

    Pages with identical blocks are kept once. A page is dropped if more than half of its text
    appears in earlier pages with the same title and headings, where pages are ordered by hash.
    """
    first_page = min_by(struct("names", "chars", "blocks", "leaves"), "draw").alias(
        "page"
    )
    unique_pages = (
        summaries.groupBy("site", "body")
        .agg(first_page)
        .select("site", "body", "page.*")
    )
    blocks = unique_pages.select("site", "names", "body", inline("blocks"))
    first_occurrences = blocks.groupBy("site", "names", "block", "length").agg(
        F.min("body").alias("body")
    )
    original_chars = first_occurrences.groupBy("site", "body").agg(
        F.sum("length").alias("own")
    )
    is_original = 2 * zeroifnull("own") >= col("chars")
    deduplicated = unique_pages.join(original_chars, ["site", "body"], "left").where(
        is_original
    )
    return materialize_as_parquet(
        deduplicated.select("site", "leaves"), "distinct-pages"
    )


def _repeats(pages: DataFrame) -> DataFrame:
    """Return the `key` and `RepeatStats` of each text at the same location on multiple pages."""
    leaves = pages.select("site", inline("leaves"))
    occurrences = leaves.select(
        "site", "text", posexplode("places").alias("kind", "place")
    )
    page_counts = occurrences.groupBy("site", "kind", "place", "text").count()
    text_stats = page_counts.groupBy("site", "text").agg(
        F.max("count").alias("pages"),
        (F.sum("count") / LOCATION_KINDS).alias("anywhere"),
    )
    location_stats = page_counts.groupBy("site", "kind", "place").agg(
        count("text").alias("texts"),
        F.min("text").alias("text"),
        F.sum("count").alias("count"),
    )
    static_locations = location_stats.where(
        (col("texts") == 1) & (col("count") >= MIN_REPEAT_PAGES)
    )
    counts_by_kind = static_locations.groupBy("site", "text", "kind").agg(
        F.sum("count").alias("count")
    )
    static_counts = counts_by_kind.groupBy("site", "text").agg(
        F.max("count").alias("alone")
    )
    repeated_texts = text_stats.where(col("pages") > 1).join(
        static_counts, ["site", "text"], "left"
    )
    site_sizes = LookupTable.store(
        pages.groupBy("site").agg(count("*").alias("site_pages")), "site-sizes"
    )
    # A common heading may be the only text at a rare location by chance, so require this for most
    # of its occurrences.
    is_mostly_static = (2 * zeroifnull("alone") > col("anywhere")).alias("unrivalled")
    key = xxhash64("site", "text").alias("key")
    return site_sizes.join_to(repeated_texts, "site").select(
        key, "pages", "site_pages", is_mostly_static
    )


def _summarize_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_summarize_page(*parse_outline(html or "")) for html in pages.to_pylist()],
        SUMMARY_SCHEMA,
    )


def _summarize_page(title: str, root: Node) -> dict:
    content = PageContent.of(title, root)
    leaf_locations = list(_iter_leaf_locations(root, 0, (0,) * LOCATION_KINDS))
    blocks = sorted((_digest(block), len(block)) for block in content.blocks)
    # Layouts may use the same path for different content, so distinguish them by the location of
    # the main heading.
    headings = [
        (leaf.tag, locations[0])
        for leaf, _, locations in leaf_locations
        if leaf.tag in HEADINGS
    ]
    layout = min(headings, key=lambda heading: heading[0], default=None)
    leaves, occurrences = [], Counter()
    for leaf, path_hash, (forward, backward, by_name) in leaf_locations:
        text_hash = _digest(path_hash, *leaf.blocks)
        # Siblings can have the same names, and a page must be counted only once per location.
        occurrences[by_name, text_hash] += 1
        locations = (
            (layout, forward),
            (layout, backward),
            (occurrences[by_name, text_hash], by_name),
        )
        leaves.append((text_hash, [_digest(*location) for location in locations]))
    body_hash = _digest(*blocks)
    return {
        "names": _digest(*content.names) if any(content.names) else body_hash,
        "body": body_hash,
        "chars": sum(length for _, length in blocks),
        "blocks": blocks,
        "leaves": leaves,
    }


def _iter_leaf_locations(
    node: Node, path_hash: int, locations: tuple
) -> Iterator[tuple[Node, int, tuple]]:
    """Yield each leaf in document order with its tag path hash and location hashes."""
    if node.blocks:
        yield node, path_hash, locations
        return
    preceding = Counter()
    remaining = Counter(child.tag for child in node.children)
    for child in node.children:
        tag = child.tag
        # Numbers and an article's topic classes are page-specific and not part of the layout.
        names = (
            tag
            if tag == "article"
            else [w for w in child.label.split() if not w.isdigit()]
        )
        steps = zip(locations, (preceding[tag], remaining[tag], names))
        child_locations = tuple(
            _digest(location, tag, step) for location, step in steps
        )
        yield from _iter_leaf_locations(child, _digest(path_hash, tag), child_locations)
        preceding[tag] += 1
        remaining[tag] -= 1


def _digest(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(map(str, parts)).encode()) - 2**63
