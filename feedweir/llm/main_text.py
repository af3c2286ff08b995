"""Extract the main text of web pages by comparing each page with others from the same host.

Pages are parsed into outlines map-side, so no HTML is shuffled. Repeated text is first counted
across all pages of a host. The pages are then split into batches for alignment, with the host-level
counts attached. This distributes a large host across all tasks, and each task holds only one batch
in memory at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, pmod, when, xxhash64, zeroifnull

from feedweir.llm.batches import map_batches
from feedweir.llm.page_outline import Node, parse_outline
from feedweir.llm.site_counts import find_repeated_leaves
from feedweir.llm.url_filter import extract_host
from feedweir.llm.wrappers import RepeatStats, extract_main_texts

# Target pages per batch. A batch holds at most twice this many, and fewer if the pages are large.
COHORT_PAGES = 32
PAGE_BATCH_CHARS = 16 << 20

# The shard size is chosen so that at most this many hosts are split into multiple shards.
MAX_SPLIT_HOSTS = 100_000

RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text) for each input row of (page_id, url, html).

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms,
    scripts, styles and reader comments. Character references are decoded, whitespace within a
    block is collapsed to one space, and blocks are joined in document order by a blank line.

    Pages are parsed in full, regardless of size or nesting depth. Null or empty html, or a page
    with no article, yields empty text. If a page has no host or is its host's only page, extraction
    uses just its own markup and prose, with ties going to the first element. Duplicate pages do not
    cause their article to be treated as boilerplate. Every row produces a result, including
    duplicates and rows with a null id. Other columns are ignored. Empty input yields empty output.
    """
    host = extract_host(col("url"))
    keyed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        "html",
        when(host != "", xxhash64(host)).alias("site"),
        xxhash64("page_id", "url", "html").alias("draw"),
    )
    pages_per_shard = max(COHORT_PAGES, pages.count() // MAX_SPLIT_HOSTS + 1)
    site_key = zeroifnull("site").alias("dealt_as")
    large_sites = (
        keyed_pages.groupBy(site_key).count().where(col("count") > pages_per_shard)
    )
    with_counts = keyed_pages.select("*", site_key).join(
        broadcast(large_sites), "dealt_as", "left"
    )
    shard = zeroifnull(pmod("draw", ceil(col("count") / pages_per_shard))).alias(
        "shard"
    )
    outline = map_batches(_serialize_outlines, "string", "html").alias("outline")
    outlines = with_counts.select("site", shard, "draw", "page_id", "url", outline)
    # Scanning the pages twice avoids materializing all outlines; the union avoids a second shuffle.
    pages_with_host = with_counts.where(col("site").isNotNull()).select(
        "site", shard, "draw", "html"
    )
    combined = outlines.unionByName(
        find_repeated_leaves(pages_with_host), allowMissingColumns=True
    )
    sort_keys = "site", "shard", "draw", col("repeats").isNull()
    partitioned = combined.repartition("site", "shard").sortWithinPartitions(*sort_keys)
    return partitioned.mapInArrow(
        _extract_partition, "page_id long, url string, text string"
    )


def _serialize_outlines(pages: pa.Array) -> pa.Array:
    outlines = (parse_outline(markup or "") for markup in pages.to_pylist())
    serialized = (
        json.dumps([title, root.to_lists()], ensure_ascii=False)
        for title, root in outlines
    )
    return pa.array(serialized, pa.string())


def _batch_pages(pages: Iterator[dict]) -> Iterator[list[dict]]:
    """Batch consecutive pages, flushing only half of a full buffer to avoid a single-page batch."""
    buffer: list[dict] = []
    for page in pages:
        buffer.append(page)
        buffer_chars = sum(len(buffered["outline"]) for buffered in buffer)
        if len(buffer) > 2 * COHORT_PAGES or (
            len(buffer) > 3 and buffer_chars > PAGE_BATCH_CHARS
        ):
            half = len(buffer) // 2
            yield buffer[:half]
            del buffer[:half]
    yield buffer


def _attach_repeats(rows: Iterator[dict]) -> Iterator[dict]:
    """Yield each page row with the preceding `repeats`, if any, for its page hash (`draw`)."""
    for _, group in groupby(rows, itemgetter("site", "draw")):
        repeats = []
        for row in group:
            if row["repeats"] is None:
                yield row | {"repeats": repeats}
            else:
                repeats = row["repeats"]


def _extract_batch_texts(page_batch: list[dict]) -> list[str]:
    pages, repeats = [], {}
    for page in page_batch:
        title, serialized_root = json.loads(page["outline"])
        pages.append((title, root := Node.from_lists(serialized_root)))
        leaves = root.leaves()
        for repeat in page["repeats"]:
            repeats[leaves[repeat["leaf"]]] = RepeatStats(
                *itemgetter(*RepeatStats._fields)(repeat)
            )
    return extract_main_texts(pages, repeats)


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _attach_repeats(row for batch in batches for row in batch.to_pylist())
    for (site, _), shard in groupby(rows, itemgetter("site", "shard")):
        for page_batch in (
            ([page] for page in shard) if site is None else _batch_pages(shard)
        ):
            results = [
                page | {"text": text}
                for page, text in zip(page_batch, _extract_batch_texts(page_batch))
            ]
            yield pa.RecordBatch.from_pylist(results, RESULT_SCHEMA)
