"""Group near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a signature for every text, and deduplicate identical sets to one representative each.
2. Bucket representatives that match in an LSH band. Assign each bucket to a highly connected
   representative, its pivot. All buckets of a pivot form one candidate group.
3. Recompute shingles for the candidates only, and verify their links against the full sets.
4. Find the connected components of the links. These are the near-duplicate groups.

Texts are scanned twice. They are shuffled only if there are too many candidate ids to broadcast.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    struct,
    when,
    xxhash64,
)

from feedweir.llm.batches import (
    map_batches,
    temp_column_name,
    to_struct_array,
    with_struct_fields,
)
from feedweir.llm.lookups import LookupTable
from feedweir.llm.set_links import verify_candidate_links
from feedweir.llm.similarity_sketch import LshBanding
from feedweir.llm.words import shingle_sets
from feedweir.operators.components import find_connected_components
from feedweir.scratch import materialize_as_parquet

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each input row of (doc_id, text).

    A document's shingle set holds the distinct n-grams of `shingle_words` words in its full text,
    with A-Z lowercased; a shorter text is a single shingle. Documents are linked if their Jaccard
    similarity is at least `threshold` (inclusive). `component_id` is the smallest id in the
    connected component, and that document is `kept`. A pair exactly at the threshold is missed with
    probability `false_negative_rate`, and more similar pairs far less often. Shingles are compared
    as 64-bit hashes.

    Text that is null or has no words has an empty set and is never linked. A row with a null id is
    never linked either; it has a null component and is kept. Every row produces a result, including
    duplicates. Rows with the same id but different text may cause their groups to merge. Other
    columns are ignored. Empty input yields empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not {threshold}"
        )
    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    signature_fn = partial(
        _compute_signatures,
        shingle_words,
        LshBanding.for_threshold(threshold, false_negative_rate),
    )
    signature = map_batches(
        signature_fn, "n_shingles long, digest binary, bands array<long>", "text"
    )
    signatures = materialize_as_parquet(
        with_struct_fields(texts, signature).drop("text"), "sketches"
    )

    by_digest = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
        "digest"
    )
    representatives = materialize_as_parquet(
        by_digest.agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        ),
        "classes",
    )
    members = _find_candidate_groups(representatives)
    candidate_sets = _build_candidate_shingle_sets(texts, members, shingle_words)
    links = verify_candidate_links(
        members, candidate_sets, Fraction(threshold).limit_denominator(10**6)
    )
    roots = find_connected_components(links, "doc_id", "linked_id").withColumnRenamed(
        "node", "doc_id"
    )

    duplicates = representatives.join(roots, "doc_id", "left").where(
        "copies > 1 OR root IS NOT NULL"
    )
    components = duplicates.select("digest", coalesce("root", "doc_id").alias("root"))
    with_roots = LookupTable.store(components, "components").join_to(
        signatures.drop("bands"), "digest"
    )
    doc_id = col("doc_id")
    component_id = when(doc_id.isNotNull(), coalesce("root", doc_id))
    return with_roots.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`.

    All columns are preserved, and exact duplicates are reduced to one row. Rows with no links,
    such as empty texts, are all kept.
    """
    key_col = temp_column_name("key")
    keep_col = temp_column_name("stays")
    groups = find_near_duplicate_groups(documents, shingle_words, threshold)
    by_id = groups.where("n_shingles > 0").groupBy(col("doc_id").alias(key_col))
    keep_flags = by_id.agg(F.max("kept").alias(keep_col), count("*").alias("rows"))
    duplicate_ids = LookupTable.store(
        keep_flags.where(~col(keep_col) | (col("rows") > 1)).drop("rows"), "fates"
    )
    flagged = duplicate_ids.join_to(
        documents.withColumn(key_col, col("doc_id").cast("long")), key_col
    )
    deduplicated = flagged.where(col(keep_col).isNull())
    if not duplicate_ids.rows.where(keep_col).isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.where(keep_col).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(key_col, keep_col)


def _compute_signatures(
    shingle_words: int, banding: LshBanding, texts: pa.Array
) -> pa.Array:
    sets = shingle_sets(texts, shingle_words)
    digests = pa.array(map(xxhash.xxh3_128_digest, sets.lists()), pa.binary())
    return to_struct_array(
        n_shingles=sets.sizes(), digest=digests, bands=banding.keys(sets).to_arrow()
    )


def _find_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return (pivot, doc_id) such that any two representatives in an LSH bucket share a pivot."""
    bands = representatives.select("doc_id", explode("bands").alias("bucket"))
    shared_buckets = LookupTable.store(
        bands.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    by_doc = shared_buckets.join_to(bands, "bucket", "inner").groupBy("doc_id")
    # An original has the most collisions with its copies, so it becomes their buckets' pivot.
    collisions = by_doc.agg(
        F.sum("count").alias("mates"), collect_list("bucket").alias("buckets")
    )
    bucket_docs = materialize_as_parquet(collisions, "ranked").select(
        "doc_id", "mates", explode("buckets").alias("bucket")
    )
    leader = F.min(struct((-col("mates")).alias("rank"), "doc_id")).alias("best")
    bucket_leaders = LookupTable.store(
        bucket_docs.groupBy("bucket").agg(leader), "heads"
    )
    doc_leaders = materialize_as_parquet(
        bucket_leaders.join_to(bucket_docs, "bucket", "inner")
        .select("best", "doc_id")
        .distinct(),
        "led",
    )
    # Assign each bucket to its leader's top-ranked neighbor, so a dense cluster forms one group.
    pivots = doc_leaders.groupBy(col("doc_id").alias("head")).agg(
        F.min("best")["doc_id"].alias("pivot")
    )
    leader_links = doc_leaders.select(col("best.doc_id").alias("head"), "doc_id")
    members = LookupTable.store(pivots, "pivots").join_to(leader_links, "head", "inner")
    members = members.select("pivot", explode(array("doc_id", "pivot")).alias("doc_id"))
    return materialize_as_parquet(members.distinct(), "members")


def _build_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Return (doc_id, set_key, size, shingles) for the documents in any candidate group."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, shingle_words)
        return to_struct_array(size=sets.sizes(), shingles=sets.to_arrow())

    candidate_ids = LookupTable.store(members.select("doc_id").distinct(), "candidates")
    candidates = candidate_ids.join_to(texts, "doc_id", "inner")
    sets = with_struct_fields(
        candidates,
        map_batches(compute_shingles, "size long, shingles array<long>", "text"),
    )
    keyed_sets = sets.drop("text").withColumn("set_key", xxhash64("shingles"))
    return materialize_as_parquet(
        keyed_sets.dropDuplicates(["doc_id", "set_key"]), "sets"
    )
