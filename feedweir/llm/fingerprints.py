"""Bottom-k MinHash document fingerprints: the `size` smallest hashes of a text's word shingles.

Based on Broder, "On the Resemblance and Containment of Documents" (1997). The smallest hashes of a
union are among the smallest hashes of its inputs, so fingerprints can be merged without the texts.
A fingerprint is an ascending array of longs. One with fewer than `size` hashes contains the full
set, and estimates from such fingerprints are exact. All functions must use the same `size`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    sort_array,
    struct,
    transform,
    when,
)

from feedweir.llm.batches import (
    map_batches,
    temp_column_name,
    to_struct_array,
    with_struct_fields,
)
from feedweir.llm.words import shingle_sets
from feedweir.operators.ordering import get_top_n_per_key

# At this size, the Jaccard similarity estimate has a standard error of at most 0.045.
FINGERPRINT_SIZE = 128
SHINGLE_WORDS = 5

MAX_HASH = 2**63 - 1


def with_fingerprints(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    size: int = FINGERPRINT_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a `fingerprint` of `text`, or one per {output name: text column} entry in `columns`.

    Texts are never truncated, and equal texts have equal fingerprints. ASCII letters are lowercased
    and whitespace is normalized. A text with fewer than `shingle_words` words is a single shingle;
    a null text, or one without words, has an empty fingerprint. All input rows are preserved,
    including duplicates, as are their other columns; existing columns with an output column's name
    are overwritten. Empty input returns no rows.
    """
    source_cols = dict(columns or {"fingerprint": "text"})

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, shingle_words)
        ranks = np.repeat(shingles.sizes(), shingles.sizes()) - shingles.remaining()
        return shingles.where(ranks < size).to_arrow()

    def fingerprint_batch(texts: pa.StructArray) -> pa.Array:
        return to_struct_array(
            **{name: compute_fingerprints(texts.field(name)) for name in source_cols}
        )

    input_struct = struct(
        *[col(source).alias(name) for name, source in source_cols.items()]
    )
    result_schema = ", ".join(f"`{name}` array<long>" for name in source_cols)
    return with_struct_fields(
        df, map_batches(fingerprint_batch, result_schema, input_struct)
    )


def merge_fingerprints(
    left: Column, right: Column, size: int = FINGERPRINT_SIZE
) -> Column:
    """Return the fingerprint of the union of two texts' shingles.

    Merging segments that overlap by one word less than a shingle gives the full text's fingerprint.
    """
    return F.slice(sort_array(array_union(left, right)), 1, size)


def merge_fingerprints_by_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "fingerprint",
    size: int = FINGERPRINT_SIZE,
) -> DataFrame:
    """Merge fingerprints into one row per key, for example across a source's documents.

    Each task emits at most `size` hashes per key. Null keys form their own group, and a null
    fingerprint is treated as empty.
    """
    hashes_df = df.select(*keys, explode_outer(column).alias(column)).distinct()
    bottom_k_df = get_top_n_per_key(
        hashes_df, keys, [asc_nulls_last(column)], size, temp_column_name("rank")
    )
    return bottom_k_df.groupBy(*keys).agg(
        sort_array(collect_list(column)).alias(column)
    )


def estimate_jaccard(
    left: Column, right: Column, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Return 1 if both are empty."""
    sample = merge_fingerprints(left, right, size)
    return _size_ratio(array_intersect(array_intersect(left, right), sample), sample)


def estimate_containment(
    query: Column, reference: Column, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the fraction of `query`'s shingles in `reference`. Return 1 if `query` is empty.

    Return null if `reference` is so much larger that all its retained hashes are below `query`'s.
    """
    # A fingerprint contains every shingle hash of its text up to its largest retained hash.
    hash_threshold = coalesce(get(reference, size - 1), lit(MAX_HASH))
    sample = F.filter(query, lambda value: value <= hash_threshold)
    can_estimate = (F.size(sample) > 0) | (F.size(query) == 0)
    return when(can_estimate, _size_ratio(array_intersect(query, reference), sample))


def distinct_shingles(hashes: Column, size: int = FINGERPRINT_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum values (KMV) estimator."""
    normalized_kth_hash = get(hashes, size - 1) / 2.0**64 + 0.5
    return coalesce((size - 1) / normalized_kth_hash, F.size(hashes).cast("double"))


def to_hex(hashes: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _size_ratio(subset: Column, superset: Column) -> Column:
    return when(F.size(superset) == 0, 1.0).otherwise(F.size(subset) / F.size(superset))
