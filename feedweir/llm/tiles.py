"""Compare sets pairwise in bounded-size tiles, without materializing a row per pair.

Each set is represented by its symmetric `difference` from a core set shared by the whole tile. If
the core is empty, this is the set itself. A task compares all sets in a tile at once and emits only
a spanning forest of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod

from feedweir.llm.words import RaggedArray
from feedweir.session import get_shuffle_partitions

# A block holds about this many sets, or fewer if they are large. A tile has one or two blocks.
BLOCK_SETS = 128
BLOCK_ELEMENTS = 1 << 19

TILE_KEY = ("pivot", "cell", "tile")

# A tile's incidence matrix is built in chunks of this many columns (one per set element).
MATRIX_COLUMNS = 1 << 14
LINKS_PER_BATCH = 10_000

ColumnOrArray = Column | np.ndarray


def block_fill_ratio(elements: Column) -> Column:
    """Return the fraction of a block occupied by a set with the given number of elements."""
    return greatest(elements / BLOCK_ELEMENTS, lit(1 / BLOCK_SETS))


def meets_jaccard_threshold(
    distance: ColumnOrArray, size_sum: ColumnOrArray, threshold: Fraction
) -> ColumnOrArray:
    """Check the Jaccard threshold from two sets' symmetric difference size and summed sizes."""
    numerator, denominator = threshold.as_integer_ratio()
    return distance * (denominator + numerator) <= size_sum * (denominator - numerator)


def links_in_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (doc_id, linked_id) edges that connect the similar sets within each tile.

    `sets` has the `TILE_KEY` columns, `doc_id`, `size` and `difference`.
    """
    rows = sets.select(*TILE_KEY, "doc_id", "size", "difference")
    # A cell's tiles are numbered consecutively and assigned to partitions round-robin.
    num_partitions = get_shuffle_partitions(sets.sparkSession)
    partition_id = pmod(
        F.hash("pivot", "cell") + col("tile").cast("long"), num_partitions
    ).cast("int")
    partitioned = rows.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions(*TILE_KEY)
    return partitioned.mapInArrow(
        partial(_compare_tiles, threshold), "doc_id long, linked_id long"
    )


def _compare_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            *key_columns, ids, sizes = (
                column.to_numpy().tolist() for column in batch.columns[:-1]
            )
            yield from zip(
                zip(*key_columns),
                ids,
                sizes,
                RaggedArray.from_arrow(batch["difference"]).lists(),
            )

    def iter_links() -> Iterator[dict]:
        for _, tile_rows in groupby(iter_rows(), itemgetter(0)):
            _, ids, sizes, differences = zip(*tile_rows)
            adjacency = meets_jaccard_threshold(
                _pairwise_distances(differences), np.add.outer(sizes, sizes), threshold
            )
            for node, root in enumerate(_connected_components(adjacency)):
                if node != root:
                    yield {"doc_id": ids[node], "linked_id": ids[root]}

    links = iter_links()
    while link_batch := list(islice(links, LINKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(link_batch)


def _pairwise_distances(sets: tuple[np.ndarray, ...]) -> np.ndarray:
    """Compute pairwise symmetric difference sizes from the incidence matrix times its transpose."""
    sizes = np.array([len(elements) for elements in sets])
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared[element_ids]]
    columns = (is_shared.cumsum() - 1)[element_ids[is_shared[element_ids]]]
    width = is_shared.sum()
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, width, MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, width - start)), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return np.add.outer(sizes, sizes) - 2 * overlaps


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(adjacency)).min(axis=1)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
