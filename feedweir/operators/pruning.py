"""Prune a stored table to the rows relevant to a batch before any shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    broadcast,
    col,
    expr,
    get,
    lit,
    when,
)

from feedweir.operators.skew import fits_broadcast
from feedweir.scratch import materialize_as_parquet


def range_index(starts: Sequence[int], value: Column) -> Column:
    """Count the ascending `starts` that are <= `value` using binary search. Return 0 for null."""
    starts_array = expr(
        f"CAST(array({', '.join(f'{start}L' for start in starts)}) AS array<long>)"
    )
    steps = array(
        *[lit(1 << bit) for bit in reversed(range(len(starts).bit_length() + 1))]
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(starts_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def build_pruning_filter(
    batch: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps at least the rows whose numeric `column` value is in `batch`.

    A min/max predicate enables Parquet row group skipping. Small batches add a broadcast semi join.
    """
    count, min_value, max_value = batch.agg(
        F.count(column), F.min(column), F.max(column)
    ).first()

    def prune(df: DataFrame) -> DataFrame:
        rows_in_range = df.where(col(column).between(min_value, max_value))
        if not fits_broadcast(count):
            return rows_in_range
        return rows_in_range.join(
            broadcast(batch.select(column)), column, "semi"
        ).select(*df.columns)

    return prune


def filter_by_ids(df: DataFrame, ids: DataFrame, id_count: int) -> DataFrame:
    """Return the rows of `df` whose `id` is in `ids`, avoiding a shuffle of `df` where possible.

    If `id_count` is too large to broadcast, ids are packed into 64-bit bitmaps, which works well
    for sequential ids.
    """
    if fits_broadcast(id_count):
        return df.join(broadcast(ids.select("id")), "id", "semi")
    block = expr("id >> 6")
    bit_mask = expr("1L << int(id & 63)")
    bitmaps = materialize_as_parquet(
        ids.groupBy(block.alias("block")).agg(bit_or(bit_mask).alias("bits")), "ids"
    )
    bitmaps = broadcast(bitmaps) if fits_broadcast(bitmaps.count()) else bitmaps
    return df.join(
        bitmaps,
        (block == bitmaps.block) & (bit_mask.bitwiseAND(bitmaps.bits) != 0),
        "semi",
    )
