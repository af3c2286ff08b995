"""Skew-aware row numbers, lag/lead and running totals.

A standard window processes each key in a single task, and an unpartitioned window processes the
whole table in one. This module splits such groups into slices: range partitions of the sort order,
of roughly equal size. Each slice is processed independently, then adjusted with a carry-over
computed from one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from feedweir.operators.skew import fits_broadcast, build_hot_key_filter, salted_join
from feedweir.scratch import materialize, materialize_as_parquet

# `monotonically_increasing_id` stores the row offset within a partition in its lower 33 bits.
ROW_OFFSET_MASK = (1 << 33) - 1


def _range_partition(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `rows`, adding `_slice` (partition id) and `_place` (0-based offset).

    Range bounds are sampled and can differ between evaluations, so the result is materialized.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    offset = monotonically_increasing_id().bitwiseAND(ROW_OFFSET_MASK)
    return materialize(
        partitioned.withColumns({"_slice": spark_partition_id(), "_place": offset})
    )


def _count_partitions(sliced: DataFrame) -> int:
    return max(sliced.rdd.getNumPartitions(), 1)


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add column `name` with consecutive row numbers in sort order, starting at `after + 1`."""
    sliced = _range_partition(rows, order_by)
    last_slice = _count_partitions(sliced) - 1
    # Collects one row per slice, so the result is bounded by the number of shuffle partitions.
    slice_sizes = dict(sliced.groupBy("_slice").count().collect()) if last_slice else {}
    preceding_sizes = (slice_sizes.get(slice_id, 0) for slice_id in range(last_slice))
    starts_sql = ", ".join(
        f"{start}L" for start in accumulate(preceding_sizes, initial=after + 1)
    )
    row_number = expr(f"array({starts_sql})[_slice] + _place")
    return sliced.withColumn(name, row_number).drop("_slice", "_place")


def rank_rows(
    rows: DataFrame, order_by: Sequence[Column | str], rank_by: str, name: str
) -> DataFrame:
    """Sort `rows` and rank them by `rank_by`, the first sort column (non-null numeric or temporal).

    Tied rows share the lowest row number for their value. A small rank table is broadcast, which
    preserves the partitioning and order of the rows.
    """
    numbered = number_rows(rows, order_by, "_number")
    ranks = materialize_as_parquet(
        numbered.groupBy(rank_by).agg(F.min("_number").alias(name)), "ranks"
    )
    if fits_broadcast(ranks.count()):
        return numbered.join(broadcast(ranks), rank_by).drop("_number")
    return salted_join(numbered, ranks, [rank_by]).orderBy("_number").drop("_number")


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return `order_by` and `values` from each key's first row, using map-side aggregation."""
    first = F.min(struct(*order_by, *values)).alias("_row")
    return rows.groupBy(*keys).agg(first).select(*keys, "_row.*")


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return `order_by` and `values` from each key's last row, using map-side aggregation."""
    last = F.max(struct(*order_by, *values)).alias("_row")
    return rows.groupBy(*keys).agg(last).select(*keys, "_row.*")


def get_top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first `count` rows per key, with their 1-based rank in column `name`.

    Spark limits each task to `count` rows per key before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(name, rank).where(col(name) <= count)


@dataclass(frozen=True)
class SkewAwareWindow:
    """Builder that adds window function columns to rows partitioned by key.

    Hot keys are split into slices; all other keys use a standard window. The sort order must have
    no ties within a key.

        SkewAwareWindow.of(log, ["procedure_name"], ["run_timestamp", "log_id"])
            .with_next("next_status", F.col("status"))
            .rows()
    """

    _window: WindowSpec
    _whole: DataFrame | None
    _sliced: DataFrame | None = None
    _slice_count: int = 0
    _placed: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        *,
        distinct: bool = False,
        drop_ties: Callable[[DataFrame], DataFrame] | None = None,
        sized_by: DataFrame | None = None,
    ) -> SkewAwareWindow:
        """Create a window over `rows`. If `keys` is empty, the ordering is global.

        `distinct` drops duplicate rows first. `drop_ties` deduplicates rows with the same key and
        sort values; for non-hot keys it shares the window's shuffle. `sized_by` is an alternative
        DataFrame for hot key detection, useful when it is cheaper to scan than `rows`.
        """
        window = Window.partitionBy(*keys).orderBy(*order_by)
        if not keys:
            unsliced, hot_rows = None, rows
        elif (
            is_hot := build_hot_key_filter(rows if sized_by is None else sized_by, keys)
        ) is None:
            unsliced, hot_rows = rows, None
        else:
            unsliced = rows.where(~is_hot)
            hot_rows = rows.where(is_hot)
        if drop_ties is not None:
            unsliced = (
                None if unsliced is None else drop_ties(unsliced.repartition(*keys))
            )
            hot_rows = None if hot_rows is None else drop_ties(hot_rows)
        if distinct and unsliced is not None:
            unsliced = unsliced.repartition(*keys).distinct()
        if hot_rows is None:
            return cls(window, unsliced)
        sliced = cls.in_slices(
            hot_rows.distinct() if distinct else hot_rows, keys, order_by
        )
        return replace(sliced, _whole=unsliced)

    @classmethod
    def in_slices(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> SkewAwareWindow:
        """Create a window that slices every key, for tables with only a few large keys."""
        sliced = _range_partition(rows, [*keys, *order_by])
        # Structs compare null fields as equal, which makes the join on `_key` null-safe.
        key = struct(*keys) if keys else lit(0)
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return cls(
            window, None, sliced.withColumn("_key", key), _count_partitions(sliced)
        )

    def with_previous(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the previous non-null `value` (lag). Wrap `value` in a struct to include nulls."""
        return self._with_neighbour(name, value, "lag", max_by)

    def with_next(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the next non-null `value` (lead). Wrap `value` in a struct to include nulls."""
        return self._with_neighbour(name, value, "lead", min_by)

    def with_running_total(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the sum of `value` up to and including each row. Nulls count as 0."""
        return self._with_running(
            name,
            zeroifnull(value),
            F.sum,
            lambda subtotal, carry: subtotal + zeroifnull(carry),
        )

    def with_running_max(self, name: str, value: Column) -> SkewAwareWindow:
        """Add the maximum of `value` up to and including each row."""
        return self._with_running(name, value, F.max, greatest)

    def with_stretches(self, columns: Sequence[str]) -> SkewAwareWindow:
        """Number each group of consecutive rows with equal `columns` (gaps and islands).

        Adds `stretch_no`, starting at 1 per key, and `previous`, the prior row's `columns` struct.
        """
        current = struct(*columns)
        changed = (~current.eqNullSafe(col("previous"))).cast("long")
        return self.with_previous("previous", current).with_running_total(
            "stretch_no", changed
        )

    def rows(self) -> DataFrame:
        parts = [part for part in (self._whole, self._sliced) if part is not None]
        return reduce(
            DataFrame.unionByName, [p.drop("_key", "_slice", "_place") for p in parts]
        )

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_func: str,
        boundary_agg: Callable[..., Column],
    ) -> SkewAwareWindow:
        neighbour = expr(f"{offset_func}(`{name}`) IGNORE NULLS").over
        boundary_value = boundary_agg(name, when(col(name).isNotNull(), col("_place")))
        return self._with_column(
            name,
            value,
            within=neighbour,
            summary=boundary_value,
            across=neighbour,
            merge=coalesce,
        )

    def _with_running(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[str], Column],
        merge: Callable[[Column, Column], Column],
    ) -> SkewAwareWindow:
        agg_expr = agg_func(name)
        start = Window.unboundedPreceding
        return self._with_column(
            name,
            value,
            within=lambda window: agg_expr.over(
                window.rowsBetween(start, Window.currentRow)
            ),
            summary=agg_expr,
            across=lambda window: agg_expr.over(window.rowsBetween(start, -1)),
            merge=merge,
        )

    def _with_column(
        self,
        name: str,
        value: Column,
        *,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        merge: Callable[[Column, Column], Column],
    ) -> SkewAwareWindow:
        """Apply `within` to each key or slice, then adjust the results across slice boundaries.

        Each slice is aggregated with `summary`. `across` computes each slice's carry-over from the
        key's summaries, and `merge` combines it with the slice's local result.
        """
        unsliced, sliced = self._whole, self._sliced
        if unsliced is not None:
            unsliced = unsliced.withColumn(name, value).withColumn(
                name, within(self._window)
            )
        if sliced is not None:
            slice_keys = ["_key", "_slice"]
            input_rows = sliced = sliced.withColumn(name, value)
            if not self._placed:
                # Give each slice its own task; hash partitioning could put several in one.
                sliced = sliced.repartitionById(self._slice_count, "_slice")
            sliced = sliced.withColumn(
                name, within(Window.partitionBy(*slice_keys).orderBy("_place"))
            )
            if self._slice_count > 1:
                carry = across(Window.partitionBy("_key").orderBy("_slice")).alias(
                    "_carried"
                )
                carryovers = (
                    input_rows.groupBy(*slice_keys)
                    .agg(summary.alias(name))
                    .select(*slice_keys, carry)
                )
                # Materialize this small table so Spark knows its size and can broadcast it.
                joined = sliced.join(
                    materialize_as_parquet(carryovers, "carried"), slice_keys, "left"
                )
                sliced = joined.withColumn(name, merge(col(name), col("_carried")))
            sliced = sliced.select(*input_rows.columns)
        return replace(self, _whole=unsliced, _sliced=sliced, _placed=True)
