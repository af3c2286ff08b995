"""Helpers for running vectorized kernels on Arrow batches in Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode

from feedweir.session import limit_arrow_batch_size

Kernel = Callable[[pa.Array], pa.Array]


def map_batches_with_init(
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    column: Column | str,
    num_chunks: int = 1,
) -> Column:
    """Apply a kernel to each batch of `column`, initializing the kernel once per task.

    For memory-intensive kernels, set `num_chunks` to split each batch into smaller chunks.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            chunk_size = len(batch) // num_chunks + 1
            yield from (
                kernel(batch.slice(start, chunk_size))
                for start in range(0, len(batch), chunk_size)
            )
        # The Python worker is reused across tasks and would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)(column)


def map_batches(kernel: Kernel, return_type: str, column: Column | str) -> Column:
    """Apply `kernel` to each batch of `column`. It must return one value per input value."""
    return map_batches_with_init(lambda: kernel, return_type, column)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from equal-length sequences, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def temp_column_name(prefix: str) -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of `struct_col` into columns, replacing any with the same names.

    The struct goes through `explode` so that a later filter on a field doesn't evaluate it twice.
    """
    temp_name = temp_column_name("record")
    with_struct_df = df.withColumn(temp_name, explode(array(struct_col)))
    fields = with_struct_df.schema[temp_name].dataType.fieldNames()
    return with_struct_df.drop(*fields).select("*", f"{temp_name}.*").drop(temp_name)
