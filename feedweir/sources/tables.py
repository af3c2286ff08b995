"""Read tables from a warehouse or from a directory with one `<table>.parquet` per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedweir.schemas import STAGE_FILES, Table
from feedweir.scratch import new_scratch_path
from feedweir.session import run_concurrently
from feedweir.sources.files import Folder
from feedweir.sources.snapshot import Snapshot
from feedweir.sources.stage import list_stage, read_stage
from feedweir.sources.warehouse import Warehouse


class ParquetTables:
    """Table source with one Parquet file or directory per table, read with the declared schemas."""

    def __init__(self, spark: SparkSession, folder: Folder) -> None:
        self.spark, self.folder = spark, folder

    def has(self, table: Table) -> bool:
        return self.folder.has(f"{table.name}.parquet")

    def origin(self, table: Table) -> str:
        return self.folder / f"{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.origin(table))

    def stage_listing(self, with_empty: bool = False) -> DataFrame:
        """Build a listing equivalent to `list_stage` from the `stage_files` table."""
        listing_df = self.read(STAGE_FILES).selectExpr(
            "filename", "bigint(octet_length(content)) AS size_bytes", "modified_ts"
        )
        return listing_df if with_empty else listing_df.where("size_bytes > 0")


class WarehouseTables:
    """Table source backed by a warehouse's latest commit. `stage_files` is read from its stage."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.snapshot = warehouse.snapshot()
        self.stage_dir = warehouse.stage_dir

    def has(self, table: Table) -> bool:
        return bool(self.snapshot.parts(table))

    def origin(self, table: Table) -> Snapshot:
        return self.snapshot

    def read(self, table: Table) -> DataFrame:
        if table is STAGE_FILES:
            return read_stage(self.snapshot.spark, self.stage_dir).select(
                *table.columns
            )
        return self.snapshot.read(table)

    def stage_listing(self, with_empty: bool = False) -> DataFrame:
        return list_stage(self.snapshot.spark, self.stage_dir, with_empty)


def open_tables(spark: SparkSession, data_dir: str) -> ParquetTables | WarehouseTables:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return WarehouseTables(warehouse)
    return ParquetTables(spark, warehouse.root)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return open_tables(spark, data_dir).read(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables. Warehouse tables are all read from the same snapshot."""
    source = open_tables(spark, data_dir)
    return [source.read(table) for table in tables]


def read_with_source_schema(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read tables like `read_tables`, but infer plain Parquet schemas from the files."""
    source = open_tables(spark, data_dir)
    if isinstance(source, ParquetTables):
        return [spark.read.parquet(source.origin(table)) for table in tables]
    return [source.read(table) for table in tables]


def create_shallow_clone(
    spark: SparkSession, data_dir: str, *tables: Table, root: str | None = None
) -> Warehouse:
    """Create a warehouse containing only shallow clones of `tables` from `data_dir`.

    No data is copied, and writes to the clone don't affect `data_dir`. The clone is created at
    `root`, which defaults to a new path in the scratch directory.
    """
    source = open_tables(spark, data_dir)
    warehouse = Warehouse.create(spark, root or new_scratch_path(spark, "warehouse"))
    if tables:
        with warehouse.change() as txn:
            run_concurrently(
                spark, *[partial(txn.attach, t, source.origin(t)) for t in tables]
            )
    return warehouse
