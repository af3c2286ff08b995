"""Transactional table storage: Parquet directories (parts) and a commit log of the active ones.

A job writes only new parts, then adds one small versioned commit file. Its writes become visible
atomically, along with counters such as a stream's last batch ID, and a failed job has no visible
effect. Updates rewrite the parts containing the affected rows; each part covers a key range.

Each table supports one writer at a time. Jobs that write different tables can run concurrently.
"""

from __future__ import annotations

import threading
import uuid
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.types import StructType

from feedweir.functions.times import timestamp_ntz_lit, utc_now
from feedweir.operators.pruning import range_index
from feedweir.schemas import CORE_TABLES, DOCUMENT_STATES, NEW, RAW_DOCUMENTS, Table
from feedweir.session import configure_session
from feedweir.sources.files import Folder
from feedweir.sources.snapshot import COMMIT_FILE_TEMPLATE, Commit, Part, Snapshot, scan

# Target row count for a rewritten part. The session setting overrides the default.
RANGE_ROWS_SETTING = "spark.feedweir.rangeRows"
RANGE_ROWS = 250_000

# Above this many ranges per table, the target range size grows to keep the commit file small.
MAX_RANGES = 2048

_commit_lock = threading.Lock()


class ConcurrentChange(RuntimeError):
    """Raised when another job commits to a table that this transaction also modified."""


def conform_to_schema(
    df: DataFrame, table: Table, now: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast `df` to the schema of `table`, retaining the extra columns in `keep`.

    Missing columns get defaults: 'N' for the document state, `now` for the `table.clock` timestamp
    column, and null otherwise. Nulls in existing columns are preserved.
    """
    defaults = {"sync_ind": lit(NEW), table.clock: timestamp_ntz_lit(now)}
    missing_columns = set(table.columns) - {name.lower() for name in df.columns}
    if table.serial in missing_columns:
        raise ValueError(
            f"rows of {table.name} need a {table.serial}; `number_rows` gives one"
        )
    filled_df = df.withColumns(
        {name: defaults.get(name, lit(None)) for name in missing_columns}
    )
    cast_exprs = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in table.schema
    ]
    return filled_df.selectExpr(*cast_exprs, *keep)


def _part_stats_aggregates(table: Table) -> list[Column]:
    """Return the aggregates for a `Part`'s statistics, followed by its minimum serial number."""
    serial = table.serial or "bigint(NULL)"
    key = table.key or "bigint(NULL)"
    agg_exprs = [
        "count(1)",
        f"max({serial})",
        f"min({key})",
        f"max({key})",
        f"min({serial})",
    ]
    return [
        F.expr(expr).alias(name)
        for expr, name in zip(agg_exprs, [*Part._fields[1:], "first"])
    ]


def _get_next_lower_bounds(
    parts: Sequence[Part], other_parts: Sequence[Part]
) -> set[int]:
    """For each of `parts`, return the lower bound of the next part in `other_parts`, if any."""
    lower_bounds = sorted(other.low for other in other_parts if other.low is not None)
    indexes = {
        bisect_right(lower_bounds, part.low) for part in parts if part.low is not None
    }
    return {lower_bounds[index] for index in indexes if index < len(lower_bounds)}


@dataclass
class WriteResult:
    """The parts produced by one write in a transaction, readable through `rows`."""

    tables: Snapshot
    schema: StructType
    parts: list[Part]

    @property
    def count(self) -> int:
        return sum(part.rows for part in self.parts)

    @cached_property
    def rows(self) -> DataFrame:
        return scan(
            self.tables.spark, self.schema, list(map(self.tables.path, self.parts))
        )


class Transaction:
    """A set of writes across tables that become visible atomically on `commit`.

    `base` is the snapshot taken when the transaction began. Entries in `counters` are committed
    along with the data.
    """

    def __init__(self, warehouse: Warehouse, now: datetime | None = None) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.base = warehouse.snapshot()
        self.now = now or utc_now()
        self.counters: dict[str, int] = {}
        self._parts: dict[str, list[Part]] = {}
        self._schemas: dict[str, str] = {}

    def append(
        self, table: Table, df: DataFrame, keep: Sequence[str] = ()
    ) -> WriteResult:
        """Append `df` as a new part, filling missing columns with their defaults.

        Extra columns in `keep` are included in the result but not in the table schema.
        """
        existing_max_serials = [part.last for part in self._parts_of(table)]
        result, min_serial = self._write(
            table, conform_to_schema(df, table, self.now, keep)
        )
        if (
            existing_max_serials
            and min_serial is not None
            and min_serial <= max(existing_max_serials)
        ):
            raise ValueError(
                f"new rows of {table.name} need a {table.serial} above {max(existing_max_serials)}"
            )
        return result

    def rewrite(
        self,
        table: Table,
        old_parts: Sequence[Part],
        df: DataFrame,
        added_rows: int = 0,
    ) -> WriteResult:
        """Replace `old_parts` with `df`, which has at most `added_rows` more rows than they do.

        Large outputs are range-partitioned by key. Ranges are also split so that none spans a
        retained part.
        """
        active_parts = self._parts_of(table)
        replaced_parts = set(old_parts)
        active_parts[:] = [part for part in active_parts if part not in replaced_parts]
        df = conform_to_schema(df, table, self.now)
        lower_bounds = _get_next_lower_bounds(old_parts, active_parts)
        num_ranges = (
            sum(part.rows for part in old_parts) + added_rows
        ) // self.range_rows(table, added_rows)
        if table.key and num_ranges > 1:
            quantiles = [i / num_ranges for i in range(1, num_ranges)]
            lower_bounds.update(
                df.agg(percentile_approx(table.key, quantiles)).first()[0] or []
            )
        if lower_bounds:
            return self._write_ranges(table, df, sorted(lower_bounds))
        return self._write(table, df)[0]

    def range_rows(self, table: Table, added_rows: int = 0) -> int:
        """Return the target number of rows per part for `table`."""
        min_rows = int(self.spark.conf.get(RANGE_ROWS_SETTING, str(RANGE_ROWS)))
        return max(min_rows, (self.base.row_count(table) + added_rows) // MAX_RANGES)

    def clear(self, table: Table) -> int:
        """Truncate `table` and return its previous row count. Data files are not deleted."""
        active_parts = self._parts_of(table)
        row_count = sum(part.rows for part in active_parts)
        active_parts.clear()
        return row_count

    def replace(
        self, table: Table, df: DataFrame, keep: Sequence[str] = ()
    ) -> WriteResult:
        self.clear(table)
        return self.append(table, df, keep)

    def attach(self, table: Table, source: str | Snapshot) -> None:
        """Initialize `table` from a Parquet path or snapshot without copying or modifying it."""
        if self._parts_of(table):
            raise FileExistsError(f"{table.name} has rows already")
        if isinstance(source, Snapshot):
            for source_table in (
                (table, DOCUMENT_STATES) if table is RAW_DOCUMENTS else (table,)
            ):
                parts = [
                    part._replace(path=source.path(part))
                    for part in source.parts(source_table)
                ]
                self._list(source_table, parts)
            self._count_up_to(table.name, source.counter(table.name))
        else:
            *stats, _ = (
                scan(self.spark, table.schema, [source])
                .agg(*_part_stats_aggregates(table))
                .first()
            )
            self._list(table, [Part(Folder(self.spark, source).path, *stats)])

    def commit(self) -> None:
        """Commit the transaction on top of any concurrent commits to other tables.

        No commit file is written if nothing changed.
        """
        base_commit = self.base.commit
        changed_parts = {
            k: parts
            for k, parts in self._parts.items()
            if parts != base_commit.parts.get(k, [])
        }
        if changed_parts or not self.counters.items() <= base_commit.counters.items():
            with _commit_lock:
                while not self._mark_after(self.warehouse.snapshot(), changed_parts):
                    pass

    def _mark_after(
        self, latest: Snapshot, changed_parts: dict[str, list[Part]]
    ) -> bool:
        """Try to commit the next version. Return False if another process committed it first."""
        latest_commit = latest.commit
        for name in changed_parts:
            if latest_commit.parts.get(name, []) != self.base.commit.parts.get(
                name, []
            ):
                raise ConcurrentChange(
                    f"{name} has changed since version {self.base.version}"
                )
        new_commit = Commit(
            latest_commit.schemas | self._schemas,
            latest_commit.parts | changed_parts,
            latest_commit.counters | self.counters,
        )
        return latest.root.write_new_text(
            COMMIT_FILE_TEMPLATE % (latest.version + 1), new_commit.to_json()
        )

    def _parts_of(self, table: Table) -> list[Part]:
        self._schemas[table.name] = table.schema.simpleString()
        return self._parts.setdefault(table.name, self.base.parts(table))

    def _count_up_to(self, name: str, value: int | None) -> None:
        candidates = (value, self.counters.get(name), self.base.counter(name))
        if value is not None:
            self.counters[name] = max(
                number for number in candidates if number is not None
            )

    def _list(self, table: Table, parts: Sequence[Part]) -> list[Part]:
        non_empty_parts = [part for part in parts if part.rows]
        self._parts_of(table).extend(non_empty_parts)
        for part in non_empty_parts:
            self._count_up_to(table.name, part.last)
        return non_empty_parts

    def _new_name(self, table: Table) -> str:
        return f"{table.name}/{self.base.version:012d}-{uuid.uuid4().hex[:12]}"

    def _write(self, table: Table, df: DataFrame) -> tuple[WriteResult, int | None]:
        """Write `df` as a single part and return the result and its minimum serial number."""
        relative_path = self._new_name(table)
        observation = Observation()
        df.observe(observation, *_part_stats_aggregates(table)).write.parquet(
            self.warehouse.root / relative_path
        )
        stats = observation.get
        min_serial = stats.pop("first")
        return (
            WriteResult(
                self.base, df.schema, self._list(table, [Part(relative_path, **stats)])
            ),
            min_serial,
        )

    def _write_ranges(
        self, table: Table, df: DataFrame, lower_bounds: list[int]
    ) -> WriteResult:
        relative_path = self._new_name(table)
        ranged_df = df.withColumn("range_no", range_index(lower_bounds, col(table.key)))
        output_dir = self.warehouse.root / relative_path
        ranged_df.hint("rebalance", "range_no").write.partitionBy("range_no").parquet(
            output_dir
        )
        # The driver collects only one row of statistics per range.
        stats_df = (
            scan(self.spark, ranged_df.schema, [output_dir])
            .groupBy("range_no")
            .agg(*_part_stats_aggregates(table))
        )
        parts = [
            Part(f"{relative_path}/range_no={row[0]}", *row[1:-1])
            for row in stats_df.collect()
        ]
        return WriteResult(self.base, df.schema, self._list(table, parts))


class Warehouse:
    """The tables stored under one root directory. `stage_dir` is the default stage location."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self.root = Folder(spark, root)
        self.stage_dir = self.root / "stage"
        self._latest: Snapshot | None = None

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse at `root`, creating it with empty tables if it doesn't exist."""
        warehouse = cls(spark, root)
        if not warehouse.exists():
            schemas = {table.name: table.schema.simpleString() for table in CORE_TABLES}
            warehouse.root.create("stage")
            warehouse.root.write_new_text(
                COMMIT_FILE_TEMPLATE % 1, Commit(schemas).to_json()
            )
        return warehouse

    def exists(self) -> bool:
        return self.root.has(COMMIT_FILE_TEMPLATE % 1)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        latest = self._latest
        if latest is None or self.root.has(COMMIT_FILE_TEMPLATE % (latest.version + 1)):
            if not (version := self.root.last_number(COMMIT_FILE_TEMPLATE)):
                raise FileNotFoundError(f"there is no warehouse at {self.root.path}")
            latest = self._latest = Snapshot(self.spark, self.root, version)
        return latest

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self, now: datetime | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits when the `with` block exits without an exception."""
        txn = Transaction(self, now)
        yield txn
        txn.commit()
