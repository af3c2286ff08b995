"""Read warehouse tables as of a specific commit."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from feedweir.operators.pruning import range_index
from feedweir.operators.states import apply_state_updates
from feedweir.schemas import DOCUMENT_STATES, RAW_DOCUMENTS, Table
from feedweir.sources.files import Folder

COMMIT_FOLDER = "_commits"
COMMIT_FILE_TEMPLATE = COMMIT_FOLDER + "/%012d.json"


class Part(NamedTuple):
    """A directory of Parquet files with its row count, max serial number and min/max keys."""

    path: str
    rows: int
    last: int | None
    low: int | None
    high: int | None


@dataclass(frozen=True)
class Commit:
    """The contents of a commit file: each table's schema and parts, plus named counters."""

    schemas: dict[str, str]
    parts: dict[str, list[Part]] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(vars(self))

    @classmethod
    def from_json(cls, text: str) -> Commit:
        data = json.loads(text)
        parts = {
            name: [Part(*part) for part in entries]
            for name, entries in data["parts"].items()
        }
        return cls(data["schemas"], parts, data["counters"])


def scan(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    # The optimizer recognizes this as an empty relation and eliminates joins against it.
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class Snapshot:
    """An immutable, consistent view of all tables at one version."""

    def __init__(self, spark: SparkSession, root: Folder, version: int) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self.commit = Commit.from_json(root.read_text(COMMIT_FILE_TEMPLATE % version))

    def parts(self, table: Table, after: int | None = None) -> list[Part]:
        """Return the parts of `table`, optionally only those with a key greater than `after`."""
        parts = self.commit.parts.get(table.name, [])
        return [
            p for p in parts if after is None or (p.high is not None and p.high > after)
        ]

    def parts_near(self, table: Table, batch_df: DataFrame) -> list[Part]:
        """Return the parts of `table` whose key range contains a key from `batch_df`.

        If only one part has a key range, it is returned without pruning.
        """
        parts = [part for part in self.parts(table) if part.low is not None]
        if len(parts) < 2:
            return parts
        bounds = sorted(
            {bound for p in parts for bound in (p.low, p.high + 1) if bound < 2**63}
        )
        # The driver collects one index per interval between bounds, so at most two per part.
        range_indexes = (
            batch_df.select(range_index(bounds, col(table.key))).distinct().collect()
        )
        matched_bounds = sorted(
            bounds[index - 1] for (index,) in range_indexes if index
        )
        return [
            part
            for part in parts
            if bisect_left(matched_bounds, part.low)
            < bisect_right(matched_bounds, part.high)
        ]

    def path(self, part: Part) -> str:
        """Resolve the path of `part`. Attached parts store a full URI; others are root-relative."""
        return part.path if ":" in part.path else self.root / part.path

    def row_count(self, table: Table) -> int:
        return sum(part.rows for part in self.parts(table))

    def counter(self, name: str) -> int | None:
        return self.commit.counters.get(name)

    def last_serial(self, table: Table) -> int:
        """Return the serial number high-water mark of `table`, or 0 if there is none."""
        return self.counter(table.name) or 0

    def rows_in(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        return scan(self.spark, table.schema, [self.path(part) for part in parts])

    def rows_near(self, table: Table, batch_df: DataFrame) -> DataFrame:
        """Scan only the parts that may contain a key from `batch_df`."""
        return self.rows_in(table, self.parts_near(table, batch_df))

    def as_written(self, table: Table, after: int | None = None) -> DataFrame:
        """Scan `table` as stored, optionally filtering to keys greater than `after`."""
        df = self.rows_in(table, self.parts(table, after))
        return df if after is None else df.where(col(table.key) > after)

    def read(self, table: Table, after: int | None = None) -> DataFrame:
        """Read `table` like `as_written`, but apply the latest state updates to raw documents."""
        df = self.as_written(table, after)
        if table is RAW_DOCUMENTS and self.parts(DOCUMENT_STATES, after):
            return apply_state_updates(df, self.as_written(DOCUMENT_STATES, after))
        return df
