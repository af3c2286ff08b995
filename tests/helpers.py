"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.schemas import RAW_DOCUMENTS, Table
from feedweir.sources.warehouse import Warehouse

T0 = datetime(2026, 4, 1, 12)

# As-of timestamp of the sample tables.
NOW = datetime(2026, 5, 1)


def minutes_after_t0(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def create_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, schema: Table | str, rows: list[tuple]) -> DataFrame:
    spark_schema = (
        schema.schema if isinstance(schema, Table) else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(create_arrow_table(spark_schema, rows), spark_schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(collect_tuples(df, *columns))


def post(
    post_id: object, user_id: object = 1, title: object = "", **user_fields: object
) -> dict:
    """Build a feed post. Text fields default to values derived from the ids."""
    author = {
        "userId": user_id,
        "name": f"user {user_id}",
        "city": f"city {user_id}",
        **user_fields,
    }
    return {
        "postId": post_id,
        "title": f"post {post_id}" if title == "" else title,
        "user": author,
    }


def append_raw_documents(
    warehouse: Warehouse, *documents: object, now: datetime = T0
) -> None:
    """Append each value to the raw table as a new document."""
    with warehouse.change(now) as txn:
        first_id = txn.base.last_serial(RAW_DOCUMENTS) + 1
        rows = [
            (n, json.dumps(value), f"{n}.json")
            for n, value in enumerate(documents, first_id)
        ]
        schema = "id long, json_file string, filename string"
        txn.append(RAW_DOCUMENTS, create_df(warehouse.spark, schema, rows).coalesce(1))


def write_file(folder: str | Path, name: str, content: str | bytes) -> Path:
    path = Path(str(folder).removeprefix("file:")) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def parse_strict_json(text: str | None) -> tuple[bool, object]:
    """Return `(True, value)` if `text` is exactly one valid JSON value, else `(False, None)`."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return True, json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False, None


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
