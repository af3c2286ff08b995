"""Read corpus tables from a directory with one `<table>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# All other columns are strings.
NUMERIC_COLUMN_TYPES = {
    "doc_id": "long",
    "page_id": "long",
    "n_chars": "long",
    "quality": "int",
    "toxic": "int",
}


def select_and_cast(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` and cast them to their declared types.

    Invalid UTF-8 in `text` and `html` is replaced with U+FFFD.
    """
    exprs = {
        name: col(name).cast(NUMERIC_COLUMN_TYPES.get(name, "string"))
        for name in columns
    }
    exprs |= {
        name: make_valid_utf8(exprs[name]) for name in ("text", "html") if name in exprs
    }
    return df.select([expr.alias(name) for name, expr in exprs.items()])


def read_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    return select_and_cast(spark.read.parquet(f"{data_dir}/{table}.parquet"), *columns)
