"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "12 345 --- 6",
    "no\u00a0break\u2003here\x1cand\x85there",
    "Ünï çödé 漢字 かな 😀 e\u0301 ÀÉ İ ΣΑΣ",
    "nul\x00 inside\n\nnul\x00 inside\n",
]


def generate_text(num_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential ids starting at 0."""
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus a map column that Spark can't hash or compare."""
    extra_columns = {name: lit("clash") for name in names}
    return df.withColumns({**extra_columns, "extra.map": create_map(lit("k"), lit(1))})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
