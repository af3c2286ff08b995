"""Word tokenization for post titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all


def words(text: Column) -> Column:
    """Tokenize lowercased text into runs of Unicode letters, without normalization or stemming."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
