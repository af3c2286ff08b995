"""Test every corpus query on tables with null values, duplicate keys and conflicting columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedweir.llm import queries

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id", "quality", "toxic"),
}
CONFLICTING_COLUMNS = ("label", "score", "kept", "size", "host", "digest", "count")

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected leading column values (after the ID) in each query's result for ID 7.
EXPECTED = {
    queries.url_verdicts: ("", "", None, "allow"),
    queries.document_languages: (False, "und", 0.0),
    queries.document_quality: (0, 0, 0, 0, 0, True, False),
    queries.page_main_texts: (None, "", 0),
    queries.near_duplicate_groups: (0, 7, True),
    queries.document_fingerprints: ([], 0.0),
    queries.toxicity_scores: (False, pytest.approx(0.1), 0),
    queries.token_round_trips: (0, EMPTY_SHA256, EMPTY_SHA256),
    queries.source_mix: (0, 0, 0.0, 0),
    queries.secret_findings: (0, 0, 0, EMPTY_SHA256, ""),
}


@pytest.fixture(scope="module")
def null_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("nulls")
    for table_name, (key_col, *other_cols) in COLUMNS.items():
        values = {key_col: [7, 7, None]} | dict.fromkeys(other_cols, [None] * 3)
        table = pa.table(values | dict.fromkeys(CONFLICTING_COLUMNS, ["clash"] * 3))
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_preserves_rows_and_returns_defaults_for_nulls(spark, null_dir, query):
    rows = query(spark, null_dir).collect()
    expected = (7, *EXPECTED[query])
    assert len(rows) == 3
    assert [tuple(row)[: len(expected)] for row in rows if row[0] is not None] == [
        expected
    ] * 2
