"""Test peak Python memory usage and Arrow batch sizes. All documents are synthetic."""

import json
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedweir.functions.exact_json import map_valid_json
from feedweir.session import configure_session
from feedweir.sources import transfers
from feedweir.sources.stage import write_files
from tests.helpers import write_file

MB = 1 << 20


@pytest.fixture
def parse_batch(spark, monkeypatch):
    """Return the Arrow UDF's per-batch function, configured to parse arrays of posts."""
    monkeypatch.setattr(
        F, "arrow_udf", lambda batch_fn, return_type: lambda column: batch_fn
    )
    return map_valid_json(
        json.loads, pa.list_(pa.struct({"postId": pa.int64()})), col("text")
    )


def test_batch_is_not_fully_materialized_as_python_objects(parse_batch):
    documents = [[{"postId": 100 * n + pos} for pos in range(100)] for n in range(2000)]
    batch = pa.array(map(json.dumps, documents), pa.binary())
    tracemalloc.start()
    try:
        parsed = parse_batch(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert parsed.to_pylist() == documents
    assert peak_bytes < batch.nbytes


def test_parsing_preserves_row_alignment_with_large_documents(parse_batch):
    large_document = [{"postId": n} for n in range(20_000)]
    expected = {
        json.dumps(large_document): large_document,
        None: None,
        "[1,": None,
        "": None,
        "[]": [],
    }
    texts = [*expected, *expected, json.dumps(large_document)]
    for batch in (texts, texts[1:-1], [None], []):
        parsed = parse_batch(pa.array(batch, pa.binary()))
        assert parsed.to_pylist() == [expected[text] for text in batch]


def test_file_writer_receives_batches_under_5_mb(spark, tmp_path, monkeypatch):
    original_put_all = transfers.put_all
    log_path = str(tmp_path / "batch sizes")

    def log_batch_size(batch):
        with open(log_path, "a") as log_file:
            print(batch.nbytes, file=log_file)
        return batch

    def put_all_with_logging(batches, **options):
        return original_put_all(map(log_batch_size, batches), **options)

    monkeypatch.setattr(transfers, "put_all", put_all_with_logging)
    ids_df = spark.newSession().range(0, 320, 1, 1)
    files_df = ids_df.selectExpr(
        "string(id) AS filename", "rpad(string(id), 100000) AS content"
    )
    assert write_files(files_df, str(tmp_path / "stage")) == 320
    assert all(
        path.read_text() == path.name.ljust(100_000)
        for path in tmp_path.glob("stage/*")
    )
    assert max(map(int, Path(log_path).read_text().split())) < 5 * MB


def test_file_reader_yields_batches_under_2_mb(tmp_path):
    contents = {str(n): str(n).ljust(100_000).encode() for n in range(50)}
    for name, content in contents.items():
        write_file(tmp_path, name, content)
    filename_batch = pa.record_batch({"filename": list(contents)})
    batches = list(transfers.read_all(iter([filename_batch]), f"file:{tmp_path}"))
    actual = pa.Table.from_batches(batches).to_pydict()
    assert actual == {"filename": list(contents), "content": list(contents.values())}
    assert max(batch.nbytes for batch in batches) < 2 * MB


def test_configure_session_preserves_user_defined_batch_size(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "12345")
    assert configure_session(session).conf.get(config_key) == "12345"
