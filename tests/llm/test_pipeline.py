"""Tests for the corpus pipeline. All secrets are fake."""

from collections import Counter

import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from feedweir.llm.queries import default_tokenizer_file
from feedweir.llm.tables import DOCUMENT_COLUMNS
from feedweir.scratch import materialize_as_parquet
from tests.helpers import collect_multiset, create_df, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {n: generate_text(100, n) for n in range(30)}
    texts |= {n: generate_text(100, n).replace(" ", "### ") for n in range(30, 40)}
    texts |= {
        40: texts[1],
        41: replace_random_words(texts[2], 1, 0),
        42: f"{generate_text(99, 42)} token=made-up-value",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 50)) | {None: generate_text(100, 43)}
    rows = [
        (n, text, None, "a" if n in range(3, 22) else None, 0)
        for n, text in texts.items()
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n < 30), None) for n in range(20, 36)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = create_df(spark, DOCUMENTS_SCHEMA, rows + rows[:1])
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = add_conflicting_columns(
            docs_df, "kept", "findings", "size", "token_ids"
        )
        docs_df = materialize_as_parquet(stage(spark, input_df, str(tmp_path)), name)
        results.append(docs_df.toArrow())
    filtered, deduplicated, redacted, mixed, tokenized = (
        Counter(t["doc_id"].to_pylist()) for t in results
    )

    assert all(tuple(table.column_names) == DOCUMENT_COLUMNS for table in results[:-1])
    assert filtered == Counter([0, *range(30), 40, 41, 42, None])
    assert deduplicated == redacted == Counter([*range(30), 42, None])
    texts[42] = texts[42].replace("made-up-value", "[SECRET]")
    for row in results[2].to_pylist():
        assert row["text"] == texts[row["doc_id"]]
        assert row["n_chars"] == (len(texts[42]) if row["doc_id"] == 42 else 0)
    assert Counter(results[3]["source"].to_pylist()) in (
        {"a": 10, None: 22},
        {"a": 11, None: 21},
    )
    assert tokenized == mixed
    reference_tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for row in results[4].to_pylist():
        assert row["token_ids"] == reference_tokenizer.encode(texts[row["doc_id"]]).ids


@pytest.mark.parametrize("name", ["secret_scan", "source_mix"])
def test_task_retries_do_not_change_stage_output(spark, tmp_path, name):
    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")
            yield batch

    rows = [
        (n, f"{generate_text(n, n)} token=made-up-{n % 9}", "en", f"s{n % 3}", 0)
        for n in range(40)
    ]
    docs_df = materialize_as_parquet(create_df(spark, DOCUMENTS_SCHEMA, rows), "docs")
    stage = dict(corpus_pipeline.STAGES)[name]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result_with_retries = collect_multiset(
            stage(spark, docs_df.mapInArrow(fail_once, DOCUMENTS_SCHEMA), str(tmp_path))
        )
    assert result_with_retries == collect_multiset(stage(spark, docs_df, str(tmp_path)))


def test_long_text_is_not_truncated(spark, tmp_path):
    text = generate_text(60_000, 0)
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [(1, text, "en", "a", 0)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    (row,) = corpus_pipeline.run(spark, str(tmp_path)).toArrow().to_pylist()
    assert (
        row["token_ids"]
        == Tokenizer.from_file(default_tokenizer_file()).encode(text).ids
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
