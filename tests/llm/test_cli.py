"""Tests for the corpus jobs CLI."""

import pytest

from feedweir.llm.cli import main
from feedweir.llm.secret_scan import SecretLedger
from tests.helpers import settings, collect_tuples
from tests.llm.corpus import documents

TIME_ZONE_KEY = "spark.sql.session.timeZone"


@pytest.fixture
def corpus_dir(spark, tmp_path):
    # Dummy password for testing only.
    texts = ["password = madeup1234", "one two three four five six", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    with settings(spark, {TIME_ZONE_KEY: spark.conf.get(TIME_ZONE_KEY)}):
        yield str(tmp_path)


def read_output_rows(spark, folder, *columns):
    return collect_tuples(spark.read.parquet(folder).orderBy("doc_id"), *columns)


def test_rescan_adds_no_ledger_entries(spark, corpus_dir):
    ledger_dir = f"{corpus_dir}/ledger"
    for output_dir in (f"{corpus_dir}/first", f"{corpus_dir}/second"):
        main(["secret_findings", corpus_dir, output_dir, "--ledger-dir", ledger_dir])
        assert read_output_rows(spark, output_dir, "spans") == [
            ("assign:0:21",),
            ("",),
            ("",),
        ]
        assert SecretLedger(spark, ledger_dir).entries().count() == 3


def test_does_not_overwrite_existing_output(spark, corpus_dir):
    output_dir = f"{corpus_dir}/fingerprints"
    main(["document_fingerprints", corpus_dir, output_dir])
    with pytest.raises(SystemExit, match="exists already"):
        main(["source_mix", corpus_dir, output_dir])
    output_rows = read_output_rows(
        spark, output_dir, "fingerprint", "distinct_shingles"
    )
    assert [(len(hashes), count) for hashes, count in output_rows] == [
        (1, 1),
        (2, 2),
        (0, 0),
    ]
