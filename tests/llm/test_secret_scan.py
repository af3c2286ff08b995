"""Tests for secret scanning. All keys, tokens and passwords are fake and grant no access."""

import hashlib
import re

import pytest
from pyspark.sql.functions import array_join, col

from feedweir.llm.queries import secret_findings
from feedweir.llm.secret_rules import BASE_RULES, SecretRule
from feedweir.llm.secret_scan import SecretLedger, redact
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "X" * 12
PRIVATE_KEY_BLOCK = (
    "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----"
)
HISTORY_SCHEMA = "path string, version int, text string"

# (input text, expected finding kinds, redacted text or None if unchanged)
CASES = [
    (f'😀é API_Key" : "{HEX_SECRET}"', ["assign", "hex"], '😀é API_Key" : "[SECRET]"'),
    (
        f"x{AWS_ACCESS_KEY}y {AWS_ACCESS_KEY[:-1]} {HEX_SECRET[1:]}",
        ["access"],
        f"x[SECRET]y {AWS_ACCESS_KEY[:-1]} {HEX_SECRET[1:]}",
    ),
    ("passwd=1234567 passwd=12345678", ["assign"], "passwd=1234567 passwd=[SECRET]"),
    ("secret:token :12345678 to\u212aen=12345678", [], None),
    (f"a\n{PRIVATE_KEY_BLOCK}\nb", ["private_key"], "a\n[SECRET]\nb"),
    ("ghp_" + "x" * 36, ["github"], "[SECRET]"),
    ("db://me:not-real@db.invalid", ["url_password"], "db://me:[SECRET]@db.invalid"),
    (
        f"{generate_text(100_000, 0)} {HEX_SECRET}",
        ["hex"],
        f"{generate_text(100_000, 0)} [SECRET]",
    ),
    *[(text, [], None) for text in EDGE_CASE_TEXTS],
]


def find_reference_spans(text):
    keyword = "(?ai:(password|passwd|secret|token|api_?key))"
    patterns = [
        ("assign", keyword + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for _, _, span in sorted(spans))


def test_detects_and_redacts_secrets(spark, tmp_path):
    input_df = add_conflicting_columns(
        documents(spark, [case[0] for case in CASES]), "findings", "blob_id", "end"
    )
    scanned_df = SecretLedger(spark, str(tmp_path)).scan(input_df)
    results = collect_by_id(
        scanned_df.withColumn("masked", redact(col("text"), col("findings")))
    )
    for doc_id, (text, kinds, redacted) in enumerate(CASES):
        findings = results[doc_id]["findings"]
        base_spans = ["{kind}:{start}:{end}".format(**finding) for finding in findings][
            : len(find_reference_spans(text))
        ]
        assert [finding["kind"] for finding in findings] == kinds and ",".join(
            base_spans
        ) == find_reference_spans(text)
        assert (results[doc_id]["masked"], results[doc_id]["end"]) == (
            redacted or text,
            "clash",
        )


@pytest.mark.parametrize("shuffled", [False, True])
def test_scans_incrementally_and_reports_findings_for_all_paths(
    spark, request, tmp_path, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    initial_rows = [(f"copy{n}", 1, f"PIN1234 {HEX_SECRET}") for n in range(8)] + [
        ("notes", 1, "clean")
    ]
    updated_rows = (
        initial_rows
        + initial_rows[:1]
        + [("notes", 2, AWS_ACCESS_KEY), ("notes", 3, "clean"), (None, None, None)]
    )
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES)
    assert ledger.update(create_df(spark, HISTORY_SCHEMA, initial_rows)) == 2 * 3
    assert ledger.update(create_df(spark, HISTORY_SCHEMA, initial_rows)) == 0
    assert ledger.update(create_df(spark, HISTORY_SCHEMA, updated_rows)) == 2 * 3

    revised_rules = (
        *BASE_RULES[:2],
        SecretRule("hex", "[0-9a-f]{64}"),
        SecretRule("pin", r"PIN\d+"),
    )
    ledger = SecretLedger(spark, str(tmp_path), revised_rules)
    assert ledger.update(create_df(spark, HISTORY_SCHEMA, updated_rows)) == 4 * 2
    kinds_df = ledger.scan(create_df(spark, HISTORY_SCHEMA, updated_rows)).select(
        array_join("findings.kind", ",")
    )
    assert collect_multiset(kinds_df) == {("pin",): 9, ("access",): 1, ("",): 3}


def test_deduplicates_ledger_entries_from_overlapping_scans(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path))
    docs_df = documents(spark, [HEX_SECRET])
    assert ledger.scan(documents(spark, [])).isEmpty()
    ledger.update(docs_df)
    ledger.entries().write.mode("append").parquet(str(tmp_path))
    assert len(ledger.scan(docs_df).first().findings) == 1


def test_query_matches_regex_reference(spark, sample_dir):
    results = collect_by_id(secret_findings(spark, sample_dir))
    for row in read_sample_rows(sample_dir, "documents"):
        spans = find_reference_spans(row["text"])
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        digest = hashlib.sha256(spans.encode()).hexdigest()
        assert list(results[row["doc_id"]].values())[1:] == [*counts, digest, spans]
