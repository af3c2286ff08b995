"""Named queries that run the corpus operators on a folder of `documents`, `pages` and `labels`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    inline,
    length,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from feedweir.llm import near_duplicates
from feedweir.llm.bpe import encode_documents
from feedweir.llm.fingerprints import distinct_shingles, with_fingerprints
from feedweir.llm.language import fit_language_model, identify_languages
from feedweir.llm.main_text import extract_main_text
from feedweir.llm.mixing import assign_cyclic_weights, plan_mix
from feedweir.llm.quality import evaluate_quality, learn_quality_rules
from feedweir.llm.secret_rules import BASE_RULES
from feedweir.llm.secret_scan import SecretLedger
from feedweir.llm.tables import read_columns
from feedweir.llm.toxicity import fit_toxicity_model, score_toxicity
from feedweir.llm.training import is_held_out
from feedweir.llm.url_filter import ALLOW, BLOCK, filter_urls
from feedweir.scratch import new_scratch_path

# URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

TOKENIZER_NAME = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.5


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of `token_ids` (in decimal) and `decoded_text`."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(0, 1, 1, 1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = filter_urls(
        read_columns(spark, data_dir, "pages", "page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% that are not `held_out`.

    `n_spans` is the number of single-language spans; more than 1 indicates a language switch.
    """
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = is_held_out(col("doc_id"))
    model = fit_language_model(documents.where(~held_out))
    return identify_languages(documents.drop("lang"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, `kept` flag and any learned rule that rejected it."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality")
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(documents, learn_quality_rules(documents, labels))
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "rejected_by")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with site boilerplate removed."""
    pages = read_columns(spark, data_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicates.find_near_duplicate_groups(
        documents, shingle_words=3, threshold=0.85
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mergeable fingerprint and estimated distinct shingle count."""
    fingerprints = with_fingerprints(
        read_columns(spark, data_dir, "documents", "doc_id", "text")
    )
    estimate = distinct_shingles(col("fingerprint")).alias("distinct_shingles")
    return fingerprints.select("doc_id", "fingerprint", estimate)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not `held_out`."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, data_dir, "labels", "doc_id", "toxic")
    held_out = is_held_out(col("doc_id"))
    scored = score_toxicity(
        documents, fit_toxicity_model(documents, labels.where(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "text")
    encoded = encode_documents(
        documents, tokenizer_file or default_tokenizer_file(), decode=True
    )
    return encoded.select("doc_id", *token_digests(), "reused_bytes")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the size of the corpus."""
    documents = read_columns(spark, data_dir, "documents", "doc_id", "source", "text")
    return plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).report()


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest for base rules.

    Reusing `ledger_dir` across calls makes the scan incremental: only new texts are scanned.
    """
    ledger = SecretLedger(spark, ledger_dir or new_scratch_path(spark, "ledger"))
    scanned = ledger.scan(read_columns(spark, data_dir, "documents", "doc_id", "text"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )
