"""Corpus pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

    spark-submit corpus_pipeline.py /data/corpus /data/tokens

The input directory contains `documents.parquet` and `labels.parquet`. Each stage consumes the full
output of the previous one, and all but the last return only the document columns. Stage outputs
are materialized in the shared scratch directory, so losing an executor reruns a task rather than a
whole pipeline stage. Every stage accepts empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from feedweir.llm import cli
from feedweir.llm.bpe import encode_documents
from feedweir.llm.mixing import assign_cyclic_weights, plan_mix
from feedweir.llm.near_duplicates import drop_near_duplicates
from feedweir.llm.quality import evaluate_quality, learn_quality_rules
from feedweir.llm.queries import SOURCE_WEIGHTS, default_tokenizer_file, token_digests
from feedweir.llm.secret_scan import SecretLedger, redact
from feedweir.llm.tables import DOCUMENT_COLUMNS, read_columns, select_and_cast
from feedweir.scratch import new_scratch_path, materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed and learned quality rules, dropping null and empty texts.

    Duplicate rows get the same result, and nulls in other columns have no effect.
    """
    docs = select_and_cast(docs, *DOCUMENT_COLUMNS)
    rules = learn_quality_rules(
        docs, read_columns(spark, sf_dir, "labels", "doc_id", "quality")
    )
    return evaluate_quality(docs, rules).where("kept").select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Duplicate rows are reduced to one. Rows with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(select_and_cast(docs, *DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`. All rows are kept; clean and null texts are unchanged."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "ledger"))
    scanned_df = ledger.scan(select_and_cast(docs, *DOCUMENT_COLUMNS))
    redacted_df = scanned_df.withColumn("text", redact(col("text"), col("findings")))
    n_chars = when(size("findings") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in mix order. A document sampled twice yields two rows with the same id.

    A null source is treated as its own source, and texts with no words are never sampled.
    """
    docs = select_and_cast(docs, *DOCUMENT_COLUMNS)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).apply_to(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count and digests. A null text has no tokens."""
    docs = select_and_cast(docs, *DOCUMENT_COLUMNS)
    encoded_df = encode_documents(docs, default_tokenizer_file(), decode=True)
    return encoded_df.select("doc_id", *token_digests(), "lang", "source", "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in the input directory."""
    docs = read_columns(spark, sf_dir, "documents", *DOCUMENT_COLUMNS)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    cli.main(parser=cli.add_job_arguments(ArgumentParser(description=run.__doc__), run))
