"""Incremental secret scanning across all file versions, with each distinct text scanned once.

Texts are content-addressed as blobs by their SHA-256. A ledger records which rule versions have
scanned each blob, along with their findings. A scan processes only the missing pairs: new blobs
are checked against all rules, and existing blobs only against new or changed rules. The findings
are then joined back to every path and version that contains the blob. The ledger stores offsets,
never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from feedweir.llm.batches import map_batches
from feedweir.llm.key_filter import split_by_bloom_filter, is_filter_selective
from feedweir.llm.lookups import ROW_BYTES, LookupTable
from feedweir.llm.secret_rules import DEFAULT_RULES, SecretRule
from feedweir.sources.files import Folder

MASK = "[SECRET]"

OFFSET_FIELDS = ("start", "end", "secret_start", "secret_end")
FINDINGS_SCHEMA = f"array<struct<rule_version:string, {', '.join(f'{name}:int' for name in OFFSET_FIELDS)}>>"
LEDGER_SCHEMA = (
    f"blob_id binary, rule_versions array<string>, findings {FINDINGS_SCHEMA}"
)


def blob_id(text: Column) -> Column:
    """Return the SHA-256 content hash of a text, treating null as the empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


class SecretLedger:
    """A Parquet dataset of blobs, the rule versions that scanned them, and their findings.

    The ledger is append-only and each row is self-contained, so a failed scan loses only unwritten
    work and concurrent scans are safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.rules = tuple(rules)
        self.folder.create()

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Update the ledger and add the `findings` for each row's `text`.

        A finding has a `kind`, the `start` and `end` of the match, and the offsets of the secret
        it contains. Offsets are in code points and end-exclusive. Findings are sorted by start,
        with ties broken by rule order. Texts of any length are scanned in full; a null or empty
        text has no findings. Every input row, including duplicates, is returned exactly once with
        its other columns; `blob_id` and `findings` are overwritten. Empty input gives empty output.
        """
        self.update(file_versions)
        with_blob_ids = file_versions.drop("findings").withColumn(
            "blob_id", blob_id(col("text"))
        )
        joined = self._findings().join_to(with_blob_ids, "blob_id")
        return joined.withColumn("findings", coalesce("findings", array()))

    def update(self, file_versions: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count."""
        texts = file_versions.select(blob_id(col("text")).alias("blob_id"), "text")
        if self.entries().isEmpty():
            pending = _deduplicate_blobs(texts).withColumn(
                "rule_versions", self._versions()
            )
        else:
            unscanned = self._unseen(texts)
            if not unscanned.count:
                return 0
            if is_filter_selective(unscanned.count):
                texts, _ = split_by_bloom_filter(texts, unscanned.rows, "blob_id")
            pending = texts.dropDuplicates(["blob_id"]).join(unscanned.rows, "blob_id")
        findings = map_batches(
            partial(_scan, self.rules), FINDINGS_SCHEMA, struct("text", "rule_versions")
        )
        entries = pending.select("blob_id", "rule_versions", findings.alias("findings"))
        observation = Observation()
        observed = entries.observe(
            observation, F.sum(size("rule_versions")).alias("pairs")
        )
        observed.write.mode("append").parquet(self.folder.path)
        return observation.get["pairs"] or 0

    def entries(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder.path)

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules]).cast("array<string>")

    def _unseen(self, texts: DataFrame) -> LookupTable:
        """Return the blobs in `texts` that need scanning, with their missing `rule_versions`."""
        scanned_versions = flatten(collect_set("rule_versions")).alias("seen")
        history = self.entries().groupBy("blob_id").agg(scanned_versions)
        blobs = texts.select("blob_id").distinct().join(history, "blob_id", "left")
        missing_versions = array_except(self._versions(), coalesce("seen", array()))
        unscanned = blobs.select("blob_id", missing_versions.alias("rule_versions"))
        num_missing = size("rule_versions")
        return LookupTable.store(
            unscanned.where(num_missing > 0), "unseen", num_missing * ROW_BYTES
        )

    def _findings(self) -> LookupTable:
        """Return the blobs that match any of the current rules, with their `findings`."""
        rule_no = array_position(self._versions(), col("rule_version")).cast("int")
        all_findings = self.entries().select("blob_id", inline("findings"))
        current_findings = all_findings.withColumn("rule_no", rule_no).where(
            "rule_no > 0"
        )
        sorted_findings = sort_array(
            collect_set(struct("start", "rule_no", *OFFSET_FIELDS[1:]))
        )
        kinds = lit([rule.kind for rule in self.rules]).cast("array<string>")
        labeled_findings = transform(
            sorted_findings,
            lambda finding: struct(
                element_at(kinds, finding["rule_no"]).alias("kind"),
                *[finding[name].alias(name) for name in OFFSET_FIELDS],
            ),
        )
        by_blob = current_findings.groupBy("blob_id").agg(
            labeled_findings.alias("findings")
        )
        return LookupTable.store(
            by_blob, "findings", size("findings").cast("long") * ROW_BYTES
        )


def redact(text: Column, findings: Column, mask: str = MASK) -> Column:
    """Replace each secret in `text` with `mask`. Overlapping secrets share a single mask."""
    # Only texts with findings are sent to the Python worker.
    to_redact = when(
        size(findings) > 0, struct(text.alias("text"), findings.alias("found"))
    )
    return coalesce(map_batches(partial(_redact, mask), "string", to_redact), text)


def _deduplicate_blobs(texts: DataFrame) -> DataFrame:
    """Return one row per blob. A Bloom filter of duplicates lets unique blobs skip the shuffle."""
    duplicate_ids = LookupTable.store(
        texts.groupBy("blob_id").count().where("count > 1"), "repeated"
    )
    if not is_filter_selective(duplicate_ids.count):
        return texts.dropDuplicates(["blob_id"])
    possible_duplicates, unique_blobs = split_by_bloom_filter(
        texts, duplicate_ids.rows, "blob_id"
    )
    return unique_blobs.unionByName(possible_duplicates.dropDuplicates(["blob_id"]))


def _scan(rules: Sequence[SecretRule], blobs: pa.StructArray) -> pa.Array:
    texts = blobs.field("text")
    pending_versions = blobs.field("rule_versions")
    # One linear-time RE2 pass rules out nearly all texts. It returns no offsets, so Python
    # computes them for the texts that match.
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in rules)
    findings: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, combined_pattern).fill_null(False)
    ):
        text, versions = texts[row].as_py(), pending_versions[row].as_py()
        for rule in rules:
            if (version := rule.version) in versions:
                findings[row] += [(version, *offsets) for offsets in rule.find(text)]
    fields = [
        ("rule_version", pa.string()),
        *[(name, pa.int32()) for name in OFFSET_FIELDS],
    ]
    return pa.array(findings, pa.list_(pa.struct(fields)))


def _redact(mask: str, rows: pa.StructArray) -> pa.Array:
    def mask_secrets(text: str, found: list[dict]) -> str:
        segments, cursor = [], 0
        for start, end in sorted(
            (finding["secret_start"], finding["secret_end"]) for finding in found
        ):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]])

    return pa.array(
        [row and mask_secrets(**row) for row in rows.to_pylist()], pa.string()
    )
