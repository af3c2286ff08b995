"""Sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    greatest,
    lit,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

from feedweir.scratch import materialize_as_parquet

MAX_CLASSES = 1000


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return true for documents in the evaluation holdout, about one in every `folds`."""
    return crc32(doc_id.cast("string")) % folds == 0


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic sample of (doc_id, label, text, class_size, draw) within both limits.

    `labels` has `doc_id` and `label` columns. Every class gets the same quota, so rare classes are
    included in full; `class_size` is the class's document count before sampling. Sorting by `draw`
    and `label` gives a reproducible order.

    Texts are never truncated, and those larger than a quarter of `max_bytes` are skipped. Rows with
    a null id, label or text are excluded, and rows are deduplicated by (doc_id, label).
    """
    doc_labels = labels.select("doc_id", "label").dropna().distinct()
    doc_labels = materialize_as_parquet(
        doc_labels.join(documents.select("doc_id").distinct(), "doc_id"), "labels"
    )
    class_counts = doc_labels.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    map_args = [lit(value) for row in class_counts for value in row]
    class_size = (create_map(*map_args)[col("label")] if class_counts else lit(0)).cast(
        "long"
    )
    # Scale a uniform hash by the class size, so about k documents per class have a draw below k.
    draw = (xxhash64("doc_id") / 2.0**64 + 0.5) * class_size
    candidates = doc_labels.withColumns({"class_size": class_size, "draw": draw})
    candidates = candidates.where(col("draw") * len(class_counts) < max_documents)
    candidates = broadcast(candidates.orderBy("draw").limit(max_documents))

    texts = documents.select("doc_id", "text").where(
        octet_length("text") <= max_bytes // 4
    )
    selected = (
        texts.join(candidates, "doc_id")
        .groupBy(*candidates.columns)
        .agg(F.min("text").alias("text"))
    )
    sample = materialize_as_parquet(
        selected.withColumn("bytes", octet_length("text")), "sample"
    )

    lengths = sample.select("draw", "bytes").toArrow().sort_by("draw")
    over_budget_draws = lengths["draw"].to_numpy()[
        np.cumsum(lengths["bytes"].to_numpy()) > max_bytes
    ]
    return sample.where(
        col("draw") < float(over_budget_draws.min(initial=np.inf))
    ).drop("bytes")


def stratified_sample(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic stratified sample of (doc_id, label, text) rows as (label, text, draw).

    Both limits are split equally among the classes, and texts are never truncated. Every class gets
    at least one text, preferring those with letters and falling back to the shortest if none fits
    its byte quota. Only these guaranteed texts can push the sample over a limit. Rows are
    deduplicated by (doc_id, label). The input must not contain nulls.
    """
    has_no_letters = (~col("text").rlike(r"\p{L}")).alias("wordless")
    size = struct(has_no_letters, octet_length("text").alias("bytes"))
    doc_labels = labelled.groupBy("doc_id", "label").agg(F.min(size).alias("size"))
    doc_labels = materialize_as_parquet(
        doc_labels.select("doc_id", "label", "size.*"), "labels"
    )
    class_counts = doc_labels.groupBy("label").count().take(MAX_CLASSES + 1)
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    if not class_counts:
        return labelled.select("label", "text", lit(0.0).alias("draw"))
    doc_quota = max_documents // len(class_counts)
    byte_quota = max_bytes // len(class_counts)
    class_size = create_map(*(lit(value) for entry in class_counts for value in entry))[
        col("label")
    ]
    candidates = doc_labels.withColumn(
        "draw", (xxhash64("doc_id") / 2.0**64 + 0.5) * class_size
    )

    fields = "draw", "label", "doc_id", "bytes"
    sort_key = struct("wordless", greatest("bytes", lit(byte_quota)), "draw", "doc_id")
    first_per_class = candidates.groupBy("label").agg(
        min_by(struct(*fields), sort_key).alias("first")
    )
    selected = set(first_per_class.select("first.*").collect())
    byte_counts = {row.label: row.bytes for row in selected}
    doc_counts = Counter(row.label for row in selected)
    candidate_rows = candidates.where(col("draw") < doc_quota).select(*fields).collect()
    for row in sorted(set(candidate_rows) - selected):
        if (
            doc_counts[row.label] < doc_quota
            and byte_counts[row.label] + row.bytes <= byte_quota
        ):
            selected.add(row)
            doc_counts[row.label] += 1
            byte_counts[row.label] += row.bytes

    keys = labelled.sparkSession.createDataFrame(
        sorted(selected), candidates.select(*fields).schema
    )
    texts = labelled.withColumn("bytes", octet_length("text"))
    matched = texts.join(broadcast(keys), ["label", "doc_id", "bytes"])
    return (
        matched.groupBy(*fields)
        .agg(F.min("text").alias("text"))
        .select("label", "text", "draw")
    )
