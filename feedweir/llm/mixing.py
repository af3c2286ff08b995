"""Mix sources to target weights using weighted fair queueing.

Based on Demers, Keshav and Shenker, "Analysis and Simulation of a Fair Queueing Algorithm" (1989).
Each source's documents are queued in shuffled order and reshuffled on every pass. A document's
virtual finish time is its source's cumulative word count, including that document, divided by the
source's target. Sorting by finish time keeps the sources in proportion throughout the mix, so it
can be truncated at any budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from feedweir.llm.batches import temp_column_name
from feedweir.llm.lookups import LookupTable
from feedweir.llm.words import WORD_PATTERN
from feedweir.operators.ordering import SkewAwareWindow, number_rows
from feedweir.operators.skew import salted_join
from feedweir.scratch import materialize_as_parquet
from feedweir.session import get_shuffle_partitions


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix of `budget` words.

    `sized` has one row per input row. `queue` has one row each time an input row is sampled,
    with its `position`: the number of words that precede it in the mix.
    """

    sized: DataFrame
    queue: DataFrame
    budget: float

    def report(self) -> DataFrame:
        """Return each input row's `size`, its source's size and `target`, and its sampling totals.

        `copies` is the number of times the row is sampled, and `taken` is their total word count.
        """
        columns = ["row", "source", "doc_id", "size", "source_size", "target"]
        occurrences = self.sized.select(*columns, lit(0).alias("copies"))
        occurrences = occurrences.unionByName(
            self.queue.select(*columns, lit(1).alias("copies"))
        )
        copy_counts = occurrences.groupBy(*columns).agg(F.sum("copies").alias("copies"))
        sampled_words = (col("copies") * col("size")).alias("taken")
        return copy_counts.select(*columns[2:], sampled_words, "source", "copies")

    def apply_to(self, documents: DataFrame) -> DataFrame:
        """Sample, repeat and order the rows of the `documents` this plan was built from."""
        key_col = temp_column_name("identity")
        position_col = temp_column_name("position")
        occurrences = self.queue.select("identity", "position").toDF(
            key_col, position_col
        )
        deduplicated = documents.withColumn(key_col, _document_key()).dropDuplicates(
            [key_col]
        )
        mixed = salted_join(occurrences, deduplicated, [key_col])
        # Positions are evenly distributed over the budget, so range partitioning needs no sampling.
        num_partitions = get_shuffle_partitions(documents.sparkSession)
        partition_id = (col(position_col) / max(self.budget, 1) * num_partitions).cast(
            "int"
        )
        ordered = mixed.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions(position_col)
        return ordered.drop(key_col, position_col)


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sources = documents.select("source").distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "number", after=-1)
    weight = lit(list(weight_cycle))[col("number") % len(weight_cycle)]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `documents` (doc_id, source, text) according to `weights` (source, weight).

    A document's size is its word count, and the budget is `budget_share` of the total size. The
    budget is allocated to sources by weight. Each target is capped at `max_passes` times the
    source's size, and the excess is redistributed to the other sources by weight. Documents are
    never split, so the mix ends at the last one that fits the budget, and a source may miss its
    target by about one document. The plan is deterministic for the same arguments.

    Null is treated as a regular source, and a source with no weight is excluded. Null or empty
    text has size 0 and is never sampled. Ties in finish time are broken by the shuffled order. Rows
    with a null or duplicate id count as separate documents; rows with the same id, source and text
    are interchangeable. Other columns are ignored. Empty input yields an empty mix.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    with_sizes = documents.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "source",
        _document_key().alias("identity"),
        _source_key(),
        word_count.alias("size"),
    )
    doc_sizes = materialize_as_parquet(with_sizes, "sizes")
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    weighted = source_sizes.join(
        weights.groupBy(_source_key()).agg(weight), "source_key", "left"
    )
    sources = LookupTable.store(weighted.fillna(0.0, ["weight"]), "sources")

    budget = budget_share * (sources.rows.agg(F.sum("source_size")).first()[0] or 0)
    target_cap = (max_passes * col("source_size")).cast("double")
    words_per_weight = _solve_words_per_weight(sources.rows, target_cap, budget)
    target = least(target_cap, words_per_weight * col("weight"))
    with_targets = sources.join_to(doc_sizes, "source_key", "inner").withColumn(
        "target", target
    )
    return MixPlan(
        with_targets, _build_fair_queue(with_targets, budget, max_passes, seed), budget
    )


def _null_safe_join_key(*values: Column | str) -> Column:
    """Build a null-safe join key. It is non-nullable, so Spark can skip it in null checks."""
    return coalesce(unhex(md5(to_json(struct(*values)))), lit(b""))


def _document_key() -> Column:
    return _null_safe_join_key("doc_id", "source", xxhash64("text").alias("content"))


def _source_key() -> Column:
    return _null_safe_join_key("source").alias("source_key")


def _solve_words_per_weight(
    sources: DataFrame, target_cap: Column, budget: float
) -> float:
    """Find the words per unit weight at which capped targets fill the budget (water-filling)."""
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (
            target_cap <= words_per_weight * col("weight")
        )
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, target_cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_estimate = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _build_fair_queue(
    doc_sizes: DataFrame, budget: float, max_passes: int, seed: int
) -> DataFrame:
    size = col("size")
    # Queue each source past its target to fill the budget left over by not splitting documents.
    num_passes = least(floor(col("target") / col("source_size")) + 1, lit(max_passes))
    candidates = doc_sizes.where("size > 0 AND target > 0")
    candidates = candidates.withColumn("pass", explode(sequence(lit(1), num_passes)))
    candidates = candidates.withColumn(
        "shuffle", xxhash64("identity", "pass", lit(seed))
    )
    sort_keys = ["pass", "shuffle", "identity", "row"]

    source_window = SkewAwareWindow.in_slices(candidates, ["source_key"], sort_keys)
    with_totals = source_window.with_running_total("sent", size).rows()
    with_finish = with_totals.withColumn("finish", col("sent") / col("target"))
    global_window = SkewAwareWindow.of(
        with_finish, [], ["finish", *sort_keys]
    ).with_running_total("through", size)
    queue = global_window.rows().where(col("through") <= budget)
    return queue.withColumn("position", col("through") - size)
