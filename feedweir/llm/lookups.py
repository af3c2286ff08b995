"""Join a lookup table to a large DataFrame, choosing the join strategy from its measured size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from feedweir.llm.key_filter import split_by_bloom_filter, is_filter_selective
from feedweir.operators.skew import salted_join
from feedweir.scratch import materialize_as_parquet

BROADCAST_BYTES = 32 << 20

# Estimated size in a hash table of a row with a few numbers or digests.
ROW_BYTES = 128


@dataclass(frozen=True)
class LookupTable:
    """A table materialized in shared storage, with its row count and estimated in-memory size."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def store(
        cls, rows: DataFrame, label: str, payload_bytes: Column | None = None
    ) -> LookupTable:
        """Materialize and measure `rows`. `payload_bytes` is each row's string and array size."""
        observation = Observation()
        payload_size = lit(0) if payload_bytes is None else payload_bytes
        metrics = F.count(lit(1)).alias("count"), F.sum(payload_size).alias("payload")
        materialized_df = materialize_as_parquet(
            rows.observe(observation, *metrics), label
        )
        count = observation.get["count"]
        return cls(
            materialized_df,
            count,
            count * ROW_BYTES + (observation.get["payload"] or 0),
        )

    def join_to(self, df: DataFrame, key: str, how: str = "left") -> DataFrame:
        """Left or inner join `df` with this table on a numeric or digest key.

        Broadcast the table if it is small enough; otherwise fall back to `shuffle_to`.
        """
        if self.size <= BROADCAST_BYTES:
            return df.join(broadcast(self.rows), key, how)
        return self.shuffle_to(df, key, how)

    def shuffle_to(self, df: DataFrame, key: str, how: str = "left") -> DataFrame:
        """Join `df` with this table using a shuffle join, salting hot keys.

        If a Bloom filter on the keys is selective, apply it first to shuffle only possible matches.
        """
        if not is_filter_selective(self.count):
            return salted_join(df, self.rows, [key], how)
        candidates_df, unmatched_df = split_by_bloom_filter(df, self.rows, key)
        joined_df = salted_join(candidates_df, self.rows, [key], how, sized_by=df)
        return (
            joined_df
            if how == "inner"
            else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        )
