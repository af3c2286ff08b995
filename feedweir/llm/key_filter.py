"""Pre-filter rows by join key so that only possible matches are shuffled.

Uses a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007) stored as a table: each key sets a few bits in one 64-bit word. Only nonzero words
have a row, so the table is small for few keys and never exceeds `WORDS` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from feedweir.llm.batches import temp_column_name

# Maximum number of rows in the broadcast filter table. Each row holds two longs.
WORDS = 2_000_000

# At eight keys per word, the false positive rate is about 3%.
BITS_PER_KEY = 4

# Above this many keys per word, the false positive rate exceeds 50%.
MAX_KEYS_PER_WORD = 28


def is_filter_selective(key_count: int) -> bool:
    """Return True if a filter with `key_count` keys still rejects most non-matching keys."""
    return key_count <= WORDS * MAX_KEYS_PER_WORD


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches in `keys_df` and non-matches, without shuffling `rows`.

    Every row is in exactly one output, and every match on `key` is in the first. The first also
    has some false positives, which the caller's join resolves. A null key is hashed like any other.
    """
    word_col = temp_column_name("word")
    bits_col = temp_column_name("bits")
    # Cast first, because equal numbers of different widths have different hashes.
    key_hash = xxhash64(col(key).try_cast(keys_df.schema[key].dataType))
    word_idx = shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % WORDS
    key_mask = _bit_mask(key_hash)
    filter_df = keys_df.groupBy(word_idx.alias(word_col)).agg(
        bit_or(key_mask).alias(bits_col)
    )
    # Spark would push a semi join below a computed key's projection and recompute it for every bit.
    joined_df = rows.join(broadcast(filter_df), word_idx == col(word_col), "left")
    might_match = zeroifnull(bits_col).bitwiseAND(key_mask) == key_mask
    return joined_df.where(might_match).drop(word_col, bits_col), joined_df.where(
        ~might_match
    ).drop(word_col, bits_col)


def _bit_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask, using each of the hash's lowest six-bit groups as a bit position."""
    one = lit(1).cast("long")
    mask = lit(0).cast("long")
    for group in range(BITS_PER_KEY):
        bit_position = shiftright(key_hash, 6 * group).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_position))
    return mask
