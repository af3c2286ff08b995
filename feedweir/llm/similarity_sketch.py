"""Fast similarity sketches of shingle sets, with LSH banding to find similar sets.

Based on Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). The probability that two
sketches match in a coordinate equals the sets' Jaccard similarity, and the number of matches is
concentrated as for independent MinHashes. However, a large set is hashed only once or twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from feedweir.llm.words import RaggedArray, mix64

EMPTY_BIN = np.iinfo(np.uint64).max

# The round number is stored above these bits, so a later round never overwrites a filled bin.
HASH_BITS = 48

# Use the longest band in which a pair at the threshold still matches with this probability.
BAND_MATCH_PROBABILITY = 0.3
MAX_BAND_ROWS = 16


@dataclass(frozen=True)
class LshBanding:
    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> LshBanding:
        """Choose enough bands to stay within `false_negative_rate` for pairs at the threshold."""
        band_sizes = range(1, MAX_BAND_ROWS + 1)
        rows = max(
            (n for n in band_sizes if threshold**n >= BAND_MATCH_PROBABILITY), default=1
        )
        band_miss_rate = 1 - threshold**rows
        return cls(
            (
                math.ceil(math.log(false_negative_rate, band_miss_rate))
                if band_miss_rate
                else 1
            ),
            rows,
        )

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Return a signed 64-bit bucket key for each band of each set's sketch."""
        sketches = compute_sketches(sets, self.bands * self.rows).reshape(
            len(sets), self.bands, self.rows
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys) + sketches[:, :, row]
        return RaggedArray(
            keys.view(np.int64).ravel(), np.arange(len(sets) + 1) * self.bands
        )


def compute_sketches(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Return a row of `num_bins` values per set. Only an empty set's values remain `EMPTY_BIN`.

    Each round rehashes every element to a bin and a value, and each bin keeps its minimum. A set is
    complete once all its bins are filled. After `num_bins` rounds, each further round assigns all
    elements to one bin in turn, so even a single-element set completes in `2 * num_bins` rounds.
    """
    sketches = np.full((len(sets), num_bins), EMPTY_BIN)
    elements = sets.values.view(np.uint64)
    set_indices = sets.owners()
    unfinished = sets.sizes() > 0
    for round_no, seed in enumerate(
        mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(elements):
            break
        hashes = mix64(elements ^ seed)
        bin_indices = (
            ((hashes >> 32) * num_bins >> 32).view(np.int64)
            if round_no < num_bins
            else round_no - num_bins
        )
        values = round_no << HASH_BITS | hashes & ((1 << HASH_BITS) - 1)
        np.minimum.at(sketches.ravel(), set_indices * num_bins + bin_indices, values)
        unfinished[unfinished] = sketches[unfinished].max(axis=1) == EMPTY_BIN
        is_active = unfinished[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
    return sketches
