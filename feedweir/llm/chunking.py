"""Content-defined chunking: split texts where a rolling hash falls below a threshold.

A chunk boundary depends only on nearby bytes. A passage shared by several texts is therefore split
the same way regardless of its offset, and an edit changes only the chunk that contains it.
"""

from __future__ import annotations

import numpy as np

from feedweir.llm.words import RaggedArray, is_continuation_byte, mix64

# The gear hash adds a random value per byte and shifts by one bit, giving a 32-byte window.
GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
WINDOW_BYTES = 32

MIN_CHUNK_BYTES = 64


def find_chunk_starts(texts: RaggedArray, mean_bytes: int) -> RaggedArray:
    """Return the chunk start offsets in each text's UTF-8 bytes. An empty text has no chunks."""
    rolling_hash = GEAR_TABLE[texts.values]
    span = 1
    while span < WINDOW_BYTES:
        rolling_hash[span:] += rolling_hash[:-span] << span
        span *= 2
    boundaries = np.flatnonzero(rolling_hash < 2**32 // mean_bytes)
    boundaries = boundaries[~is_continuation_byte(texts.values[boundaries])]
    text_idx = np.searchsorted(texts.offsets, boundaries, side="right") - 1
    edge_distance = np.minimum(
        boundaries - texts.offsets[text_idx], texts.offsets[text_idx + 1] - boundaries
    )
    boundaries = boundaries[edge_distance >= MIN_CHUNK_BYTES]
    boundaries = boundaries[np.diff(boundaries, prepend=0) >= MIN_CHUNK_BYTES]
    starts = np.union1d(boundaries, texts.offsets[:-1][texts.sizes() > 0])
    chunks = RaggedArray(starts, np.searchsorted(starts, texts.offsets))
    return RaggedArray(starts - texts.offsets[chunks.owners()], chunks.offsets)
