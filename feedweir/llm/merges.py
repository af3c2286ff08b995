"""Vectorized byte-pair encoding (BPE) merges for vocabularies with an end-of-word suffix."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd

from feedweir.llm.words import RaggedArray

# Position fills the low bits and rank the high bits, so the minimum is the leftmost best pair.
POSITION_BITS = 32


class WordMerges:
    """BPE merge table built from the `model` section of a byte-level tokenizer definition."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        fallback_chars = map(chr, count(256))
        symbols = [
            c if c.isprintable() and c != " " else next(fallback_chars)
            for c in map(chr, range(256))
        ]
        self._inner = np.array([vocab.get(symbol, -1) for symbol in symbols])
        self._final = np.array([vocab.get(symbol + suffix, -1) for symbol in symbols])
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Encode each word's bytes as token ids, merging its best-ranked pair on each iteration."""
        tokens = self._inner[words.values]
        word_indices = words.owners()
        last_positions = words.offsets[1:][words.sizes() > 0] - 1
        tokens[last_positions] = self._final[words.values[last_positions]]
        no_merge_rank = len(self._pairs)
        finished = [(tokens[:0], word_indices[:0])]
        while len(tokens):
            ranks = self._pairs.get_indexer(tokens << 32 | np.roll(tokens, -1))
            word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
            ranks[word_starts - 1] = ranks[ranks < 0] = no_merge_rank
            best_pairs = np.minimum.reduceat(
                ranks << POSITION_BITS | np.arange(len(tokens)), word_starts
            )
            can_merge = best_pairs >> POSITION_BITS < no_merge_rank
            is_active = np.repeat(can_merge, np.diff(word_starts, append=len(tokens)))
            finished.append((tokens[~is_active], word_indices[~is_active]))
            positions = best_pairs[can_merge] & ((1 << POSITION_BITS) - 1)
            tokens[positions], is_active[positions + 1] = (
                self._merged[ranks[positions]],
                False,
            )
            tokens = tokens[is_active]
            word_indices = word_indices[is_active]
        tokens, word_indices = map(np.concatenate, zip(*finished))
        offsets = np.append(0, np.bincount(word_indices, minlength=len(words)).cumsum())
        return RaggedArray(tokens[np.argsort(word_indices, kind="stable")], offsets)
