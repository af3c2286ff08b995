"""Vectorized tokenization and shingling of text batches, using flat arrays."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

# Byte translation tables that define tokenization by mapping every delimiter to a space.
CASE_PRESERVING_TABLE = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte) in string.ascii_letters else SPACE
    for byte in LOWERCASE_TABLE
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists in a flat array: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> RaggedArray:
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), np.append(0, sizes.cumsum())
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lists(self) -> list[np.ndarray]:
        """Return each list as a view into `values`."""
        offsets = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def remaining(self) -> np.ndarray:
        """Return, for each value, the number of values left in its list, including itself."""
        return np.repeat(self.offsets[1:], self.sizes()) - np.arange(len(self.values))

    def is_first(self) -> np.ndarray:
        mask = np.zeros(len(self.values) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each list."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


@dataclass(frozen=True)
class TokenizedBatch:
    """Each text's words as `ids` into `vocabulary`, with their byte offsets in the batch."""

    vocabulary: pa.Array
    ids: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that don't start a code point."""
    return (data & 0xC0) == 0x80


def split_words(
    texts: pa.Array, table: bytes = CASE_PRESERVING_TABLE
) -> TokenizedBatch:
    """Tokenize texts by translating their bytes with `table` and splitting on spaces."""
    raw = to_utf8_bytes(texts)
    data = np.frombuffer(raw.values.tobytes().translate(table), np.uint8)
    in_word = data != SPACE
    is_word_start = in_word & (raw.is_first() | ~np.roll(in_word, 1))
    starts = np.flatnonzero(is_word_start)
    packed = data[in_word]
    bounds = np.append(np.flatnonzero(is_word_start[in_word]), len(packed))
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(packed)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    ids = RaggedArray(words.indices.to_numpy(), np.searchsorted(starts, raw.offsets))
    return TokenizedBatch(words.dictionary, ids, starts, starts + np.diff(bounds))


def split_alphabetic_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts into lowercase words in any script, dropping non-alphabetic characters."""
    words = split_words(texts, LETTERS_ONLY_TABLE)
    is_non_ascii = pc.invert(pc.string_is_ascii(words.vocabulary))
    lowercased = pc.utf8_lower(words.vocabulary.filter(is_non_ascii))
    letters = pc.replace_substring_regex(lowercased, r"^\PL+|[^\pL\pM]+", "")
    cleaned = pc.replace_with_mask(words.vocabulary, is_non_ascii, letters)
    is_nonempty = (pc.binary_length(cleaned).to_numpy() > 0)[words.ids.values]
    encoded = cleaned.dictionary_encode()
    ids = words.ids.where(is_nonempty)
    remapped_ids = RaggedArray(encoded.indices.to_numpy()[ids.values], ids.offsets)
    return TokenizedBatch(
        encoded.dictionary,
        remapped_ids,
        words.starts[is_nonempty],
        words.ends[is_nonempty],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct `width`-word shingles as signed 64-bit hashes in ascending order.

    ASCII letters are lowercased. A text shorter than `width` words has one shingle, and a text
    without words has none.
    """
    words = split_words(texts, LOWERCASE_TABLE)
    word_hashes = hash_strings(words.vocabulary)[words.ids.values]
    remaining = words.ids.remaining()
    shingle_hashes = mix64(word_hashes)
    for offset in range(1, width):
        shingle_hashes = mix64(
            shingle_hashes + np.roll(word_hashes, -offset) * (remaining > offset)
        )
    shingles = RaggedArray(shingle_hashes.view(np.int64), words.ids.offsets)
    shingles = shingles.where((remaining >= width) | shingles.is_first())
    for text_shingles in shingles.lists():
        text_shingles.sort()
    return shingles.where(
        shingles.is_first() | (shingles.values != np.roll(shingles.values, 1))
    )
