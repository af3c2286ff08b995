"""Per-task tokenizer. Texts are UTF-8 bytes, and token ids are also packed into bytes."""

from __future__ import annotations

import json
import os
import re
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedweir.llm.merges import WordMerges
from feedweir.llm.words import RaggedArray, split_words, to_utf8_bytes

# Initial number of bytes to re-encode on each side of a chunk boundary.
INITIAL_REPAIR_RADIUS = 16

# A plain word is a run of Latin or Cyrillic letters followed by optional punctuation. Apostrophes
# and `<` are excluded because they may start a contraction or a special token, respectively.
PLAIN_LETTERS = "".join(
    letter
    for letter in map(
        chr, [*range(0x41, 0x130), *range(0x131, 0x180), *range(0x400, 0x460)]
    )
    if letter.isalpha()
)
PLAIN_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<")
PLAIN_WORD_PATTERN = f"^[{PLAIN_LETTERS}]*[{re.escape(PLAIN_PUNCTUATION)}]*$"
PLAIN_WORD_BYTES = 64

# Word-by-word encoding is enabled only if it produces the same ids as the library for this text.
PROBE_TEXT = "It's  a\ttest,\n(of 12 spaces) " + " ".join(
    [
        *(f"{letter}an{letter}" for letter in PLAIN_LETTERS),
        *(f"so{m}.{m}" for m in PLAIN_PUNCTUATION),
    ]
)


def get_repair_window(
    text: bytes, boundary: int, end: int, radius: int = INITIAL_REPAIR_RADIUS
) -> tuple[bytes, bytes, bytes]:
    """Return the text before `boundary`, the text after it, and the combined window.

    Each side spans `radius` bytes, extended to whole words. The window never goes past `end`.
    """
    start = max(text.rfind(b" ", 0, max(boundary - radius, 0)), 0)
    stop = (
        next_space
        if (next_space := text.find(b" ", boundary + radius, end)) >= 0
        else end
    )
    return text[start:boundary], text[boundary:stop], text[start:stop]


class Codec:
    """Encodes and decodes exactly as the `tokenizers` library does with the given definition.

    Ids are packed as `id_type`, which is 16-bit if the vocabulary fits.
    """

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ids = range(self._tokenizer.get_vocab_size())
        self._tokens = pa.array(map(self._tokenizer.id_to_token, ids), pa.string())
        self.id_type = np.dtype(np.uint16 if len(ids) <= 1 << 16 else np.int32)
        self._prepared: dict[bytes, bytes] = {}
        model = json.loads(definition)["model"]
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        probe = [
            text.encode()
            for text in (
                PROBE_TEXT,
                *(token.content for token in added_tokens.values()),
            )
        ]
        supports_word_merges = model.get("end_of_word_suffix") and not model.get(
            "ignore_merges"
        )
        self._merges = WordMerges(model) if supports_word_merges else None
        self.by_words = bool(self._merges) and self._by_words(
            probe
        ) == self._by_library(probe)

    def prepare(self, texts: list[bytes]) -> None:
        """Batch-encode and cache `texts` for later `encode` calls, as batching is much faster."""
        distinct_texts = list(dict.fromkeys(texts))
        encode_batch = self._by_words if self.by_words else self._by_library
        self._prepared = dict(zip(distinct_texts, encode_batch(distinct_texts)))

    def encode(self, text: bytes) -> bytes:
        ids = self._prepared.get(text)
        return self._by_library([text])[0] if ids is None else ids

    def extend(
        self, ids: bytearray, text: bytes, boundary: int, end: int, chunk_ids: bytes
    ) -> None:
        """Extend `ids` in place from the encoding of `text[:boundary]` to that of `text[:end]`.

        `chunk_ids` is the encoding of `text[boundary:end]`. Tokens on either side of the boundary
        may be wrong, so a window around it is re-encoded. The window doubles until both halves
        match the existing tokens, and the full window starts and ends with the same tokens as the
        halves do.
        """
        radius = INITIAL_REPAIR_RADIUS
        id_size = self.id_type.itemsize
        while 0 < boundary < end:
            left, right, window = get_repair_window(text, boundary, end, radius)
            left_ids = self.encode(left)
            right_ids = self.encode(right)
            window_ids = self.encode(window)
            left_matches = ids.endswith(left_ids) and window_ids.startswith(
                left_ids[:id_size]
            )
            right_matches = chunk_ids.startswith(right_ids) and window_ids.endswith(
                right_ids[-id_size:]
            )
            if (left_matches or len(left) == boundary) and (
                right_matches or boundary + len(right) == end
            ):
                del ids[len(ids) - len(left_ids) :]
                chunk_ids = window_ids + chunk_ids[len(right_ids) :]
                break
            radius *= 2
        ids += chunk_ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list, keeping special tokens and skipping unknown ids. Nulls stay null."""
        input_ids = RaggedArray.from_arrow(ids)
        in_vocab = (input_ids.values >= 0) & (input_ids.values < len(self._tokens))
        valid_ids = input_ids if in_vocab.all() else input_ids.where(in_vocab)
        id_lists = valid_ids.to_arrow().cast(pa.list_(pa.int32()))
        if self._tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(
                id_lists.offsets, self._tokens.take(id_lists.values)
            )
            texts = pc.binary_join(tokens, " ")
        else:
            decoded = self._tokenizer.decode_batch(
                id_lists.to_pylist(), skip_special_tokens=False
            )
            texts = pa.array(decoded)
        return pc.if_else(ids.is_valid(), texts, None) if ids.null_count else texts

    def _by_library(self, texts: list[bytes]) -> list[bytes]:
        def encode_text(text: bytes) -> bytes:
            batch = [text.decode(errors="replace")]
            (encoding,) = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return array(self.id_type.char, encoding.ids).tobytes()

        return list(map(encode_text, texts))

    def _by_words(self, texts: list[bytes]) -> list[bytes]:
        """Encode each distinct word once: plain words vectorized, the rest with the library."""
        words = split_words(pa.array(texts, pa.large_binary()))
        is_short = pc.binary_length(words.vocabulary).to_numpy() <= PLAIN_WORD_BYTES
        is_plain = is_short & np.asarray(
            pc.match_substring_regex(words.vocabulary, PLAIN_WORD_PATTERN)
        )
        plain_words = words.vocabulary.filter(is_plain)
        other_words = words.vocabulary.filter(~is_plain)
        letter_ids = self._merged(
            pc.utf8_lower(pc.ascii_rtrim(plain_words, PLAIN_PUNCTUATION))
        )
        punctuation_ids = self._merged(pc.utf8_ltrim(plain_words, PLAIN_LETTERS))
        other_ids = pa.array(
            self._by_library(other_words.cast(pa.binary()).to_pylist()), pa.binary()
        )
        encoded = pa.concat_arrays(
            [pc.binary_join_element_wise(letter_ids, punctuation_ids, b""), other_ids]
        )
        indices = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        ordered_ids = encoded.take(indices[words.ids.values])
        ids_per_text = pa.LargeListArray.from_arrays(words.ids.offsets, ordered_ids)
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _merged(self, pieces: pa.Array) -> pa.Array:
        """Apply the BPE merges and return the packed token ids of each piece."""
        dict_encoded = pieces.dictionary_encode()
        ids = self._merges.encode(to_utf8_bytes(dict_encoded.dictionary))
        packed = ids.values.astype(self.id_type)
        buffers = (
            None,
            pa.py_buffer(np.int32(ids.offsets * packed.itemsize)),
            pa.py_buffer(packed),
        )
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers).take(
            dict_encoded.indices
        )
