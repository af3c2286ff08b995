"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split into content-defined chunks. A chunk that occurs more than once in the corpus is
encoded once, and its token ids are joined back to the texts that contain it. A chunk boundary may
fall inside a word, so each boundary is repaired by re-encoding the surrounding text until the
tokens match. The rest of a text is encoded in its own task, and those ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from feedweir.llm.batches import (
    map_batches,
    map_batches_with_init,
    temp_column_name,
    to_struct_array,
    with_struct_fields,
)
from feedweir.llm.chunking import find_chunk_starts
from feedweir.llm.lookups import ROW_BYTES, LookupTable
from feedweir.llm.tokenizer import Codec, get_repair_window
from feedweir.llm.words import RaggedArray, to_utf8_bytes
from feedweir.operators.skew import salted_join
from feedweir.scratch import materialize_as_parquet

CHUNK_BYTES = 512

# Encoding uses about 30 times the size of the text in memory, on top of the tokenizer itself.
BATCH_SPLITS = 4

CHUNKS_SCHEMA = "array<struct<digest:binary, start:int, length:int>>"
CHUNK_FIELDS = [("digest", pa.binary()), ("start", pa.int32()), ("length", pa.int32())]


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    decode: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add `token_ids` for the full `text`, and `reused_bytes`, the total size of its shared chunks.

    The ids match the `tokenizers` library's output for `tokenizer_file`, without added special
    tokens, truncation or padding. The file is read on the driver. If `decode` is set, the same task
    also decodes the ids into `decoded_text`. `chunk_bytes` is the mean chunk size and does not
    affect the ids.

    A null or empty text has no ids and decodes to an empty string. All input rows are preserved,
    including duplicates, as are their other columns; existing columns with an output column's name
    are overwritten. No row id is required, and row order may change. Empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    key_col = temp_column_name("key")
    shared_col = temp_column_name("shared")
    # Chunks are matched by their own digests, so hash collisions on the join key are harmless.
    keyed_df = documents.withColumn(key_col, xxhash64("text"))
    texts_df = keyed_df.select(key_col, "text").toDF("key", "text")
    shared_chunks_df = _encode_shared_chunks(texts_df, tokenizer_json, chunk_bytes)
    chunks_by_text_df = shared_chunks_df.groupBy(col("key").alias(key_col)).agg(
        collect_list(struct("digest", "ids")).alias(shared_col)
    )
    # Never broadcast the shared ids: they grow with the corpus and each text needs only its own.
    joined_df = LookupTable.store(chunks_by_text_df, "reused-chunks").shuffle_to(
        keyed_df, key_col
    )

    result_schema = (
        "token_ids array<int>, reused_bytes long" + decode * ", decoded_text string"
    )
    encoded = map_batches_with_init(
        lambda: partial(_encode_texts, Codec(tokenizer_json), chunk_bytes, decode),
        result_schema,
        struct("text", col(shared_col).alias("shared")),
        BATCH_SPLITS,
    )
    return with_struct_fields(joined_df, encoded).drop(key_col, shared_col)


def decode_ids(token_ids: Column | str, tokenizer_file: str) -> Column:
    """Decode token ids, keeping special tokens and skipping unknown ids. Null returns null."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return map_batches_with_init(
        lambda: Codec(tokenizer_json).decode, "string", token_ids
    )


def _encode_shared_chunks(
    texts: DataFrame, tokenizer_json: str, chunk_bytes: int
) -> DataFrame:
    """Return (key, digest, ids) for each text's chunks that occur more than once in the corpus."""
    chunks = map_batches(partial(_list_chunks, chunk_bytes), CHUNKS_SCHEMA, "text")
    chunks_df = materialize_as_parquet(texts.select("key", inline(chunks)), "chunks")
    chunk_counts_df = chunks_df.groupBy("digest").agg(
        count("*").alias("uses"), F.min("key").alias("donor")
    )
    shared_lookup = LookupTable.store(
        chunk_counts_df.where("uses > 1").drop("uses"), "shared-chunks"
    )
    occurrences_df = materialize_as_parquet(
        shared_lookup.join_to(chunks_df, "digest", "inner").distinct(), "chunk-uses"
    )

    # Extract each shared chunk from a single source text, identified by the `donor` column.
    spans_df = occurrences_df.where("key = donor").groupBy("key")
    spans_df = spans_df.agg(
        collect_list(struct("digest", "start", "length")).alias("gifts")
    )
    span_lookup = LookupTable.store(
        spans_df, "donors", size("gifts").cast("long") * ROW_BYTES
    )
    source_df = span_lookup.join_to(texts, "key", "inner")
    extracted_chunks = transform(
        "gifts",
        lambda span: struct(
            span["digest"].alias("digest"),
            substring("data", span["start"] + 1, span["length"]).alias("chunk"),
        ),
    )
    binary_df = with_struct_fields(
        source_df, struct(col("text").cast("binary").alias("data"))
    )
    contents_df = binary_df.select(inline(extracted_chunks)).distinct()
    chunk = struct("digest", "chunk")
    ids = map_batches_with_init(
        lambda: partial(_encode_chunks, Codec(tokenizer_json)),
        "binary",
        chunk,
        BATCH_SPLITS,
    )
    encoded_df = materialize_as_parquet(
        contents_df.select("digest", ids.alias("ids")), "chunk-ids"
    ).dropna()
    return salted_join(occurrences_df.select("key", "digest"), encoded_df, ["digest"])


def _iter_reusable_chunks(
    texts: RaggedArray, chunk_bytes: int
) -> Iterator[list[tuple[bytes, int, int]]]:
    """Yield each text's reusable chunks as a list of (digest, start, length).

    Chunks without a space are skipped: boundary repair extends from one space to another, so it
    would re-encode them anyway.
    """
    for data, starts in zip(
        texts.lists(), find_chunk_starts(texts, chunk_bytes).lists()
    ):
        text, bounds = data.tobytes(), [*starts.tolist(), len(data)]
        chunks = ((text[start:end], start) for start, end in zip(bounds, bounds[1:]))
        yield [
            (xxhash.xxh3_128_digest(chunk), offset, len(chunk))
            for chunk, offset in chunks
            if b" " in chunk
        ]


def _list_chunks(chunk_bytes: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        _iter_reusable_chunks(to_utf8_bytes(texts), chunk_bytes),
        pa.list_(pa.struct(CHUNK_FIELDS)),
    )


def _encode_chunks(codec: Codec, chunks: pa.StructArray) -> pa.Array:
    """Encode each chunk, returning null on a digest mismatch caused by a text key collision."""
    digests = chunks.field("digest").to_pylist()
    texts = chunks.field("chunk").to_pylist()
    codec.prepare(texts)
    mismatched = [
        xxhash.xxh3_128_digest(text) != digest for digest, text in zip(digests, texts)
    ]
    return pa.array(list(map(codec.encode, texts)), pa.binary(), mask=mismatched)


def _pieces(
    text: bytes, chunks: list[tuple[bytes, int, int]], ids_by_digest: dict[bytes, bytes]
) -> Iterator[tuple[int, int, bytes | None]]:
    """Split a text into (start, end, ids) segments. `ids` is None outside pre-encoded chunks."""
    offset = 0
    for digest, start, length in chunks:
        if digest in ids_by_digest:
            if start > offset:
                yield offset, start, None
            offset = start + length
            yield start, offset, ids_by_digest[digest]
    if offset < len(text):
        yield offset, len(text), None


def _encode_texts(
    codec: Codec, chunk_bytes: int, decode: bool, rows: pa.StructArray
) -> pa.Array:
    text_array = rows.field("text")
    shared_chunks = rows.field("shared")
    texts = [text.tobytes() for text in to_utf8_bytes(text_array).lists()]
    chunk_iter = _iter_reusable_chunks(
        to_utf8_bytes(text_array.filter(shared_chunks.is_valid())), chunk_bytes
    )
    segments, to_encode = [], []
    for row, (text, row_chunks) in enumerate(zip(texts, shared_chunks.to_pylist())):
        ids_by_digest = {chunk["digest"]: chunk["ids"] for chunk in row_chunks or ()}
        for start, end, ids in _pieces(
            text, next(chunk_iter) if ids_by_digest else [], ids_by_digest
        ):
            segments.append((row, start, end, ids))
            to_encode += [text[start:end]] if ids is None else []
            to_encode += get_repair_window(text, start, end) if start else []
    codec.prepare(to_encode)

    encoded = [bytearray() for _ in texts]
    reused_bytes = np.zeros(len(texts), np.int64)
    for row, start, end, ids in segments:
        segment_ids = codec.encode(texts[row][start:end]) if ids is None else ids
        codec.extend(encoded[row], texts[row], start, end, segment_ids)
        reused_bytes[row] += 0 if ids is None else end - start
    offsets = np.cumsum([0, *map(len, encoded)]) // codec.id_type.itemsize
    values = np.frombuffer(b"".join(encoded), codec.id_type).astype(np.int32)
    token_ids = RaggedArray(values, offsets).to_arrow()
    decoded = {"decoded_text": codec.decode(token_ids)} if decode else {}
    return to_struct_array(token_ids=token_ids, reused_bytes=reused_bytes, **decoded)
