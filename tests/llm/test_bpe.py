import hashlib
import os
from array import array
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedweir.llm.bpe import decode_ids, encode_documents
from feedweir.llm.chunking import find_chunk_starts
from feedweir.llm.queries import default_tokenizer_file, token_round_trips
from feedweir.llm.tokenizer import PLAIN_LETTERS, Codec
from feedweir.llm.words import to_utf8_bytes
from tests.helpers import create_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\u00a0aeΣ1!\u0301😀",
    " ",
    "  ",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
    "x" * 40,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def codec(tokenizer_file):
    return Codec(Path(tokenizer_file).read_text())


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(codec, packed_ids):
    return array(codec.id_type.char, packed_ids).tolist()


def test_chunk_boundaries_are_shift_resistant():
    passage = generate_text(2000, 1, "abcdé漢")
    prefix = "Some words before it. "
    texts = to_utf8_bytes(pa.array([passage, None, prefix + passage]))
    base_starts, null_starts, shifted_starts = (
        starts.tolist() for starts in find_chunk_starts(texts, 256).lists()
    )
    assert (
        null_starts == []
        and base_starts[0] == shifted_starts[0] == 0
        and len(base_starts) > 20
    )
    assert set(base_starts[2:]) <= {start - len(prefix) for start in shifted_starts}
    assert all(passage.encode()[start:].decode() for start in base_starts)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text() | st.text(PLAIN_LETTERS + " .!") | st.text("aAn.!' "), max_size=8
    )
)
def test_batch_encoding_matches_reference_tokenizer(codec, library, texts):
    codec.prepare([text.encode() for text in texts])
    assert codec.by_words == (library.decoder is None)
    for text in texts:
        assert unpack_token_ids(
            codec, codec.encode(text.encode())
        ) == encode_with_reference(library, text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join), st.data()
)
def test_extend_matches_reference_at_any_split_point(codec, library, text, data):
    split_index = data.draw(st.integers(0, len(text)))
    left = text[:split_index].encode()
    right = text[split_index:].encode()
    ids = bytearray(codec.encode(left))
    codec.extend(ids, left + right, len(left), len(left + right), codec.encode(right))
    assert unpack_token_ids(codec, ids) == encode_with_reference(library, text)


def test_reuses_shared_chunks_without_changing_token_ids(
    spark, request, tokenizer_file, library
):
    if "byte" in os.path.basename(tokenizer_file):
        request.getfixturevalue("no_broadcasts")
    passage = (
        generate_text(600, 1, "abcdeé漢'!") + " <|endoftext|> " + generate_text(50, 2)
    )
    texts = [
        passage,
        f"{generate_text(90, 3)}{passage}\n{generate_text(40, 4)}",
        replace_random_words(passage, 5, 0),
    ]
    texts += [
        generate_text(300, 5),
        generate_text(30_000, 6) * 2,
        *["z" * 5000, *EDGE_CASE_TEXTS] * 2,
    ]
    df = add_conflicting_columns(
        documents(spark, texts), "token_ids", "key", "shared", "digest"
    )
    actual = collect_by_id(
        encode_documents(df, tokenizer_file, decode=True, chunk_bytes=128)
    )
    for doc_id, text in enumerate(texts):
        ids = encode_with_reference(library, text)
        assert actual[doc_id]["token_ids"] == ids and actual[doc_id]["key"] == "clash"
        assert actual[doc_id]["decoded_text"] == library.decode(
            ids, skip_special_tokens=False
        )
    reuse_ratios = [
        actual[doc_id]["reused_bytes"] / len(passage.encode()) for doc_id in range(4)
    ]
    assert min(reuse_ratios[:3]) > 0.5 and reuse_ratios[3] == 0


def test_decodes_stored_token_ids(spark, tokenizer_file, library):
    ids = encode_with_reference(library, "Hello, wörld <|endoftext|>")
    df = create_df(
        spark, "ids array<int>", [([-1, *ids, None, 10**6],), (None,), ([],)]
    ).coalesce(1)
    expected = [(library.decode(ids, skip_special_tokens=False),), (None,), ("",)]
    assert collect_tuples(df.select(decode_ids("ids", tokenizer_file))) == expected


def test_round_trip_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    actual = collect_by_id(token_round_trips(spark, sample_dir))
    for row in read_sample_rows(sample_dir, "documents"):
        ids = encode_with_reference(tokenizer, row["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(actual[row["doc_id"]].values())[1:4] == [len(ids), *digests]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(documents(spark, []), default_tokenizer_file()).isEmpty()
