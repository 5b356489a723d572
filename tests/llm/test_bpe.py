"""Tests that chunked BPE encoding exactly matches tokenizing the full text."""

from __future__ import annotations

import hashlib
import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models
from xxhash import xxh3_128_digest

from showloom.llm.bpe import (
    ChunkCacheConfig,
    decode_ids,
    encode_shared_chunks,
    encode_texts,
)
from showloom.llm.chunking import split_chunks
from showloom.llm.queries import token_digests
from showloom.llm.tokenizing import SpanEncoder, CachedWordEncoder
from tests.llm.corpus import (
    assert_passes_through,
    collect_by_doc_id,
    documents,
    edge_case_documents,
    generate_text,
    read_rows,
    texts,
    with_clashing_columns,
)
from tests.support import assert_rows, frame

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0  　'.,!?-19aeZéßÿİΣ日😀́가",
    *["'s", "'ll", " the", " Thé", "ing", "  ", "<|endoftext|>", "<|", "|>"],
]


def _tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_encoder(name: str) -> CachedWordEncoder:
    return CachedWordEncoder(Tokenizer.from_file(str(_tokenizer_path(name))))


def _token_ids(name: str, text: str | None) -> list[int]:
    return (
        _load_encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids
    )


def _assert_joins_exactly(encoder: SpanEncoder, pieces: list[str]) -> None:
    chunks = [piece.encode() for piece in pieces]
    expected = SpanEncoder(encoder.tokenizer).encode("".join(pieces))
    assert encoder.join(chunks, encoder.encode_all(chunks)) == expected


def _pieces(alphabet: list[str]) -> st.SearchStrategy:
    return st.lists(
        st.lists(st.sampled_from(alphabet), min_size=1, max_size=12).map("".join)
    )


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(pieces=_pieces(EDGE_CASE_FRAGMENTS))
def test_encoding_is_independent_of_chunk_boundaries(name, pieces):
    _assert_joins_exactly(_load_encoder(name), pieces)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(pieces=_pieces(["a", "b", " ", "a ", "a a a "]))
def test_boundary_window_expands_for_multiword_tokens(pieces):
    merges = [
        ("a", " "),
        ("a ", "a "),
        (" ", "b"),
        ("a a ", "a a "),
        ("b", " b"),
        ("a ", "b"),
    ]
    tokens = ["a", "b", " ", *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    _assert_joins_exactly(SpanEncoder(tokenizer), pieces)


def test_repeated_passage_shares_chunks_across_offsets_and_is_encoded_once(spark):
    passage = generate_text(0, 600)
    doc_texts = [
        f"{generate_text(1, 33)} {passage}",
        f"{generate_text(2, 70)}\n{passage} {generate_text(3)}",
        "",
    ]
    first, second, empty = split_chunks(pa.array(doc_texts), 128)
    assert (b"".join(first).decode(), b"".join(second).decode(), empty) == (
        *doc_texts[:2],
        [],
    )
    shared_chunks = set(first) & set(second)
    assert sum(map(len, shared_chunks)) > 0.8 * len(passage)
    tokenizer_json = _tokenizer_path(WORD_BPE).read_text(encoding="utf-8")
    chunk_cache = encode_shared_chunks(
        texts(spark, doc_texts), tokenizer_json, ChunkCacheConfig(128)
    )
    assert chunk_cache == {
        xxh3_128_digest(c): _load_encoder(WORD_BPE).encode(c.decode())
        for c in shared_chunks
    }


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_digests_match_reference_tokenizer(spark, corpora, tables):
    def build_expected_row(doc: dict) -> tuple:
        ids = _token_ids(WORD_BPE, doc["text"])
        decoded = _load_encoder(WORD_BPE).tokenizer.decode(
            ids, skip_special_tokens=False
        )
        serialized_ids = " ".join(map(str, ids))
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_ids, decoded)
        )
        return doc["doc_id"], len(ids), *digests

    docs = read_rows(corpora[tables], "documents")
    assert_rows(token_digests(spark, corpora[tables]), map(build_expected_row, docs))


@pytest.mark.parametrize(
    "reuse", [ChunkCacheConfig(32, shared_bytes=2000), ChunkCacheConfig(64, 0, False)]
)
def test_byte_level_encoding_round_trips(spark, reuse):
    doc_texts = [row[1] for row in edge_case_documents()]
    encoded_df = encode_texts(
        texts(spark, doc_texts).coalesce(2), _tokenizer_path(BYTE_BPE), reuse
    )
    rows = sorted(decode_ids(encoded_df, _tokenizer_path(BYTE_BPE)).collect())
    assert [row.token_ids for row in rows] == [
        _token_ids(BYTE_BPE, text) for text in doc_texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in doc_texts]


def test_decoding_skips_invalid_token_ids(spark):
    rows = [(0, None), (1, [None, -1, 320, 10**6, 49407])]
    decoded_df = decode_ids(
        frame(spark, "doc_id long, token_ids array<int>", rows),
        _tokenizer_path(WORD_BPE),
    )
    assert collect_by_doc_id(decoded_df, "decoded") == ["", "a</w> <|endoftext|>"]


def test_extra_columns_pass_through(spark):
    docs_df = with_clashing_columns(
        documents(spark, edge_case_documents()[:3]), "token_ids", "decoded"
    )
    assert_passes_through(
        encode_texts(docs_df, _tokenizer_path(WORD_BPE), round_trip=True), 3
    )
