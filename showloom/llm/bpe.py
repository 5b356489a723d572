"""BPE encoding and decoding, with a token cache for chunks shared across documents.

Texts are split into content-defined chunks, which are counted by digest. Repeated chunks are
encoded once and broadcast; the rest are encoded within their partition, so no document is shuffled.
A chunk boundary can fall inside a token, so each boundary is repaired by re-encoding a window
around it, widened until its tokens match those of the chunks on both sides.

Tokenizer files use the ``tokenizers`` library format and are read only on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from showloom.llm.blocks import (
    Columns,
    iter_blocks,
    build_list_array,
    map_batches,
    with_computed_columns,
)
from showloom.llm.chunking import split_chunks
from showloom.llm.rows import column, select_most_frequent, sanitize_text
from showloom.llm.tokenizing import (
    CACHE_ENTRY_BYTES,
    ID_BYTES,
    SpanEncoder,
    CachedWordEncoder,
    build_decoder,
    load_tokenizer,
)
from showloom.sources.scratch import materialize


@dataclass(frozen=True)
class ChunkCacheConfig:
    """Settings for text chunking and token caching.

    The most frequent chunks, up to ``shared_bytes`` of text, are encoded once for the whole corpus.
    Other repeated chunks are encoded once per block of rows. Neither size affects the token ids.

    ``by_word`` also caches token ids per word, which is safe for any tokenizer that splits at word
    boundaries. Disable it for tokenizers whose tokens can span words.
    """

    chunk_bytes: int = 512
    shared_bytes: int = 16 << 20
    by_word: bool = True

    def encoder(self, tokenizer_json: str) -> SpanEncoder:
        """Build a per-task encoder from a tokenizer's JSON definition."""
        return (CachedWordEncoder if self.by_word else SpanEncoder)(
            load_tokenizer(tokenizer_json)
        )


def encode_shared_chunks(
    texts: DataFrame, tokenizer_json: str, config: ChunkCacheConfig
) -> dict[bytes, bytes]:
    """Encode the most frequent repeated chunks of ``text``. Return packed ids keyed by digest."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
        for block in iter_blocks(batches):
            yield list(
                chain.from_iterable(split_chunks(block["text"], config.chunk_bytes))
            )

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunks in iter_chunks(batches):
            yield {"digest": map(xxh3_128_digest, chunks), "size": map(len, chunks)}

    grouped = map_batches(texts, hash_chunks, "digest binary, size int").groupBy(
        "digest", "size"
    )
    repeated = materialize(grouped.count().filter("count > 1"), "chunks")
    top_chunks = select_most_frequent(
        repeated, "count", F.col("size") + CACHE_ENTRY_BYTES, config.shared_bytes
    )
    digests = frozenset(top_chunks.select("digest").toArrow()["digest"].to_pylist())
    if not digests:
        return {}

    def fetch_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = set(digests)
        for chunks in iter_chunks(batches):
            by_digest = dict(zip(map(xxh3_128_digest, chunks), chunks))
            found = pending.intersection(by_digest)
            pending -= found
            yield {"chunk": [by_digest[digest] for digest in found]}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = config.encoder(tokenizer_json)
        for block in iter_blocks(batches, "chunk"):
            chunks = block["chunk"].to_pylist()
            yield {
                "digest": map(xxh3_128_digest, chunks),
                "ids": encoder.encode_all(chunks),
            }

    # Target about 1 MB per partition to amortize the cost of loading the tokenizer in each task.
    num_partitions = 1 + len(digests) * config.chunk_bytes // 2**20
    distinct_chunks = (
        map_batches(texts, fetch_chunks, "chunk binary")
        .distinct()
        .coalesce(num_partitions)
    )
    encoded = map_batches(
        distinct_chunks, encode, "digest binary, ids binary"
    ).toArrow()
    return dict(zip(encoded["digest"].to_pylist(), encoded["ids"].to_pylist()))


def _encode_block(
    chunked_texts: list[list[bytes]], cache: Mapping[bytes, bytes], encoder: SpanEncoder
) -> pa.Array:
    """Encode a block of chunked texts, reusing cached token ids where available."""
    ids = {
        chunk: cache.get(xxh3_128_digest(chunk))
        for chunk in chain.from_iterable(chunked_texts)
    }
    cache_misses = [chunk for chunk, cached_ids in ids.items() if cached_ids is None]
    ids.update(zip(cache_misses, encoder.encode_all(cache_misses)))
    rows = [
        encoder.join(chunks, [ids[chunk] for chunk in chunks])
        for chunks in chunked_texts
    ]
    return build_list_array(
        np.frombuffer(b"".join(rows), np.int32), [len(row) // ID_BYTES for row in rows]
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str | Path,
    config: ChunkCacheConfig = ChunkCacheConfig(),
    *,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column, identical to tokenizing each text without chunking.

    No special tokens are added, and nothing is truncated or padded. Null or empty text yields no
    ids. ``round_trip`` also adds the ``decoded`` column of ``decode_ids`` in the same pass.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    text = sanitize_text(text_col)
    cache = docs.sparkSession.sparkContext.broadcast(
        encode_shared_chunks(docs.select(text.alias("text")), tokenizer_json, config)
    )

    def encode(blocks: Iterator[pa.Array]) -> Iterator[Columns]:
        encoder = config.encoder(tokenizer_json)
        decode = build_decoder(encoder.tokenizer) if round_trip else None
        for texts in blocks:
            ids = _encode_block(
                split_chunks(texts, config.chunk_bytes), cache.value, encoder
            )
            yield {"token_ids": ids, "decoded": decode and decode(ids)}

    schema_ddl = "token_ids array<int>" + (", decoded string" if round_trip else "")
    return with_computed_columns(docs, text, encode, schema_ddl)


def decode_ids(
    docs: DataFrame, tokenizer_file: str | Path, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` text column.

    Special tokens are kept. Null and unknown ids are skipped, and a null list is treated as empty.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def decode(blocks: Iterator[pa.Array]) -> Iterator[Columns]:
        decode_block = build_decoder(load_tokenizer(tokenizer_json))
        return ({"decoded": decode_block(ids)} for ids in blocks)

    return with_computed_columns(
        docs, F.coalesce(column(ids_col), F.array()), decode, "decoded string"
    )
