"""Task-local tokenization: encode text spans, merge their token ids, and decode.

Ids are packed into bytes as 32-bit integers, which makes them cheap to compare and concatenate.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from showloom.llm.blocks import buffers_to_binary, binary_to_buffers, build_list_array

ID_BYTES = 4

# Memory overhead of a Python dict entry, excluding its content.
CACHE_ENTRY_BYTES = 150
WORD_CACHE_BYTES = 80 << 20

# Unicode White_Space characters, and the last two UTF-8 bytes of the non-ASCII ones.
WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
MULTIBYTE_WHITESPACE_SUFFIXES = [
    0xC285,
    0xC2A0,
    0x9A80,
    *range(0x8080, 0x808B),
    0x80A8,
    0x80A9,
    0x80AF,
    0x819F,
]
NEXT_WORD_END = re.compile(f"[^{WHITESPACE}][{WHITESPACE}]")
LAST_WORD_END = regex.compile(f"(?r)[^{WHITESPACE}][{WHITESPACE}]")
SPACED_WORD = re.compile(f"[{WHITESPACE}]*[^{WHITESPACE}]+|[{WHITESPACE}]+")

LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = ".,;:!?"
PLAIN_WORD = re.compile(f" ([{LETTERS}]+)([{PUNCTUATION}]*)")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_fast_normalizer(tokenizer: Tokenizer) -> Callable[[str], str] | None:
    """Build a per-character normalizer for space-prefixed Latin words, or None if unsupported.

    Normalization and pre-tokenization cost several times as much as the merges, so plain words
    bypass them through this fast path.
    """
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    plain_chars = set(f" {LETTERS}{PUNCTUATION}")
    if tokenizer.pre_tokenizer is None or any(
        map(plain_chars.issuperset, added_tokens)
    ):
        return None

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    prefix = "".join(pre_tokenize(" a"))[:-1]
    char_map = {
        ord(letter): "".join(pre_tokenize(f" {letter}")).removeprefix(prefix)
        for letter in LETTERS
    }

    def normalize(word: str) -> str:
        return prefix + word.translate(char_map)

    probe = LETTERS + LETTERS[::-1]
    return (
        normalize
        if pre_tokenize(f" {probe}{PUNCTUATION}")
        == [normalize(probe), *pre_tokenize(PUNCTUATION)]
        else None
    )


class SpanEncoder:
    """Encodes each text span independently, matching the tokenizer's output for that span."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, span: str) -> bytes:
        """Encode one text span into packed token ids."""
        return array(
            "i", self.tokenizer.encode(span, add_special_tokens=False).ids
        ).tobytes()

    def encode_all(self, spans: list[bytes]) -> list[bytes]:
        """Encode a batch of UTF-8 text spans into packed token ids."""
        return [self.encode(span.decode()) for span in spans]

    def join(self, chunks: list[bytes], chunk_ids: list[bytes]) -> bytearray:
        """Merge the packed token ids of consecutive chunks into the ids of the full text."""
        chunk_texts = [chunk.decode() for chunk in chunks]
        text = "".join(chunk_texts)
        ids = bytearray()
        boundary = 0
        for chunk_text, next_ids in zip(chunk_texts, chunk_ids):
            if boundary:
                self._append(ids, next_ids, text, boundary, boundary + len(chunk_text))
            else:
                ids += next_ids
            boundary += len(chunk_text)
        return ids

    def _append(
        self, ids: bytearray, next_ids: bytes, text: str, boundary: int, end: int
    ) -> None:
        """Append the ids of ``text[boundary:end]`` to those of ``text[:boundary]`` in place.

        A window around the boundary, aligned to word ends, is re-encoded. It matches a side when
        its half, encoded alone, reproduces that side's tokens and the outermost token is unchanged
        in the full window. Once both sides match, no tokens outside the window are affected.
        """
        radius = 2
        while True:
            before = LAST_WORD_END.search(text, 0, max(boundary - radius, 0))
            after = NEXT_WORD_END.search(text, boundary + radius, end)
            left = before.start() + 1 if before else 0
            right = after.start() + 1 if after else end
            tail = self.encode(text[left:boundary])
            head = self.encode(text[boundary:right])
            window = self.encode(text[left:right])
            left_matches = ids.endswith(tail) and window[:ID_BYTES] == tail[:ID_BYTES]
            right_matches = (
                next_ids.startswith(head) and window[-ID_BYTES:] == head[-ID_BYTES:]
            )
            if (left_matches or left == 0) and (right_matches or right == end):
                ids[len(ids) - len(tail) :] = window + next_ids[len(head) :]
                return
            radius *= 2


class CachedWordEncoder(SpanEncoder):
    """A ``SpanEncoder`` that caches token ids per word. Tokens must not cross the end of a word."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self.spell = _build_fast_normalizer(tokenizer)
        self.merge = tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.used_bytes = 0

    def _word(self, word: str) -> bytes:
        if (ids := self.known.get(word)) is not None:
            return ids
        if plain_match := self.spell and PLAIN_WORD.fullmatch(word):
            token_ids = [token.id for token in self.merge(self.spell(plain_match[1]))]
            ids = array("i", token_ids).tobytes() + self._word(plain_match[2])
        else:
            ids = super().encode(word)
        if self.used_bytes > WORD_CACHE_BYTES:
            self.known, self.used_bytes = {}, 0
        self.known[word] = ids
        self.used_bytes += CACHE_ENTRY_BYTES + len(word) + len(ids)
        return ids

    def encode(self, span: str) -> bytes:
        return b"".join(map(self._word, SPACED_WORD.findall(span)))

    def encode_all(self, spans: list[bytes]) -> list[bytes]:
        data, offsets = binary_to_buffers(pa.array(spans, pa.large_binary()))
        is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
        word_ends = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
        suffixes = data[word_ends - 2].astype(np.int32) << 8 | data[word_ends - 1]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_ends[~np.isin(suffixes, MULTIBYTE_WHITESPACE_SUFFIXES)]] = (
            is_boundary[offsets]
        ) = True
        boundaries = np.flatnonzero(is_boundary)

        words = buffers_to_binary(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        distinct_ids = pa.array(map(self._word, distinct_words), pa.large_binary())
        ids, word_offsets = binary_to_buffers(distinct_ids.take(words.indices))
        span_offsets = word_offsets[np.searchsorted(boundaries, offsets)].tolist()
        return [ids[start:end].tobytes() for start, end in pairwise(span_offsets)]


def build_decoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array | list[str]]:
    """Build a function that decodes id lists to text, skipping nulls and out-of-vocabulary ids."""
    vocab_size = max(tokenizer.get_vocab().values(), default=0) + 1
    tokens = pa.array(map(tokenizer.id_to_token, range(vocab_size)), pa.string())
    in_vocab = np.append(tokens.is_valid().to_numpy(zero_copy_only=False), False)

    def decode(id_lists: pa.Array) -> pa.Array | list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = in_vocab[ids.clip(-1, vocab_size)]
        row_indices = pc.list_parent_indices(id_lists).to_numpy()[is_valid]
        ids = ids[is_valid]
        lengths = np.bincount(row_indices, minlength=len(id_lists))
        if tokenizer.decoder is None:
            return pc.binary_join(build_list_array(tokens.take(ids), lengths), " ")
        ids_by_row = build_list_array(ids, lengths).to_numpy(zero_copy_only=False)
        return [
            tokenizer.decode(row.tolist(), skip_special_tokens=False)
            for row in ids_by_row
        ]

    return decode
