"""Array-based tokenization and hashing for blocks of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one value into each hash. The result depends on the order in which values are added."""
    mixed = (hashes + values.astype(np.uint64, copy=False)) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))


class Words(NamedTuple):
    """The dictionary-encoded tokens of all texts in a block, concatenated in text order."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each token
    rows: np.ndarray  # text index of each token
    counts: np.ndarray  # token count of each text

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, one value per vocabulary word, over the tokens of each text."""
        return np.bincount(self.rows, word_values[self.codes], len(self.counts))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` tokens within a text."""
        num_windows = max(len(self.codes) - width + 1, 0)
        token_hashes = hash_strings(self.vocabulary)[self.codes]
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(width):
            hashes = combine_hashes(hashes, token_hashes[offset : offset + num_windows])
        starts = np.flatnonzero(self.rows[:num_windows] == self.rows[width - 1 :])
        return starts, hashes[starts]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    counts = np.bincount(rows, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), rows, counts)
