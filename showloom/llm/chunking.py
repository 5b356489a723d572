"""Content-defined chunking: a passage gets the same boundaries in every text that contains it."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from showloom.llm.blocks import binary_to_buffers

WINDOW_BYTES = 16
MIN_CHUNK_SHARE = 8

# An odd multiplier that spreads a byte over 32 bits, and the base of the polynomial hash.
SPREAD, BASE = 0x9E3779B1, 0x01000193


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte, by repeated doubling."""
    hashes = data.astype(np.uint32) * np.uint32(SPREAD)
    width = 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] * np.uint32(pow(BASE, width, 2**32))
        width *= 2
    return hashes


def split_chunks(texts: pa.Array, chunk_bytes: int) -> list[list[bytes]]:
    """Split each text into UTF-8 chunks of about ``chunk_bytes``. Empty text yields no chunks.

    A chunk starts at a character with a low rolling hash, usually inside a word. A candidate
    boundary is skipped if it is too close to the previous candidate or no word ends between them.
    """
    data, offsets = binary_to_buffers(texts)
    low_hash_positions = np.flatnonzero(
        _rolling_hashes(data) <= (2**32 - 1) // chunk_bytes
    )
    candidates = low_hash_positions[data[low_hash_positions] & 0xC0 != 0x80]
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    words_before = np.searchsorted(
        np.flatnonzero(is_space[1:] & ~is_space[:-1]), candidates
    )
    has_min_gap = np.diff(candidates, prepend=0) >= chunk_bytes // MIN_CHUNK_SHARE
    boundaries = np.union1d(
        candidates[has_min_gap & (np.diff(words_before, prepend=0) > 0)], offsets
    )
    content = data.tobytes()
    chunks = [content[start:end] for start, end in pairwise(boundaries.tolist())]
    return [
        chunks[first:end]
        for first, end in pairwise(np.searchsorted(boundaries, offsets).tolist())
    ]
