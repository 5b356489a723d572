"""Word shingle sets, MinHash sketches, and pairwise comparisons within small groups of sets."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from showloom.llm.blocks import lengths_to_offsets
from showloom.llm.words import hash_strings, split_words

# MinHash tokens per set, and a token width that avoids chance collisions between unrelated sets.
# The sketch stores one additional byte of each MinHash value, which is enough to compare two sets.
SKETCH_TOKENS, TOKEN_BYTES = 128, 4

# Maximum number of cells in a temporary matrix.
MATRIX_CELLS = 1 << 22


def _deduplicate_sorted(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    _, hashes = words.windows(width)
    offsets = lengths_to_offsets(np.maximum(words.counts - width + 1, 0)).tolist()
    sets = [_deduplicate_sorted(hashes[start:end]) for start, end in pairwise(offsets)]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        normalized_text = b" ".join(texts[row].as_py().encode().lower().split())
        sets[row] = np.array([xxhash.xxh3_64_intdigest(normalized_text)], np.uint64)
    return sets


def compute_minhash(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Compute each set's tokens and sketch from the low bits of its minimum per permutation."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    hashes = np.concatenate(sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    multipliers = hash_strings(pa.array(map(str, range(SKETCH_TOKENS)))) | np.uint64(1)
    min_hashes = np.zeros((len(sets), SKETCH_TOKENS), np.uint64)
    permuted = np.empty_like(hashes)
    for i, multiplier in enumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        min_hashes[sizes > 0, i] = np.minimum.reduceat(permuted, starts)
    return (min_hashes >> np.uint64(8)).astype(np.uint32), min_hashes.astype(np.uint8)


def count_sketch_matches(sketches: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of sketches."""
    step = max(MATRIX_CELLS // sketches.size, 1)
    batches = (
        sketches[start : start + step, None] for start in range(0, len(sketches), step)
    )
    return np.concatenate(
        [(batch == sketches).view(np.uint8).sum(2, np.uint8) for batch in batches]
    )


def meets_jaccard_threshold(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return whether each pair of sets has an exact Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    hashes = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    is_duplicate = np.concatenate([[False], np.diff(hashes[order]) == 0])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = set_ids[order][is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    step = MATRIX_CELLS // len(sets)
    for start in range(0, n_columns, step):
        batch = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sets), min(step, n_columns - start)), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlaps, sizes)
    overlaps *= threshold.denominator + threshold.numerator
    return overlaps >= np.add.outer(
        sizes * threshold.numerator, sizes * threshold.numerator
    )


def find_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the sorted node indices of each connected component with at least two nodes."""
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        prev_unvisited = unvisited.copy()
        frontier = [unvisited.argmax()]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        yield np.flatnonzero(prev_unvisited & ~unvisited)
