"""Restore text obfuscated by leetspeak, spacing or repeated letters using a noisy channel model.

An obfuscated word is modeled as a lattice. Each byte can be kept, replaced by a letter it
resembles, or deleted, each at a cost. Viterbi decoding minimizes the sum of these costs and the
cost under a character 4-gram model trained on the corpus's clean words. Unambiguous words are left
unchanged, and the other distinct words in a block are decoded together, one byte at a time. A gap
between single letters takes one decoding step, regardless of its width.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from showloom.llm.blocks import (
    buffers_to_binary,
    binary_to_buffers,
    count_cells,
    lengths_to_offsets,
    with_computed_columns,
)
from showloom.llm.ngrams import ngram_cells, smooth_ngram_counts
from showloom.llm.rows import sanitize_text

# Candidate letters for each leetspeak character, and the separators inserted between letters.
LEET = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "li",
}
SEPARATORS = ".-_*"

# Channel costs in nats: decoding a leet character as a letter, keeping one before a letter,
# and deleting a separator, a gap between single letters, or a repeated letter.
LEET_COST = 1.5
STRAY_COST = 3.0
SEPARATOR_COST = 3.0
GAP_COST = 0.2
REPEAT_COST = 1.0
# Deletion costs more for patterns that also occur in clean text: multi-byte gaps and double letters.
WIDE_GAP_COST, DOUBLE_COST = 0.5, 6.0

# The model's symbols are the word boundary 0, the 26 letters, and 5 groups of non-ASCII bytes.
ALPHABET, ORDER, HISTORY_STRENGTH = 32, 4, 4.0
NUM_HISTORIES = ALPHABET ** (ORDER - 1)

# Maximum segment length (longer runs without whitespace are split) and segments per decoding
# batch. Together they bound the number of paths held in memory.
STRETCH_BYTES, STRETCHES_AT_ONCE = 64, 4096

# Sentinel bytes that never occur in UTF-8: the text delimiter and the deletion marker.
BETWEEN, DROPPED = 0xFF, 0xFE


def _build_byte_table(
    mapping: dict[str, int], non_ascii_value: object = 0
) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(map(ord, mapping))] = list(mapping.values())
    table[0x80:DROPPED] = non_ascii_value
    return table


LETTER, SIGN, SEPARATOR, SPACE = 1, 2, 3, 4
BYTE_TO_KIND = _build_byte_table(
    dict.fromkeys(string.ascii_letters, LETTER)
    | dict.fromkeys(LEET, SIGN)
    | dict.fromkeys(SEPARATORS, SEPARATOR)
    | {" ": SPACE},
    LETTER,
)
BYTE_TO_SYMBOL = _build_byte_table(
    {letter: ord(letter) % 32 for letter in string.ascii_letters},
    27 + np.arange(0x80, DROPPED) % 5,
)
LEET_CANDIDATES = [
    _build_byte_table(
        {char: ord(letters[n]) for char, letters in LEET.items() if n < len(letters)}
    )
    for n in range(2)
]


def _expand_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position covered by the spans and its offset within its span."""
    offsets = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    return np.repeat(starts, lengths) + offsets, offsets


def _find_filler_gaps(is_isolated: np.ndarray, is_filler: np.ndarray) -> np.ndarray:
    """Return a mask of the filler runs that connect three or more isolated characters."""
    boundaries = np.flatnonzero(np.diff(is_filler)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    joins_isolated = is_isolated[starts - 1] & is_isolated[ends]
    starts = starts[joins_isolated]
    ends = ends[joins_isolated]
    is_chained = (starts == np.roll(ends, 1) + 1) | (ends + 1 == np.roll(starts, -1))
    is_gap = np.zeros(len(is_isolated), bool)
    is_gap[_expand_spans(starts[is_chained], (ends - starts)[is_chained])[0]] = True
    return is_gap


class Lattice(NamedTuple):
    """The bytes of a block of texts, with masks that determine each byte's candidate decodings."""

    data: np.ndarray
    in_word: np.ndarray  # part of a word or candidate word
    is_gap: np.ndarray  # space or separator between two isolated characters
    is_joint: (
        np.ndarray
    )  # separator or leet character with word characters on both sides
    is_repeat: np.ndarray  # any letter after the first in a run of three or more
    is_double: np.ndarray  # second letter in a run of two
    is_odd: np.ndarray  # obfuscation indicator not found in clean words

    @classmethod
    def of(cls, texts: pa.Array) -> Lattice:
        """Build a lattice from non-null texts, with a ``BETWEEN`` delimiter around each."""
        data, offsets = binary_to_buffers(texts)
        data = np.insert(data, offsets, BETWEEN)
        kinds = BYTE_TO_KIND[data]
        symbols = BYTE_TO_SYMBOL[data]
        is_letter = kinds == LETTER
        is_sign = kinds == SIGN
        is_separator = kinds == SEPARATOR
        is_word_char = is_letter | is_sign
        is_isolated = (
            is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
        )
        is_gap = _find_filler_gaps(is_isolated, is_separator | (kinds == SPACE))
        is_joint = (
            (is_separator | is_sign)
            & np.roll(is_word_char, 1)
            & np.roll(is_word_char, -1)
        )
        matches_prev = is_letter & (data < 0x80) & (symbols == np.roll(symbols, 1))
        is_repeat = matches_prev & (
            np.roll(matches_prev, 1) | np.roll(matches_prev, -1)
        )
        is_leet = is_sign & (
            np.roll(is_letter, -1) | (np.roll(is_letter, 1) & (data != ord("!")))
        )
        is_obfuscated = (
            is_leet | is_repeat | ((is_gap | is_joint) & np.roll(is_letter, -1))
        )
        return cls(
            data,
            is_word_char | is_gap | is_joint,
            is_gap,
            is_joint,
            is_repeat,
            matches_prev & ~is_repeat,
            is_obfuscated,
        )

    def words_with(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all byte positions and in-word offsets of words with a byte set in ``mask``."""
        boundaries = np.flatnonzero(np.diff(self.in_word)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        word_indices = np.searchsorted(starts, np.flatnonzero(mask), "right") - 1
        word_indices = word_indices[np.diff(word_indices, prepend=-1) != 0]
        return _expand_spans(starts[word_indices], (ends - starts)[word_indices])

    def gap_tails(self) -> np.ndarray:
        """Return a mask of each gap's bytes after the first, which are kept or deleted with it."""
        return self.is_gap & np.roll(self.is_gap, 1)

    def doubtful_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the bytes to decode and each one's step index within its word."""
        positions, offsets = self.words_with(self.is_odd | self.is_double)
        needs_decoding = ~self.gap_tails()[positions]
        word_starts = np.flatnonzero(offsets[needs_decoding] == 0)
        return (
            positions[needs_decoding],
            _expand_spans(
                word_starts, np.diff(word_starts, append=needs_decoding.sum())
            )[1],
        )

    def traits(self, positions: np.ndarray) -> np.ndarray:
        """Return the features that determine each position's arcs: byte, next kind, deletion reason."""
        observed = self.data[positions]
        is_gap = self.is_gap[positions]
        is_separator = self.is_joint[positions] & (BYTE_TO_KIND[observed] == SEPARATOR)
        is_wide_gap = is_gap & self.is_gap[positions + 1]
        conditions = [
            is_wide_gap,
            is_gap,
            self.is_repeat[positions],
            self.is_double[positions],
            is_separator,
        ]
        deletion_reason = np.select(
            conditions, range(len(conditions)), len(conditions)
        ).astype(np.uint8)
        return np.stack(
            [observed, BYTE_TO_KIND[self.data[positions + 1]], deletion_reason], axis=1
        )

    def arcs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's candidate bytes and their costs (infinite if disallowed)."""
        observed, next_kind, deletion_reason = self.traits(positions).T
        letters = [table[observed] for table in LEET_CANDIDATES]
        is_sign_before_letter = (BYTE_TO_KIND[observed] == SIGN) & (next_kind == LETTER)
        cost_by_reason = [
            WIDE_GAP_COST,
            GAP_COST,
            REPEAT_COST,
            DOUBLE_COST,
            SEPARATOR_COST,
            np.inf,
        ]
        deletion_costs = np.take(cost_by_reason, deletion_reason)
        candidates = [observed, *letters, np.full_like(observed, DROPPED)]
        costs = [
            is_sign_before_letter * STRAY_COST,
            *(np.where(x, LEET_COST, np.inf) for x in letters),
            deletion_costs,
        ]
        return np.stack(candidates, axis=1), np.stack(costs, axis=1)


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum cost for each distinct key, in ascending key order."""
    order = np.lexsort((costs, keys))
    return order[np.diff(keys[order], prepend=-1) != 0]


def viterbi(
    candidates: np.ndarray, costs: np.ndarray, starts: np.ndarray, model: np.ndarray
) -> np.ndarray:
    """Return the decoded byte at each position on the minimum-cost path through its segment.

    Segments are contiguous and begin at ``starts``. A state is a position and its n-gram history,
    and only the lowest-cost path to each state is extended.
    """
    is_last = np.zeros(len(candidates), bool)
    is_last[starts - 1] = True
    position = starts
    history = np.zeros(len(starts), np.int64)
    path_cost = np.zeros(len(starts))
    backpointer, trellis = np.arange(len(starts)), []
    while len(position):
        path, arc = np.nonzero(np.isfinite(costs[position]))
        position = position[path]
        history = history[path]
        backpointer = backpointer[path]
        candidate = candidates[position, arc]
        ngram_index = history * ALPHABET + BYTE_TO_SYMBOL[candidate]
        path_cost = (
            path_cost[path]
            + costs[position, arc]
            + np.where(candidate == DROPPED, 0, model[ngram_index])
        )
        history = np.where(
            candidate == DROPPED,
            history,
            ngram_index % NUM_HISTORIES * (BYTE_TO_SYMBOL[candidate] > 0),
        )

        is_final = is_last[position]
        path_cost += np.where(is_final, model[history * ALPHABET], 0)
        best = _argmin_by_key(position * NUM_HISTORIES + history * ~is_final, path_cost)
        trellis.append(
            (
                position[best],
                candidate[best],
                backpointer[best],
                np.flatnonzero(is_final[best]),
            )
        )
        backpointer = np.flatnonzero(~is_final[best])
        position = position[best][backpointer] + 1
        history = history[best][backpointer]
        path_cost = path_cost[best][backpointer]

    decoded = np.empty(len(candidates), np.uint8)
    active_states = np.empty(0, np.int64)
    for position, candidate, backpointer, final_states in reversed(trellis):
        active_states = np.concatenate([active_states, final_states])
        decoded[position[active_states]] = candidate[active_states]
        active_states = backpointer[active_states]
    return decoded


def deobfuscate_block(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely deobfuscated form of each text in a block."""
    lattice = Lattice.of(texts)
    positions, steps = lattice.doubtful_bytes()
    starts = np.flatnonzero(steps % STRETCH_BYTES == 0)
    lengths = np.diff(starts, append=len(positions))
    features = lattice.traits(positions)
    segments = buffers_to_binary(
        features.ravel(), lengths_to_offsets(lengths) * features.shape[1]
    )
    codes = segments.dictionary_encode().indices.to_numpy()
    unique_indices = np.unique(codes, return_index=True)[1]
    data = lattice.data.copy()
    for batch_start in range(0, len(unique_indices), STRETCHES_AT_ONCE):
        batch = unique_indices[batch_start : batch_start + STRETCHES_AT_ONCE]
        batch_positions = positions[_expand_spans(starts[batch], lengths[batch])[0]]
        data[batch_positions] = viterbi(
            *lattice.arcs(batch_positions),
            lengths_to_offsets(lengths[batch])[:-1],
            model,
        )
    data[positions] = data[
        positions[_expand_spans(starts[unique_indices[codes]], lengths)[0]]
    ]
    gap_tails = np.flatnonzero(lattice.gap_tails())
    gap_starts = np.maximum.accumulate(
        np.where(np.diff(gap_tails, prepend=-1) > 1, gap_tails - 1, 0)
    )
    data[gap_tails[data[gap_starts] == DROPPED]] = DROPPED
    data = data[data != DROPPED]
    offsets = np.flatnonzero(data == BETWEEN) - np.arange(len(texts) + 1)
    return buffers_to_binary(data[data != BETWEEN], offsets).cast(pa.large_string())


def fit_character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Estimate the cost in nats of each symbol given each history from the corpus's clean words."""

    def extract_ngram_indices(block: pa.RecordBatch) -> np.ndarray:
        lattice = Lattice.of(block["text"])
        symbols = BYTE_TO_SYMBOL[lattice.data]
        symbols[lattice.words_with(lattice.is_odd)[0]] = 0
        return ngram_cells(symbols, ALPHABET, ORDER)

    counts = count_cells(
        docs.select(sanitize_text(text_col).alias("text")),
        extract_ngram_indices,
        ALPHABET**ORDER,
    )
    # Index 0 represents consecutive word boundaries, which are not counted and have no cost.
    counts[0] = 0
    model = -np.log(smooth_ngram_counts(counts, ALPHABET, HISTORY_STRENGTH)).astype(
        np.float32
    )
    model[0] = 0
    return model


def deobfuscate_texts(
    docs: DataFrame, model: np.ndarray, text_col: str = "text"
) -> DataFrame:
    """Add the deobfuscated text as ``restored``, using a model from ``fit_character_model``."""
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda blocks: (
            {"restored": deobfuscate_block(texts, model)} for texts in blocks
        ),
        "restored string",
    )
