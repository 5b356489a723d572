"""Parse loosely formatted chat transcripts into canonical turns with a hidden Markov model.

The hidden state of a line is its role, and whether it starts or continues a turn. The model
combines line features with role transition probabilities, and Viterbi decoding finds the most
likely state sequence for the whole transcript. A turn whose marker is missing, or is only a name,
therefore still gets a role, and a "Note:" inside a turn does not start a new one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showloom.llm.blocks import (
    Columns,
    count_cells,
    lengths_to_offsets,
    with_computed_columns,
)
from showloom.llm.rows import column, sanitize_text
from showloom.llm.transcript_lines import (
    FEATURE_SIZES,
    NO_SPEAKER,
    ROLES,
    Line,
    parse_lines,
)

# State 2r starts a turn of role r, and state 2r + 1 continues it. START is the initial state.
STATES = START = 2 * len(ROLES)
IS_TURN_START = np.arange(STATES) % 2 == 0

# The count table has one row per state: transition counts, then emission counts for each feature.
COLUMN_OFFSETS = lengths_to_offsets([STATES, *FEATURE_SIZES.values()])
COUNT_TABLE_WIDTH = int(COLUMN_OFFSETS[-1])

# Pseudocounts, in order: the default; for a role keyword starting its own turn, or an unmarked
# line continuing a turn; and for a role keyword starting another role's turn.
ADDED_COUNT = 0.2
PRESUMED_COUNT = 20.0
MISNAMED_COUNT = 1e-4

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _feature_columns(lines: list[Line]) -> np.ndarray:
    features = np.array([line.features for line in lines], np.int64)
    return features.reshape(-1, len(FEATURE_SIZES)) + COLUMN_OFFSETS[1:-1]


@dataclass(frozen=True)
class TranscriptModel:
    """Transition and emission log probabilities, in the same layout as the count table."""

    table: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | float = 0.0) -> TranscriptModel:
        """Build a model from observed counts. With no counts, it relies only on speaker markers."""
        smoothed = np.full((STATES + 1, COUNT_TABLE_WIDTH), ADDED_COUNT)
        states = np.arange(STATES)
        speaker_counts = smoothed[:STATES, COLUMN_OFFSETS[1] :]
        speaker_counts[IS_TURN_START, : len(ROLES)] = MISNAMED_COUNT
        speaker_counts[states, np.where(IS_TURN_START, states // 2, NO_SPEAKER)] = (
            PRESUMED_COUNT
        )
        smoothed += counts
        smoothed[:, :STATES] *= IS_TURN_START | (
            np.arange(STATES + 1)[:, None] // 2 == states // 2
        )
        totals = np.add.reduceat(smoothed, COLUMN_OFFSETS[:-1], axis=1)
        with np.errstate(divide="ignore"):
            return cls(
                np.log(smoothed / np.repeat(totals, np.diff(COLUMN_OFFSETS), axis=1))
            )

    def emissions(self, lines: list[Line]) -> np.ndarray:
        """Return the log probability of each line's features in each state."""
        return self.table[:STATES].T[_feature_columns(lines)].sum(axis=1)

    def likeliest_states(self, lines: list[Line]) -> list[int]:
        """Return the Viterbi path, breaking ties by the lowest state index."""
        scores = np.zeros(1)
        transitions = self.table[START:, :STATES]
        backpointers = []
        for emission in self.emissions(lines):
            path_scores = scores[:, None] + transitions
            backpointers.append(path_scores.argmax(axis=0))
            scores = path_scores.max(axis=0) + emission
            transitions = self.table[:STATES, :STATES]
        state, path = scores.argmax(), []
        for prev_states in reversed(backpointers):
            path.append(int(state))
            state = prev_states[state]
        return path[::-1]

    def turns(self, transcript: str) -> list[tuple[str, str]]:
        """Return the role and text of each turn, without its marker or trailing blank lines."""
        lines, turns = parse_lines(transcript), []
        for line, state in zip(lines, self.likeliest_states(lines)):
            if IS_TURN_START[state]:
                turns.append(
                    (
                        ROLES[state // 2],
                        [] if line.unmarked is None else [line.unmarked],
                    )
                )
            else:
                turns[-1][1].append(line.text)
        return [(role, "\n".join(texts).rstrip("\n")) for role, texts in turns]


def _count_table_indices(turns: list[dict | None]) -> np.ndarray:
    """Return the flat count table indices of the transitions and emissions in labelled turns."""
    valid_turns = [turn for turn in turns if turn and (turn["written"] or "").strip()]
    texts = [turn["written"].lstrip("\r\n") for turn in valid_turns]
    states = [START]
    for turn, text in zip(valid_turns, texts):
        start_state = 2 * ROLES.index(
            turn["role"] if turn["role"] in ROLES else "unknown"
        )
        states += [start_state] + [start_state + 1] * text.count("\n")
    previous = np.array(states[:-1], np.int64)
    current = np.array(states[1:], np.int64)
    features = _feature_columns(parse_lines("\n".join(texts)))
    return np.concatenate(
        [
            previous * COUNT_TABLE_WIDTH + current,
            (current[:, None] * COUNT_TABLE_WIDTH + features).ravel(),
        ]
    )


def fit_transcript_model(
    examples: DataFrame, turns_col: str = "turns"
) -> TranscriptModel:
    """Fit the model by counting transitions and emissions across all example transcripts.

    Each example is an array of turns with a ``role`` and the raw text, including its marker, in
    ``written``. Null or unrecognised roles map to ``unknown``; null and blank turns are skipped.
    """

    def get_cell_indices(block: pa.RecordBatch) -> np.ndarray:
        return np.concatenate(
            [_count_table_indices(turns.as_py() or []) for turns in block["turns"]]
        )

    turns = examples.select(column(turns_col).alias("turns"))
    counts = count_cells(
        turns, get_cell_indices, (STATES + 1) * COUNT_TABLE_WIDTH, "turns"
    )
    return TranscriptModel.from_counts(counts.reshape(-1, COUNT_TABLE_WIDTH))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the text so they cannot inject a turn."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<(\|im_(?:start|end)\|>)", "< $1")
        return F.concat(
            F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.array_join(F.transform(turns, render_turn), "")


def format_transcripts(
    transcripts: DataFrame, model: TranscriptModel, text_col: str = "transcript"
) -> DataFrame:
    """Add the ``turns`` parsed from each full transcript, and their ChatML rendering as ``chat``.

    A null, empty or blank transcript has no turns and an empty chat. Otherwise every line is
    assigned to a turn, including lines before the first marker.
    """

    def parse(blocks: Iterator[pa.Array]) -> Iterator[Columns]:
        return (
            {"turns": [model.turns(text) for text in block.to_pylist()]}
            for block in blocks
        )

    schema = "turns array<struct<role:string,text:string>>"
    parsed = with_computed_columns(transcripts, sanitize_text(text_col), parse, schema)
    return parsed.withColumn("chat", render_turns(F.col("turns")))
