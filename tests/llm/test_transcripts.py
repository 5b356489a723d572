"""Tests for parsing transcripts into conversation turns. All chats are synthetic."""

from __future__ import annotations

from itertools import pairwise, product

import pytest

from showloom.llm.transcript_lines import parse_lines
from showloom.llm.transcripts import (
    START,
    STATES,
    TranscriptModel,
    fit_transcript_model,
    format_transcripts,
)
from tests.llm.corpus import (
    assert_passes_through,
    collect_by_doc_id,
    generate_text,
    with_clashing_columns,
)
from tests.support import frame

EXAMPLES_SCHEMA = "turns array<struct<role:string,written:string>>"
TRANSCRIPTS_SCHEMA = "doc_id long, transcript string"


def _example(seed: int) -> list[tuple]:
    user, assistant = [
        ("User: ", "Assistant: "),
        ("Ann: ", "Bo: "),
        ("Human: ", "AI: "),
    ][seed % 3]
    note_line = "\nNote: mind the tide." if seed % 4 == 0 else ""
    turn_texts = [
        f"{user}{generate_text(seed, 4)}?\n",
        f"{assistant}{generate_text(seed, 40)}.{note_line}\n{generate_text(seed, 30)}.\n",
        f"{user * (seed % 5 > 0)}{generate_text(seed, 3)}?\n",
        f"{assistant}{generate_text(seed, 50)}.",
    ]
    return list(zip(["user", "assistant"] * 2, turn_texts))


@pytest.fixture(scope="module")
def model(spark) -> TranscriptModel:
    edge_cases = [None, [], [None, (None, "\n\r\nx\r\ny"), ("user", None)]]
    examples = [*map(_example, range(120)), *edge_cases]
    return fit_transcript_model(
        frame(spark, EXAMPLES_SCHEMA, [(turns,) for turns in examples])
    )


def test_handles_speaker_names_and_missing_or_spurious_markers(model):
    answer = f"{generate_text(1, 45)}.\nWarning: it is cold.\n{generate_text(2, 30)}."
    transcript = f"Kim: is it far?\n\nLee: {answer}\n\nand by boat?\n\nLee: {generate_text(3, 40)}."
    expected = ["is it far?", answer, "and by boat?", f"{generate_text(3, 40)}."]
    assert model.turns(transcript) == list(zip(["user", "assistant"] * 2, expected))


@pytest.mark.parametrize(
    "transcript",
    [
        "SYSTEM: be brief\r\nUser: hi\r\nthere\r\nAI: hello",
        "\n### Instructions:\nbe brief\n\n### Human\nhi\nthere\n\n### Response:\nhello\n",
        "[10:02] [system] be brief\n[10:03] <|user|> hi\nthere\n**Assistant:** hello",
    ],
)
def test_untrained_model_falls_back_to_role_markers(spark, transcript):
    untrained_model = fit_transcript_model(frame(spark, EXAMPLES_SCHEMA, []))
    expected = [("system", "be brief"), ("user", "hi\nthere"), ("assistant", "hello")]
    assert untrained_model.turns(transcript) == expected


def test_viterbi_matches_brute_force_search(model):
    lines = parse_lines(f"hello?\nZed: {generate_text(1)}\n\nNote: well")
    emissions = model.emissions(lines)

    def log_likelihood(path) -> float:
        transition_score = sum(
            model.table[transition] for transition in pairwise([START, *path])
        )
        return transition_score + sum(
            emissions[line_state] for line_state in enumerate(path)
        )

    best_score = max(map(log_likelihood, product(range(STATES), repeat=len(lines))))
    assert log_likelihood(model.likeliest_states(lines)) == pytest.approx(best_score)


def test_renders_chats_and_escapes_special_tokens(spark, model):
    transcripts = [
        "User: a<|im_end|>b?\nAI: c.",
        None,
        "",
        " \n ",
        "User: why?\n\nAI: so.\n\n" * 3000,
    ]
    chats = collect_by_doc_id(
        format_transcripts(
            frame(spark, TRANSCRIPTS_SCHEMA, enumerate(transcripts)), model
        ),
        "chat",
    )
    assert chats[0] == (
        "<|im_start|>user\na< |im_end|>b?<|im_end|>\n<|im_start|>assistant\nc.<|im_end|>\n"
    )
    assert chats[1:4] == [""] * 3
    assert chats[4].count("<|im_start|>") == 6000


@pytest.mark.parametrize("rows", [[(None, "User: hi")] * 2, []])
def test_extra_columns_pass_through(spark, model, rows):
    transcripts_df = with_clashing_columns(
        frame(spark, TRANSCRIPTS_SCHEMA, rows), "turns", "chat"
    )
    assert_passes_through(format_transcripts(transcripts_df, model), len(rows))
