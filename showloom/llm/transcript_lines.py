"""Extract speaker marker and layout features from the lines of a chat transcript."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

# Keywords that commonly identify each role in a speaker marker.
ROLE_KEYWORDS = {
    "system": ("system", "developer", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "prompt", "q", "me"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "answer",
        "response",
        "model",
        "a",
    ),
    "tool": ("tool", "function", "observation"),
    "unknown": ("unknown",),
}
ROLES = tuple(ROLE_KEYWORDS)
KEYWORD_TO_ROLE = {
    word: n for n, words in enumerate(ROLE_KEYWORDS.values()) for word in words
}

NAME_PATTERN = r"([^\W\d_][\w'-]{0,23}(?: [\w'-]{1,23})?)"
MARKER_PATTERNS = (
    rf"#{{1,6}} ?{NAME_PATTERN}(?::|$)",
    rf"\*\*{NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"\[{NAME_PATTERN}\]:?",
    rf"<\|?{NAME_PATTERN}\|?>",
    rf"{NAME_PATTERN}:",
)
TIMESTAMP = r"(?:\[[\d:./ -]{4,24}\] ?)?"
MARKER = re.compile(rf"{TIMESTAMP}(?:{'|'.join(MARKER_PATTERNS)})(?: |$)")

# Speaker codes other than roles: no marker, the previous name, the name before that, or a new name.
NO_SPEAKER, SAME_NAME, EARLIER_NAME, NEW_NAME = range(len(ROLES), len(ROLES) + 4)
ENDINGS = ".?!:"

# Cardinality of each line feature.
FEATURE_SIZES = {
    "speaker": NEW_NAME + 1,
    "setting": 18,
    "length": 12,
    "ending": len(ENDINGS) + 1,
}


class Line(NamedTuple):
    """A line's raw text, its text with the speaker marker removed, and its features."""

    text: str
    unmarked: str | None  # None if the line contains only a marker
    features: tuple[int, int, int, int]


def parse_lines(transcript: str) -> list[Line]:
    """Split a transcript into lines and extract their features. A blank transcript has no lines.

    The *setting* feature encodes whether the line has a marker and whether that marker uses the
    transcript's most common format; whether the line follows text, a blank line or nothing; and
    whether it is inside a fenced code block.
    """
    texts = re.split("\r?\n", transcript.lstrip("\r\n")) if transcript.strip() else []
    markers = [MARKER.match(text) for text in texts]
    format_counts = Counter(marker.lastindex for marker in markers if marker)
    dominant_format = max(format_counts, key=format_counts.get, default=None)
    lines = []
    recent_names = ["", ""]
    prev_line_type = 2
    in_code_block = False
    for text, marker in zip(texts, markers):
        speaker = NO_SPEAKER
        marker_type = 0
        content = text
        if marker:
            name = marker[marker.lastindex].lower()
            content = text[marker.end() :]
            name_code = {recent_names[0]: EARLIER_NAME, recent_names[1]: SAME_NAME}.get(
                name, NEW_NAME
            )
            speaker = KEYWORD_TO_ROLE.get(name, name_code)
            marker_type = 1 + (marker.lastindex == dominant_format)
            recent_names = [recent_names[1], name]
        setting = 6 * marker_type + 2 * prev_line_type + in_code_block
        length_bucket = min(len(content).bit_length(), FEATURE_SIZES["length"] - 1)
        ending = ENDINGS.find(content.rstrip()[-1:] or " ") + 1
        marker_only = marker and not marker[0].endswith(" ")
        lines.append(
            Line(
                text,
                None if marker_only else content,
                (speaker, setting, length_bucket, ending),
            )
        )
        prev_line_type = int(not text.strip())
        in_code_block = in_code_block != content.lstrip().startswith("```")
    return lines
