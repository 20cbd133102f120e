"""A chat template that round-trips losslessly for any turn content."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A conversation turn: the speaker's role and the message text."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

_CONTROL_START_PATTERN = re.compile("<(?=/?turn>|text>)")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def tagged_template(turns: Sequence[Turn]) -> str:
    """Render each turn as ``<turn>role<text>text</turn>`` followed by a newline."""
    return "".join(
        f"<turn>{escape_control_strings(role)}<text>{escape_control_strings(text)}</turn>\n"
        for role, text in turns
    )


def parse_tagged(formatted: str) -> list[Turn]:
    """Parse the output of :func:`tagged_template` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def escape_control_strings(text: str) -> str:
    """Double each backslash and insert one into each control string so it can't be tokenized as a special token."""
    return _CONTROL_START_PATTERN.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Reverse :func:`escape_control_strings`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)
