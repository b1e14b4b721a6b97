"""A chat template grammar with a renderer, a deterministic parser, and escaping validated by round-trip parsing.

::

    conversation := begin turn*
    turn         := opening(role) content closing(role) | role_opening content role_end content role_closing

Content is first rendered unescaped. If the turn does not round-trip, progressively stricter escaping is applied using
numeric character references such as ``&#60;`` for ``<``. Escaped content contains no control strings, so a tokenizer
cannot mistake it for one either.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import permutations
from typing import NamedTuple

from jobaugur.errors import JobError, SettingsError

# Opening and closing turn markers for each standard role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


class ChatSyntaxError(JobError):
    """The text does not match the chat template's grammar."""


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn and the code point range ``[start, end)`` of its text in the rendered conversation."""

    turn: Turn
    start: int
    end: int


class ChatTemplate:
    """A chat format defined by its control strings.

    Roles without dedicated markers are rendered by name, delimited by ``fallback_markers``.
    """

    def __init__(
        self,
        bos_token: str = "<s>",
        markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        fallback_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]"),
    ) -> None:
        self._begin = bos_token
        self._markers = dict(markers)
        self._other_role = fallback_markers
        self._role_opened_by = {opening: role for role, (opening, _) in markers.items()}
        controls = sorted(
            {
                bos_token,
                *fallback_markers,
                *(marker for pair in markers.values() for marker in pair),
            }
        )
        if any(re.match(r"[&#;0-9]|$", control) for control in controls):
            raise SettingsError(
                "a control string may not be empty or begin like a character reference"
            )
        if any(inner in outer for inner, outer in permutations(controls, 2)):
            raise SettingsError("no control string may contain another")
        if len({fallback_markers[0], *self._role_opened_by}) <= len(markers):
            raise SettingsError("each role needs an opening of its own")

        self._references = {
            char: f"&#{ord(char)};"
            for char in sorted({"&", *(control[0] for control in controls)})
        }
        control_regex = "|".join(map(re.escape, controls))
        reference_regex = "|".join(self._references.values())
        self._control = re.compile(control_regex)
        self._reference = re.compile(reference_regex)
        # Escape patterns, least to most aggressive: the first character of each control string; the first character
        # of each control string or character reference; every character that could start either.
        self._escapes = [
            re.compile(f"(?={control_regex}).", re.DOTALL),
            re.compile(f"(?={control_regex}|{reference_regex}).", re.DOTALL),
            re.compile("|".join(map(re.escape, self._references))),
        ]

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return the rendered conversation and its parsed turns, after verifying that they match ``turns``."""
        text = self._begin + "".join(map(self._render_turn, turns))
        parsed_turns = self.parse(text)
        if [parsed.turn for parsed in parsed_turns] != list(turns):
            raise ChatSyntaxError("the template's control strings run into each other")
        return text, parsed_turns

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse a rendered conversation into unescaped turns in one pass, with one control string of lookahead."""
        control_matches = self._control.finditer(text)

        def expect(marker: str) -> re.Match:
            match = next(control_matches, None)
            if not match or match[0] != marker:
                raise ChatSyntaxError(
                    f"expected {marker} at {match.start() if match else len(text)}"
                )
            return match

        turns, position = [], len(expect(self._begin)[0])
        for opening in control_matches:
            if opening.start() == position and opening[0] in self._role_opened_by:
                role = self._role_opened_by[opening[0]]
                start = opening.end()
                closing = expect(self._markers[role][1])
            elif opening.start() == position and opening[0] == self._other_role[0]:
                role_end = expect(self._other_role[1])
                role = self.unescape(text[opening.end() : role_end.start()])
                start = role_end.end()
                closing = expect(self._other_role[2])
            else:
                raise ChatSyntaxError(f"expected a turn at {position}")
            turns.append(
                ParsedTurn(
                    Turn(role, self.unescape(text[start : closing.start()])),
                    start,
                    closing.start(),
                )
            )
            position = closing.end()
        if position != len(text):
            raise ChatSyntaxError(f"expected a turn at {position}")
        return turns

    def unescape(self, content: str) -> str:
        """Replace the template's character references with the original characters."""
        return self._reference.sub(lambda match: chr(int(match[0][2:-1])), content)

    def _render_turn(self, turn: Turn) -> str:
        rendered = self._marked(turn.role, *turn)
        for pattern in self._escapes:
            if self._parses_to(rendered, turn):
                break
            escaped = (
                pattern.sub(lambda match: self._references[match[0]], content)
                for content in turn
            )
            rendered = self._marked(turn.role, *escaped)
        return rendered

    def _marked(self, role: str, role_content: str, content: str) -> str:
        if role in self._markers:
            return content.join(self._markers[role])
        opening, role_end, closing = self._other_role
        return opening + role_content + role_end + content + closing

    def _parses_to(self, rendered: str, turn: Turn) -> bool:
        try:
            return [parsed.turn for parsed in self.parse(self._begin + rendered)] == [
                turn
            ]
        except ChatSyntaxError:
            return False
