"""A chat template and its parser. Turns are rendered, parsed back, and escaped until they round-trip unchanged.

    conversation = [begin] turn*
    turn         = open(role) text close(role)  |  role_open text role_close text turn_close

A marker inside a text is escaped with a backslash after its first character, so tokenizers don't treat it as a special
token. Text that already looks like an escaped marker gets one more backslash. All other text is left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple

ESCAPE = "\\"


class Turn(NamedTuple):
    role: str
    text: str


class RenderedText(NamedTuple):
    """A rendered conversation. ``loss_spans`` are the half-open code point ranges of the trained roles' content."""

    text: str
    loss_spans: list[tuple[int, int]]


class ChatParseError(ValueError):
    """Raised when text can't be parsed as a sequence of turns."""


def _standard_roles() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. ``roles`` maps each role to its markers. Other roles are written by name using ``other_role``."""

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_standard_roles)
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_roles: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self):
        openers = [
            self.begin,
            self.other_role[0],
            *(opener for opener, _ in self.roles.values()),
        ]
        markers = sorted(
            {*openers, *self.other_role, *(closer for _, closer in self.roles.values())}
        )
        if len(set(openers)) < len(openers):
            raise ValueError("Every role needs an opening marker of its own")
        for left, right in product(markers, repeat=2):
            overlaps = any(right.startswith(left[i:]) for i in range(1, len(left))) or (
                left != right and left in right
            )
            if overlaps or len(left) < 2 or ESCAPE in left:
                raise ValueError(
                    f"Markers need two characters, no backslash and no overlap: {left!r}, {right!r}"
                )
        pattern = "|".join(
            f"{re.escape(marker[0])}{re.escape(ESCAPE)}*{re.escape(marker[1:])}"
            for marker in markers
        )
        object.__setattr__(self, "_lexer", re.compile(pattern))

    def render(self, turns: Sequence[Turn], add_bos: bool = True) -> RenderedText:
        """Render ``turns``, escaping one more conflicting marker after each failed round trip."""
        conflicts = (
            _strip_escapes(token)
            for turn in turns
            for value in turn
            for token in self._lexer.findall(value)
        )
        escaped: set[str] = set()
        while not self._recovers(
            rendered := self._write(turns, add_bos, escaped), turns
        ):
            escaped.add(next(marker for marker in conflicts if marker not in escaped))
        return rendered

    def parse(self, text: str) -> list[Turn]:
        """Parse rendered text into turns, from left to right without backtracking."""
        by_opener = {
            opener: (role, closer) for role, (opener, closer) in self.roles.items()
        }
        tokens = self._tokens(text.removeprefix(self.begin))
        turns = []

        def read_until(expected: str) -> str:
            content, marker = next(tokens, ("", None))
            if marker != expected:
                raise ChatParseError(
                    f"Turn {len(turns)} needs {expected!r} but has {marker!r}"
                )
            return self.unescape(content)

        for leading_text, marker in tokens:
            if not leading_text and marker in by_opener:
                role, closer = by_opener[marker]
                turns.append(Turn(role, read_until(closer)))
            elif not leading_text and marker == self.other_role[0]:
                turns.append(
                    Turn(read_until(self.other_role[1]), read_until(self.other_role[2]))
                )
            elif leading_text or marker:
                raise ChatParseError(
                    f"Turn {len(turns)} doesn't start with a role's marker"
                )
        return turns

    def unescape(self, content: str) -> str:
        return self._lexer.sub(lambda match: match[0].replace(ESCAPE, "", 1), content)

    def _tokens(self, text: str) -> Iterator[tuple[str, str | None]]:
        """Yield ``(preceding text, marker)`` for each unescaped marker, then ``(remaining text, None)``."""
        offset = 0
        for match in self._lexer.finditer(text):
            if ESCAPE not in match[0]:
                yield text[offset : match.start()], match[0]
                offset = match.end()
        yield text[offset:], None

    def _write(
        self, turns: Sequence[Turn], add_bos: bool, escaped: set[str]
    ) -> RenderedText:
        def escape(match: re.Match) -> str:
            return (
                match[0][0] + ESCAPE + match[0][1:]
                if _strip_escapes(match[0]) in escaped
                else match[0]
            )

        parts = [self.begin if add_bos else ""]
        loss_spans = []
        length = len(parts[0])
        role_open, role_close, turn_close = self.other_role
        for turn in turns:
            role, text = (
                (self._lexer.sub(escape, value) for value in turn) if escaped else turn
            )
            opener, closer = self.roles.get(turn.role) or (
                role_open + role + role_close,
                turn_close,
            )
            if turn.role in self.trained_roles:
                loss_spans.append(
                    (length + len(opener), length + len(opener) + len(text))
                )
            parts += [opener, text, closer]
            length += len(opener) + len(text) + len(closer)
        return RenderedText("".join(parts), loss_spans)

    def _recovers(self, rendered: RenderedText, turns: Sequence[Turn]) -> bool:
        try:
            return self.parse(rendered.text) == list(turns)
        except ChatParseError:
            return False


def _strip_escapes(token: str) -> str:
    return token.replace(ESCAPE, "")
