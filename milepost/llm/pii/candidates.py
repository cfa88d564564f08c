"""Generate candidate PII spans. Every pattern runs in time linear in the text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class Span(NamedTuple):
    """A text span from ``start`` (inclusive) to ``end`` (exclusive), in code point offsets."""

    kind: str
    start: int
    end: int


_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_WORD_START = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
# These patterns favour recall: they overlap and also match many dates, amounts and checksums.
_LOOSE_PATTERNS = [
    (
        "email",
        re.compile(
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}",
            re.I,
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    ),
    (
        "card",
        re.compile(
            r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})?(?![0-9])"
        ),
    ),
    (
        "phone",
        re.compile(r"(?<![\w+(])\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"),
    ),
    (
        "national_id",
        re.compile(r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    ),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    (
        "secret",
        re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}"),
    ),
]
# Every pattern requires one of these markers, so most lines of prose can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[({][aA][tT][\])}]| [aA][tT] [^ .\n]+\.[^ \n]|[\[({ ][dD][oO][tT][\])} ]|:[A-Fa-f]{0,4}:"
_PREFILTER = re.compile(PREFILTER_PATTERN)


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_candidate_lines(text: str) -> list[tuple[int, int]]:
    """Return the start and end offsets of lines that match the prefilter. No pattern crosses a line break."""
    lines, end = [], 0
    while match := _PREFILTER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        lines.append((start, end))
    return lines


def find_validated_spans(text: str, lines: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield well-formed addresses and numbers, leftmost per kind. Matches that fail validation are not retried."""
    for line in lines:
        yield from _find_emails(text, *line)
        for match in _IP.finditer(text, *line):
            if all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
            ):
                yield Span("ip", *match.span())
        for match in _CARD.finditer(text, *line):
            if 13 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(
                digits
            ):
                yield Span("card", *match.span())
        for match in _PHONE.finditer(text, *line):
            if 9 <= len(extract_digits(match[0])) <= 15:
                yield Span("phone", *match.span())


def find_candidate_spans(text: str, lines: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield every match of the high-recall PII patterns for the classifier to score."""
    for line in lines:
        for kind, pattern in _LOOSE_PATTERNS:
            for match in pattern.finditer(text, *line):
                yield Span(kind, *match.span())


def _find_emails(text: str, pos: int, end: int) -> Iterator[Span]:
    """Yield emails that begin at a word start or right after the last match; trying every offset would be quadratic."""
    while match := _EMAIL.match(text, pos, end) or _EMAIL_AT_WORD_START.search(
        text, pos, end
    ):
        yield Span("email", *match.span())
        pos = match.end()
