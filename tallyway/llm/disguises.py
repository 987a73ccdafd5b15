"""Text transforms that reverse common obfuscations of identifiers and track source offsets."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII lookalikes.
_HOMOGLYPHS = dict(
    zip(
        "АВЕКМНОРСТХаеорсухѕіјΑΒΕΖΗΙΚΜΝΟΡΤΥΧανο‐‒–−。",
        "ABEKMHOPCTXaeopcyxsijABEZHIKMNOPTYXavo----.",
        strict=True,
    )
)

_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_SYMBOLS_BY_NAME = {"at": "@", "dot": ".", "plus": "+"}

_NON_ASCII_PATTERN = re.compile(r"[^\x00-\x7f]")
_DIGIT_NAME_PATTERN = re.compile(rf"(?ai)(?<![a-z])({'|'.join(_DIGIT_NAMES)})(?![a-z])")
_BRACKETED_SYMBOL_PATTERN = re.compile(
    r"(?ai) {0,3}[(\[{<] ?(at|dot|@|\.) ?[)\]}>] {0,3}"
)
_SPELLED_SYMBOL_PATTERN = re.compile(r"(?ai)(?<=\w) (dot) (?=\w)|\b(plus) ?(?=\d)")

# "at" is a common word, so it only counts as `@` if it is upper case or an obfuscated dot follows.
_OBFUSCATED_DOMAIN_PATTERN = (
    r"[a-z0-9.-]{1,253}+(?: dot | {0,3}[(\[{<] ?(?:dot|\.) ?[)\]}>])"
)
_SPELLED_AT_PATTERN = re.compile(
    rf"(?a)(?<=\w) (?i:(at) (?={_OBFUSCATED_DOMAIN_PATTERN}))|(?<=[a-z0-9]) (AT|@) (?=[a-z])"
)

# Prefilter: every edit requires a match of this pattern, which Arrow can test on a whole batch in
# one pass.
OBFUSCATION_HINT_PATTERN = (
    rf"(?i:\b(?:{'|'.join(_DIGIT_NAMES)})(?:\b|[\d_])|[\d_](?:{'|'.join(_DIGIT_NAMES)})"
    r"|[(\[{<] ?(?:at|dot|@|\.)| dot |plus ?\d)| AT | @ |[^\x00-\x7f\xc0-\xff]"
)

# (start, end, replacement) for a span of the input.
Edit = tuple[int, int, str]


@dataclass(frozen=True)
class TrackedText:
    """A text with its previous version and the span of each edit in both versions."""

    text: str
    before: TrackedText | None = None
    edits: tuple[tuple[int, int, int, int], ...] = ()

    def edited(self, edits: Iterable[Edit]) -> TrackedText:
        """Return the text with `edits` applied. They must be sorted and must not overlap."""
        parts, spans, read_pos, write_pos = [], [], 0, 0
        for start, end, replacement in edits:
            parts += [self.text[read_pos:start], replacement]
            write_pos += start - read_pos + len(replacement)
            spans.append((write_pos - len(replacement), write_pos, start, end))
            read_pos = end
        return (
            TrackedText("".join(parts) + self.text[read_pos:], self, tuple(spans))
            if spans
            else self
        )

    def source_of(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this text back to the corresponding span of the original text."""
        if self.before is None:
            return start, end
        return self.before.source_of(self._origin(start)[0], self._origin(end - 1)[1])

    def _origin(self, position: int) -> tuple[int, int]:
        edit_idx = bisect_right(self.edits, position, key=lambda edit: edit[0]) - 1
        _, new_end, old_start, old_end = (
            self.edits[edit_idx] if edit_idx >= 0 else (0, 0, 0, 0)
        )
        if position < new_end:
            return old_start, old_end
        return old_end + position - new_end, old_end + position - new_end + 1


def deobfuscate(tracked: TrackedText) -> TrackedText:
    """Apply all deobfuscation transforms in sequence."""
    tracked = tracked.edited(_find_homoglyph_edits(tracked.text))
    tracked = tracked.edited(_find_spelled_digit_edits(tracked.text))
    for pattern in (
        _SPELLED_AT_PATTERN,
        _BRACKETED_SYMBOL_PATTERN,
        _SPELLED_SYMBOL_PATTERN,
    ):
        tracked = tracked.edited(_find_symbol_edits(pattern, tracked.text))
    return tracked


@cache
def _normalise_char(character: str) -> str:
    """Return the character's ASCII equivalent, "" if it is invisible, or else the character."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    nfkc_form = unicodedata.normalize("NFKC", character)
    normalised = _HOMOGLYPHS.get(nfkc_form, nfkc_form)
    return normalised if normalised.isascii() else character


def _find_homoglyph_edits(text: str) -> Iterator[Edit]:
    for match in _NON_ASCII_PATTERN.finditer(text):
        if (normalised := _normalise_char(match[0])) != match[0]:
            yield *match.span(), normalised


def _find_spelled_digit_edits(text: str) -> Iterator[Edit]:
    """Yield edits that turn digit names into digits and drop a single space or dash between two."""
    previous_end = None
    for match in _DIGIT_NAME_PATTERN.finditer(text):
        start = match.start()
        if previous_end == start - 1 and text[previous_end] in " -":
            start = previous_end
        previous_end = match.end()
        yield start, previous_end, str(_DIGIT_NAMES.index(match[1].lower()))


def _find_symbol_edits(pattern: re.Pattern[str], text: str) -> Iterator[Edit]:
    for match in pattern.finditer(text):
        word = match[match.lastindex].lower()
        yield *match.span(), _SYMBOLS_BY_NAME.get(word, word)
