"""Detect PII, including obfuscated PII, and report its exact offsets in the source text.

Each transducer reverses one type of obfuscation: homoglyphs, spelled-out digits, or words for `@`
and `.`. It also maps every output character to the source characters it came from. The detectors
run on both the raw and the normalised text, and normalised matches are mapped to source offsets.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    concat,
    expr,
    format_string,
    greatest,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tallyway.llm.disguises import OBFUSCATION_HINT_PATTERN, TrackedText, deobfuscate
from tallyway.llm.tasks import Columns, add_columns_from_text

PII_TYPES = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "pii array<struct<kind: string, start: int, end: int, disguised: boolean>>"
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# The digit sum of twice each digit, for the Luhn check.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

Span = tuple[str, int, int]


def find_pii(docs: DataFrame) -> DataFrame:
    """Add `pii`, the spans of email and IP addresses and card and phone numbers in the full `text`.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and is `disguised` if
    it is found only in the normalised text. Spans are sorted in `PII_TYPES` order, then by start
    and end. Raw-text spans are the leftmost non-overlapping matches of each type; matches that fail
    validation are dropped. An obfuscated span may overlap a raw-text span, but never replaces it.

    Null or empty text has no spans. Every row, including duplicates, is scanned in time linear in
    its length. Other columns pass through; an existing `pii` column is replaced.
    """
    return add_columns_from_text(docs, _find_spans_in_batch, _SPANS_SCHEMA)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a placeholder such as `[EMAIL]`. Null text stays null.

    Overlapping spans are merged and labelled with the `kind` of the one that starts first.
    """
    sorted_spans = array_sort(
        transform(spans, lambda s: struct(s.start, s.end, s.kind))
    )

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substring(text, acc.end + 1, span.start - acc.end)
        new_parts = array(gap_text, format_string("[%s]", upper(span.kind)))
        parts = when(span.start < acc.end, acc.parts).otherwise(
            concat(acc.parts, new_parts)
        )
        return struct(parts.alias("parts"), greatest(acc.end, span.end).alias("end"))

    def finish(acc: Column) -> Column:
        return concat(array_join(acc.parts, ""), substr(text, acc.end + 1))

    initial = expr("named_struct('parts', CAST(array() AS array<string>), 'end', 0)")
    return aggregate(sorted_spans, initial, redact_span, finish)


def _find_spans_in_batch(texts: pa.Array) -> Columns:
    texts = pc.fill_null(texts, "")
    suspicious = pc.match_substring_regex(texts, OBFUSCATION_HINT_PATTERN)
    return (list(map(_find_spans, texts.to_pylist(), suspicious.to_pylist())),)


def _find_spans(text: str, suspicious: bool) -> list[tuple[str, int, int, bool]]:
    raw_spans = set(_run_detectors(text))
    deobfuscated_spans = set()
    if suspicious:
        normalised = deobfuscate(TrackedText(text))
        deobfuscated_spans = {
            (kind, *normalised.source_of(*span))
            for kind, *span in _run_detectors(normalised.text)
        }
    sorted_spans = sorted(
        raw_spans | deobfuscated_spans,
        key=lambda span: (PII_TYPES.index(span[0]), span),
    )
    return [(*span, span not in raw_spans) for span in sorted_spans]


def _run_detectors(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for kind, pattern, is_valid in _NUMERIC_DETECTORS:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield kind, *match.span()


def _find_emails(text: str) -> Iterator[Span]:
    """Scan outwards from each `@`, since matching the local part first is quadratic on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start() + 1


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character in string.digits]


def _is_ip_address(quad: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in quad.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(number: str) -> bool:
    digits = _extract_digits(number)
    luhn_sum = sum(digits[-1::-2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(number: str) -> bool:
    return 8 <= len(_extract_digits(number)) <= 15


_NUMERIC_DETECTORS: tuple[tuple[str, re.Pattern[str], Callable[[str], bool]], ...] = (
    ("ip", _IPV4_PATTERN, _is_ip_address),
    ("card", _CARD_PATTERN, _is_card_number),
    ("phone", _PHONE_PATTERN, _is_phone_number),
)
