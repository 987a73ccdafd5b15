"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyway.llm import pii
from tallyway.llm.disguises import OBFUSCATION_HINT_PATTERN, TrackedText, deobfuscate
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.rows import to_multiset

PLAIN_PARTS = [*"a@.-+_ (0159é", "b.c", "25", "1.2.", "+12345", "4111 1111 1111 1111"]
OBFUSCATED_PARTS = [*"ab1_ -+.@о５\u200b", "one", "Two"]
OBFUSCATED_PARTS += [" dot ", " at ", " AT ", "[at]", "( . )", "plus"]


def text_strategy(parts):
    return st.lists(st.sampled_from(parts), max_size=25).map("".join)


def find_pii_spans(text):
    return pii._find_spans_in_batch(pa.array([text]))[0][0]


def find_reference_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_card(candidate):
        doubled = (
            digit * (1 + i % 2)
            for i, digit in enumerate(extract_digits(candidate)[::-1])
        )
        checksum = sum(sum(divmod(value, 10)) for value in doubled)
        return 16 <= len(extract_digits(candidate)) <= 19 and checksum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, database=None, max_examples=1000)
@given(text_strategy(PLAIN_PARTS))
def test_unobfuscated_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_pii_spans(text) if not span[3]
    ] == find_reference_spans(text)


@settings(deadline=None, database=None, max_examples=1000)
@given(text_strategy(OBFUSCATED_PARTS))
def test_deobfuscation_edits_imply_hint_match_and_preserve_offset_order(text):
    normalised = deobfuscate(TrackedText(text))
    assert (
        normalised.text == text
        or pc.match_substring_regex(text, OBFUSCATION_HINT_PATTERN).as_py()
    )
    source_spans = [normalised.source_of(i, i + 1) for i in range(len(normalised.text))]
    bounds = [0, *(bound for span in source_spans for bound in span), len(text)]
    assert bounds == sorted(bounds)
    for character, (start, end) in zip(normalised.text, source_spans):
        assert character not in "ab" or text[start:end] == character


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann [at] example (dot) org"),
        ("email", "ann dot lee at mail dot example DOT org"),
        ("email", "ann AT example.org"),
        ("email", "аnn＠ехаmрlе．org"),
        ("email", "a\u200bnn@exa\u00admple.org"),
        ("ip", "192 dot 0 dot two[.]one seven"),
        ("card", "four one one one 1111-1111 ١١١ One"),
        ("phone", "plus one (202) five five five-０１４３"),
    ],
)
def test_obfuscated_pii_is_reported_at_original_offsets(kind, disguised):
    prefix = "😀 ﬁrst, nine\u200b lives; "
    spans = find_pii_spans(f"{prefix}{disguised}, and so on")
    assert (kind, len(prefix), len(prefix) + len(disguised), True) in spans


def test_ordinary_prose_has_no_false_positives():
    assert not find_pii_spans(
        "Look at example.org at one or two; someone got a dot plus four points."
    )


def test_long_runs_scan_in_linear_time_without_missing_later_matches():
    text = " ".join(
        ["a" * 10**6, "7" * 10**5, "x@" * 10**5, "one " * 10**4, "to ann@example.org"]
    )
    assert find_pii_spans(text) == [("email", len(text) - 15, len(text), False)]


def test_detection_and_redaction_handle_edge_case_rows(spark):
    pii_text = "é +1 202 555 0143 or 192.0.2.7@example.org."
    rows = [(None, text) for text in (*EDGE_CASE_TEXTS, pii_text, pii_text)]
    detected = pii.find_pii(with_conflicting_columns(documents(spark, rows), "pii"))
    redacted = detected.select(pii.redact_spans(col("text"), col("pii")), "own")
    unchanged = {(text, "mine"): 1 for text in EDGE_CASE_TEXTS}
    assert to_multiset(redacted) == unchanged | {("é [PHONE] or [IP].", "mine"): 2}
    assert pii.find_pii(documents(spark, [])).collect() == []
