import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyway.llm import exact_dedup, golomb
from tallyway.llm.exact_dedup import mark_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.rows import to_multiset


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 2**63) | st.integers(0, 50), min_size=1))
def test_golomb_coding_round_trips(values):
    encoded = golomb.encode(np.array(sorted(values), np.uint64))
    assert golomb.decode(encoded).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy():
    values = np.unique(
        np.random.default_rng(0).integers(2**26, size=2**16, dtype=np.uint64)
    )
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.7


@pytest.mark.parametrize("spare_bits", [10, -5])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(spark, spare_bits):
    rng = random.Random(0)
    texts = (
        [f"text {rng.randrange(400)}" for _ in range(500)]
        + ["hot"] * 250
        + ["Hot", "hot "]
    )
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    group_sizes = Counter(texts)
    marked = mark_duplicates(
        documents(spark, enumerate(texts)), ["doc_id"], spare_bits, 64
    )
    assert to_multiset(marked) == Counter(
        (doc_id, max_ids[text], group_sizes[text], doc_id == max_ids[text])
        for doc_id, text in enumerate(texts)
    )


def test_only_candidate_texts_are_shuffled_once_per_partition(spark, monkeypatch):
    shuffled_rows = []
    original_verify = exact_dedup._verify

    def verify_spy(variants):
        shuffled_rows.extend(variants.collect())
        return original_verify(variants)

    monkeypatch.setattr(exact_dedup, "_verify", verify_spy)
    texts = [f"unique {i}" for i in range(200)] + ["hot"] * 100
    mark_duplicates(documents(spark, enumerate(texts)), spare_bits=30)
    assert [row.content for row in shuffled_rows] == [b"hot"] * 3


def test_join_shuffles_candidate_side_instead_of_documents(spark, capsys):
    mark_duplicates(documents(spark, enumerate("abcabd"))).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    shuffle_inputs = [
        plan_lines[n + 2]
        for n, line in enumerate(plan_lines)
        if "hashpartitioning(sender" in line
    ]
    assert shuffle_inputs and all(
        "FileScan" in scan and "suspects" in scan for scan in shuffle_inputs
    )


def test_large_partition_is_split_into_multiple_senders(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SENDER_ROWS", 128)
    docs = documents(
        spark, [(doc_id, str(doc_id % 400)) for doc_id in range(500)]
    ).coalesce(1)
    deduplicated = mark_duplicates(docs).filter("kept")
    assert to_multiset(deduplicated, "doc_id", "group_size") == Counter(
        (n, 1 + n // 400) for n in range(100, 500)
    )


def test_keeps_exactly_one_row_per_text_for_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "twice"),
        (9, "twice"),
        (None, "x"),
        (None, "alone"),
    ]
    marked = mark_duplicates(
        with_conflicting_columns(documents(spark, rows), "KEPT", "variant", "content")
    )
    assert marked.columns[4:] == [
        *CONFLICTING_COLUMN_NAMES,
        "variant",
        "content",
        *exact_dedup.OUTPUT_COLUMNS,
    ]
    expected = [(0, 1, 2, False), (1, 1, 2, True), (3, 3, 2, True), (None, 3, 2, False)]
    expected += [
        (9, 9, 2, True),
        (9, 9, 2, False),
        *((n, n, 1, True) for n in (2, 4, 5, 6, None)),
    ]
    assert to_multiset(marked, "doc_id", *exact_dedup.OUTPUT_COLUMNS) == Counter(
        expected
    )


def test_handles_empty_input_with_or_without_partitions(spark):
    for empty_df in (
        documents(spark, []),
        documents(spark, [(1, "a")]).filter("text = 'b'"),
    ):
        assert mark_duplicates(empty_df).collect() == []
