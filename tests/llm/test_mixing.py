import random
from collections import Counter

import pytest

from tallyway.llm import mixing
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.rows import to_multiset, make_df

SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, source_size long, target double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "src1", "src10", "src2", "\uffff", "😀", None]
    sizes = make_df(
        spark, [(0, source, 1) for source in reversed(sources * 2)], SIZES_SCHEMA
    )
    weights = mixing.assign_cyclic_weights(sizes, (3, 1, 2))
    assert dict(weights.collect()) == dict(zip(sources, (3, 1, 2) * 3))


@pytest.mark.parametrize(
    ("volume", "expected"), [(1.5, [20, 200, 1280, 0, 0]), (5, [20, 200, 1600, 0, 0])]
)
def test_excess_from_capped_sources_is_redistributed(spark, volume, expected):
    word_counts = {"a": 10, "b": 100, None: 800, "empty": 0, "unweighted": 90}
    sizes = make_df(spark, [(0, *item) for item in word_counts.items()], SIZES_SCHEMA)
    weights = make_df(
        spark, zip(word_counts, (30, 1, 1, 9)), "source string, weight int"
    )
    targets = mixing.compute_source_targets(sizes, weights, volume, 2).select(
        "source", "target"
    )
    assert dict(targets.collect()) == pytest.approx(dict(zip(word_counts, expected)))


def test_samples_match_targets_and_inclusion_probabilities(spark):
    rng = random.Random(0)
    rates = {"thin": 0.3, None: 1.8, "twice": 2.0}
    rows = [
        (n, source, rng.choice([0, 10, 30, 90]))
        for source in rates
        for n in range(4000)
    ]
    word_counts = {
        name: sum(size for _, source, size in rows if source == name) for name in rates
    }
    targets = make_df(
        spark,
        [(name, n, rates[name] * n) for name, n in word_counts.items()],
        TARGETS_SCHEMA,
    )
    mix = mixing.sample_mix(make_df(spark, rows, SIZES_SCHEMA), targets).collect()

    for name, rate in rates.items():
        source_rows = [row for row in mix if row.source == name]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            rate * word_counts[name], abs=45
        )
        assert sum(row.inclusion * row.size for row in source_rows) == pytest.approx(
            rate % 1 * word_counts[name]
        )
        for size in (0, 10, 30, 90):
            same_size_rows = [row for row in source_rows if row.size == size]
            extra_copies = Counter(row.copies - int(rate) for row in same_size_rows)
            assert set(extra_copies) <= {0, 1}
            assert extra_copies[1] / len(same_size_rows) == pytest.approx(
                same_size_rows[0].inclusion, abs=0.04
            )

    reordered = make_df(spark, rows[::-1], SIZES_SCHEMA).repartition(5)
    assert to_multiset(mixing.sample_mix(reordered, targets)) == Counter(
        map(tuple, mix)
    )


def test_edge_case_rows_get_word_counts_and_are_replicated_unchanged(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "a b", None, "half")] * 4
    docs = with_conflicting_columns(documents(spark, rows), "size", "copies", "rows")
    sizes = mixing.count_words(docs)
    assert to_multiset(sizes, "size") == {
        (0,): 3,
        (1,): 2,
        (5,): 1,
        (120_000,): 1,
        (2,): 4,
    }

    targets = make_df(
        spark, [(None, 120_007, 240_014.0), ("half", 8, 4.0)], TARGETS_SCHEMA
    )
    mixed = mixing.replicate_documents(docs, mixing.sample_mix(sizes, targets))
    assert mixed.columns == docs.columns
    assert to_multiset(mixed) == dict.fromkeys(to_multiset(docs), 2)
