import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from tallyway.llm import link_counts, segment_index
from tallyway.llm.jaccard_join import find_jaccard_components, count_jaccard_links
from tallyway.llm.linking import Linker
from tallyway.llm.shingles import ShingleConfig
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    brute_force_components,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.rows import to_multiset, make_df

POSTINGS_SCHEMA = (
    "key long, doc_id long, size long, reach long, indexed boolean, probes boolean"
)


def get_shingles(text, width=5):
    words = split_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def generate_near_duplicates(rng):
    """Generate near-duplicates around the similarity threshold and across size bands.

    Includes chains of successive edits and a large cluster of boilerplate variants.
    """
    texts, boilerplate = [], generate_text(rng, 40)
    for length in (6, 8, 12, 19, 21, 35, 37, 67, 70, 133, 300):
        original = revision = generate_text(rng, length)
        for _ in range(6):
            revision = edited(rng, revision, 1 + length // 100)
            texts += [revision, edited(rng, original, rng.randint(0, 1 + length // 30))]
            texts.append(
                f"{original} {generate_text(rng, rng.randint(0, length // 2))}"
            )
    texts += [edited(rng, boilerplate, rng.randint(1, 3)) for _ in range(150)]
    return texts + [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 14))}" for _ in range(40)
    ]


def test_components_match_brute_force(spark):
    texts = (
        generate_near_duplicates(random.Random(0))
        + EDGE_CASE_TEXTS * 2
        + ["X", "a b", "A\tB", "a b c", "É", "é"]
    )
    texts += [LONG_TEXT[:-9000], "a b c d e f g", "a b c d e f g h"]
    shingle_sets = {2**40 - 7 * i: get_shingles(text) for i, text in enumerate(texts)}
    expected = brute_force_components(
        shingle_sets, lambda intersection, union: 100 * intersection >= 75 * union
    )
    rows = list(zip(shingle_sets, texts))
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "a b")]), "size", "n_shingles"
    )

    result = find_jaccard_components(docs, block_shingles=60_000)

    expected_rows = [
        (doc_id, len(shingle_sets[doc_id]), expected[doc_id])
        for doc_id, _ in [*rows, rows[0]]
    ]
    assert to_multiset(result) == Counter([*expected_rows, (None, 1, None)])
    assert len(set(expected.values())) < 0.8 * len(shingle_sets)


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(link_counts, "SIDE_DOCUMENTS", 25)
    rng = random.Random(1)
    texts = generate_near_duplicates(rng)
    shared_texts = [generate_text(rng, 30), generate_text(rng, 30)]
    rows = list(enumerate(texts + texts[::5] + shared_texts + [None, "", ""]))
    rows += [rows[0], (1, texts[2]), (2, None), (None, texts[0])]
    rows += [
        *product([1000, 1001], shared_texts),
        *((1002, f"{text} more") for text in shared_texts),
    ]
    shingle_sets = defaultdict(list)
    expected = Counter()
    for doc_id, text in rows:
        shingle_sets[doc_id].append(get_shingles(text))
    for pair in combinations(shingle_sets.keys() - {None}, 2):
        if any(
            4 * len(a & b) >= 3 * len(a | b) > 0
            for a, b in product(*map(shingle_sets.get, pair))
        ):
            expected.update(pair)

    result = count_jaccard_links(documents(spark, rows)).select("doc_id", "n_links")

    assert to_multiset(result) == Counter(
        (doc_id, expected[doc_id]) for doc_id, _ in rows
    )
    assert max(expected.values()) > 25


def test_count_jaccard_links_handles_empty_input(spark):
    assert count_jaccard_links(documents(spark, [])).collect() == []


def test_find_jaccard_components_handles_empty_input(spark):
    assert find_jaccard_components(documents(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [50, 75, 90, 100])
def test_smaller_set_of_each_similar_pair_probes_posting_list_of_larger(percent):
    rng = random.Random(percent)
    config = ShingleConfig(1, percent)
    sets = [
        {n for n in range(size) if rng.random() < 0.87} | {-1}
        for size in [*range(1, 70)] * 4
    ]
    texts = [" ".join(map(str, tokens)) for tokens in sets]
    docs = pa.table(
        {"doc_id": range(len(sets)), "text": texts, "shared": list(map(len, sets))}
    )
    docs = docs.append_column("block", pa.repeat(0, len(sets)))
    key_counts = pa.table(
        [*segment_index._count_segment_keys(docs, config, 1)],
        ["range", "block", "keys", "counts"],
    )
    list_lengths = pa.table(
        [*segment_index._compute_posting_list_lengths(key_counts)],
        ["block", "keys", "lengths"],
    )
    indexed_keys = defaultdict(set)
    probe_keys = defaultdict(set)
    for key, doc_id, _, _, indexed, probes in zip(
        *segment_index._emit_postings(docs, list_lengths, config)
    ):
        indexed_keys[doc_id] |= {key} if indexed else set()
        probe_keys[doc_id] |= {key} if probes else set()

    ids_by_size = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    similar_pairs = [
        (smaller, larger)
        for smaller, larger in combinations(ids_by_size, 2)
        if 100 * len(sets[smaller] & sets[larger])
        >= percent * len(sets[smaller] | sets[larger])
    ]
    assert similar_pairs and all(
        probe_keys[smaller] & indexed_keys[larger] for smaller, larger in similar_pairs
    )


def test_allocate_points_picks_cheapest_lists_and_assigns_first_point_before_second():
    costs = np.array([[900, 0], [1, 2], [3, 50], [0, 0], [5, 5]])
    points = segment_index.allocate_points(
        np.array([0, 0, 0, 1, 1]), costs, np.array([3, 1])
    )
    assert points.tolist() == [0, 2, 1, 1, 0]


def test_large_cluster_needs_few_comparisons_and_its_only_external_link_is_found(
    spark, scratch
):
    cluster_postings = [
        (key, doc, 10, 13, True, True) for doc in range(600) for key in range(3)
    ]
    external_postings = [(0, doc, 10, 10, True, True) for doc in (1000, 1001)]
    comparison_counts = []

    def verify(pairs):
        comparison_counts.append(pairs.count())
        return pairs.filter("right_id < 600 OR left_id = 417 AND right_id = 1000")

    linker = Linker(scratch, verify)
    postings = make_df(spark, cluster_postings + external_postings, POSTINGS_SCHEMA)
    linker.try_all(
        linker.try_hubs(postings.selectExpr("*", "0L AS sketch", "0D AS leeway"))
    )
    assert dict(linker.groups.collect()) == dict.fromkeys([*range(600), 1000], 0)
    assert sum(comparison_counts) < 6 * 600
