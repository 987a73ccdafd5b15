import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyway.llm import class_lm, word_exchange
from tallyway.llm.class_lm import fit_class_model, score_texts
from tallyway.llm.exchange import (
    find_best_classes,
    count_class_bigrams,
    fit_exchange_clustering,
    log_likelihood,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

WORD_CLASSES = [
    [f"{prefix}{i}" for i in range(12)] for prefix in ("Det", "noun", "verb")
]


def generate_sentences(rng, count):
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    texts = [generate_sentences(rng, 10) for _ in range(80)]
    return (
        texts
        + [" ".join(f"rare{n}" for n in range(count)) for count in (5, 30, 30)]
        + [None]
    )


@pytest.fixture(scope="module")
def model(spark, training):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in training]), "token"
    )
    return fit_class_model(docs, classes=6, own_units=37, listed_words=40)


def test_exchange_clustering_converges_to_local_optimum():
    rng = np.random.default_rng(0)
    tokens = rng.integers(12, size=400) ** 2 % 11
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)

    def likelihood(labels):
        class_bigrams = count_class_bigrams(bigrams, labels, 4)
        terms = (
            (class_bigrams, 1),
            (class_bigrams.sum(axis=0), -1),
            (class_bigrams.sum(axis=1), -1),
        )
        return sum(sign * (n * np.log(np.maximum(n, 1))).sum() for n, sign in terms)

    best = fit_exchange_clustering(bigrams, 4, sweeps=50)
    assert best[0] == 0 and best[1:].min() > 0
    for unit in range(1, 12):
        for target in range(1, 4):
            candidate = np.where(np.arange(12) == unit, target, best)
            assert likelihood(candidate) <= likelihood(best) + 1e-5


@pytest.mark.parametrize("seed", range(10))
def test_find_best_classes_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    tokens = np.append(np.arange(30), rng.zipf(1.4, 300) % 30)
    bigrams = np.zeros((30, 30))
    initial_labels = np.append(0, rng.integers(1, 5, 29))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)
    self_counts = bigrams.diagonal()
    one_hot = np.eye(5)[initial_labels]
    off_diagonal = bigrams - np.diag(self_counts)
    slot_counts = np.column_stack(
        [off_diagonal @ one_hot, off_diagonal.T @ one_hot, self_counts, self_counts]
    ).astype(int)

    best = find_best_classes(
        count_class_bigrams(bigrams, initial_labels, 5),
        initial_labels,
        *slot_counts.nonzero(),
        slot_counts[slot_counts > 0],
    )

    assert best[0] == 0 and best[1:].min() > 0
    for word in range(1, 30):
        candidates = [
            np.where(np.arange(30) == word, target, initial_labels)
            for target in range(5)
        ]
        likelihoods = [
            log_likelihood(count_class_bigrams(bigrams, labels, 5))
            for labels in candidates
        ]
        assert likelihoods[best[word]] == pytest.approx(max(likelihoods[1:]))


def test_many_words_with_same_suffix_are_clustered_by_context(spark):
    texts = [f"the thing{n}ing is" for n in range(1500)]
    texts += [f"so we do{n}ing it too" for n in range(1500)]
    model = fit_class_model(documents(spark, enumerate(texts * 2)))
    swapped = [
        text.replace("the thing", "the do").replace("we do", "we thing")
        for text in texts
    ]
    scored = sorted(
        score_texts(documents(spark, enumerate(texts + swapped)), model).collect()
    )
    scores = [row.score for row in scored]
    assert min(scores[:3000]) > max(scores[3000:]) + 2


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = random.Random(1)
    text = generate_sentences(rng, 50)
    shuffled_text = " ".join(rng.sample(text.split(), 150))
    docs = documents(spark, enumerate([text, shuffled_text]))
    original, shuffled = sorted(score_texts(docs, model).collect())
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.perplexity < 14 and shuffled.perplexity > 100


def test_next_token_probabilities_sum_to_one(model):
    tables = model.tables
    vocab = model.counts.toArrow()
    unseen = np.arange(class_lm.NUM_SUFFIXES)
    units = np.append(class_lm.NUM_SUFFIXES + vocab["label"].to_numpy(), unseen)
    counts = np.append(vocab["count"].to_numpy(), np.zeros(len(unseen)))
    for previous in np.unique(units):
        pairs = np.column_stack([np.full(len(units), previous), units]).ravel()
        token_counts = np.column_stack([counts + 1, counts]).ravel()
        probabilities = 10 ** tables.log_probabilities(pairs, token_counts)
        assert probabilities[1::2].sum() == pytest.approx(1)


def test_counts_are_exact_and_scores_are_independent_of_lexicon_size(
    spark, training, model
):
    counts = Counter(token for text in training for token in [*split_words(text), None])
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [
        *EDGE_CASE_TEXTS,
        training[0],
        "rare1 RARE29 rare29 new",
        "rare1 RARE29 rare29 new",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(min(n, 8), t) for n, t in enumerate(texts)]), "score"
    )
    scored = sorted(score_texts(docs, model).collect())

    assert model.tokens == counts.total()
    for row, text in zip(scored, texts, strict=True):
        token_counts = [counts[token] for token in [*split_words(text), None]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )

    full_lexicon_model = fit_class_model(
        documents(spark, enumerate(training)), classes=6, own_units=37
    )
    expected = [
        row.score for row in sorted(score_texts(docs, full_lexicon_model).collect())
    ]
    assert [row.score for row in scored] == pytest.approx(expected)


def test_model_fit_on_empty_input_gives_finite_scores(spark):
    model = fit_class_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    [row] = score_texts(documents(spark, [(None, "a b")]), model).collect()
    assert row[:4] == (None, 3, 0, 0.0) and -20 < row.score < 0


@pytest.mark.parametrize("factor", [1, 50, 2**33])
def test_find_best_classes_handles_small_and_large_counts(factor):
    rng = np.random.default_rng(0)
    base_counts = rng.integers(3, size=(20, 20))
    initial_labels = np.append(0, rng.integers(1, 5, 19))
    bigrams = (base_counts + base_counts.T) * factor
    self_counts = bigrams.diagonal()
    one_hot = np.eye(5, dtype=int)[initial_labels]
    neighbour_counts = (bigrams - np.diag(self_counts)) @ one_hot
    slot_counts = np.column_stack(
        [neighbour_counts, neighbour_counts, self_counts, self_counts]
    )

    best = find_best_classes(
        count_class_bigrams(bigrams, initial_labels, 5),
        initial_labels,
        *slot_counts.nonzero(),
        slot_counts[slot_counts > 0],
    )

    for word in range(1, 20):
        candidates = [
            np.where(np.arange(20) == word, target, initial_labels)
            for target in range(1, 5)
        ]
        likelihoods = [
            log_likelihood(count_class_bigrams(bigrams, labels, 5))
            for labels in candidates
        ]
        assert best[word] == 1 + np.argmax(likelihoods)


def test_slot_counts_are_aggregated_without_upcasting():
    size, pack = 200_000, word_exchange._pack
    columns = {"words": np.arange(size) % 500, "slots": np.full(size, 2)}
    columns["counts"] = np.ones(size, int)
    slot_counts = pa.table({name: [pack(values)] for name, values in columns.items()})
    block = pa.table({"block": [0], "labels": [pack(np.ones(500, int))]})
    tracemalloc.start()
    try:
        *_, [class_bigrams] = word_exchange._aggregate_slot_counts(
            slot_counts, block, classes=3
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert class_bigrams.tolist() == [0, 0, 0, 0, 0, size, 0, 0, 0]
    assert peak_bytes < 16 * size
