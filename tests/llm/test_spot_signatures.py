import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tallyway.llm import spot_signatures as spots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    brute_force_components,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df

SKIPPED_WORDS = spots.ANCHOR_WORDS | spots.FUNCTION_WORDS


def chains_of(text):
    words = re.findall(r"(?:[^\W_]|[\u0300-\u036f])+", (text or "").lower())
    anchored_chains = {
        (
            word,
            *[
                next_word
                for next_word in words[i + 1 :]
                if next_word not in SKIPPED_WORDS
            ][:3],
        )
        for i, word in enumerate(words)
        if word in spots.ANCHOR_WORDS
    }
    unanchored_runs = [
        list(run)
        for is_anchor, run in groupby(words, spots.ANCHOR_WORDS.__contains__)
        if not is_anchor
    ]
    long_runs = [run for run in unanchored_runs if len(run) >= min(32, len(words) / 2)]
    return anchored_chains | {
        tuple(run[i : i + 3]) for run in long_runs for i in range(len(run))
    }


def generate_article(rng, num_words):
    fillers = ["the", "The", "a", "is", "of", "and,", "", "", "", ""]
    return " ".join(
        f"{rng.choice(fillers)} {word}".strip()
        for word in generate_text(rng, num_words).split()
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    originals = [
        generate_article(rng, num_words)
        for num_words in (4, 9, 15, 30, 45, 60, 100, 150)
    ]
    edited_copies = [
        edited(rng, text, rng.randint(0, 1 + len(text) // 120))
        for text in originals * 8
    ]
    extended_copies = [
        f"{text} {generate_article(rng, rng.randint(0, len(text) // 20))}"
        for text in originals * 6
    ]
    return [
        *originals,
        *edited_copies,
        *extended_copies,
        *EDGE_CASE_TEXTS * 2,
        "of the",
        "menu | cart | help | menu",
    ]


@pytest.fixture(scope="module")
def signed(spark, texts):
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "signatures", "size"
    )
    signatures_df = spots.add_signatures(docs).cache()
    yield signatures_df
    signatures_df.unpersist()


def test_signatures_map_one_to_one_to_reference_chains(signed, texts):
    rows = sorted(
        signed.select("doc_id", "signatures", "fingerprint", "size").collect()
    )
    signature_sets = [set(row.signatures) for row in rows]
    chains = list(map(chains_of, texts))
    for i in range(len(texts)):
        for j in range(i + 1):
            actual = (
                len(signature_sets[i] & signature_sets[j]),
                rows[i][2] == rows[j][2],
            )
            expected = len(chains[i] & chains[j]), chains[i] == chains[j]
            assert actual == expected, (i, j)
    assert {row.size for row in rows} == {"mine"}


def test_components_match_brute_force(signed, texts):
    chain_sets = dict(enumerate(map(chains_of, texts)))
    expected = brute_force_components(
        chain_sets, lambda intersection, union: 100 * intersection >= 75 * union
    )
    null_id_df = signed.where("doc_id = 3").withColumn("doc_id", lit(None))
    result = spots.match_signatures(
        signed.union(signed.where("doc_id < 2")).union(null_id_df)
    )
    assert sorted(result.collect()) == sorted(expected.items())
    assert 20 < len(set(expected.values())) < 0.8 * len(texts)


def test_isolated_anchor_does_not_suppress_signatures_of_unanchored_text(spark):
    """The licence notice is synthetic test data."""
    rng = random.Random(1)
    notice = "the sample licence applies"
    table_text = generate_text(rng, 40)
    other_text = generate_text(rng, 40)
    short_text = generate_text(rng, 6)
    article = generate_article(rng, 200)
    texts = [
        table_text,
        short_text,
        *(f"{text} {notice}" for text in (table_text, short_text, other_text)),
    ]
    texts.append(f"{article} the {table_text} {notice} {article}")
    rows = sorted(spots.add_signatures(documents(spark, enumerate(texts))).collect())
    signature_sets = [set(row.signatures) for row in rows]
    assert (
        signature_sets[0] < signature_sets[2]
        and signature_sets[1] < signature_sets[3]
        and signature_sets[0] < signature_sets[5]
    )
    assert rows[2].fingerprint != rows[4].fingerprint
    assert list(map(len, signature_sets)) == [len(chains_of(text)) for text in texts]


def test_match_signatures_handles_empty_input(spark):
    assert (
        spots.match_signatures(spots.add_signatures(documents(spark, []))).collect()
        == []
    )


def test_jaccard_similarity_prunes_by_length_only(spark):
    rows = [
        ([], []),
        ([], [1]),
        ([1, 2, 3], [1, 2, 3, 4]),
        ([1, 2], [1, 2, 3]),
        ([1, 2], [2, 3]),
    ]
    pairs = make_df(spark, rows, "one array<long>, other array<long>")
    result = pairs.select(
        *(
            spots.jaccard_similarity(pairs.one, pairs.other, percent)
            for percent in (0, 75)
        )
    )
    assert result.collect() == [
        (1, 1),
        (0, 0),
        (0.75, 0.75),
        (2 / 3, 0),
        (1 / 3, 1 / 3),
    ]


def test_add_signatures_uses_no_python_udfs(spark, capsys):
    spots.add_signatures(documents(spark, [(1, "a b")])).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
