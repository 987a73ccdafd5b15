"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = ("ba", "re", "mi", "to", "lu", "ka", "ne", "si", "do", "fa", "gu", "pe")

LONG_TEXT = " ".join(f"w{i}" for i in range(120_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é\x00 \x85\xa0 😀 İß",
    "y" * 70_000,
    LONG_TEXT,
]

# Names that the operators use for their own intermediate columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "own",
    "key",
    "row",
    "lot",
    "rank",
    "count",
    "label",
    "pool",
    "a.b",
    "c`d",
)


def generate_text(
    rng: random.Random, num_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after up to `num_edits` random word replacements, insertions or deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    return make_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)}
    )


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def brute_force_components(
    sets: Mapping[int, set], is_linked: Callable[[int, int], bool]
) -> dict:
    """Map each id to the smallest id in its connected component by comparing all pairs.

    `is_linked` receives the intersection size and union size of a pair of sets.
    """
    components = {doc_id: doc_id for doc_id in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and is_linked(overlap, len(sets[left]) + len(sets[right]) - overlap):
            low, high = sorted((components[left], components[right]))
            components = {
                doc: low if root == high else root for doc, root in components.items()
            }
    return components
