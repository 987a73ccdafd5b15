from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyway.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.rows import to_multiset

SOURCES = {"hot": 700, "books": 211, None: 90, "rare": 3}


@pytest.fixture(scope="module")
def docs(spark):
    sources = Counter(SOURCES).elements()
    return documents(
        spark, [(n, f"text {n}", None, source) for n, source in enumerate(sources)]
    )


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_stratified_and_ordered_by_fractional_rank(docs):
    shards = group_by_shard(assign_shards(docs, 7).collect())
    assert {len(rows) for rows in shards.values()} == {143, 144} and list(shards) == [
        *range(7)
    ]
    for rows in shards.values():
        source_counts = Counter(row.source for row in rows)
        assert all(
            abs(source_counts[source] - size / 7) < 2
            for source, size in SOURCES.items()
        )

    seen, fractional_ranks = Counter(), []
    for row in (row for rows in shards.values() for row in rows):
        fractional_ranks.append((seen[row.source] + 0.5) / SOURCES[row.source])
        seen[row.source] += 1
    assert fractional_ranks == sorted(fractional_ranks)


def test_written_shards_match_seeded_assignment_in_slot_order(docs, tmp_path):
    write_shards(docs.repartition(5, "text"), str(tmp_path / "shards"), 3, seed=1)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written = [
        row for file in files for row in pq.ParquetFile(file).read()["text"].to_pylist()
    ]

    def get_ordered_texts(seed):
        return [
            row.text
            for row in assign_shards(docs, 3, seed).orderBy("shard", "slot").collect()
        ]

    assert written == get_ordered_texts(1) != get_ordered_texts(2)


def test_every_edge_case_row_is_assigned_a_shard(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "same", None, "web")] * 3
    sharded = assign_shards(
        with_conflicting_columns(documents(spark, rows), "Slot", "fraction"), 16
    )
    assert sharded.columns[4:] == [
        *CONFLICTING_COLUMN_NAMES,
        "fraction",
        "shard",
        "slot",
    ]
    assert to_multiset(sharded, "text", "fraction", "slot") == Counter(
        (row[1], "mine", 0) for row in rows
    )
    assert assign_shards(documents(spark, []), 16).collect() == []
