"""An exact Jaccard self-join on word shingles by partitioning their universe (Deng et al., 2015).

For each band of set sizes, the shingle universe is hash-partitioned into segments. Each segment is
allocated a budget of 0, 1 or 2, summing to H + 1. By the pigeonhole principle, two sets that differ
in at most H shingles differ in some segment by fewer shingles than its budget. Every set is
therefore indexed by its subset in each segment, and by those subsets with one shingle deleted. A
set allocates its budget to the segments with the shortest posting lists, which avoids boilerplate.

A prefilter first counts the shingles that are unique to each document. That count bounds the size
of its possible matches, and is high enough for most documents that they need no indexing at all.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from tallyway.llm.arrays import lengths_to_offsets
from tallyway.llm.frames import (
    select_id_and_text,
    materialise_result,
    compute_num_partitions,
    workspace,
)
from tallyway.llm.link_counts import compute_link_counts
from tallyway.llm.linking import Linker, assign_representatives
from tallyway.llm.rarity_index import build_prefix_postings
from tallyway.llm.segment_index import build_segment_postings
from tallyway.llm.shingles import (
    ShingleConfig,
    compute_shingle_profiles,
    count_shared_shingles,
)
from tallyway.llm.tasks import Columns, map_chunks, map_cogroups, to_list_array
from tallyway.operators.joins import look_up
from tallyway.runtime.scratch import ScratchFolder

# The number of shingles that one task indexes at a time.
SHINGLES_PER_BLOCK = 2**19
MIN_BLOCKS = 12

# Posting lists with more cross-group pairs than this are split instead of compared exhaustively.
HOT_LIST_PAIR_THRESHOLD = 64


def find_jaccard_components(
    docs: DataFrame,
    rule: ShingleConfig = ShingleConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    threshold in `rule`. Components include transitive links. Texts are never truncated.

    A text that is null or has no words has an empty set and no links. A row with a null id also has
    no links, and its component is null. Rows that share an id are treated as one document, linked
    through any of their texts, and all of them are returned. Other columns are not read.
    """
    with workspace(docs.sparkSession) as scratch:
        return materialise_result(
            _compute_components(
                scratch, select_id_and_text(docs), rule, block_shingles
            )[1]
        )


def count_jaccard_links(
    docs: DataFrame,
    rule: ShingleConfig = ShingleConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Like `find_jaccard_components`, plus `n_links`: the number of other documents directly linked.

    Exact duplicates are included, and each id counts once regardless of how many rows it has. The
    cost is quadratic in the number of distinct sets in a component.
    """
    docs = select_id_and_text(docs)
    with workspace(docs.sparkSession) as scratch:
        profiles, components = _compute_components(scratch, docs, rule, block_shingles)
        components = scratch.keep(components)
        link_counts = compute_link_counts(scratch, docs, profiles, components, rule)
        return materialise_result(
            look_up(components, link_counts, ["doc_id"], "left").fillna(0, "n_links")
        )


def _compute_components(
    scratch: ScratchFolder, docs: DataFrame, rule: ShingleConfig, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised shingle profiles of the rows, and their connected components."""
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    profiles, metrics = scratch.keep_measured(
        compute_shingle_profiles(docs, rule), shingles=F.sum("size")
    )
    sets = scratch.keep(assign_representatives(profiles))
    representatives = (
        sets.filter("doc_id = representative").select("doc_id", "size").distinct()
    )

    # The second pass excludes exact duplicates and the documents pruned by the first pass.
    texts = docs_with_id
    num_shingles = metrics["shingles"]
    for _ in range(2):
        candidates = scratch.keep(
            _filter_candidate_docs(
                representatives, count_shared_shingles(texts, rule, num_shingles), rule
            )
        )
        texts = look_up(texts.select("doc_id", "text"), candidates, ["doc_id"])
        texts, metrics = scratch.keep_measured(texts, shingles=F.sum("size"))
        num_shingles = metrics["shingles"]

    blocks = _CandidateBlocks(
        texts, rule, compute_num_partitions(num_shingles, block_shingles, MIN_BLOCKS)
    )
    linker = Linker(scratch, blocks.verify)
    posting_lists = linker.try_hubs(
        scratch.keep(build_segment_postings(blocks.dealt(), rule, num_shingles))
    )
    linker.try_all(_split_hot_posting_lists(scratch, linker, posting_lists, blocks))
    components = linker.with_components(sets)
    return profiles, components.selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


def _filter_candidate_docs(
    sets: DataFrame, shared_counts: DataFrame, rule: ShingleConfig
) -> DataFrame:
    """Keep the documents that share enough shingles with others to possibly meet the threshold."""
    return (
        sets.join(shared_counts, "doc_id")
        .filter(f"100 * shared >= {rule.percent} * size")
        .groupBy("doc_id", "shared")
        .agg(F.sum("size").alias("size"))
    )


def _split_hot_posting_lists(
    scratch: ScratchFolder,
    linker: Linker,
    posting_lists: DataFrame,
    blocks: _CandidateBlocks,
) -> DataFrame:
    """Return the unresolved posting lists, re-indexing hot ones by their members' rarest shingles.

    Among thousands of variants of one text, those just below the threshold still match most others
    in some segment. The rare shingles from their own edits separate them without losing any link.
    """
    is_hot = col("meetings") > HOT_LIST_PAIR_THRESHOLD
    if posting_lists.filter(is_hot).isEmpty():
        return posting_lists
    sets = scratch.keep(
        blocks.sets_of(posting_lists.filter(is_hot).select("doc_id").distinct())
    )
    prefix_postings = scratch.keep(
        build_prefix_postings(scratch, sets, blocks.rule.percent)
    )
    return posting_lists.filter(~is_hot).unionByName(linker.try_hubs(prefix_postings))


@dataclass(frozen=True)
class _CandidateBlocks:
    """Candidate documents, hash-partitioned by id into task-sized blocks regardless of content."""

    texts: DataFrame
    rule: ShingleConfig
    count: int

    def dealt(self) -> DataFrame:
        return self.texts.select(
            self._block("doc_id").alias("block"), "doc_id", "shared", "text"
        )

    def sets_of(self, ids: DataFrame) -> DataFrame:
        build_lists = partial(_build_shingle_lists, rule=self.rule)
        return map_chunks(
            self.texts.join(ids, "doc_id"),
            build_lists,
            "doc_id long, members array<long>",
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, sending a text once per block pair needing it."""
        block_ids = self._block("left_id"), self._block("right_id")
        pairs = pairs.withColumn(
            "tile", least(*block_ids) * self.count + greatest(*block_ids)
        )
        tile_doc_ids = pairs.select(
            "tile", explode(array("left_id", "right_id")).alias("doc_id")
        )
        texts = tile_doc_ids.distinct().join(
            self.texts.select("doc_id", "text"), "doc_id"
        )
        verify_tile = partial(_verify_pairs, rule=self.rule)
        return map_cogroups(
            pairs, texts, "tile", verify_tile, "left_id long, right_id long"
        )

    def _block(self, id_column: str) -> Column:
        return pmod(xxhash64(id_column), lit(self.count))


def _build_shingle_lists(docs: pa.RecordBatch, rule: ShingleConfig) -> Columns:
    sizes, shingles = rule.sets(docs["text"])
    return docs["doc_id"], to_list_array(sizes, shingles.view(np.int64))


def _verify_pairs(pairs: pa.Table, docs: pa.Table, rule: ShingleConfig) -> Columns:
    sizes, shingles = rule.sets(docs["text"])
    sets_by_id: dict[int, list[np.ndarray]] = {}
    for doc_id, shingle_set in zip(
        docs["doc_id"].to_pylist(), np.split(shingles, lengths_to_offsets(sizes)[1:])
    ):
        sets_by_id.setdefault(doc_id, []).append(shingle_set)
    is_linked = [
        any(
            rule.links(left_set, right_set)
            for left_set in sets_by_id[left_id]
            for right_set in sets_by_id[right_id]
        )
        for left_id, right_id in zip(
            pairs["left_id"].to_pylist(), pairs["right_id"].to_pylist()
        )
    ]
    return pairs.select(["left_id", "right_id"]).filter(is_linked).columns
