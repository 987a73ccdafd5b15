"""Inverted index for the Jaccard join: segment subsets, their one-deletion neighbourhoods, and
cost-based selection of the posting lists to probe.

A band groups the set sizes with the same bit length. The smaller set of a pair probes in its own
band, so a set is also indexed in the band below its own if it could have a match there.

A subset's hash is the sum of its shingle hashes, so deleting a shingle is a subtraction. The hash
is always even and is the key for sets that have exactly this subset. The next odd number is the
key for sets that have it after one deletion.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyway.llm.arrays import (
    HashIndex,
    hash_to_bucket,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from tallyway.llm.frames import compute_num_partitions
from tallyway.llm.shingles import MIN_RANGES, HASHES_PER_RANGE, ShingleConfig
from tallyway.llm.tasks import (
    Columns,
    from_list_array,
    map_cogroups,
    map_groups,
    to_list_array,
)

# Segments added on top of the number required by the largest set in a band. They let very small
# sets avoid probing for an empty subset, which would match most sets in the band.
EXTRA_SEGMENTS = 8

_POSTINGS_SCHEMA = (
    "key long, doc_id long, size long, reach long, indexed boolean, probes boolean"
)


def build_segment_postings(
    docs: DataFrame, rule: ShingleConfig, total_shingles: int | None
) -> DataFrame:
    """Build the postings for a `Linker`, omitting lists that cannot produce a candidate pair.

    `docs` has `doc_id`, `text`, `shared` (an upper bound on its number of shared shingles) and
    `block` (a group of bounded size). Keys are counted per block, and the global posting list
    lengths are sent back to each block. `sketch` is constant because 64 bits are too few to filter
    sets with hundreds of shingles.
    """
    num_partitions = compute_num_partitions(
        total_shingles, HASHES_PER_RANGE // 2, MIN_RANGES
    )
    key_counts = map_groups(
        docs,
        "block",
        partial(_count_segment_keys, rule=rule, count=num_partitions),
        "range long, block long, keys array<long>, counts array<int>",
    )
    list_lengths = map_groups(
        key_counts,
        "range",
        _compute_posting_list_lengths,
        "block long, keys array<long>, lengths array<long>",
    )
    postings = map_cogroups(
        docs,
        list_lengths,
        "block",
        partial(_emit_postings, rule=rule),
        _POSTINGS_SCHEMA,
    )
    return postings.selectExpr("*", "0L AS sketch", "0D AS leeway")


@dataclass(frozen=True)
class Segments:
    """The segments of a batch of sets, with those in each set's own band listed first."""

    rows: np.ndarray
    subsets: np.ndarray
    in_own_band: int
    deletions: np.ndarray
    deleted_from: np.ndarray

    @classmethod
    def of(
        cls, sizes: np.ndarray, shingles: np.ndarray, threshold_pct: int
    ) -> Segments:
        own_bands = _size_band(sizes)
        lowest_bands = _size_band(-(-sizes * threshold_pct // 100))
        cross_band_rows = np.flatnonzero(lowest_bands < own_bands)
        rows = np.append(np.arange(len(sizes)), cross_band_rows)
        bands = np.append(own_bands, lowest_bands[cross_band_rows])
        segment_counts = (
            (2**bands - 1) * (100 - threshold_pct) // threshold_pct + 1 + EXTRA_SEGMENTS
        )

        members = shingles[concat_ranges(lengths_to_offsets(sizes)[rows], sizes[rows])]
        set_indices = lengths_to_row_indices(sizes[rows])
        segment_indices = lengths_to_offsets(segment_counts)[
            set_indices
        ] + hash_to_bucket(members, segment_counts[set_indices])
        subsets = (
            mix_hash(
                np.repeat(bands, segment_counts) << 40
                | concat_ranges(0, segment_counts)
            )
            << 1
        )
        members <<= 1
        np.add.at(subsets, segment_indices, members)
        in_own_band = int(segment_counts[: len(sizes)].sum())
        deletions = subsets[segment_indices] - members
        return cls(
            np.repeat(rows, segment_counts),
            subsets,
            in_own_band,
            deletions,
            segment_indices,
        )


def allocate_points(
    rows: np.ndarray, costs: np.ndarray, budgets: np.ndarray
) -> np.ndarray:
    """Greedily allocate each set's budget of points and return the points per segment.

    `rows` holds the set index of each segment, in sorted order. `costs` holds the cost of each
    segment's first and second point. The second can only be allocated after the first.
    """
    point_costs = np.maximum.accumulate(costs, axis=1).ravel()
    point_rows = np.repeat(rows, 2)
    cost_order = np.lexsort((point_costs, point_rows))
    selected = cost_order[
        concat_ranges(point_rows.searchsorted(np.arange(len(budgets))), budgets)
    ]
    return np.bincount(selected // 2, minlength=len(rows))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _count_segment_keys(docs: pa.Table, rule: ShingleConfig, count: int) -> Columns:
    segments = Segments.of(*rule.sets(docs["text"]), rule.percent)
    keys = np.append(segments.subsets, segments.deletions + 1)
    keys, key_counts = np.unique(keys, return_counts=True)
    range_ids, keys_per_range = np.unique(
        hash_to_bucket(keys, count), return_counts=True
    )
    block_ids = np.full(len(range_ids), docs["block"][0].as_py())
    return (
        range_ids,
        block_ids,
        to_list_array(keys_per_range, keys.view(np.int64)),
        to_list_array(keys_per_range, key_counts),
    )


def _compute_posting_list_lengths(tallies: pa.Table) -> Columns:
    """Return, per block, the exact and one-deletion posting list lengths of its subsets.

    Only subsets that can produce a candidate pair are included. At least one set must have the
    exact subset; two sets that both have it only after a deletion are not a candidate pair.
    """
    (keys_per_block, keys), (_, key_counts) = from_list_array(
        tallies["keys"]
    ), from_list_array(tallies["counts"])
    subsets, subset_indices = np.unique(keys & ~1, return_inverse=True)
    list_lengths = np.bincount(
        2 * subset_indices + (keys & 1), key_counts, 2 * len(subsets)
    ).reshape(-1, 2)
    has_candidates = ((list_lengths[:, 0] > 0) & (list_lengths.sum(axis=1) > 1))[
        subset_indices
    ]
    block_indices, candidate_indices = np.divmod(
        np.unique(
            (lengths_to_row_indices(keys_per_block) * len(subsets) + subset_indices)[
                has_candidates
            ],
            return_counts=True,
        )[0],
        len(subsets),
    )
    subsets_per_block = np.bincount(block_indices, minlength=len(keys_per_block))
    return (
        tallies["block"],
        to_list_array(subsets_per_block, subsets[candidate_indices]),
        to_list_array(
            2 * subsets_per_block,
            list_lengths[candidate_indices].ravel().astype(np.int64),
        ),
    )


def _emit_postings(docs: pa.Table, answers: pa.Table, rule: ShingleConfig) -> Columns:
    sizes, shingles = rule.sets(docs["text"])
    segments = Segments.of(sizes, shingles, rule.percent)
    subset_index = HashIndex(from_list_array(answers["keys"])[1].view(np.uint64))
    list_lengths = np.append(from_list_array(answers["lengths"])[1], [0, 0]).reshape(
        -1, 2
    )
    num_equal, num_larger = list_lengths[subset_index.find(segments.subsets)].T
    num_smaller = list_lengths[subset_index.find(segments.deletions), 0]

    # The overlap with a match is at most the number of shared shingles, which bounds the size of
    # the match and therefore the symmetric difference.
    max_overlap = np.minimum(docs["shared"].to_numpy(), sizes)
    max_match_size = max_overlap * (100 + rule.percent) // rule.percent - sizes
    max_difference = (
        (sizes + max_match_size) * (100 - rule.percent) // (100 + rule.percent)
    )
    budgets = np.where((max_match_size >= sizes) & (sizes > 0), max_difference + 1, 0)
    num_neighbours = num_larger + np.bincount(
        segments.deleted_from, num_smaller, len(num_larger)
    )
    own_band = slice(segments.in_own_band)
    costs = np.column_stack([np.maximum(num_equal - 1, 0), num_neighbours])[own_band]
    points = np.zeros(len(num_equal), np.int64)
    points[own_band] = allocate_points(segments.rows[own_band], costs, budgets)

    deletion_rows = segments.rows[segments.deleted_from]
    deletion_points = points[segments.deleted_from]
    posting_specs = (
        # Each entry is (keys, set rows, filter mask, `indexed` flag, `probes` flag).
        (
            segments.subsets,
            segments.rows,
            num_equal > 0,
            True,
            (points > 0) & (num_equal > 1),
        ),
        (
            segments.subsets + 1,
            segments.rows,
            (points == 2) & (num_larger > 0),
            False,
            True,
        ),
        (segments.deletions + 1, deletion_rows, num_smaller > 0, True, False),
        (
            segments.deletions,
            deletion_rows,
            (deletion_points == 2) & (num_smaller > 0),
            False,
            True,
        ),
    )
    parts = [
        [
            np.broadcast_to(column, len(mask))[mask]
            for column in (keys, rows, indexed, probes)
        ]
        for keys, rows, mask, indexed, probes in posting_specs
    ]
    keys, rows, indexed, probes = map(np.concatenate, zip(*parts))
    doc_ids = docs["doc_id"].to_numpy()
    return (
        keys.view(np.int64),
        doc_ids[rows],
        sizes[rows],
        max_match_size[rows],
        indexed,
        probes,
    )
