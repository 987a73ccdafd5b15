"""Bin-pack document pieces into training sequences using multiway differencing.

The Karmarkar-Karp method (1982) partitions lengths across a fixed number of context windows so that
their loads are nearly equal. It starts with one partial partition per piece and repeatedly merges
the two most imbalanced, pairing the fullest window of one with the emptiest of the other. The
number of windows starts at its lower bound. A window over capacity is rebalanced with one of the
emptiest windows; if none of them reduces its load, a new window is added.
"""

from __future__ import annotations

import heapq
from bisect import insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from tallyway.llm.arrays import lengths_to_offsets
from tallyway.llm.frames import (
    frugally,
    compute_num_partitions,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tallyway.llm.tasks import Columns, map_groups
from tallyway.runtime.scratch import ScratchFolder

OUTPUT_COLUMNS = ("sequence_id", "offset")

# Try rebalancing an overfull window with this many of the emptiest before adding a new window.
REBALANCE_WINDOWS = 256

# A window's load (total length) and the indices of its pieces.
_Window = tuple[int, list[int]]


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_pool: int = 2048
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`. Pieces are laid out contiguously from 0.

    `pieces` has `doc_id`, `start` and a `length` from 1 to `capacity`; any other length fails the
    job. Pieces are hash-partitioned into pools of about `pieces_per_pool`, which are packed
    independently. Sequence ids are unique and deterministic, but not consecutive.

    Ties in length are broken by id and start, nulls last. Duplicate rows are each packed; if they
    skew a pool to over twice its target size, its pieces are redistributed by input position.
    Other columns pass through; existing `sequence_id` and `offset` columns are replaced.
    """
    pooled = _assign_pools(pieces, pieces_per_pool)
    schema = f"{pooled.select('own').schema.toDDL()}, sequence_id long, offset long"
    pack_fn = partial(_pack_pool, capacity=capacity)
    return unpack_passthrough_columns(
        map_groups(pooled, "pool", pack_fn, schema), OUTPUT_COLUMNS
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` and its pieces' `doc_ids` and `offsets`.

    `ids` are little-endian unsigned 32-bit integers, and `length` is their count before padding.
    Sequences are padded to `capacity` unless `length` is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(capacity).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "length",
        rpad(token_ids, padded_length * 4, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def partition_by_differencing(lengths: list[int], num_windows: int) -> list[_Window]:
    """Return the load and piece indices of each non-empty window after multiway differencing.

    Each partial partition is a heap of its non-empty windows. The smaller heap is merged into the
    larger, so the cost of a merge scales with the size of the smaller.
    """
    queue = [
        (-size, piece, size, [(size, [piece])]) for piece, size in enumerate(lengths)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        (_, tiebreaker, max_load, larger), (_, _, other_max_load, smaller) = (
            heapq.heappop(queue),
            heapq.heappop(queue),
        )
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        num_empty = min(num_windows - len(larger), len(smaller))
        emptiest = [(0, [])] * num_empty + [
            heapq.heappop(larger) for _ in smaller[num_empty:]
        ]
        for (load, members), (other_load, other_members) in zip(smaller, emptiest):
            heapq.heappush(larger, (load + other_load, members + other_members))
            max_load = max(max_load, other_max_load, load + other_load)
        imbalance = max_load - (larger[0][0] if len(larger) == num_windows else 0)
        heapq.heappush(queue, (-imbalance, tiebreaker, max_load, larger))
    return queue[0][3] if queue else []


def pack_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Return the piece indices of each window, rebalancing until none exceeds `capacity`.

    Each iteration replaces the fullest window with strictly lighter ones, so the loop terminates.
    """
    min_windows = max(
        -(-sum(lengths) // capacity), sum(2 * size > capacity for size in lengths)
    )
    windows = sorted(partition_by_differencing(lengths, min_windows))
    while windows and windows[-1][0] > capacity:
        load, members = windows.pop()
        candidates = [
            pieces
            for other_load, pieces in windows[:REBALANCE_WINDOWS]
            if other_load < capacity
        ]
        for i, other_members in enumerate(candidates):
            halves = _split_into_two_windows(lengths, members + other_members)
            if max(halves)[0] < load:
                del windows[i]
                break
        else:
            halves = _split_into_two_windows(lengths, members)
        for half in halves:
            insort(windows, half)
    return [members for _, members in windows]


def _split_into_two_windows(lengths: list[int], pieces: list[int]) -> list[_Window]:
    """Partition the given pieces into two balanced windows by differencing."""
    halves = partition_by_differencing([lengths[piece] for piece in pieces], 2)
    return [(load, [pieces[i] for i in indices]) for load, indices in halves]


def _assign_pools(pieces: DataFrame, pool_size: int) -> DataFrame:
    """Pack passthrough columns and assign a `pool` that fits in one task, even with duplicates."""
    scratch = ScratchFolder.until_exit(pieces.sparkSession)
    keys = {name: col(name).cast("long") for name in ("doc_id", "start", "length")}
    df = pack_passthrough_columns(
        pieces, OUTPUT_COLUMNS, position=monotonically_increasing_id(), **keys
    )
    with frugally(pieces.sparkSession):
        df, metrics = scratch.keep_measured(df, pieces=count("*"))
    num_pools = lit(compute_num_partitions(metrics["pieces"], pool_size))
    df = df.withColumn("pool", pmod(xxhash64(*keys), num_pools))
    skewed_pools = scratch.keep(
        df.groupBy("pool").count().filter(col("count") > 2 * pool_size)
    )
    rehashed_pool = when(
        col("count").isNotNull(), pmod(xxhash64("position"), num_pools)
    )
    pool = coalesce(rehashed_pool, col("pool")).alias("pool")
    return df.join(skewed_pools, "pool", "left").select("own", *keys, pool)


def _pack_pool(pool: pa.Table, capacity: int) -> Columns:
    pool = pool.sort_by([(name, "ascending") for name in ("doc_id", "start", "length")])
    lengths = pool["length"].fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"pieces must be 1 to {capacity} ids long")
    windows = pack_windows(lengths.tolist(), capacity)
    order = np.concatenate(windows)
    piece_counts = np.array([len(members) for members in windows])
    pool_offsets = lengths_to_offsets(lengths[order])
    offsets = pool_offsets[:-1] - np.repeat(
        pool_offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
    )
    sequence_ids = (pool["pool"][0].as_py() << 32) + np.repeat(
        np.arange(len(piece_counts)), piece_counts
    )
    return pool["own"].take(order), sequence_ids, offsets
