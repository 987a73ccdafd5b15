"""Distributed exchange clustering of a full vocabulary in Spark (after Uszkoreit and Brants, 2008).

Words are hash-partitioned into blocks and indexed within each block. Bigram counts are stored in
tiles, one per pair of blocks. In each sweep, every block sends its words' class labels to the
blocks of their neighbours, and every word is reassigned using the class bigram matrix. Only that
matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, posexplode

from tallyway.llm.arrays import HashIndex, mix_hash, run_start_mask, iter_runs
from tallyway.llm.exchange import find_best_classes, log_likelihood
from tallyway.llm.frames import (
    materialise_bucketed,
    materialise_result,
    compute_num_partitions,
    workspace,
)
from tallyway.llm.tasks import Columns, map_chunks, map_cogroups, map_groups
from tallyway.runtime.scratch import ScratchFolder

# Target number of token occurrences per block.
TOKENS_PER_BLOCK = 2**20
MIN_BLOCKS = 12

_COUNT_CHUNK_BYTES = 4 * 2**20
_ASSIGNMENT_BATCH_SIZE = 2048

Tokeniser = Callable[[pa.Array], np.ndarray]


def refine_word_classes(
    texts: DataFrame,
    tokenise: Tokeniser,
    words: DataFrame,
    classes: int,
    max_sweeps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Return `words` with refined `label` values, along with the class bigram count matrix.

    `words` holds the `token`, `ending`, `count` and initial `label` of every token that `tokenise`
    finds in `text`. Every text must end with the only token of class 0, which is never reassigned.

    All words are reassigned in parallel until convergence or `max_sweeps`. Simultaneous moves can
    conflict, so the fraction of moves applied is halved until the log-likelihood improves.
    """
    num_blocks = compute_num_partitions(
        words.agg(F.sum("count")).first()[0], TOKENS_PER_BLOCK, MIN_BLOCKS
    )
    words = words.withColumn("block", pmod("token", lit(num_blocks)))
    with workspace(texts.sparkSession) as scratch:
        schema = "block long, tokens binary, labels binary"
        vocabulary = scratch.keep(map_groups(words, "block", _pack_vocabulary, schema))
        tiles = _build_bigram_tiles(scratch, texts, tokenise, vocabulary, num_blocks)
        neighbour_counts, class_bigrams = _sum_neighbours(
            scratch, tiles, vocabulary.drop("tokens"), classes
        )
        for sweep in range(max_sweeps):
            for halvings in count():
                reassign_fn = partial(
                    _reassign_labels,
                    table=class_bigrams,
                    sweep=sweep,
                    halvings=halvings,
                )
                moves = map_groups(
                    neighbour_counts,
                    "block",
                    reassign_fn,
                    "block long, labels binary, moved long",
                )
                labels, metrics = scratch.keep_measured(moves, moved=F.sum("moved"))
                if not metrics["moved"]:
                    break
                new_counts, new_bigrams = _sum_neighbours(
                    scratch, tiles, labels, classes
                )
                if log_likelihood(new_bigrams) > log_likelihood(class_bigrams):
                    scratch.release(neighbour_counts)
                    neighbour_counts, class_bigrams = new_counts, new_bigrams
                    break
                scratch.release(new_counts)
            if not metrics["moved"] and not halvings:
                break
        schema = "token long, ending int, count long, label int"
        labelled = map_cogroups(
            words,
            neighbour_counts.select("block", "labels"),
            "block",
            _unpack_word_labels,
            schema,
        )
        return materialise_result(labelled), class_bigrams


def _build_bigram_tiles(
    scratch: ScratchFolder,
    texts: DataFrame,
    tokenise: Tokeniser,
    vocabulary: DataFrame,
    blocks: int,
) -> DataFrame:
    """Build tiles of bigram `counts` between a `block`'s `own` words and `others` in block `other`.

    Every bigram is stored twice: `own` follows `others` on `side` 0 and precedes it on side 1.
    """
    payload_schema = "own binary, others binary, counts binary"
    vocabulary = vocabulary.drop("labels")
    schema = f"block long, other long, {payload_schema}"
    count_fn = partial(_partition_bigram_counts, tokenise=tokenise, blocks=blocks)
    partial_counts = map_chunks(
        texts, count_fn, f"block long, {payload_schema}", _COUNT_CHUNK_BYTES
    )
    merge_fn = partial(_merge_bigram_counts, blocks=blocks)
    merged = scratch.keep(
        map_cogroups(partial_counts, vocabulary, "block", merge_fn, schema)
    )
    tiles = scratch.keep(
        map_cogroups(merged, vocabulary, "block", _index_block_words, schema)
    )
    scratch.release(merged)
    transposed = tiles.selectExpr("other", "block", "others", "own", "counts", "1")
    all_tiles = (
        tiles.selectExpr("*", "0 AS side")
        .union(transposed)
        .repartition(blocks, "block")
    )
    all_tiles = materialise_bucketed(all_tiles, "block", blocks)
    scratch.release(tiles)
    return all_tiles


def _sum_neighbours(
    scratch: ScratchFolder, tiles: DataFrame, labels: DataFrame, classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each block's `labels` and neighbour counts by class, and the class bigram matrix."""
    schema = "block long, words binary, slots binary, counts binary"
    messages = map_cogroups(
        tiles, labels, "block", partial(_map_words_to_slots, classes=classes), schema
    )
    schema = (
        "block long, labels binary, cells binary, counts binary, bigrams array<long>"
    )
    neighbour_counts = map_cogroups(
        messages,
        labels,
        "block",
        partial(_aggregate_slot_counts, classes=classes),
        schema,
    )
    neighbour_counts = scratch.keep(neighbour_counts)
    cell_totals = (
        neighbour_counts.select(posexplode("bigrams"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    class_bigrams = np.zeros(classes**2)
    class_bigrams[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return neighbour_counts, class_bigrams.reshape(classes, classes)


def _pack_vocabulary(words: pa.Table) -> Columns:
    words = words.sort_by("token")
    return words["block"][:1], *(
        [_pack(words[name].to_numpy())] for name in ("token", "label")
    )


def _unpack_word_labels(words: pa.Table, block: pa.Table) -> Columns:
    sorted_words = words.sort_by("token").select(["token", "ending", "count"])
    return *sorted_words.columns, _unpack_column(block["labels"]).astype(np.int32)


def _partition_bigram_counts(
    chunk: pa.RecordBatch, tokenise: Tokeniser, blocks: int
) -> Columns:
    """Count the bigrams in a chunk of texts, partitioned by the block of their first word."""
    tokens, token_ids = _group_tokens_by_block(
        tokenise(chunk["text"]).view(np.int64), blocks
    )
    cells, counts = np.unique(
        np.roll(token_ids, 1) * len(tokens) + token_ids, return_counts=True
    )
    first_tokens = tokens[cells // len(tokens)]
    second_tokens = tokens[cells % len(tokens)]
    return _pack_by_target(first_tokens % blocks, first_tokens, second_tokens, counts)


def _merge_bigram_counts(parcels: pa.Table, block: pa.Table, blocks: int) -> Columns:
    """Sum partial counts, index the first words and partition by the block of the second word."""
    first_ids = _build_block_index(block).find(
        _unpack_column(parcels["own"]).view(np.uint64)
    )
    tokens, second_words = _group_tokens_by_block(
        _unpack_column(parcels["others"]), blocks
    )
    cells, counts = _sum_counts_by_cell(
        second_words << 32 | first_ids, _unpack_column(parcels["counts"])
    )
    second_words = tokens[cells >> 32]
    targets, *payload = _pack_by_target(
        second_words % blocks, second_words, cells & (2**32 - 1), counts
    )
    return targets, block["block"].to_pylist() * len(targets), *payload


def _index_block_words(tiles: pa.Table, block: pa.Table) -> Columns:
    index = _build_block_index(block)
    own_ids = [
        _pack(index.find(_unpack_value(tokens).astype(np.uint64)))
        for tokens in tiles["own"]
    ]
    return tiles["block"], tiles["other"], own_ids, tiles["others"], tiles["counts"]


def _map_words_to_slots(tiles: pa.Table, block: pa.Table, classes: int) -> Columns:
    """Replace the block's own words with the slot indices that `find_best_classes` expects."""
    labels = _unpack_column(block["labels"], np.min_scalar_type(2 * classes + 1))
    block_id = block["block"][0].as_py()
    packed_slots = []
    for other_block, side, own_ids, other_ids in zip(
        *tiles.select(["other", "side", "own", "others"]).columns
    ):
        slots = labels.take(_unpack_value(own_ids)) + side.as_py() * classes
        if other_block.as_py() == block_id:
            slots[_unpack_value(own_ids) == _unpack_value(other_ids)] = (
                2 * classes + side.as_py()
            )
        packed_slots.append(_pack(slots))
    return tiles["other"], tiles["others"], packed_slots, tiles["counts"]


def _aggregate_slot_counts(told: pa.Table, block: pa.Table, classes: int) -> Columns:
    labels = _unpack_column(block["labels"])
    num_slots = 2 * classes + 2
    cell_dtype = np.min_scalar_type(max(len(labels), classes) * num_slots)
    cells = _unpack_column(told["words"], cell_dtype)
    cells *= num_slots
    cells += _unpack_column(told["slots"], None)
    cells, counts = _sum_counts_by_cell(cells, _unpack_column(told["counts"], None))
    word_ids = cells // num_slots
    class_counts = np.zeros(classes * num_slots, np.int64)
    np.add.at(
        class_counts,
        cells
        - word_ids * num_slots
        + (labels * num_slots).astype(cell_dtype)[word_ids],
        counts,
    )
    class_counts = class_counts.reshape(classes, num_slots)
    class_bigrams = class_counts[:, :classes] + np.diag(class_counts[:, 2 * classes])
    return (
        block["block"],
        block["labels"],
        [_pack(cells)],
        [_pack(counts)],
        [class_bigrams.ravel()],
    )


def _reassign_labels(
    block: pa.Table, table: np.ndarray, sweep: int, halvings: int
) -> Columns:
    labels = _unpack_column(block["labels"])
    num_slots = 2 * len(table) + 2
    cells = _unpack_column(block["cells"])
    counts = _unpack_column(block["counts"], None)
    new_labels = labels.copy()
    for start in range(0, len(labels), _ASSIGNMENT_BATCH_SIZE):
        batch = slice(start, start + _ASSIGNMENT_BATCH_SIZE)
        cell_slice = slice(
            *cells.searchsorted([batch.start * num_slots, batch.stop * num_slots])
        )
        word_ids = cells[cell_slice] // num_slots
        neighbours = (
            word_ids - start,
            cells[cell_slice] - word_ids * num_slots,
            counts[cell_slice].astype(np.int64),
        )
        new_labels[batch] = find_best_classes(table, labels[batch], *neighbours)
    sample_hashes = mix_hash(
        mix_hash(block["block"][0].as_py() << 32 | np.arange(len(labels)))
        + np.uint64(sweep)
    )
    new_labels = np.where(sample_hashes <= (2**64 - 1) >> halvings, new_labels, labels)
    return block["block"], [_pack(new_labels)], [np.count_nonzero(new_labels != labels)]


def _build_block_index(block: pa.Table) -> HashIndex:
    return HashIndex(_unpack_column(block["tokens"]).view(np.uint64))


def _group_tokens_by_block(
    tokens: np.ndarray, blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens sorted by block, and each input token's index into them."""
    encoded = pa.array(tokens).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct % blocks)
    return distinct[order], np.argsort(order)[encoded.indices.to_numpy()]


def _sum_counts_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their summed counts. Optimised for counts of mostly 1."""
    sorted_cells = np.sort(cells)
    run_bounds = np.flatnonzero(np.append(run_start_mask(sorted_cells), True))
    distinct = sorted_cells.take(run_bounds[:-1])
    totals = np.diff(run_bounds)
    repeated = np.flatnonzero(counts > 1)
    repeated = repeated[np.argsort(cells[repeated])]
    np.add.at(
        totals,
        distinct.searchsorted(cells[repeated]),
        counts[repeated].astype(np.int64) - 1,
    )
    return distinct, totals


def _pack_by_target(targets: np.ndarray, *columns: np.ndarray) -> list[list]:
    """Build one row per run of equal targets, packing the matching slice of every column."""
    target_ids, run_slices = zip(*iter_runs(targets))
    return [
        list(target_ids),
        *([_pack(column[run]) for run in run_slices] for column in columns),
    ]


def _pack(values: np.ndarray) -> bytes:
    """Serialise integers in the smallest unsigned dtype that fits, followed by its byte width."""
    unsigned = values.view(f"u{values.itemsize}")
    downcast = unsigned.astype(np.min_scalar_type(unsigned.max()), copy=False)
    return downcast.tobytes() + bytes([downcast.itemsize])


def _unpack_value(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    return np.frombuffer(data, f"u{data[-1]}", (len(data) - 1) // data[-1])


def _unpack_column(column: pa.ChunkedArray, dtype: DTypeLike = np.int64) -> np.ndarray:
    """Unpack a column into one integer array. `dtype=None` uses the widest stored dtype."""
    return np.concatenate(
        [_unpack_value(packed) for packed in column], dtype=dtype, casting="unsafe"
    )
