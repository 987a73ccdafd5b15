"""Word shingle sets, and per-document counts of the shingles shared with other documents."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_to_bucket,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_runs,
)
from tallyway.llm.frames import compute_num_partitions
from tallyway.llm.tasks import Columns, iter_chunks, map_chunks, map_groups
from tallyway.llm.words import WordSpans

# Hashes are partitioned into ranges for counting: the target range size and minimum range count.
HASHES_PER_RANGE = 2**20
MIN_RANGES = 256

# Bytes of text whose shingles are partitioned for the shuffle in one batch.
_SHUFFLE_CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ShingleConfig:
    """The shingle `width` in words, and the minimum Jaccard similarity in `percent` for a link."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and a similarity of 50 to 100 percent"
            )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the size of each text's shingle set, and the sets' sorted hashes concatenated.

        Only ASCII letters are lower-cased. A text with fewer than `width` words yields one shingle
        of all its words, and a text with no words yields none.
        """
        sizes, shingles = zip(
            *(self._sets_of(WordSpans.of(texts[chunk])) for chunk in iter_chunks(texts))
        )
        return np.concatenate(sizes), np.concatenate(shingles)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted sets meet the Jaccard similarity threshold."""
        if not len(left) or not len(right):
            return False
        overlap = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def _sets_of(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        width, counts = self.width, words.per_text
        starts = lengths_to_offsets(counts + width)
        padded_hashes = np.zeros(starts[-1] + width, np.uint64)
        padded_hashes[concat_ranges(starts[:-1], counts)] = words.hashes()
        rolling_hashes = padded_hashes[:-width].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded_hashes[shift : shift - width]

        counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        shingles = mix_hash(rolling_hashes[concat_ranges(starts[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles)
        distinct_mask[offsets[:-1][counts > 0]] = True
        return (
            counts - np.diff(np.flatnonzero(~distinct_mask).searchsorted(offsets)),
            shingles[distinct_mask],
        )


def compute_shingle_profiles(docs: DataFrame, rule: ShingleConfig) -> DataFrame:
    """Return each row's `doc_id` with the `size` and 128-bit `digest` of its shingle set."""

    def profile_chunk(chunk: pa.RecordBatch) -> Columns:
        sizes, shingles = rule.sets(chunk["text"])
        shingle_sets = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        return (
            chunk["doc_id"],
            sizes,
            [hashlib.sha256(shingle_set).digest()[:16] for shingle_set in shingle_sets],
        )

    return map_chunks(docs, profile_chunk, "doc_id long, size long, digest binary")


def count_shared_shingles(
    docs: DataFrame, rule: ShingleConfig, total_shingles: int | None
) -> DataFrame:
    """Count, per `doc_id`, the shingles `shared` with another row. Ids with none are omitted.

    A shingle is identified by its hash range and 32 more bits, so collisions can make a count
    slightly too high, but never too low.
    """
    num_partitions = compute_num_partitions(
        total_shingles, HASHES_PER_RANGE, MIN_RANGES
    )
    partitioned_shingles = map_chunks(
        docs.select("doc_id", "text"),
        partial(_partition_shingles, rule=rule, count=num_partitions),
        "range int, tags binary, owners binary, settled binary",
        _SHUFFLE_CHUNK_BYTES,
    )
    partial_counts = map_groups(
        partitioned_shingles,
        "range",
        _count_shared_in_range,
        "doc_id long, shared long",
    )
    return partial_counts.groupBy("doc_id").agg(F.sum("shared").alias("shared"))


def _partition_shingles(
    docs: pa.RecordBatch, rule: ShingleConfig, count: int
) -> Columns:
    """Partition shingles by hash range, returning each range's 32-bit tags and document ids.

    To limit skew from hot shingles, each one is emitted at most twice per batch. Any further
    documents are already known to share it, so their ids are spread evenly over the ranges in the
    `settled` column.
    """
    sizes, shingles = rule.sets(docs["text"])
    order = np.argsort(shingles)
    shingles, doc_ids = (
        shingles[order],
        np.repeat(docs["doc_id"].to_numpy(), sizes)[order],
    )
    emit_mask = np.ones(len(shingles), bool)
    emit_mask[2:] = shingles[2:] != shingles[:-2]
    shingles, doc_ids, known_shared_ids = (
        shingles[emit_mask],
        doc_ids[emit_mask],
        np.sort(doc_ids[~emit_mask]),
    )
    runs = list(iter_runs(hash_to_bucket(shingles, count)))
    return (
        [range_id for range_id, _ in runs],
        [shingles[run].astype(np.uint32).tobytes() for _, run in runs],
        [_pack_ids(doc_ids[run]) for _, run in runs],
        (
            [_pack_ids(ids) for ids in np.array_split(known_shared_ids, len(runs))]
            if runs
            else []
        ),
    )


def _count_shared_in_range(parcels: pa.Table) -> Columns:
    tags = np.frombuffer(b"".join(parcels["tags"].to_pylist()), np.uint32)
    tags_with_index = np.sort(tags.astype(np.int64) << 31 | np.arange(len(tags)))
    is_run_start = run_start_mask(tags_with_index >> 31)
    duplicate_indices = tags_with_index[~(is_run_start & np.roll(is_run_start, -1))] & (
        2**31 - 1
    )
    doc_ids = np.append(
        _unpack_ids(parcels["owners"])[duplicate_indices],
        _unpack_ids(parcels["settled"]),
    )
    return np.unique(doc_ids, return_counts=True)


def _pack_ids(ids: np.ndarray) -> bytes:
    """Serialise ids as byte planes (all first bytes, and so on) for better shuffle compression."""
    return ids.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_ids(packed: pa.ChunkedArray) -> np.ndarray:
    byte_planes = [
        np.frombuffer(ids, np.uint8).reshape(8, -1) for ids in packed.to_pylist()
    ]
    return np.hstack(byte_planes).T.copy().view(np.int64).ravel()
