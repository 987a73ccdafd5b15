"""Exact deduplication by exchanging compressed fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition (a sender) sorts the short fingerprints of its texts and sends them, Golomb-coded,
   to the owners of their hash ranges.
2. Each owner replies with one bit per fingerprint, set if another partition also sent it.
3. Only texts with a repeated fingerprint are shuffled, once per partition, and compared as bytes.

The rows are stored in a table bucketed by sender, so joining the replies does not shuffle them.
A text with a unique fingerprint is therefore never shuffled, and a text with millions of duplicates
is shuffled for comparison only once per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tallyway.llm import golomb
from tallyway.llm.arrays import hash_to_bucket, iter_runs
from tallyway.llm.frames import (
    materialise_bucketed,
    materialise_result,
    compute_num_partitions,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tallyway.llm.tasks import Columns, map_cogroups, map_groups
from tallyway.operators.joins import look_up

OUTPUT_COLUMNS = ("keep_id", "group_size", "kept")

# Maximum rows per sender. Larger partitions are split into several senders.
SENDER_ROWS = 2**17

# Senders are hashed to buckets, so each core needs several buckets to balance the load.
_BUCKETS_PER_CORE = 4


def mark_duplicates(
    docs: DataFrame,
    carry: Sequence[str] | None = None,
    spare_bits: int = 10,
    fingerprints_per_owner: int = 2**22,
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, keeping the largest `doc_id` among equal texts.

    Texts are compared byte for byte, with null treated as empty. Fingerprints have `spare_bits`
    more bits than the row count needs, so at most one in `2**spare_bits` unique texts is a false
    positive that gets compared. Neither `spare_bits` nor `fingerprints_per_owner` affects the
    result.

    Every row is returned. Exactly one row per group is marked as kept, even if that row is
    duplicated, and a null id ranks lowest. The columns named in `carry` pass through; the default
    is all columns except those named like the three output columns.
    """
    num_rows = docs.count()
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    bits = min(max(num_rows.bit_length() + spare_bits, 1), 63)
    excluded_columns = [
        *OUTPUT_COLUMNS,
        *(name for name in docs.columns if carry and name not in carry),
    ]
    is_text_excluded = "text" in map(str.lower, excluded_columns)
    rows = pack_passthrough_columns(
        docs,
        excluded_columns,
        doc_id=col("doc_id").cast("long"),
        fingerprint=shiftrightunsigned(xxhash64(_text_as_binary("text")), 64 - bits),
        row=monotonically_increasing_id(),
        **({"text": col("text").cast("string")} if is_text_excluded else {}),
    ).withColumn("sender", expr(f"row DIV {SENDER_ROWS}"))
    rows = materialise_bucketed(
        rows,
        "sender",
        compute_num_partitions(num_rows, SENDER_ROWS, _BUCKETS_PER_CORE * num_cores),
    )

    owners = compute_num_partitions(num_rows, fingerprints_per_owner, num_cores)
    rows_with_bitmap = look_up(
        rows,
        materialise_result(_find_duplicate_candidates(rows, bits, owners)),
        ["sender"],
    )
    is_candidate = expr(
        f"getbit(suspects[int(row % {SENDER_ROWS} DIV 64)], int(row % 64)) = 1"
    )
    candidates = rows_with_bitmap.filter(is_candidate)
    variants = _group_candidate_texts(
        candidates, _text_as_binary("text" if is_text_excluded else "own.text")
    )
    verified_rows = look_up(
        candidates.select("own", "row"), _verify(variants), ["row"]
    ).drop("row")
    unique_rows = rows_with_bitmap.filter(~is_candidate).selectExpr(
        "own", "doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    return unpack_passthrough_columns(
        unique_rows.unionByName(verified_rows), OUTPUT_COLUMNS
    )


def _text_as_binary(text: str) -> Column:
    return coalesce(col(text).cast("string"), lit("")).cast("binary")


def _find_duplicate_candidates(rows: DataFrame, bits: int, owners: int) -> DataFrame:
    """Return a bitmap (`suspects`) per `sender` that marks its rows with a repeated fingerprint."""
    fingerprints = rows.select("sender", "row", "fingerprint")
    encode_messages, build_bitmap = (
        partial(func, bits=bits, owners=owners)
        for func in (_encode_fingerprint_messages, _build_candidate_bitmap)
    )
    messages = map_groups(
        fingerprints, "sender", encode_messages, "sender long, owner int, coded binary"
    )
    answers = map_groups(
        messages,
        "owner",
        _find_shared_fingerprints,
        "sender long, owner int, bitmap binary",
    )
    return map_cogroups(
        fingerprints,
        answers,
        "sender",
        build_bitmap,
        "sender long, suspects array<long>",
    )


def _partition_fingerprints(
    fingerprints: np.ndarray, bits: int, owners: int
) -> dict[int, slice]:
    """Map each owner to its slice of the sorted, distinct fingerprints."""
    return dict(iter_runs(hash_to_bucket(fingerprints << (64 - bits), owners)))


def _encode_fingerprint_messages(rows: pa.Table, bits: int, owners: int) -> Columns:
    distinct = np.unique(rows["fingerprint"].to_numpy().view(np.uint64))
    owner_slices = _partition_fingerprints(distinct, bits, owners)
    payloads = [
        golomb.encode(distinct[owner_slice]) for owner_slice in owner_slices.values()
    ]
    return rows["sender"][: len(owner_slices)], list(owner_slices), payloads


def _find_shared_fingerprints(messages: pa.Table) -> Columns:
    """Return a bitmap of shared fingerprints for each sender that shares any with another."""
    decoded = [golomb.decode(payload) for payload in messages["coded"].to_pylist()]
    merged = np.sort(np.concatenate(decoded))
    bitmaps = {}
    for message_idx, fingerprints in enumerate(decoded):
        is_shared = (
            merged.searchsorted(fingerprints, "right")
            - merged.searchsorted(fingerprints)
            > 1
        )
        if is_shared.any():
            bitmaps[message_idx] = np.packbits(is_shared).tobytes()
    reply_keys = messages.select(["sender", "owner"]).take(
        np.fromiter(bitmaps, np.int64)
    )
    return *reply_keys.columns, list(bitmaps.values())


def _build_candidate_bitmap(
    rows: pa.Table, answers: pa.Table, bits: int, owners: int
) -> Columns:
    fingerprints = rows.sort_by("row")["fingerprint"].to_numpy().view(np.uint64)
    distinct, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    is_repeated = counts > 1
    owner_slices = _partition_fingerprints(distinct, bits, owners)
    for owner, bitmap in zip(
        answers["owner"].to_pylist(), answers["bitmap"].to_pylist()
    ):
        owner_flags = is_repeated[owner_slices[owner]]
        owner_flags |= np.unpackbits(
            np.frombuffer(bitmap, np.uint8), count=len(owner_flags)
        ).view(bool)
    row_flags = np.pad(is_repeated[inverse], (0, -len(inverse) % 64))
    return rows["sender"][:1], [np.packbits(row_flags, bitorder="little").view("<i8")]


def _group_candidate_texts(candidates: DataFrame, content: Column) -> DataFrame:
    """Group candidates by sender and text, collecting at most `SENDER_ROWS` row ids per group."""
    return candidates.groupBy("sender", content.alias("content")).agg(
        F.max(struct("doc_id", "row")).alias("best"), collect_list("row").alias("rows")
    )


def _verify(variants: DataFrame) -> DataFrame:
    """Compare the candidate texts as bytes and return the output columns for each `row`."""
    content_window = Window.partitionBy("content")
    groups = variants.select(
        "rows",
        F.max("best").over(content_window).alias("best"),
        F.sum(size("rows")).over(content_window).alias("group_size"),
    )
    return groups.withColumn("row", explode("rows")).selectExpr(
        "row", "best.doc_id AS keep_id", "group_size", "row = best.row AS kept"
    )
