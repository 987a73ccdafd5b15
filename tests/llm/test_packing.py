import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyway.llm import packing
from tallyway.llm.tokenising import tokenise_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import to_multiset, make_df

PIECES_SCHEMA = "doc_id long, start long, length long"


def test_differencing_matches_textbook_examples():
    def get_loads(num_windows):
        return sorted(
            load
            for load, _ in packing.partition_by_differencing(
                [8, 7, 6, 5, 4], num_windows
            )
        )

    assert (get_loads(2), get_loads(3), get_loads(6)) == (
        [14, 16],
        [8, 11, 11],
        [4, 5, 6, 7, 8],
    )
    assert [
        len(packing.pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)
    ] == [2, 3]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_each_piece_is_packed_once_within_window_capacity(lengths):
    windows = packing.pack_windows(lengths, 32)
    assert sorted(piece for window in windows for piece in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[piece] for piece in window) <= 32 for window in windows)


def test_long_pieces_are_packed_with_little_padding():
    rng = random.Random(0)
    lengths = [min(2048, 1 + int(rng.lognormvariate(6.4, 0.8))) for _ in range(2048)]
    assert sum(lengths) > 0.98 * 2048 * len(packing.pack_windows(lengths, 2048))
    assert len(packing.pack_windows([700] * 300, 2048)) == 150


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, name, by_word):
    rng = random.Random(0)
    path = f"{os.environ['TOKENIZER_DIR']}/{name}.json"
    texts = [
        generate_text(rng, rng.randrange(90)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    texts += ["It's <|endoftext|>'ll ΟΔΟΣ e \u0301J\u030c x\x1c1984!?"]
    pieces = tokenise_into_pieces(
        with_conflicting_columns(documents(spark, enumerate(texts))),
        path,
        256,
        1,
        by_word,
    )
    packed = packing.pack_pieces(pieces, 256, pieces_per_pool=700).cache()
    assembled = packing.assemble_sequences(packed, 256, pad_id=7)
    sequences = {row.sequence_id: row for row in assembled.collect()}

    restored = [[] for _ in texts]
    for piece in sorted(packed.collect()):
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert restored == [[*encoding.ids, 1] for encoding in encodings]

    for row in sequences.values():
        padding = 0 if row.length.bit_count() == 1 else 256 - row.length
        assert np.frombuffer(row.ids, "<u4")[row.length :].tolist() == [7] * padding
    total_tokens = sum(map(len, restored))
    assert (
        sum(row.length for row in sequences.values())
        == total_tokens
        > 0.97 * 256 * len(sequences)
    )
    packed.unpersist()


def test_packing_of_tied_and_duplicate_pieces_is_order_independent(spark):
    rows = [(None, 0, 4), (None, None, 4), (1, 0, 4), (1, 0, 4), (2, 0, 8)]

    def pack(input_rows):
        pieces = with_conflicting_columns(
            make_df(spark, input_rows, PIECES_SCHEMA), "Offset"
        )
        return to_multiset(
            packing.pack_pieces(pieces, 8),
            *packing.OUTPUT_COLUMNS,
            "doc_id",
            "start",
            "pool",
        )

    assert pack(rows) == pack(rows[::-1])
    assert Counter(row[1] for row in pack(rows)) == {0: 3, 4: 2}


def test_heavily_duplicated_piece_does_not_skew_pools(spark):
    rows = [(None, 0, 3)] * 1000 + [(doc_id, 0, 5) for doc_id in range(2000)]
    packed = packing.pack_pieces(
        make_df(spark, rows, PIECES_SCHEMA), 8, pieces_per_pool=100
    ).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(rows)
    assert max(Counter(row.sequence_id >> 32 for row in packed).values()) <= 200


@pytest.mark.parametrize("length", [None, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="1 to 8 ids long"):
        packing.pack_pieces(
            make_df(spark, [(1, 0, length)], PIECES_SCHEMA), 8
        ).collect()
