"""Turning documents into token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyway.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from tallyway.llm.frames import select_id_and_text
from tallyway.llm.tasks import Columns, map_chunks
from tallyway.llm.words import WordSpans

# A worker remembers the ids of this many words, in about 40 bytes each.
WORD_CACHE_SIZE = 2_000_000

_CHUNK_BYTES = 2 * 2**20
_ENCODE_BATCH_SIZE = 4096


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Each document's ids and then `end_id`, cut after every `capacity` ids and nowhere else.

    A piece has `doc_id`, `start`, `length`, its document's `doc_tokens`, and its `ids` as
    little-endian unsigned 32-bit integers. Only this process reads `tokenizer_file`. Set `by_word`
    if the tokenizer drops white space and never joins across it; every distinct word is then
    encoded only once per worker, which is several times faster.

    A null or empty text is one piece, of the end id. A null id is kept, repeated rows give
    repeated pieces, and other columns are not read.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(chunk: pa.RecordBatch) -> Columns:
        encoder = _get_encoder(shared.value)
        texts = chunk["text"].fill_null("")
        counts, ids = (
            encoder.by_word(texts) if by_word else encoder.whole(texts.to_pylist())
        )
        ids = np.insert(ids, lengths_to_offsets(counts)[1:], end_id).astype("<u4")
        counts += 1
        pieces = -(-counts // capacity)
        rows = lengths_to_row_indices(pieces)
        starts = concat_ranges(0, pieces) * capacity
        lengths = np.minimum(counts[rows] - starts, capacity)
        contents = [
            piece.tobytes()
            for piece in np.split(ids, lengths_to_offsets(lengths)[1:-1])
        ]
        return chunk["doc_id"].take(rows), starts, lengths, counts[rows], contents

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_chunks(select_id_and_text(docs), cut, schema, _CHUNK_BYTES)


class _CachingEncoder:
    """Encodes texts to their numbers of ids and the flat ids, remembering words by their hashes."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            some = texts[start : start + _ENCODE_BATCH_SIZE]
            batch = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            encoded += [encoding.ids for encoding in batch]
        counts = np.fromiter(map(len, encoded), np.int64)
        return counts, np.fromiter(chain.from_iterable(encoded), np.uint32)

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > WORD_CACHE_SIZE or len(self._ids) > 8 * WORD_CACHE_SIZE:
            self._forget()
        words = WordSpans.of(texts, lower=False)
        hashes, numbers = np.unique(words.hashes(), return_inverse=True)
        examples = np.empty(len(hashes), np.int64)
        examples[numbers] = np.arange(len(numbers))
        new = self._hashes.searchsorted(hashes) == self._hashes.searchsorted(
            hashes, "right"
        )
        self._learn(words, hashes[new], examples[new])

        entries = self._hashes.searchsorted(hashes)
        starts = self._starts[entries][numbers]
        counts = self._counts[entries][numbers]
        per_text = np.diff(
            lengths_to_offsets(counts)[lengths_to_offsets(words.per_text)]
        )
        return per_text, self._ids[concat_ranges(starts, counts)]

    def _learn(
        self, words: WordSpans, hashes: np.ndarray, examples: np.ndarray
    ) -> None:
        places = zip(words.starts[examples].tolist(), words.lengths[examples].tolist())
        spelled = [
            words.data[at : at + size].decode(errors="replace") for at, size in places
        ]
        counts, ids = self.whole(spelled)
        entries = self._hashes.searchsorted(hashes)
        self._hashes = np.insert(self._hashes, entries, hashes)
        self._starts = np.insert(
            self._starts, entries, len(self._ids) + lengths_to_offsets(counts)[:-1]
        )
        self._counts = np.insert(self._counts, entries, counts)
        self._ids = np.append(self._ids, ids)

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self._starts = self._counts = np.empty(0, np.int32)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    # A task owns one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _CachingEncoder(definition)
