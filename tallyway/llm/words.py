"""Vectorised word tokenisation and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyway.llm.arrays import (
    GOLDEN_RATIO_64,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

# Regex equivalent of splitting on WHITESPACE, for use in column expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class WordSpans:
    """Byte offsets and lengths of the words in `data`, with the word count of each text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
    ) -> WordSpans:
        """Split texts on ASCII separators, optionally lower-casing A-Z. Nulls yield no words."""
        encoded = pc.fill_null(texts, "").cast(pa.large_binary())
        translation = bytes.maketrans(separators, b" " * len(separators))
        data = b" ".join([b"", *encoded.to_pylist(), b" " * 8])
        data = data.translate(translation.lower() if lower else translation)
        is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        text_starts = lengths_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(starts.searchsorted(text_starts)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix_hash(self._packed(self.starts, self.lengths))
        hashes += self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_word_ids = np.flatnonzero(self.lengths > 8)
        num_extra_chunks = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, num_extra_chunks)
        offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = self._packed(
            self.starts[word_ids] + offsets, self.lengths[word_ids] - offsets
        )
        np.add.at(
            hashes, word_ids, mix_hash(mix_hash(chunks) + offsets.view(np.uint64))
        )
        return hashes

    def beginnings(self, size: int) -> np.ndarray:
        """Hash the `size`-byte prefix of each word. `size` must be at most 8."""
        return mix_hash(self._packed(self.starts, np.minimum(self.lengths, size)))

    def endings(self, size: int) -> np.ndarray:
        """Hash the `size`-byte suffix of each word. `size` must be at most 8."""
        suffix_lengths = np.minimum(self.lengths, size)
        return mix_hash(
            self._packed(self.starts + self.lengths - suffix_lengths, suffix_lengths)
        )

    def _packed(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a single integer."""
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
