"""NumPy helpers for 64-bit hashes and ragged arrays stored as flat values with offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to uniformly distributed unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map each hash to one of `num_buckets` equal-width buckets, preserving sort order."""
    return (((hashes >> 32) * np.asarray(num_buckets, np.uint64)) >> 32).astype(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield the value and slice of each run of equal integers."""
    bounds = [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
    return (
        (int(values[start]), slice(start, end))
        for start, end in zip(bounds, bounds[1:])
    )


class HashIndex:
    """An index for vectorised lookups among distinct, uniformly distributed 64-bit keys.

    A directory indexed by the leading bits points at or just before each key, which is several
    times faster than a binary search.
    """

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._positions = np.append(order, -1).astype(np.int32)
        prefix_bits = len(keys).bit_length() + 2
        self._shift = 64 - prefix_bits
        bucket_starts = np.arange(2**prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._keys, bucket_starts).astype(np.int32)

    def __len__(self) -> int:
        return len(self._keys) - 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the original `keys` array, or -1 if not found."""
        probes = self._directory[(hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys[probes] < hashes)
        while len(pending):
            probes[pending] += 1
            pending = pending[self._keys[probes[pending]] < hashes[pending]]
        return np.where(self._keys[probes] == hashes, self._positions[probes], -1)
