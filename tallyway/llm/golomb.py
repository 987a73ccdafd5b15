"""Golomb-Rice coding of sorted sets of integers.

Each gap between consecutive values is split into a unary quotient and a fixed-width remainder.
A set of n random numbers below u takes about log2(u / n) + 1.5 bits per number. All remainders are
stored before all quotients, so that encoding and decoding can be vectorised.
"""

import struct

import numpy as np

# Header fields: number of values, remainder width in bits, first value.
_HEADER = struct.Struct("<IBQ")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, strictly increasing array of unsigned 64-bit integers."""
    gaps = np.diff(values) - 1
    width = max(int(gaps.mean()).bit_length() - 1, 0) if len(gaps) else 0
    remainder_bits = (gaps[:, None] >> np.arange(width, dtype=np.uint64) & 1).astype(
        bool
    )
    unary_ends = np.cumsum((gaps >> width).astype(np.int64) + 1)
    quotient_bits = np.zeros(unary_ends.max(initial=0), bool)
    quotient_bits[unary_ends - 1] = True
    packed_bits = np.packbits(np.append(remainder_bits, quotient_bits))
    return _HEADER.pack(len(values), width, values[0]) + packed_bits.tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into the original values."""
    count, width, first_value = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainder_bits, quotient_bits = np.split(bits, [(count - 1) * width])
    remainders = remainder_bits.reshape(count - 1, width) @ (
        1 << np.arange(width, dtype=np.uint64)
    )
    quotients = (np.diff(np.flatnonzero(quotient_bits), prepend=-1) - 1).astype(
        np.uint64
    )
    return np.cumsum(
        np.append(np.uint64(first_value), (quotients << width) + remainders + 1)
    )
