"""Golomb coding of sorted integers, with a power of two as the divisor (Rice coding).

The layout is the count, the remainder bit width, the remainders of all deltas, and then their quotients in unary.
Storing remainders and quotients separately lets NumPy vectorize both encoding and decoding.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of ascending non-negative integers in about log2(mean delta) + 1.5 bits each."""
    deltas = np.diff(values, prepend=0)
    bit_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        _HEADER.pack(len(values), bit_width)
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original integers."""
    count, bit_width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | remainders)
