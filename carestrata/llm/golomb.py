"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

The format is the count (4 bytes) and the divisor's exponent (1 byte), followed by the remainders of
all deltas in binary, then their quotients in unary. Storing them apart allows vectorised decoding.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative integers.

    Random values take about log2(mean delta) + 1.5 bits each.
    """
    deltas = np.diff(sorted_values, prepend=0)
    exponent = max((int(sorted_values[-1]) // len(deltas)).bit_length() - 1, 0)
    bits = np.unpackbits(
        deltas.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    stop_positions = np.cumsum((deltas >> exponent) + 1) - 1
    unary = np.zeros(stop_positions[-1] + 1, np.uint8)
    unary[stop_positions] = 1
    bitstream = np.concatenate([bits[:, :exponent].ravel(), unary])
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), exponent)
        + np.packbits(bitstream).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    count, exponent = struct.unpack_from(_HEADER_FORMAT, encoded)
    bitstream = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    bits = np.zeros((count, 64), np.uint8)
    bits[:, :exponent] = bitstream[: count * exponent].reshape(count, exponent)
    quotients = np.diff(np.flatnonzero(bitstream[count * exponent :]), prepend=-1) - 1
    return np.cumsum(
        quotients << exponent | np.packbits(bits, bitorder="little").view("<i8")
    )
