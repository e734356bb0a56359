"""Patched frame-of-reference (PFOR) codec for unsigned 32-bit integers (Zukowski et al., 2006).

Each block holds 128 values; the last is padded with its final value. The layout is little-endian:

    4 bytes          block minimum, subtracted from each value to give its residual
    1 byte           width: the number of low bits packed per residual
    1 byte           number of exceptions (residuals that exceed the width)
    1 byte           size in bytes of each exception's high bits
    16 * width       bit-packed low bits of the 128 residuals
    per exception    its position in the block (1 byte), then its high bits
"""

from math import ceil

import numpy as np

from carestrata.llm.texts import lengths_to_offsets, ranges

BLOCK_SIZE = 128
_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high", "u1")]
)


def _packed_size(width):
    return BLOCK_SIZE // 8 * np.asarray(width, np.int64)


def _range_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _locate_exceptions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    block_ids = np.repeat(np.arange(len(headers)), headers["exceptions"])
    entry_indices = ranges(np.zeros(len(headers), np.int64), headers["exceptions"])
    list_offsets = starts + _HEADER_DTYPE.itemsize + _packed_size(headers["width"])
    return block_ids, list_offsets[block_ids] + entry_indices * (
        1 + headers["high"][block_ids]
    )


def encode(values: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Return the encoded blocks and their byte offsets.

    Each block's bit width is chosen to fit ``percentile`` % of its residuals.
    """
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    residuals = blocks - headers["minimum"][:, None]
    bit_lengths = np.frexp(residuals)[1].astype(np.uint8)
    sorted_lengths = np.sort(bit_lengths, axis=1, kind="stable")
    headers["width"] = widths = sorted_lengths[
        :, max(ceil(BLOCK_SIZE * percentile / 100) - 1, 0)
    ]
    is_exception = bit_lengths > widths[:, None]
    headers["exceptions"] = n_exceptions = is_exception.sum(axis=1)
    headers["high"] = (sorted_lengths[:, -1] - widths + 7) // 8

    exception_bytes = n_exceptions * (1 + headers["high"])
    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + _packed_size(widths) + exception_bytes
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    data[_range_indices(starts, _HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width in np.unique(widths[widths > 0]):
        mask = widths == width
        bits = np.unpackbits(residuals[mask].view(np.uint8), bitorder="little")
        packed = np.packbits(bits.reshape(-1, 32)[:, :width].ravel(), bitorder="little")
        data[
            _range_indices(
                starts[mask] + _HEADER_DTYPE.itemsize, _packed_size(width)
            ).ravel()
        ] = packed

    block_ids, entry_offsets = _locate_exceptions(headers, starts)
    data[entry_offsets] = np.flatnonzero(is_exception) % BLOCK_SIZE
    high_bits = residuals[is_exception] >> widths[block_ids]
    for byte in range(4):
        has_byte = headers["high"][block_ids] > byte
        data[entry_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return data.tobytes(), starts


def decode(encoded: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode only the blocks at the byte offsets in ``starts``."""
    data = np.frombuffer(encoded, np.uint8)
    headers = (
        data[_range_indices(starts, _HEADER_DTYPE.itemsize)].view(_HEADER_DTYPE).ravel()
    )
    widths = headers["width"]
    residuals = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]):
        mask = widths == width
        packed = data[
            _range_indices(starts[mask] + _HEADER_DTYPE.itemsize, _packed_size(width))
        ]
        bits = np.zeros((len(packed) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        residuals[mask] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    block_ids, entry_offsets = _locate_exceptions(headers, starts)
    high_bits = np.zeros(len(entry_offsets), np.uint32)
    for byte in range(4):
        has_byte = headers["high"][block_ids] > byte
        high_bits[has_byte] |= (
            data[entry_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    residuals[block_ids, data[entry_offsets]] |= high_bits << widths[block_ids]
    return (residuals + headers["minimum"][:, None]).ravel()
