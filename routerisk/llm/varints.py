"""Vectorized varint encoding and decoding of integer sequences.

Each byte stores seven bits of a value, least significant group first. The high bit is set if another byte follows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from routerisk.llm.words import (
    to_binary_array,
    counts_to_offsets,
    concat_bytes,
    concat_ranges,
    sum_segments,
)

_CONTINUATION_BIT = np.uint8(0x80)
_WIDTH_THRESHOLDS = 1 << 7 * np.arange(1, 9)


def encode(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each segment of the non-negative 64-bit `values` as one binary value."""
    widths = np.searchsorted(_WIDTH_THRESHOLDS, values, "right") + 1
    byte_offsets = counts_to_offsets(widths)
    data = (np.repeat(values, widths) >> _bit_shifts(widths)).astype(
        np.uint8
    ) | _CONTINUATION_BIT
    data[byte_offsets[1:] - 1] &= ~_CONTINUATION_BIT
    return to_binary_array(data, byte_offsets[offsets])


def decode(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat integer array and per-row offsets."""
    data = concat_bytes(encoded)
    byte_offsets = np.append(0, np.flatnonzero(data < _CONTINUATION_BIT) + 1)
    values = sum_segments(
        (data & ~_CONTINUATION_BIT).astype(np.int64)
        << _bit_shifts(np.diff(byte_offsets)),
        byte_offsets,
    )
    return values, np.searchsorted(
        byte_offsets, counts_to_offsets(pc.binary_length(encoded).to_numpy())
    )


def _bit_shifts(widths: np.ndarray) -> np.ndarray:
    return 7 * concat_ranges(np.zeros_like(widths), widths)
