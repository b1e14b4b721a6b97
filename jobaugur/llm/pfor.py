"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression", 2006. Each block stores 128 values, little-endian:

=======================  ==========================================================================
header, 7 bytes          block minimum (4 bytes), bit width, number of exceptions, bytes per patch
16 x width bytes         low ``width`` bits of each value minus the minimum, packed LSB first
one entry per exception  position in the block (1 byte), followed by the remaining high bits
=======================  ==========================================================================
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from jobaugur.llm.batches import lengths_to_offsets, concatenated_ranges

BLOCK_VALUES = 128

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("patch_bytes", "u1")]
)
_WORD_BITS = 32
_BYTES_PER_WIDTH = BLOCK_VALUES // 8


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as PFOR blocks and return the encoded bytes and the size of each block.

    Each block uses the smallest bit width that fits ``percentile`` percent of its values. The last block is padded by
    repeating the last value.
    """
    padded = np.append(values, np.repeat(values[-1:], -len(values) % BLOCK_VALUES))
    blocks = padded.astype(np.uint32).reshape(-1, BLOCK_VALUES)
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]
    sorted_blocks = np.sort(blocks, axis=1)
    widths = _bit_length(
        sorted_blocks[:, max(0, math.ceil(BLOCK_VALUES * percentile / 100) - 1)]
    )
    bit_masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    block_indices, positions = np.divmod(
        np.flatnonzero(blocks > bit_masks), BLOCK_VALUES
    )
    patches = blocks[block_indices, positions] >> widths[block_indices]
    blocks &= bit_masks

    n_exceptions = np.bincount(block_indices, minlength=len(blocks))
    patch_bytes = (_bit_length(sorted_blocks[:, -1]) - widths + 7) // 8
    headers = np.rec.fromarrays(
        [minima, widths, n_exceptions, patch_bytes], dtype=_HEADER
    )
    sizes = (
        _HEADER.itemsize + _BYTES_PER_WIDTH * widths + n_exceptions * (1 + patch_bytes)
    )
    block_offsets = lengths_to_offsets(sizes)[:-1]

    data = np.empty(sizes.sum(), np.uint8)
    data[block_offsets[:, None] + np.arange(_HEADER.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER.itemsize)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        windows = sliding_window_view(data, _BYTES_PER_WIDTH * width, writeable=True)
        windows[block_offsets[has_width] + _HEADER.itemsize] = _pack(
            blocks[has_width], width
        )
    _, exception_offsets = _exception_entries(headers, block_offsets)
    data[exception_offsets] = positions
    for byte in range(patch_bytes.max(initial=0)):
        has_byte = patch_bytes[block_indices] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            patches[has_byte] >> (8 * byte) & 0xFF
        )
    return data, sizes


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at ``block_offsets`` in ``data`` into a flat array of values."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER.itemsize)].ravel().view(_HEADER)
    )
    widths = headers["width"]
    blocks = np.zeros((len(block_offsets), BLOCK_VALUES), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        windows = sliding_window_view(data, _BYTES_PER_WIDTH * width)
        blocks[has_width] = _unpack(
            windows[block_offsets[has_width] + _HEADER.itemsize], width
        )

    block_indices, exception_offsets = _exception_entries(headers, block_offsets)
    patches = np.zeros(len(exception_offsets), np.uint32)
    for byte in range(headers["patch_bytes"].max(initial=0)):
        has_byte = headers["patch_bytes"][block_indices] > byte
        patches[has_byte] |= data[exception_offsets[has_byte] + 1 + byte].astype(
            np.uint32
        ) << (8 * byte)
    blocks[block_indices, data[exception_offsets]] |= patches << widths[block_indices]
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _exception_entries(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of every exception."""
    counts = headers["n_exceptions"].astype(np.int64)
    block_indices = np.repeat(np.arange(len(block_offsets)), counts)
    base_offsets = (
        block_offsets
        + _HEADER.itemsize
        + _BYTES_PER_WIDTH * headers["width"].astype(np.int64)
    )
    ordinals = concatenated_ranges(np.zeros_like(counts), counts)
    return block_indices, base_offsets[block_indices] + ordinals * (
        1 + headers["patch_bytes"][block_indices]
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack ``blocks``, vectorized over groups of 32 values since each group fills exactly ``width`` words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, _WORD_BITS)
        words[word] |= values << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= values >> (_WORD_BITS - shift)
    return np.ascontiguousarray(words.T).reshape(len(blocks), -1).view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, _WORD_BITS)
        np.right_shift(words[word], shift, out=values)
        if shift + width > _WORD_BITS:
            values |= words[word + 1] << (_WORD_BITS - shift)
    lanes &= (1 << width) - 1
    return lanes.T.reshape(-1, BLOCK_VALUES)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
