"""Vectorized masked CRC-32C of byte strings, as required by the TFRecord format.

The standard library has no CRC-32C. CRCs are linear, so the strings are split into short lanes that
NumPy processes together, and each lane's remainder is then advanced to the end of its string.
"""

from collections.abc import Sequence

import numpy as np

from parcelpledge.llm import arrays

# The reflected Castagnoli polynomial, and the constant that TFRecord adds when masking.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_LANE_BYTES = 64


def crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each byte string."""
    prefix = _initial_crc_prefix()
    lane_counts = np.array(
        [(len(data) + 3) // _LANE_BYTES + 1 for data in strings], np.int64
    )
    padded = b"".join(
        part
        for data in strings
        for part in (bytes(-(len(data) + 4) % _LANE_BYTES), prefix, data)
    )
    lanes = np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4)

    table = _four_byte_table()
    remainders = np.zeros(len(lanes), "<u4")
    for words in np.ascontiguousarray(lanes.T):
        remainders = _advance(table, remainders ^ words)

    # Composing the table with itself doubles the number of bytes it advances by.
    offsets = arrays.lengths_to_offsets(lane_counts)
    trailing_words = (
        np.repeat(offsets[1:], lane_counts) - np.arange(len(lanes)) - 1
    ) * lanes.shape[1]
    for bit in range(int(trailing_words.max(initial=0)).bit_length()):
        active_lanes = np.flatnonzero(trailing_words >> bit & 1)
        remainders[active_lanes] = _advance(table, remainders[active_lanes])
        table = _advance(table, table.ravel()).reshape(table.shape)
    return ~np.bitwise_xor.reduceat(remainders, offsets[:-1])


def masked_crc32c(strings: Sequence[bytes]) -> np.ndarray:
    """Compute CRCs masked by a rotation and an offset, so data with embedded CRCs can be checked."""
    crcs = crc32c(strings)
    return ((crcs >> 15) | (crcs << 17)) + np.uint32(_MASK_DELTA)


def _initial_crc_prefix() -> bytes:
    """Return the four bytes that turn a zero remainder into the initial CRC state of all ones."""
    state = 0xFFFFFFFF
    for _ in range(32):
        state = (state ^ _POLYNOMIAL) << 1 | 1 if state >> 31 else state << 1
    return state.to_bytes(4, "little")


def _four_byte_table() -> np.ndarray:
    """Build the slicing-by-4 lookup table, which advances a remainder by four zero bytes."""
    table = np.arange(256, dtype="<u4") << np.arange(0, 32, 8, dtype="<u4")[:, None]
    for _ in range(32):
        table = (table >> 1) ^ ((table & 1) * np.uint32(_POLYNOMIAL))
    return table


def _advance(table: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    b0, b1, b2, b3 = remainders.view(np.uint8).reshape(-1, 4).T
    return table[0].take(b0) ^ table[1].take(b1) ^ table[2].take(b2) ^ table[3].take(b3)
