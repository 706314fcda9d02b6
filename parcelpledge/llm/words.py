"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from parcelpledge.llm.arrays import (
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
    row_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_rows(columns: Iterable[np.ndarray], n_rows: int) -> np.ndarray:
    """Return one hash per row of the given non-negative integer columns."""
    hashes = np.full(n_rows, GOLDEN_GAMMA)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def hash_whitespace_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, splitting on ASCII whitespace.

    Only A-Z are lowercased.
    """
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    return _hash_words(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case, whitespace and punctuation."""
    data, offsets = flat_bytes(pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"))
    in_word = _IS_WORD_BYTE[data]

    # Non-ASCII spaces and punctuation are in U+0080-00BF, U+2000-203F and U+3000-303F.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data | 1) == 0xE3)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    in_word[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return _hash_words(data, offsets, in_word)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and per-text offsets of all shingles of ``width`` normalized words, in order.

    A shorter text produces a single shingle of all its words. A text without words produces a
    single shingle hashed from its raw bytes.
    """
    word_hashes, word_offsets = hash_normalized_words(texts)
    word_counts = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    for row in np.flatnonzero(word_counts == 0):
        padded[padded_offsets[row]] = xxhash.xxh3_64_intdigest(texts[row].as_buffer())

    hashes = padded[:-width]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset - width]
    shingle_counts = np.diff(padded_offsets) - width + 1
    return mix64(
        hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def hash_short_shingles(
    word_hashes: np.ndarray, n_words: int, width: int
) -> np.ndarray:
    """Hash each window of ``n_words`` words as the single zero-padded shingle of a short text."""
    hashes = np.zeros(max(0, len(word_hashes) - n_words + 1), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_GAMMA
        if offset < n_words:
            hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def _hash_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one hash per byte span. Spans must be non-empty."""
    # Hash the first 8-byte block of each span, then add the extra blocks of the few longer spans.
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = blocks[offsets] & _PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(masked + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra_blocks)
    block_hashes = hash_blocks(
        starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
    )
    hashes[long_spans] += row_sums(block_hashes, lengths_to_offsets(n_extra_blocks))
    return hashes
