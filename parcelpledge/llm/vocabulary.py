"""Load byte-level tokenizer vocabularies and cache the encoding of each distinct word."""

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelpledge.llm import arrays
from parcelpledge.llm.words import hash_spans

# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The word cache's memory budget per worker, and the average space for a word and its token ids.
CACHE_BYTES = 64 * 1024**2
_BYTES_PER_WORD = 32
_SLOTS_PER_WORD = 4

# Maximum length of a cached word in bytes. Longer words are unlikely to recur.
_LONGEST_WORD = 256

# Punctuation that is split off the end of a word.
PUNCTUATION = '!"#$%&()*,.:;?'
_IS_PUNCTUATION = bytes(chr(byte) in PUNCTUATION for byte in range(256))
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path``, falling back to the default file in ``TOKENIZER_DIR``.

    The file is read on the driver, and its contents are broadcast to the executors.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file as a token-to-rank mapping. The ranks are also the token ids."""
    with open(resolve_vocabulary_path(path, DEFAULT_RANKS), "rb") as ranks_file:
        entries = [line.split() for line in ranks_file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class WordCache:
    """Caches per-word encodings for a tokenizer that pre-tokenizes with ``SPLIT_PATTERN``.

    No match of that pattern crosses from a visible character into whitespace, or from a letter into
    punctuation, so a text can be split there without changing its tokens. Most of the resulting
    words are cache hits. When full, the cache evicts its newer half, since the older half holds
    the frequent words.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._known: _WordHashTable | None = None

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        data, text_offsets = arrays.flat_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = arrays.binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = arrays.flat_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return arrays.list_array(
            ids.view(np.int32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as packed binary, encoding and caching any misses."""
        self._known = self._known or _WordHashTable()
        slots, is_hit, cached_ids = self._known.find(words)
        if is_hit.all():
            return cached_ids
        misses = words.filter(~is_hit)
        encoded = self._encode_words(_as_list(misses.cast(pa.string())))
        byte_offsets = 4 * encoded.offsets.to_numpy().astype(np.int64)
        packed = arrays.binary_array(encoded.values.to_numpy(), byte_offsets)
        self._known.add(slots[~is_hit], misses, packed)
        return pc.replace_with_mask(cached_ids, pa.array(~is_hit), packed)


class _WordHashTable:
    """A direct-mapped hash table storing each word followed by its packed ids in fixed-size arrays.

    A word hashes to one slot, which points to the entry most recently inserted there. Words are
    compared in full, so a collision only causes re-encoding. Entry 0 is the empty word.
    """

    def __init__(self):
        capacity = max(2, CACHE_BYTES // (_BYTES_PER_WORD + 4 * _SLOTS_PER_WORD + 8))
        self._slots = np.zeros(_SLOTS_PER_WORD * capacity, np.int32)
        self._bounds = np.zeros(2 * capacity + 1, np.int32)
        self._data = np.zeros(_BYTES_PER_WORD * capacity, np.uint8)
        self._count = 1

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each word's slot, whether it is a cache hit, and the ids stored for that slot."""
        data, offsets = arrays.flat_bytes(words)
        slots = (
            hash_spans(data, offsets[:-1], np.diff(offsets)) % len(self._slots)
        ).astype(np.intp)
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        stored = pa.Array.from_buffers(pa.binary(), 2 * self._count, buffers)
        indices = 2 * self._slots.take(slots)
        is_hit = pc.equal(stored.take(indices), words).to_numpy(zero_copy_only=False)
        return slots, is_hit, stored.take(indices + 1)

    def add(self, slots: np.ndarray, words: pa.Array, packed: pa.Array) -> None:
        """Insert as many words as fit, skipping those longer than ``_LONGEST_WORD`` bytes."""
        cacheable = np.flatnonzero(pc.binary_length(words).to_numpy() <= _LONGEST_WORD)
        interleaved = np.column_stack([cacheable, cacheable + len(words)]).ravel()
        data, offsets = arrays.flat_bytes(
            pa.concat_arrays([words, packed]).take(interleaved)
        )
        if self._room(offsets) < len(cacheable):
            self._count = max(1, self._count // 2)
            self._slots[self._slots >= self._count] = 0
        n_added = self._room(offsets)
        tail = 2 * self._count
        start = self._bounds[tail]
        size = offsets[2 * n_added]
        self._data[start : start + size] = data[:size]
        self._bounds[tail : tail + 2 * n_added + 1] = start + offsets[: 2 * n_added + 1]
        self._slots[slots[cacheable[:n_added]]] = self._count + np.arange(n_added)
        self._count += n_added

    def _room(self, offsets: np.ndarray) -> int:
        """Return how many leading entries with these offsets fit in the remaining capacity."""
        free_bytes = len(self._data) - self._bounds[2 * self._count]
        n_fitting = int(np.searchsorted(offsets[2::2], free_bytes, "right"))
        return min(n_fitting, len(self._bounds) // 2 - self._count)


def _as_list(values: pa.Array) -> list[str]:
    """Convert to a list via NumPy, which is several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and guaranteed pre-token boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == 0x20) | (data[2:] == 0x0A)) & (data[1:-1] > 0x20)

    # Non-ASCII whitespace has one of these as its second-to-last UTF-8 byte.
    for byte in (0xC2, 0x80, 0x81, 0x9A):
        is_boundary[2:-1] &= data[:-2] != byte

    text = data.tobytes()
    is_alphanumeric = np.frombuffer(text.translate(_IS_ALPHANUMERIC), bool)
    is_punctuation = np.frombuffer(text.translate(_IS_PUNCTUATION), bool)
    is_line_start = is_boundary[:-2] & (data[:-1] == 0x0A) & is_alphanumeric[1:]
    is_boundary[1:-1] |= is_line_start | (is_alphanumeric[:-1] & is_punctuation[1:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
