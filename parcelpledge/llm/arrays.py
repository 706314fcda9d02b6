"""Array helpers for tasks. Rows of unequal length are a flat array plus the rows' ``bounds``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row; none may be empty."""
    return np.add.reduceat(values, bounds[:-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct non-negative key, with the ascending positions that hold it."""
    keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    order = np.argsort(keys, kind="stable")
    bounds = run_offsets(keys[order]).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield int(keys[order[start]]), order[start:end]


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct 64-bit hash, and for every hash which of those it equals.

    All hashes claim a slot at once. Those that lose theirs to another value try again, scrambled.
    """
    chosen = np.empty(len(hashes), np.intp)
    places, waiting = np.arange(len(hashes)), hashes
    while len(waiting):
        bits = len(waiting).bit_length() + 1
        waiting = (waiting ^ (waiting >> 32)) * _HASH_MULTIPLIER
        slots = (waiting >> (64 - bits)).view(np.intp)
        claims = np.empty(2**bits, np.int32)
        claims[slots] = np.arange(len(waiting), dtype=np.int32)
        winners = claims.take(slots).astype(np.intp)
        chosen[places] = places.take(winners)
        lost = np.flatnonzero(waiting.take(winners) != waiting)
        places = places.take(lost)
        waiting = waiting.take(lost)
    is_chosen = chosen == np.arange(len(hashes))
    return np.flatnonzero(is_chosen), (np.cumsum(is_chosen) - 1).take(chosen)


def find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``wanted`` values a sorted array holds, and where it holds those."""
    places = np.searchsorted(ordered, wanted)
    found = places < len(ordered)
    found[found] = ordered[places[found]] == wanted[found]
    return found, places[found]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose sizes add up to ``limit`` at most, or of one row."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of an Arrow array of strings or binaries without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """An Arrow array with a list for each row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def structured_array(dtype: np.dtype, **fields) -> np.ndarray:
    """A structured array from its fields. The first gives the length; others may be scalars."""
    result = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result
