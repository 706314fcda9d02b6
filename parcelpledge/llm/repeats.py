"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

The LPF of a position is the length of the longest substring that starts there and also earlier. In
sorted suffix order, that earlier start is the previous or the next suffix with a smaller position
(Crochemore and Ilie, 2008). Wherever the LPF reaches ``length``, that many bytes are a duplicate.

Sorting all suffixes in one task is infeasible and unnecessary. A *window*, the first ``length`` bytes
of a suffix, is keyed by its minimizer: the smallest hash among its byte n-grams. Equal windows have
equal keys, so each key gets an independent suffix array. Adjacent windows usually share a key and
are shuffled together as one *segment*.

1. Count the keys over the corpus. A segment with a unique key has no duplicates and is not shuffled.
2. Shuffle the remaining segments by key, sort their suffixes and compute the LPF array.
3. Send the repeated byte ranges back to their documents and remove them.

Skew from hot keys is handled in two ways. Each block sends only the first of its identical segments,
and the windows of a very frequent minimizer are keyed individually by a hash of all their bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpledge.llm import arrays
from parcelpledge.llm.exchange import (
    MESSAGE_SCHEMA,
    Blocks,
    Route,
    get_destination,
    apply_by_destination,
    corpus_counts,
    unpack_messages,
)
from parcelpledge.llm.execution import struct_array
from parcelpledge.llm.words import GOLDEN_GAMMA, mix64

# Occurrence count at which a minimizer's windows are spread across buckets. Does not affect results.
HOT_MINIMIZER = 4_096

# Number of windows or segments processed per chunk.
_STEP = 2**15

_RESULT_SCHEMA = (
    "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)

# A byte range in a block's text, made up of ``windows`` consecutive windows starting at ``offset``.
_REPEAT_RUN_DTYPE = np.dtype([("offset", "<i8"), ("windows", "<i4"), ("block", "<i4")])
_SEGMENT_DTYPE = np.dtype([("key", "<u8"), ("offset", "<i8"), ("windows", "<i4")])


def remove_repeats(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller integer id, or at a smaller offset in the same
    document, where the two may overlap. Matches use the original input and never span documents.

    Returns each row's id, ``n_bytes``, the maximal removed ``spans`` as end-exclusive byte offsets,
    and the ``kept`` bytes, which are binary because a removal may split a character. Other columns
    are dropped. Null text is treated as empty, and null ids sort last. Rows that share an id are
    ordered by a hash of their text, so one copy of a duplicated row counts as the first occurrence.
    """
    if length < 1:
        raise ValueError("A repeated string has at least one byte.")
    blocks = Blocks.deal(
        docs, id_col, F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    )
    counts = blocks.count_keys(
        lambda block: _find_segments(block["text"], length)["key"]
    )
    route = blocks.route
    messages = blocks.deliver(
        counts,
        partial(_send_repeated_segments, length, route, blocks.n_buckets),
        MESSAGE_SCHEMA,
    )
    messages = route.forward(messages, _segment_message_dtype(length))
    repeat_runs = route.forward(
        apply_by_destination(messages, partial(_find_repeats, length, route)),
        _REPEAT_RUN_DTYPE,
    )
    return blocks.deliver(
        repeat_runs, partial(_remove_repeated_spans, length), _RESULT_SCHEMA
    ).withColumnRenamed("id", id_col)


def longest_previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each byte matrix row with any earlier row."""
    n_suffixes, width = suffixes.shape
    suffix_array = np.argsort(suffixes.view(f"V{width}").ravel())
    sorted_suffixes = suffixes[suffix_array]
    mismatches = np.ones((n_suffixes + 1, width + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:-1, :-1])
    lcp = mismatches.argmax(axis=1)

    previous_lcp = _lcp_with_previous_smaller(suffix_array, lcp[:-1])
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], lcp[:0:-1])[::-1]
    lpf = np.empty(n_suffixes, np.int64)
    lpf[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return lpf


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix that has a smaller position.

    ``lcp`` holds the LCP lengths of adjacent suffixes. Pointer jumping skips over larger positions
    while tracking the minimum LCP along the path.
    """
    previous = np.arange(-1, len(positions) - 1)
    lcp = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (lcp[active] > 0) & (positions[previous[active]] > positions[active])
        ]
        skipped = previous[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        previous[active] = previous[skipped]
    return lcp


def _minimizer_length(length: int) -> int:
    """Return the minimizer length: the largest power of two up to a third of the window, at least 1."""
    return 1 << (max(1, length // 3).bit_length() - 1)


def _segment_message_dtype(length: int) -> np.dtype:
    """Return the dtype of a segment with its corpus position and text (zeroed if ``copy`` is set)."""
    position_fields = [("id", "<i8"), ("digest", "<i8"), ("block", "<i4")]
    text_fields = [
        ("copy", "?"),
        ("text", "u1", (2 * length - _minimizer_length(length),)),
    ]
    return np.dtype(_SEGMENT_DTYPE.descr + position_fields + text_fields)


def _minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes and each window's minimizer position, taking the leftmost on ties."""
    hashes, width = data.astype(np.uint64), 1
    while width < _minimizer_length(length):
        hashes = (
            hashes[:-width] * np.uint64(pow(int(GOLDEN_GAMMA), width, 2**64))
            + hashes[width:]
        )
        width *= 2

    position_mask = np.uint64(2**32 - 1)
    rolling_min = (hashes * GOLDEN_GAMMA) & ~position_mask | np.arange(
        len(hashes), dtype=np.uint64
    )
    ngrams_per_window = length - _minimizer_length(length) + 1
    width = 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width += step
    return hashes, rolling_min.astype(np.int32)


def _find_segments(texts: pa.Array, length: int) -> np.ndarray:
    """Find runs of consecutive windows that lie within one text and share a minimizer."""
    data, doc_offsets = arrays.flat_bytes(texts)
    crosses_boundary = np.zeros(len(data), bool)
    tail_lengths = np.minimum(np.diff(doc_offsets), length - 1)
    crosses_boundary[
        arrays.concat_ranges(doc_offsets[1:] - tail_lengths, tail_lengths)
    ] = True

    segment_chunks = [np.empty(0, _SEGMENT_DTYPE)]
    for start in range(0, len(data) - length + 1, _STEP):
        hashes, positions = _minimizers(
            data[start : start + _STEP + length - 1], length
        )
        positions[crosses_boundary[start : start + len(positions)]] = -1
        run_offsets = arrays.run_offsets(positions)
        positions = positions[run_offsets[:-1]]
        fields = dict(
            key=mix64(hashes[positions]),
            offset=start + run_offsets[:-1],
            windows=np.diff(run_offsets),
        )
        segment_chunks.append(
            arrays.structured_array(_SEGMENT_DTYPE, **fields)[positions >= 0]
        )
    return np.concatenate(segment_chunks)


def _send_repeated_segments(
    length: int, route: Route, n_buckets: int, block: pa.RecordBatch, counts: pa.Table
) -> pa.Table:
    """Send each segment with a non-unique key, along with its bytes, to that key's bucket."""
    segments = _find_segments(block["text"], length)
    key_counts = corpus_counts(segments["key"], counts)
    segments, is_hot = (
        segments[key_counts > 1],
        key_counts[key_counts > 1] >= HOT_MINIMIZER,
    )
    n_splits = np.where(is_hot, segments["windows"], 1)

    dtype = _segment_message_dtype(length)
    width = dtype["text"].itemsize
    data, doc_offsets = arrays.flat_bytes(block["text"])
    text_view = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    ids = block["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    block_id = block["block"][0].as_py()

    messages = [counts.slice(0, 0)]
    for chunk in arrays.chunk_slices(n_splits, 4 * _STEP):
        offsets = arrays.concat_ranges(segments["offset"][chunk], n_splits[chunk])
        expanded, is_split = (
            np.repeat(values[chunk], n_splits[chunk]) for values in (segments, is_hot)
        )
        rows = np.searchsorted(doc_offsets, offsets, "right") - 1
        windows = np.where(is_split, 1, expanded["windows"])
        text = text_view[offsets] * (np.arange(width) < windows[:, None] + length - 1)
        expanded["key"][is_split] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text[is_split]), np.uint64
        )

        is_duplicate = _is_duplicate_row(text, windows)
        text[is_duplicate] = 0
        records = arrays.structured_array(
            dtype,
            key=np.where(is_duplicate, np.uint64(block_id), expanded["key"]),
            offset=offsets,
            windows=windows,
            id=ids[rows],
            digest=block["digest"].to_numpy()[rows],
            block=block_id,
            copy=is_duplicate,
            text=text,
        )
        messages.append(route.post(block_id, records["key"] % n_buckets, records))
    return pa.concat_tables(messages)


def _is_duplicate_row(text: np.ndarray, windows: np.ndarray) -> np.ndarray:
    rows = np.hstack([text, windows[:, None].view(np.uint8)])
    offsets = np.arange(len(rows) + 1) * rows.shape[1]
    codes = (
        arrays.binary_array(rows.ravel(), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return codes <= np.maximum.accumulate(np.append(-1, codes[:-1]))


def _find_repeats(length: int, route: Route, messages: pa.Table) -> pa.Table:
    """Find a bucket's windows with an LPF of ``length`` and send their ranges to the source blocks."""
    segments = unpack_messages(messages, _segment_message_dtype(length))
    duplicates = segments[list(_REPEAT_RUN_DTYPE.names)][segments["copy"]]
    order = np.lexsort(
        [segments[name] for name in ("offset", "block", "digest", "id", "key")]
    )
    order = order[~segments["copy"][order]]
    key_offsets = arrays.run_offsets(segments["key"][order])

    run_chunks = [duplicates.astype(_REPEAT_RUN_DTYPE)]
    for chunk in arrays.chunk_slices(
        arrays.row_sums(segments["windows"][order], key_offsets), _STEP // 8
    ):
        run_chunks.append(
            _repeated_windows(
                segments[order[key_offsets[chunk.start] : key_offsets[chunk.stop]]],
                length,
            )
        )
    repeat_runs = np.concatenate(run_chunks)
    return route.post(get_destination(messages), repeat_runs["block"], repeat_runs)


def _repeated_windows(segments: np.ndarray, length: int) -> np.ndarray:
    """Return runs of windows that duplicate an earlier window. Expects ``segments`` in corpus order per key."""
    segment_indices = arrays.row_indices(arrays.lengths_to_offsets(segments["windows"]))
    window_starts = arrays.concat_ranges(
        np.zeros(len(segments), np.int64), segments["windows"]
    )
    suffixes = sliding_window_view(segments["text"], length, axis=1)[
        segment_indices, window_starts
    ]
    is_repeated = longest_previous_factors(suffixes) == length

    run_offsets = arrays.run_offsets(np.where(is_repeated, segment_indices, -1))
    run_starts = run_offsets[:-1][is_repeated[run_offsets[:-1]]]
    windows = np.diff(run_offsets)[is_repeated[run_offsets[:-1]]]
    offsets = (
        segments["offset"][segment_indices[run_starts]] + window_starts[run_starts]
    )
    block_ids = segments["block"][segment_indices[run_starts]]
    return arrays.structured_array(
        _REPEAT_RUN_DTYPE, offset=offsets, windows=windows, block=block_ids
    )


def _remove_repeated_spans(
    length: int, block: pa.RecordBatch, messages: pa.Table
) -> pa.Table:
    """Merge a block's overlapping or adjacent repeat runs into spans and remove them from the text."""
    data, doc_offsets = arrays.flat_bytes(block["text"])
    repeat_runs = unpack_messages(messages, _REPEAT_RUN_DTYPE)
    repeat_runs = repeat_runs[np.argsort(repeat_runs["offset"])]
    starts = repeat_runs["offset"]
    ends = np.maximum.accumulate(starts + repeat_runs["windows"] + length - 1)
    rows = np.searchsorted(doc_offsets, starts, "right") - 1

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_boundary[:-1]]
    rows = rows[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    span_offsets = np.searchsorted(rows, np.arange(len(doc_offsets)))
    spans = struct_array(start=starts - doc_offsets[rows], end=ends - doc_offsets[rows])

    split_points = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
    ]
    retained_offsets = (
        doc_offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
    )
    return pa.table(
        {
            "id": block["id"],
            "n_bytes": np.diff(doc_offsets),
            "spans": arrays.list_array(spans, span_offsets),
            "kept": arrays.binary_array(retained_bytes, retained_offsets),
        }
    )
