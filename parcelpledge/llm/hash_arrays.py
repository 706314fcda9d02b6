"""Read-only lookup tables from 64-bit hashes to rows of counts, as sorted, memory-mapped arrays.

The upper 32 bits of a hash select a shard and, within it, a slot of a few entries. Each Arrow file
stores the sorted keys and the start offset of every slot. Because the slot already encodes much of
the hash, a key can be just the lower 32 bits, at a false positive rate of about three per billion
lookups. Rows of counts are dictionary-encoded, so each distinct row is stored once per shard.

A shard is sized so that one task can aggregate it. Every file adds a step to each lookup and a
memory map to each worker, so the shards of a large table are compacted into fewer files.
"""

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from parcelpledge.llm import arrays, files
from parcelpledge.llm.words import hash_rows

# Compact tables with more than FEW_FILES shards, capping each file at what one task can hold.
FEW_FILES = 256
_MAX_SHARDS_PER_FILE = 32

_ENTRIES_PER_SLOT = 12
_LOW_32_MASK = np.uint64(2**32 - 1)


def shards_per_file(shards: int) -> int:
    """Return the number of consecutive shards to store in each file."""
    return min(math.ceil(shards / FEW_FILES), _MAX_SHARDS_PER_FILE)


@dataclass
class ShardedHashTable:
    """A hash table with ``columns`` counts per hash, stored as shards in the folder ``uri``.

    If ``whole_keys`` is set, keys keep all 64 bits. If ``in_place`` is set, workers memory-map the
    shared files directly, which requires a mounted file system. Otherwise Spark copies the folder
    to each executor's disk once. If ``per_file`` is greater than 1, shards are staged in the
    working folder ``pieces`` until they are compacted.
    """

    uri: str
    shards: int
    columns: int
    whole_keys: bool = False
    in_place: bool = True
    per_file: int = 1
    pieces: str = ""
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id of each hash."""
        return ((hashes >> 32) * self.shards) >> 32

    def write_shard(self, hashes: np.ndarray, counts: Sequence[np.ndarray]) -> None:
        """Write one complete shard from its distinct ``hashes`` and their count columns."""
        n_slots = len(hashes) // _ENTRIES_PER_SLOT + 1
        slots = self._slot_of(hashes, n_slots)
        order = np.argsort(
            hashes if self.whole_keys else slots << 32 | hashes & _LOW_32_MASK
        )
        first_indices, codes = arrays.factorize(hash_rows(counts, len(hashes)))
        slot_sizes = np.bincount(slots.view(np.int64), minlength=n_slots)
        rows = _downcast(np.column_stack([column[first_indices] for column in counts]))
        shard = slot_sizes, self._key_of(hashes[order]), _downcast(codes)[order], rows
        folder = self.uri if self.per_file == 1 else self.pieces
        _write(f"{folder}/{self.shard_of(hashes[:1])[0]}.arrow", [shard])

    def join_shards(self, spark: SparkSession) -> None:
        """Compact the staged shards, one task per output file. Call after writing all shards."""

        def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file_id in batch["id"].to_pylist():
                    shard_ids = range(
                        file_id * self.per_file, (file_id + 1) * self.per_file
                    )
                    _write(
                        f"{self.uri}/{file_id}.arrow",
                        [self._piece(i) for i in shard_ids],
                    )
                yield batch

        if self.per_file > 1:
            n_files = math.ceil(self.shards / self.per_file)
            files_df = spark.range(n_files, numPartitions=n_files).mapInArrow(
                compact, "id long"
            )
            files_df.write.format("noop").mode("append").save()

    def distribute(self, spark: SparkSession) -> None:
        """Make the written table available to ``look_up`` on the executors."""
        if not self.in_place:
            spark.sparkContext.addFile(self.uri, recursive=True)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count columns for ``hashes``, with zeros for hashes not in the table."""
        result = np.zeros(len(hashes), f"V{8 * self.columns}")
        shard_ids = self.shard_of(hashes).view(np.int64)
        for file_id, indices in arrays.group_indices(shard_ids // self.per_file):
            if not (mapped := self._map(file_id)):
                continue
            slot_offsets, row_offsets, key_offsets, keys, codes, rows = mapped
            queries = hashes[indices]
            shard = shard_ids[indices] - file_id * self.per_file
            n_slots = np.diff(slot_offsets).view(np.uint64)[shard]
            targets = self._key_of(queries)
            slot = slot_offsets[shard] + self._slot_of(queries, n_slots).view(np.int64)

            # Vectorized binary search of each slot for the last key <= the target.
            pos = key_offsets[slot].astype(np.intp)
            size = key_offsets[slot + 1] - pos
            for _ in range(int(size.max() - 1).bit_length()):
                half = size >> 1
                pos += half * (keys.take(pos + half, mode="clip") <= targets)
                size -= half
            hits = np.flatnonzero((size > 0) & (keys.take(pos, mode="clip") == targets))
            row_indices = row_offsets[shard[hits]] + codes[pos[hits]]
            matched_rows = rows.reshape(-1, self.columns).take(row_indices, axis=0)
            result.put(indices[hits], matched_rows.astype(np.int64).view(result.dtype))
        return result.view(np.int64).reshape(-1, self.columns).T

    def _slot_of(self, hashes: np.ndarray, n_slots: int | np.ndarray) -> np.ndarray:
        return (((hashes >> 32) * self.shards & _LOW_32_MASK) * n_slots) >> 32

    def _key_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes if self.whole_keys else hashes.astype(np.uint32)

    def _piece(self, shard: int) -> tuple[np.ndarray, ...]:
        """Read a staged shard's slot sizes, keys, codes and rows (one empty slot if missing)."""
        try:
            with files.open_file(f"{self.pieces}/{shard}.arrow") as source:
                *_, key_offsets, keys, codes, rows = _read(source)
        except FileNotFoundError:
            key_offsets, keys, codes, rows = (
                np.zeros(size, np.uint8) for size in (2, 0, 0, 0)
            )
        return np.diff(key_offsets), keys, codes, rows.reshape(-1, self.columns)

    def _map(self, number: int) -> list[np.ndarray]:
        """Return a file's memory-mapped arrays, or an empty list if its shards have no entries."""
        if number not in self._mapped:
            local_copy = (
                SparkFiles.get(os.path.basename(self.uri))
                if not self.in_place
                else None
            )
            folder = local_copy or files.to_local_path(self.uri)
            columns = []
            if os.path.exists(path := f"{folder}/{number}.arrow") or not os.path.isdir(
                folder
            ):
                with pa.memory_map(path) as source:
                    columns = _read(source)
            self._mapped[number] = columns
        return self._mapped[number]


def _write(uri: str, shards: Sequence[tuple[np.ndarray, ...]]) -> None:
    slot_sizes, keys, codes, rows = zip(*shards)
    if not any(map(len, keys)):
        return
    columns = {
        "first_slots": arrays.lengths_to_offsets([len(sizes) for sizes in slot_sizes]),
        "first_rows": arrays.lengths_to_offsets(
            [len(shard_rows) for shard_rows in rows]
        ),
        "slots": _downcast(arrays.lengths_to_offsets(np.concatenate(slot_sizes))),
        "keys": np.concatenate(keys),
        "codes": np.concatenate(codes),
        "rows": np.concatenate(rows).ravel(),
    }
    list_columns = {
        name: arrays.list_array(col, [0, len(col)]) for name, col in columns.items()
    }
    batch = pa.record_batch(list_columns)
    with files.publishing(uri) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)


def _read(source: pa.NativeFile) -> list[np.ndarray]:
    return [
        column.values.to_numpy()
        for column in pa.ipc.open_file(source).get_batch(0).columns
    ]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))
