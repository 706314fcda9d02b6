"""Batched shuffles for the billions of small records that make up corpus statistics.

One Spark row per shingle or n-gram would take several times the size of the source text. Tasks
therefore pre-aggregate their records and pack them into one *message* row per destination. Spark
shuffles and groups the messages like any other rows, following a ``Route``.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpledge.llm.arrays import factorize, group_indices, structured_array

MESSAGE_SCHEMA = "destination long, payload binary"

# Target size of one block (a group of corpus rows), in bytes of text.
BLOCK_BYTES = 8 * 1024**2
_MIN_BLOCK_BYTES = 256 * 1024

# Up to this many destinations, a block's messages hold enough records to amortize framing overhead.
MOST_DIRECT_DESTINATIONS = 16_384

# Below this many bytes, a separate compression table isn't worth the overhead.
_CODING_BYTES = 2048

_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4"), ("block", "<u4")])
_TOTAL_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])


def pack(rows: np.ndarray) -> bytes:
    """Compress records by byte plane, so that small and sorted values compress well."""
    planes = (
        np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), rows.itemsize).T
    )
    step = math.ceil(_CODING_BYTES / max(len(rows), 1))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(rows.nbytes)
    chunks = []
    for start in range(0, len(planes), step):
        chunks.append(compressor.compress(planes[start : start + step].tobytes()))
        chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes | pa.Buffer, dtype: np.dtype) -> np.ndarray:
    """Decompress a payload produced by ``pack`` into records."""
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return planes.T.ravel().view(dtype)


def post(destinations: np.ndarray, rows: np.ndarray, header: bytes = b"") -> pa.Table:
    """Pack records into one message per destination, preserving their order."""
    rows = np.ascontiguousarray(rows)
    payloads = {
        destination: header + pack(rows.take(indices))
        for destination, indices in group_indices(destinations)
    }
    columns = [
        pa.array(payloads.keys(), pa.int64()),
        pa.array(payloads.values(), pa.binary()),
    ]
    return pa.table(columns, ["destination", "payload"])


def unpack_messages(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack messages into a single array of records."""
    chunks = [unpack(payload.as_buffer(), dtype) for payload in messages["payload"]]
    return np.concatenate([np.empty(0, dtype), *chunks])


def post_columns(destinations: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Table:
    """Pack non-negative integer columns with ``post``, downcasting each to its smallest dtype."""
    widths = [np.min_scalar_type(column.max(initial=0)).itemsize for column in columns]
    rows = np.rec.fromarrays(columns, _unsigned_dtype(widths)).view(np.ndarray)
    return post(destinations, rows, header=bytes([len(widths), *widths]))


def unpack_message_columns(messages: pa.Table) -> list[np.ndarray]:
    """Unpack messages produced by ``post_columns`` into one array per column."""
    chunks = []
    for payload in (scalar.as_py() for scalar in messages["payload"]):
        rows = unpack(
            payload[1 + payload[0] :], _unsigned_dtype(payload[1 : 1 + payload[0]])
        )
        chunks.append([rows[name] for name in rows.dtype.names])
    return [np.concatenate(column) for column in zip(*chunks)]


def _unsigned_dtype(widths: Sequence[int]) -> np.dtype:
    return np.dtype([("", f"<u{width}") for width in widths])


@dataclass(frozen=True)
class Route:
    """A direct or two-stage shuffle between similar numbers of senders and destinations.

    With terabytes of text, destinations outnumber a sender's records, so each message would hold
    just one. Records then go through a relay that repacks them for ``span`` adjacent destinations,
    adding a second shuffle. There are as many relays as destinations, and fan-out is limited to the
    square root of that number. Both strategies deliver the same records.
    """

    span: int

    @classmethod
    def to(cls, n_destinations: int) -> "Route":
        """Choose the cheaper shuffle strategy for the given number of destinations."""
        is_direct = n_destinations <= MOST_DIRECT_DESTINATIONS
        return cls(1 if is_direct else math.isqrt(n_destinations - 1) + 1)

    def post(
        self, sender_id: int, destinations: np.ndarray, rows: np.ndarray
    ) -> pa.Table:
        """Build messages for ``forward``. ``sender_id`` must be stable across task retries."""
        if self.span == 1:
            return post(destinations, rows)
        addressed = structured_array(
            _addressed_dtype(rows.dtype), destination=destinations, record=rows
        )
        return post(self._relays(sender_id, destinations), addressed)

    def forward(self, messages: DataFrame, dtype: np.dtype) -> DataFrame:
        """Repack relayed messages by final destination. This is a no-op for a direct route."""

        def repack(message_group: pa.Table) -> pa.Table:
            addressed = unpack_messages(message_group, _addressed_dtype(dtype))
            return post(addressed["destination"], addressed["record"])

        return messages if self.span == 1 else apply_by_destination(messages, repack)

    def post_columns(
        self, sender_id: int, destinations: np.ndarray, columns: Sequence
    ) -> pa.Table:
        """Like ``post``, but for columns of non-negative integers."""
        if self.span == 1:
            return post_columns(destinations, columns)
        return post_columns(
            self._relays(sender_id, destinations), [destinations, *columns]
        )

    def forward_columns(self, messages: DataFrame) -> DataFrame:
        """Like ``forward``, but for messages produced by ``post_columns``."""

        def repack(message_group: pa.Table) -> pa.Table:
            destinations, *columns = unpack_message_columns(message_group)
            return post_columns(destinations, columns)

        return messages if self.span == 1 else apply_by_destination(messages, repack)

    def _relays(self, sender_id: int, destinations: np.ndarray) -> np.ndarray:
        return (
            sender_id % self.span * self.span
            + destinations.astype(np.int64) // self.span
        )


def _addressed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("destination", "<u4"), ("record", dtype)])


def apply_by_destination(
    messages: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group messages by destination and apply ``func`` to each group."""
    return messages.groupBy("destination").applyInArrow(
        lambda group: func(group), schema
    )


def get_destination(message_group: pa.Table) -> int:
    """Return the destination shared by a group of messages."""
    return message_group["destination"][0].as_py()


def measure_corpus(docs: DataFrame, text: Column) -> tuple[int, int]:
    """Return the document count and the number of blocks to partition the text into."""
    n_docs, n_bytes = docs.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))
    ).first()
    n_bytes += 64 * n_docs
    parallelism = min(
        docs.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_BLOCK_BYTES
    )
    return n_docs, max(1, parallelism, math.ceil(n_bytes / BLOCK_BYTES))


@dataclass(frozen=True)
class Blocks:
    """A corpus hash-partitioned into similarly sized blocks that serve as message destinations.

    A document's block depends only on its id and text, so a retried task sees the same block and
    duplicate texts are spread across all blocks. The steps of a query share one shuffle of the
    text. Each step receives sorted blocks with columns ``block``, ``id``, ``digest`` and ``text``.
    """

    rows: DataFrame
    n_docs: int
    n_buckets: int
    route: Route

    @classmethod
    def deal(cls, docs: DataFrame, id_col: str, text: Column) -> "Blocks":
        """Measure the corpus and assign its documents to blocks."""
        n_docs, n_blocks = measure_corpus(docs, text)
        df = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
        df = df.withColumn("digest", F.xxhash64("text"))
        df = df.withColumn("block", F.pmod(F.xxhash64("id", "digest"), F.lit(n_blocks)))
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(df, n_docs, max(n_blocks, n_partitions), Route.to(n_blocks))

    def deliver(
        self,
        messages: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with the messages addressed to it and apply ``func``."""

        def process_block(block: pa.Table, message_group: pa.Table) -> pa.Table:
            return func(_sort_block(block), message_group)

        cogrouped = self.rows.groupBy("block").cogroup(messages.groupBy("destination"))
        return cogrouped.applyInArrow(process_block, schema)

    def count_keys(
        self, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        """Return messages with the corpus-wide counts of each block's 64-bit hash keys.

        Each block emits one record per key, regardless of its frequency. Totals are returned only
        for keys that occur in multiple blocks; ``corpus_counts`` counts the rest locally.
        """
        n_buckets, route = self.n_buckets, self.route

        def count_block_keys(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                extract_keys(_sort_block(block)), return_counts=True
            )
            block_id = block["block"][0].as_py()
            partials = structured_array(
                _COUNT_DTYPE, key=keys, count=counts, block=block_id
            )
            return route.post(block_id, keys % n_buckets, partials)

        def merge_counts(message_group: pa.Table) -> pa.Table:
            partials = unpack_messages(message_group, _COUNT_DTYPE)
            _, codes = factorize(partials["key"])
            totals = np.bincount(codes, partials["count"])[codes]
            is_shared = totals > partials["count"]
            global_counts = structured_array(
                _TOTAL_DTYPE, key=partials["key"][is_shared], count=totals[is_shared]
            )
            return route.post(
                get_destination(message_group),
                partials["block"][is_shared],
                global_counts,
            )

        partial_messages = route.forward(
            self.rows.groupBy("block").applyInArrow(count_block_keys, MESSAGE_SCHEMA),
            _COUNT_DTYPE,
        )
        return route.forward(
            apply_by_destination(partial_messages, merge_counts), _TOTAL_DTYPE
        )


def corpus_counts(keys: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each key in a block, using messages from ``count_keys``."""
    global_counts = unpack_messages(messages, _TOTAL_DTYPE)
    _, codes = factorize(np.concatenate([keys, global_counts["key"]]))
    counts = np.bincount(codes)
    counts[codes[len(keys) :]] = global_counts["count"]
    return counts[codes[: len(keys)]]


def _sort_block(block: pa.Table) -> pa.RecordBatch:
    sorted_block = block.sort_by([("id", "ascending"), ("digest", "ascending")])
    return sorted_block.combine_chunks().to_batches()[0]
