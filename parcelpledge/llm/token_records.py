"""Store tokenized documents as length-delimited binary records, indexed for shuffled reads.

A folder holds shards in ascending id order. All integers are little-endian.

``part-N.tfrecord``
    Records in TFRecord framing: the payload length (8 bytes), the masked CRC-32C of that length,
    the payload, and its masked CRC-32C. A payload contains the document id (8 bytes), a non-null
    flag for the id (1 byte), the bytes per token (1 byte: 2 or 4), and the token ids.
``part-N.index``
    The offset, framed size and token count of each record, 8 bytes each.
``manifest``
    A Parquet table listing the shards. Spark commits it last, and it is the readers' only source
    of truth.
"""

import codecs
import json
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from parcelpledge.llm import arrays, files
from parcelpledge.llm.checksums import masked_crc32c
from parcelpledge.llm.execution import (
    CHUNK_BYTES,
    broadcast_model,
    iter_text_chunks,
    sanitize_text,
)
from parcelpledge.llm.vocabulary import (
    DEFAULT_TOKENIZER,
    PUNCTUATION,
    WordCache,
    resolve_vocabulary_path,
)
from parcelpledge.sources import filesystem

_HEADER_FORMAT = "<q?B"
_INDEX_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("size", "<i8"), ("n_tokens", "<i8")])

_MANIFEST_SCHEMA = "shard int, n_records long, n_tokens long"
_INDEX_SCHEMA = "shard int, offset long, size long, start long"

# A word of Latin, Greek or Cyrillic letters, which is guaranteed to be a single pre-token.
_SINGLE_PRETOKEN_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+\z"

# The character that represents each byte in a byte-level vocabulary.
_BYTE_LEVEL_ALPHABET = sorted(ByteLevel.alphabet())
_ALPHABET_BYTES = sorted(
    range(256), key=lambda byte: chr(byte) not in _BYTE_LEVEL_ALPHABET
)
_BYTE_TO_CHAR = "".join(
    char for _, char in sorted(zip(_ALPHABET_BYTES, _BYTE_LEVEL_ALPHABET))
)

# This byte never occurs in UTF-8, so it can separate pre-tokens batched into one call.
_SEPARATOR_BYTE = 0xFF
_PRETOKENS_PER_CALL = 32


class CorruptRecord(ValueError):
    """A shard or its index is truncated or fails checksum validation."""


def write_token_records(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    specials_as_text: bool = False,
) -> None:
    """Encode each full text with a ``tokenizers`` file, append ``end_id`` and write the records.

    Every row produces a record, including duplicates. A null text is treated as empty, null ids
    sort first, and ties on id are broken by a hash of the text. The tokenizer adds no special
    tokens; one that appears literally in a text is encoded as its id unless ``specials_as_text``
    is set. A committed folder is never overwritten. One shard is written per shuffle partition,
    or fewer if the partitions would be small.
    """
    spark = docs.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    with open(
        resolve_vocabulary_path(tokenizer_path, DEFAULT_TOKENIZER), encoding="utf-8"
    ) as tokenizer_file:
        encoder = broadcast_model(
            spark, _Encoder(tokenizer_file.read(), specials_as_text)
        )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            shard = TaskContext.get().partitionId()
            index = _write(
                folder,
                shard,
                _iter_payload_batches(chain([first], batches), encoder.value, end_id),
            )
            counts = {"n_records": [len(index)], "n_tokens": [index["n_tokens"].sum()]}
            yield pa.record_batch({"shard": np.int32([shard]), **counts})

    docs_df = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    docs_df = docs_df.withColumn("digest", F.xxhash64("text"))
    sorted_df = docs_df.repartitionByRange("id", "digest").sortWithinPartitions(
        "id", "digest"
    )
    manifest_writer = sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.options(
        **filesystem.COMMIT_MARKER_OPTIONS
    )
    manifest_writer.parquet(f"{folder}/manifest")


def read_token_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    id_col: str = "doc_id",
    packed: bool = False,
) -> DataFrame:
    """Read each record's id, token ``ids`` and ``start``, the token count of all preceding records.

    Token ids are an array or, if ``packed``, a binary of little-endian 32-bit integers. With a
    ``shuffle_seed``, records are shuffled deterministically across all shards. Only the index is
    shuffled, and each record is then fetched by offset. A corrupt file fails the read with
    ``CorruptRecord``.
    """
    folder = filesystem.qualify_path(spark, folder)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        filesystem.require_committed(spark, f"{folder}/manifest")
    )

    # This window has only one row per shard.
    running_total = F.sum("n_tokens").over(
        Window.partitionBy(F.isnull("shard")).orderBy("shard")
    )
    shards_df = manifest_df.withColumn("start", running_total - F.col("n_tokens"))

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _read_index(folder, **shard)
            for batch in batches
            for shard in batch.to_pylist()
        )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_slices(batch["size"].to_numpy(), CHUNK_BYTES):
                doc_ids, tokens, offsets = _deserialize(
                    _unframe_records(_fetch_records(folder, batch[chunk]))
                )
                token_ids = arrays.list_array(tokens, offsets)
                token_ids = (
                    arrays.binary_array(tokens, 4 * offsets) if packed else token_ids
                )
                yield pa.record_batch(
                    {"id": doc_ids, "start": batch["start"][chunk], "ids": token_ids}
                )

    n_partitions = manifest_df.count() or 1
    shards_df = shards_df.repartitionByRange(n_partitions, "shard")
    schema = f"id long, start long, ids {'binary' if packed else 'array<int>'}"
    if shuffle_seed is None:
        records_df = shards_df.mapInArrow(
            lambda batches: read_records(read_indexes(batches)), schema
        )
    else:
        sort_key = F.xxhash64(F.lit(shuffle_seed), "start")
        index_df = shards_df.mapInArrow(read_indexes, _INDEX_SCHEMA).repartitionByRange(
            n_partitions, sort_key
        )
        records_df = index_df.sortWithinPartitions(sort_key).mapInArrow(
            read_records, schema
        )
    return records_df.withColumnRenamed("id", id_col)


class _Encoder:
    """Encodes texts with a ``tokenizers`` definition that is loaded once per worker."""

    def __init__(self, tokenizer_json: str, specials_as_text: bool):
        self._definition = tokenizer_json
        self._specials_as_text = specials_as_text
        self._loaded = self._token_bytes = None
        config = json.loads(tokenizer_json)
        encode_words = (
            self._encode_by_kind
            if _supports_separator_batching(config)
            else self._encode_words
        )
        self._cache = WordCache(encode_words) if _uses_split_pattern(config) else None

    def encode(self, texts: pa.Array) -> pa.Array:
        return (
            self._cache.encode(texts)
            if self._cache
            else self._encode_each(texts.to_pylist())
        )

    @property
    def _tokenizer(self) -> Tokenizer:
        if not self._loaded:
            self._loaded = Tokenizer.from_str(self._definition)
            self._loaded.encode_special_tokens = self._specials_as_text
            self._loaded.no_truncation()
            self._loaded.no_padding()
            vocab = self._loaded.get_vocab()
            self._token_bytes = np.bincount(
                list(vocab.values()), list(map(len, vocab))
            ).astype(int)
        return self._loaded

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array((encode([text])[0].ids for text in texts), pa.list_(pa.int32()))

    def _encode_by_kind(self, words: list[str]) -> pa.Array:
        """Encode words, skipping pre-tokenization for those that are a single pre-token.

        Pre-tokenization costs more than the BPE merges, and most words don't need it.
        """
        texts = pa.array(words, pa.string())
        is_pretoken = pc.match_substring_regex(
            texts, _SINGLE_PRETOKEN_PATTERN
        ).to_numpy(zero_copy_only=False)
        pretoken_ids = self._merge(texts.filter(is_pretoken))
        if is_pretoken.all():
            return pretoken_ids
        fallback_ids = self._encode_words(
            list(compress(words, (~is_pretoken).tolist()))
        )
        indices = (
            np.where(
                is_pretoken,
                np.cumsum(is_pretoken),
                len(pretoken_ids) + np.cumsum(~is_pretoken),
            )
            - 1
        )
        return pa.concat_arrays([pretoken_ids, fallback_ids]).take(indices)

    def _merge(self, pretokens: pa.Array) -> pa.Array:
        """Encode pre-tokens directly with the tokenizer's BPE model."""
        data, offsets = arrays.flat_bytes(pretokens)
        delimited, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], _SEPARATOR_BYTE), "strict", _BYTE_TO_CHAR
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:_PRETOKENS_PER_CALL].tolist()
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        encoded = []
        for start, end in pairwise([*starts, len(delimited)]):
            encoded += bpe_tokenizer.encode_batch_fast(
                [delimited[start:end]], add_special_tokens=False
            )[0].ids
        ids = np.array(encoded, np.int32)
        is_separator = ids == bpe_tokenizer.token_to_id(_BYTE_TO_CHAR[_SEPARATOR_BYTE])
        ends = np.flatnonzero(is_separator) - np.arange(len(pretokens))
        return arrays.list_array(ids[~is_separator], np.append(0, ends))

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words in batches, concatenating them where the join is a safe split point.

        The overhead of a tokenizer call is as high as the cost of encoding a word.
        """
        batches = [[]]
        for word in words:
            if batches[-1] and (word[0] != " " or batches[-1][-1][-1].isspace()):
                batches.append([])
            batches[-1].append(word)
        ids = self._encode_each(["".join(batch) for batch in batches]).values.to_numpy()
        word_offsets = arrays.flat_bytes(pa.array(words))[1]
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.list_array(ids, np.searchsorted(token_offsets, word_offsets))


def _uses_split_pattern(config: dict) -> bool:
    """Return whether a tokenizer is plain byte-level BPE pre-tokenized by ``SPLIT_PATTERN``."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens", [])
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    ]
    unsupported += [
        model.get("continuing_subword_prefix"),
        model.get("end_of_word_suffix"),
    ]
    unsupported += [
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    ]
    added_chars = "".join(token["content"] for token in added_tokens)
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not any(unsupported)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all("!" <= char <= "~" and char not in PUNCTUATION for char in added_chars)
    )


def _supports_separator_batching(config: dict) -> bool:
    """Return whether alphabetic words need only BPE merges and no merge includes the separator."""
    model = config["model"]
    return (
        model.get("type") == "BPE"
        and not model.get("ignore_merges")
        and not any(
            token["content"].isalpha() for token in config.get("added_tokens", [])
        )
        and [
            token for token in model["vocab"] if _BYTE_TO_CHAR[_SEPARATOR_BYTE] in token
        ]
        == [_BYTE_TO_CHAR[_SEPARATOR_BYTE]]
    )


def _shard_path(folder: str, shard: int, kind: str) -> str:
    return f"{folder}/part-{shard:07d}.{kind}"


def _iter_payload_batches(
    batches: Iterable[pa.RecordBatch], encoder: _Encoder, end_id: int
) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield the payloads and token counts for each chunk of documents."""
    for batch in batches:
        doc_ids = iter(batch["id"].to_pylist())
        for encoded in map(encoder.encode, iter_text_chunks([batch["text"]])):
            ends = encoded.offsets.to_numpy()[1:]
            tokens = np.insert(encoded.values.to_numpy(), ends, end_id)
            counts = encoded.value_lengths().to_numpy() + 1
            tokens_by_doc = np.split(tokens, np.cumsum(counts)[:-1])
            yield [
                _serialize(next(doc_ids), doc_tokens) for doc_tokens in tokens_by_doc
            ], counts


def _serialize(doc_id: int | None, tokens: np.ndarray) -> bytes:
    width = 2 if tokens.max() < 2**16 else 4
    header = struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    return header + tokens.astype(f"<u{width}").tobytes()


def _deserialize(payloads: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the document ids, the flattened tokens and the per-document token offsets."""
    doc_ids, tokens = [], []
    for payload in payloads:
        doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
        doc_ids.append(doc_id if has_id else None)
        tokens.append(
            np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT))
        )
    offsets = arrays.lengths_to_offsets([len(doc_tokens) for doc_tokens in tokens])
    return pa.array(doc_ids, pa.int64()), np.concatenate(tokens).astype("<i4"), offsets


def _frame_records(payloads: list[bytes]) -> list[bytes]:
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    checksums = [
        masked_crc32c(part).view("V4").tolist() for part in (lengths, payloads)
    ]
    return [
        b"".join(parts) for parts in zip(lengths, checksums[0], payloads, checksums[1])
    ]


def _unframe_records(framed: list[bytes]) -> list[bytes]:
    payloads = [record[8 + 4 : -4] for record in framed]
    if _frame_records(payloads) != framed:
        raise CorruptRecord("A record doesn't match its length or its checksums.")
    return payloads


def _write(folder: str, shard: int, batches: Iterable[tuple[list[bytes], np.ndarray]]):
    """Write one shard and its index, and return the index."""
    sizes, counts = [], []
    with files.publishing(_shard_path(folder, shard, "tfrecord")) as stream:
        for payloads, n_tokens in batches:
            framed = _frame_records(payloads)
            stream.write(b"".join(framed))
            sizes.append(np.fromiter(map(len, framed), np.int64))
            counts.append(n_tokens)
    offsets = arrays.lengths_to_offsets(np.concatenate(sizes))
    fields = dict(
        offset=offsets[:-1], size=np.diff(offsets), n_tokens=np.concatenate(counts)
    )
    index = arrays.structured_array(_INDEX_ENTRY_DTYPE, **fields)
    with files.publishing(_shard_path(folder, shard, "index")) as stream:
        stream.write(index.tobytes())
    return index


def _read_index(folder: str, shard: int, n_records: int, n_tokens: int, start: int):
    with files.open_file(_shard_path(folder, shard, "index")) as stream:
        data = stream.read()
    index = np.frombuffer(
        data, _INDEX_ENTRY_DTYPE, len(data) // _INDEX_ENTRY_DTYPE.itemsize
    )
    if (len(index), index["n_tokens"].sum()) != (n_records, n_tokens):
        raise CorruptRecord(f"The index of shard {shard} doesn't match the manifest.")
    return pa.record_batch(
        {
            "shard": np.full(len(index), shard, np.int32),
            "offset": index["offset"],
            "size": index["size"],
            "start": start + arrays.lengths_to_offsets(index["n_tokens"])[:-1],
        }
    )


def _fetch_records(folder: str, entries: pa.RecordBatch) -> list[bytes]:
    """Fetch the framed records for the given index entries, coalescing contiguous reads."""
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    framed = [b""] * len(entries)
    for shard, rows in arrays.group_indices(entries["shard"].to_numpy()):
        gaps = np.flatnonzero(offsets[rows[1:]] != (offsets + sizes)[rows[:-1]]) + 1
        with files.open_file(_shard_path(folder, shard, "tfrecord")) as stream:
            for run in np.split(rows, gaps):
                run_offsets = arrays.lengths_to_offsets(sizes[run]).tolist()
                data = stream.read_at(run_offsets[-1], offsets[run[0]])
                for row, start, end in zip(run, run_offsets, run_offsets[1:]):
                    framed[row] = data[start:end]
    return framed
