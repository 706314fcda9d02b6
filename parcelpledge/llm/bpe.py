"""Byte-level byte-pair encoding (BPE) in linear time, and the matching decoder.

Repeatedly merging the best pair takes superlinear time on a long piece. However, a token sequence
is the BPE of its bytes if and only if every adjacent pair is *compatible*: encoding just their
bytes gives the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore scans left
to right, takes the longest token compatible with the previous one, and backtracks when there is
none. Each prefix has only one such sequence, so the encoder never advances to a position twice.

An Aho-Corasick automaton finds the longest token at every position in one pass. It operates on
strings, so bytes are mapped to the Latin-1 characters with the same code points.
"""

import math

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpledge.llm import arrays
from parcelpledge.llm.execution import (
    CHUNK_BYTES,
    apply_text_udf,
    broadcast_model,
    struct_array,
)
from parcelpledge.llm.vocabulary import SPLIT_PATTERN, WordCache, read_ranks

# Maximum number of token pair compatibility results cached per worker.
REMEMBERED_PAIRS = 600_000


def encode(
    docs: DataFrame,
    ranks_path: str | None = None,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add or replace ``ids_col`` with the full text's token ids, using a tiktoken ranks file.

    Each match of ``SPLIT_PATTERN`` is encoded independently, with no special tokens. Null or empty
    text yields no ids. Encoding does not require a shuffle. Which characters count as letters
    depends on the Unicode version of the installed ``regex`` package.
    """
    encoder = BacktrackingEncoder(read_ranks(ranks_path))
    cache = broadcast_model(docs.sparkSession, WordCache(encoder.encode_texts))
    ids = apply_text_udf(
        lambda texts: cache.value.encode(texts), text_col, "array<int>"
    )
    return docs.withColumn(ids_col, ids)


def decode(
    docs: DataFrame,
    ranks_path: str | None = None,
    ids_col: str = "ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add or replace ``bytes_col`` with the bytes decoded from the token ids.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    decode_table = broadcast_model(
        docs.sparkSession, _build_decode_table(read_ranks(ranks_path))
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunks = arrays.chunk_slices(
            id_lists.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES // 4
        )
        return pa.concat_arrays(
            [_decode_ids(id_lists[chunk], decode_table.value) for chunk in chunks]
        )

    ids = F.col(ids_col).try_cast("array<int>")
    return docs.withColumn(bytes_col, F.arrow_udf(decode_batch, "binary")(ids))


def round_trip(
    docs: DataFrame, ranks_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``ids`` and their ``decoded`` bytes using a single UDF.

    If a query keeps both columns of ``decode(encode(docs))``, Spark encodes each text twice.
    """
    ranks = read_ranks(ranks_path)
    cache = WordCache(BacktrackingEncoder(ranks).encode_texts)
    codec = broadcast_model(docs.sparkSession, (cache, _build_decode_table(ranks)))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        word_cache, decode_table = codec.value
        ids = word_cache.encode(texts)
        return struct_array(ids=ids, decoded=_decode_ids(ids, decode_table))

    result = apply_text_udf(
        encode_and_decode, text_col, "struct<ids: array<int>, decoded: binary>"
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank, b"") for rank in range(max(tokens) + 2)], pa.large_binary()
    )


def _decode_ids(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    """Concatenate each list's tokens. Unknown ids map to empty table entries, such as the last."""
    offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    data, token_offsets = arrays.flat_bytes(
        decode_table.take(np.minimum(ids, len(decode_table) - 1))
    )
    is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
    unknown = np.flatnonzero(np.diff(token_offsets) == 0)
    is_invalid[np.searchsorted(offsets, unknown, "right") - 1] = True
    rows = pa.array(np.arange(len(id_lists)), mask=is_invalid)
    return arrays.binary_array(data, token_offsets[offsets]).take(rows)


class BacktrackingEncoder:
    """BPE encoder equivalent to repeatedly merging the lowest-ranked pair, leftmost first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for every single byte."
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._shorter = {
            rank: self._longest_prefix(token) for rank, token in self._tokens.items()
        }
        self._split = regex.compile(SPLIT_PATTERN)
        self._compatible: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()

    def encode_texts(self, texts: list[str]) -> pa.Array:
        """Return a list of token ids for each text."""
        ids, offsets = [], [0]
        for text in texts:
            for piece in self._split.findall(text):
                ids += self.encode_piece(piece.encode().decode("latin-1"))
            offsets.append(len(ids))
        return arrays.list_array(pa.array(ids, pa.int32()), offsets)

    def encode_piece(self, piece: str) -> list[int]:
        """Return the token ids of one piece, given as bytes decoded with Latin-1."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        longest_match: list[int | None] = [None] * (len(piece) + 1)
        for end, (offset, token) in self._automaton.iter(piece):
            longest_match[end - offset] = token

        tokens = self._tokens
        longest_prefix = self._shorter
        get_cached = self._compatible.get
        ids, position, token = [], 0, longest_match[0]
        while position < len(piece):
            if token is None:
                token = ids.pop()
                position -= len(tokens[token])
                is_compatible = False
            else:
                is_compatible = get_cached(ids[-1] << 32 | token) if ids else True
                if is_compatible is None:
                    is_compatible = self._learn_pair(ids[-1], token)
            if is_compatible:
                ids.append(token)
                position += len(tokens[token])
                token = longest_match[position]
            else:
                token = longest_prefix[token]
        return ids

    def _longest_prefix(self, token: str) -> int | None:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), None
        )

    def _learn_pair(self, left: int, right: int) -> bool:
        if len(self._compatible) >= REMEMBERED_PAIRS:
            self._compatible.clear()
        is_compatible = self._stay_apart(self._tokens[left], self._tokens[right])
        self._compatible[left << 32 | right] = is_compatible
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether running BPE on two concatenated tokens yields the same two tokens."""
        get_rank, text = self._ranks.get, left + right
        boundaries = list(range(len(text) + 1))
        ranks = [
            get_rank(text[start : start + 2], math.inf) for start in boundaries[:-2]
        ]
        while (min_rank := min(ranks)) < math.inf:
            merge_index = ranks.index(min_rank)
            if boundaries.pop(merge_index + 1) == len(left):
                return False
            del ranks[merge_index]
            for pair in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(ranks))
            ):
                ranks[pair] = get_rank(
                    text[boundaries[pair] : boundaries[pair + 2]], math.inf
                )
        return len(boundaries) == 3
