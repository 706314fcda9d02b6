"""A word-level interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

    p(w | h) = (c(h w) - D(c(h w))) / c(h) + gamma(h) * p(w | h without its first word)

At the highest order, ``c`` is the raw count. At lower orders it is the continuation count: the
number of distinct words preceding the n-gram. Each order has its own discounts D for counts of 1, 2
and 3+, and the backoff weight ``gamma`` assigns the discounted mass to the next lower order. The
base case is a uniform distribution over the vocabulary plus one unknown word.

Training counts the words, then derives each order from the next higher one. N-grams are
pre-aggregated within each task and shuffled by the hash of the full n-gram, so frequent words and
contexts don't cause skew. Nothing is pruned. Each table is written as sorted hash arrays by the
tasks that aggregated it. Scoring memory-maps those arrays and needs no shuffle.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Each text is padded with start tokens
and followed by one end token, so a null or empty text has one token.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelpledge.llm import arrays, files
from parcelpledge.llm.exchange import (
    MESSAGE_SCHEMA,
    Route,
    get_destination,
    apply_by_destination,
    measure_corpus,
    unpack_message_columns,
)
from parcelpledge.llm.execution import (
    apply_text_udf,
    broadcast_model,
    store,
    materialize_partitions,
    struct_array,
    iter_text_chunks,
    sanitize_text,
)
from parcelpledge.llm.hash_arrays import ShardedHashTable, shards_per_file
from parcelpledge.llm.words import hash_whitespace_tokens, hash_rows
from parcelpledge.sources import filesystem
from parcelpledge.sources.scratch import new_working_folder, release, working_tables

# Discounts used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Id 0 is reserved for unknown words and id 1 for the start token. The end token is treated as a
# regular word with the hash _END_HASH.
_START, _FIRST_WORD_ID = 1, 2
_END_HASH = 0

# N-grams at least this long rarely repeat within a chunk, so they aren't deduplicated for lookup.
_RARELY_REPEATED = 3

_KINDS = ("contexts", "suffixes", "tally")
_AGGREGATE_SCHEMA = f"{MESSAGE_SCHEMA}, kind string, tally array<long>"
_SCORES_SCHEMA = (
    "struct<n_tokens: long, n_known: long, base_score: double, score: double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A model's table locations and global statistics. ``discounts`` starts with unigrams."""

    folder: str
    name: str
    order: int
    shards: int
    in_place: bool
    shards_per_file: int = 1
    working_folder: str = ""
    n_tokens: int = 0
    n_words: int = 0
    discounts: tuple = ()

    def vocabulary(self) -> ShardedHashTable:
        """Return the table of word ids and counts."""
        return replace(self._table("words", 2), whole_keys=True)

    def grams(self, order: int) -> ShardedHashTable:
        """Return the table of n-gram counts for the given order."""
        return self._table(f"grams{order}", 1)

    def contexts(self, order: int) -> ShardedHashTable:
        """Return the per-context table: total count, and number of n-grams with count 1, 2, 3+."""
        return self._table(f"contexts{order}", 4)

    def _table(self, kind: str, columns: int) -> ShardedHashTable:
        uri = f"{self.folder}/{kind}-{self.name}"
        layout = dict(
            per_file=self.shards_per_file, pieces=f"{self.working_folder}/{kind}"
        )
        return ShardedHashTable(
            uri, self.shards, columns, in_place=self.in_place, **layout
        )


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    text_col: str = "text",
    copy_to_executors: bool = False,
) -> LanguageModel:
    """Count the n-grams in all rows, including duplicates, and save the model to ``folder``.

    If the folder is on a mounted file system, workers memory-map it in place. Otherwise, or if
    ``copy_to_executors`` is set, it is first copied to each executor's disk.
    """
    if order < 1:
        raise ValueError("The order is at least 1.")
    spark = docs.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    texts = docs.select(sanitize_text(text_col).alias("text"))
    in_place = bool(files.to_local_path(folder)) and not copy_to_executors
    n_shards = measure_corpus(texts, F.col("text"))[1]
    model = LanguageModel(folder, uuid.uuid4().hex, order, n_shards, in_place)
    with working_tables(spark):
        work_dir = filesystem.qualify_path(
            spark, new_working_folder(spark, "model_shards")
        )
        model = replace(
            model, shards_per_file=shards_per_file(n_shards), working_folder=work_dir
        )
        model = replace(_build_count_tables(texts, model), working_folder="")
    with files.publishing(f"{folder}/model.json") as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def load_language_model(
    spark: SparkSession, folder: str, copy_to_executors: bool = False
) -> LanguageModel:
    """Load the latest complete model that ``train_language_model`` saved to ``folder``."""
    folder = filesystem.qualify_path(spark, folder)
    with files.open_file(f"{folder}/model.json") as stream:
        model = LanguageModel(**json.loads(stream.read()))
    in_place = bool(files.to_local_path(folder)) and not copy_to_executors
    discounts = tuple(map(tuple, model.discounts))
    model = replace(model, folder=folder, in_place=in_place, discounts=discounts)
    model.vocabulary().distribute(spark)
    for length in range(1, model.order + 1):
        model.grams(length).distribute(spark)
        model.contexts(length).distribute(spark)
    return model


def score_texts(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the language model score columns, computed over each row's full text.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts the tokens seen in
    training. ``score`` is the text's log10 probability under the model, and ``perplexity`` is
    ``10 ** (-score / n_tokens)``. ``base_score`` is the log10 probability under a unigram baseline
    with add-one smoothing. Both scores are 0 for every text if the model was trained on no rows.
    """
    scorer = broadcast_model(docs.sparkSession, _Scorer(model))
    scores = apply_text_udf(
        lambda texts: scorer.value.score(texts), text_col, _SCORES_SCHEMA
    )
    columns = {
        name: scores[name] for name in ("n_tokens", "n_known", "base_score", "score")
    }
    perplexity = F.pow(10.0, -scores["score"] / scores["n_tokens"])
    return docs.withColumns({**columns, "perplexity": perplexity})


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_whitespace_tokens(texts)
    return np.insert(hashes, offsets[1:], _END_HASH), offsets + np.arange(len(offsets))


def _lookup_tokens(
    vocabulary: ShardedHashTable, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each token's id and training count, plus the token offsets of the texts."""
    hashes, offsets = _tokens(texts)
    first_indices, codes = arrays.factorize(hashes)
    ids, counts = vocabulary.look_up(hashes[first_indices])
    return ids[codes], counts[codes], offsets


def _ngram_columns(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one array per n-gram position."""
    columns = [ids]
    for _ in range(1, order):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][offsets[:-1]] = _START
    return columns


def _sum_by_key(
    keys: Sequence[np.ndarray], counts: Sequence[np.ndarray], hashes=None
) -> tuple:
    """Group by the key columns and return each group's hash, key and summed counts."""
    hashes = hash_rows(keys, len(counts[0])) if hashes is None else hashes
    first_indices, codes = arrays.factorize(hashes)
    sums = [np.bincount(codes, column).astype(np.int64) for column in counts]
    return hashes[first_indices], [column[first_indices] for column in keys], sums


def _sum_and_send(
    sender: int, table: ShardedHashTable, keys: Sequence, counts: Sequence, hashes=None
) -> pa.Table:
    """Sum counts by key and emit shuffle messages, ordered so the first key compresses well."""
    hashes, keys, sums = _sum_by_key(keys, counts, hashes)
    order = (
        np.argsort(keys[0].astype(np.uint16), kind="stable") if keys else slice(None)
    )
    columns = [column[order] for column in (*keys, *sums)]
    return Route.to(table.shards).post_columns(
        sender, table.shard_of(hashes[order]), columns
    )


def _map_to_messages(
    texts: DataFrame, map_fn: Callable[[int, pa.Array], pa.Table]
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batch["text"] for batch in batches):
            yield from map_fn(TaskContext.get().partitionId(), chunk).to_batches()

    return texts.mapInArrow(map_partition, MESSAGE_SCHEMA)


def _send_ngrams(
    model: LanguageModel, vocabulary: ShardedHashTable, sender: int, texts: pa.Array
) -> pa.Table:
    ids, _, offsets = _lookup_tokens(vocabulary, texts)
    ngrams = _ngram_columns(ids, offsets, model.order)
    return _sum_and_send(sender, model.grams(model.order), ngrams, [np.ones(len(ids))])


def _apply_by_shard(
    model: LanguageModel,
    messages: DataFrame,
    write_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return apply_by_destination(
        Route.to(model.shards).forward_columns(messages), write_fn, schema
    )


def _finalize_tables(spark: SparkSession, *tables: ShardedHashTable) -> None:
    """Compact and commit the tables, including empty ones, and make them available to executors."""
    for table in tables:
        table.join_shards(spark)
        filesystem.mark_committed(spark, table.uri)
        table.distribute(spark)


def _build_count_tables(texts: DataFrame, model: LanguageModel) -> LanguageModel:
    """Write the vocabulary and each order's tables, and return the model with its statistics."""
    model = _build_vocabulary(texts, model)
    vocabulary = broadcast_model(texts.sparkSession, model.vocabulary())
    ngrams = _map_to_messages(
        texts, lambda *args: _send_ngrams(model, vocabulary.value, *args)
    )
    discounts = []
    for length in range(model.order, 0, -1):
        counts_of_counts, suffixes = _build_order_tables(ngrams, model, length)
        discounts.insert(0, estimate_discounts(*counts_of_counts))
        if length < model.order:
            release(ngrams)
        ngrams = suffixes
    release(ngrams)
    return replace(model, discounts=tuple(discounts))


def _build_vocabulary(texts: DataFrame, model: LanguageModel) -> LanguageModel:
    """Write the vocabulary. Frequent words get small ids to reduce the n-gram shuffle size."""
    table = model.vocabulary()

    def send_words(sender: int, chunk: pa.Array) -> pa.Table:
        hashes, _ = _tokens(chunk)
        return _sum_and_send(sender, table, [hashes], [np.ones(len(hashes))], hashes)

    def write(messages: pa.Table) -> pa.Table:
        hashes, counts = unpack_message_columns(messages)
        hashes, _, [counts] = _sum_by_key([], [counts], hashes.astype(np.uint64))
        ranks = np.argsort(np.lexsort([hashes, -counts]))
        ids = _FIRST_WORD_ID + ranks * table.shards + get_destination(messages)
        table.write_shard(hashes, [ids, counts])
        return pa.table({"n_tokens": [counts.sum()], "n_words": [len(counts)]})

    shards = _apply_by_shard(
        model, _map_to_messages(texts, send_words), write, "n_tokens long, n_words long"
    )
    shard_sizes = store(shards, "vocabulary_sizes")
    _finalize_tables(texts.sparkSession, table)
    n_tokens, n_words = shard_sizes.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    release(shard_sizes)
    return replace(model, n_tokens=n_tokens or 0, n_words=n_words or 0)


def _build_order_tables(
    ngrams: DataFrame, model: LanguageModel, length: int
) -> tuple[list, DataFrame]:
    """Write one order's tables. Return its counts of counts and the next lower order's messages."""
    summed = _apply_by_shard(
        model, ngrams, partial(_write_ngram_shard, model, length), _AGGREGATE_SCHEMA
    )
    contexts, suffixes, histograms = materialize_partitions(
        summed, "gram_sums", "kind", _KINDS
    )
    counts_of_counts = histograms.agg(
        *(F.sum(F.get("tally", i)) for i in range(1, 5))
    ).first()

    def write_contexts(messages: pa.Table) -> pa.Table:
        columns = unpack_message_columns(messages)
        hashes, _, counts = _sum_by_key(columns[:-4], columns[-4:])
        model.contexts(length).write_shard(hashes, counts)
        return pa.table({"n_contexts": [len(hashes)]})

    sizes = store(
        _apply_by_shard(model, contexts, write_contexts, "n_contexts long"),
        "context_sizes",
    )
    release(sizes, contexts, histograms)
    _finalize_tables(ngrams.sparkSession, model.grams(length), model.contexts(length))
    return [count or 0 for count in counts_of_counts], suffixes


def _write_ngram_shard(
    model: LanguageModel, length: int, messages: pa.Table
) -> pa.Table:
    """Write one n-gram shard. Emit its partial context and suffix counts and counts of counts."""
    *words, counts = unpack_message_columns(messages)
    hashes, words, [counts] = _sum_by_key(words, [counts])
    model.grams(length).write_shard(hashes, [counts])

    shard = get_destination(messages)
    context_counts = [counts, counts == 1, counts == 2, counts > 2]
    outputs = [
        _sum_and_send(shard, model.contexts(length), words[:-1], context_counts),
        _sum_and_send(
            shard, model.grams(length - 1), words[1:], [np.ones(len(counts))]
        ),
        pa.table({"tally": [np.bincount(counts[counts <= 4], minlength=5)]}),
    ]
    kinds = pa.array(np.repeat(_KINDS, [len(output) for output in outputs]))
    return pa.concat_tables(outputs, promote_options="default").append_column(
        "kind", kinds
    )


class _Scorer:
    """Scores texts with a model whose tables stay memory-mapped in a worker across tasks."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._vocabulary = model.vocabulary()
        lengths = range(1, model.order + 1)
        self._orders = [
            (model.grams(length), model.contexts(length)) for length in lengths
        ]

    def score(self, texts: pa.Array) -> pa.Array:
        model = self._model
        ids, counts, offsets = _lookup_tokens(self._vocabulary, texts)
        probabilities = self._probabilities(_ngram_columns(ids, offsets, model.order))
        base_probabilities = (counts + 1) / (model.n_tokens + model.n_words + 1)
        return struct_array(
            n_tokens=np.diff(offsets),
            n_known=arrays.row_sums(np.sign(counts), offsets),
            base_score=arrays.row_sums(np.log10(base_probabilities), offsets),
            score=arrays.row_sums(np.log10(probabilities), offsets),
        )

    def _probabilities(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context."""
        hashes = hash_rows(columns, len(columns[0]))
        codes = slice(None)
        if len(columns) < _RARELY_REPEATED:
            first_indices, codes = arrays.factorize(hashes)
            hashes, columns = hashes[first_indices], [
                column[first_indices] for column in columns
            ]
        if len(columns) > 1:
            result = self._probabilities(columns[1:])
        else:
            result = np.full(len(hashes), 1 / (self._model.n_words + 1))

        ngrams, contexts = self._orders[len(columns) - 1]
        discounts = np.array([0, *self._model.discounts[len(columns) - 1]])
        total, *counts_of_counts = contexts.look_up(
            hash_rows(columns[:-1], len(hashes))
        )
        [count] = ngrams.look_up(hashes)
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts[1:], counts_of_counts)
        )
        mass = count - discounts[np.minimum(count, 3)] + backoff_mass * result

        # For contexts unseen in training, back off entirely to the lower-order probability.
        return np.divide(mass, total, out=result, where=total > 0)[codes]
