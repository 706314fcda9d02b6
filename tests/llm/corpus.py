"""Small synthetic corpora and reference implementations for testing the text operators."""

import random
import re

import tiktoken
from pyspark.sql import DataFrame, SparkSession

from parcelpledge.llm.vocabulary import SPLIT_PATTERN

_SYLLABLES = "an ber cho di el fa gu hin jo ka lu mö né or pi qua ri sol tu ve".split()
_STOP_WORDS = "the of and to a in is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "x",
    "?!",
    "naïve café 東京 🙂   end　 \x00\x1c it's I'LL  ",
    "ab" * 3_000,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a mix of synthetic words and stop words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.4 else synthetic_word

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    """Return the text with ``n_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from texts (numbered from 0) or (id, text) pairs.

    Extra columns are added to expose column name collisions in the operators.
    """
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    docs = spark.createDataFrame(pairs, "doc_id long, text string").coalesce(3)
    extra_columns = "id block digest root score ids spans leaks label count".split()
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in extra_columns))


def collect_column_by_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list, ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[column].to_pylist()


def word_shingles(text: str | None, width: int = 5) -> list:
    """Return a text's unhashed shingles in order, as defined by ``words.hash_shingles``."""
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    starts = range(max(1, len(words) - width + 1))
    return (
        [tuple(words[start : start + width]) for start in starts]
        if words
        else [text or ""]
    )


def build_tiktoken_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a reference tiktoken encoder for a vocabulary."""
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
