"""Detect and redact credentials using regex patterns and a characters-per-token heuristic.

A tokenizer's vocabulary is trained on natural text, so words and names average three or more
characters per token, while random strings split into tokens of one or two. This detects keys from
any vendor, whereas entropy alone would also flag long words. Digests and identifiers look random
too but are not secrets, so their known formats are excluded first by an allowlist.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpledge.llm.execution import apply_text_udf, broadcast_model
from parcelpledge.llm.vocabulary import SPLIT_PATTERN, read_ranks
from parcelpledge.sources.scratch import unique_name

KINDS = ("assign", "access", "hex", "random")
PLACEHOLDER = "[REDACTED]"

# A string is considered random below this many characters per token. A single-case string without
# digits may be a rare word, so it uses the lower threshold.
MIXED_RATIO = 1.9
LETTERS_RATIO = 1.8

# Minimum characters per token for a run of letters to count as an ordinary word.
WORD_RATIO = 3

# Below this length a rare word can tokenize as poorly as a random string, but has more vowels.
_MIN_INFORMATIVE_LETTERS = 20

# Known secret formats as (pattern, minimum secret length). The last capture group is the secret.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
_SECRET_PATTERNS = {
    "assign": (_ASSIGNMENT_PATTERN, 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Candidates for the randomness check: 16 or more standard or URL-safe Base64 characters.
_MIN_CANDIDATE_CHARS = 16
_CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{_MIN_CANDIDATE_CHARS},}}={{0,2}}"

# A separator-delimited part of a candidate, and the pattern of a part that looks like a word.
_PART = re.compile(r"[A-Za-z0-9]+=*")
_WORD = re.compile(r"[A-Za-z][a-z]{2,}|[A-Z]{3,}")

# Random-looking formats that are not secrets.
_ALLOWLIST = re.compile(
    r"""
    (?<![A-Za-z0-9]) (?:
        (?i: [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )                    # UUID
      | (?i: (?:0x)? (?: [0-9a-f]{128} | [0-9a-f]{96} | [0-9a-f]{64}
                       | [0-9a-f]{56} | [0-9a-f]{40} | [0-9a-f]{32} ) )         # SHA family, MD5
      | [0-9a-f]{24}                                                            # object id
      | sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}={0,2}                         # integrity digest
      | [0-7][0-9A-HJKMNP-TV-Z]{25}                                             # ULID
      | Qm[1-9A-HJ-NP-Za-km-z]{44}                                              # content id
      | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,26}                                  # IBAN
      | [0-9]+ (?:T[0-9]+Z?)?                                                   # number, time
    ) (?![A-Za-z0-9])
    """,
    re.VERBOSE,
)

_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("value_start", pa.int32()),
    ]
)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"


def find_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Add or replace ``spans_col`` with the secret spans in each full text; a null text has none.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. ``value_start`` is
    the offset of the secret value, after the name it is assigned to. Spans are sorted by start,
    then in ``KINDS`` order. Spans of different kinds may overlap, but a random string is not
    reported if it is contained in a pattern-matched secret.
    """
    scanner = broadcast_model(docs.sparkSession, SecretScanner(read_ranks(ranks_path)))
    spans = apply_text_udf(
        lambda texts: scanner.value.scan(texts), text_col, _SPANS_SCHEMA
    )
    return docs.withColumn(spans_col, spans)


def redact_secrets(
    docs: DataFrame,
    ranks_path: str | None = None,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``PLACEHOLDER``.

    No rows are dropped, and null texts and texts without secrets are unchanged. For redacted texts,
    ``length_col`` is updated to the new character count.
    """
    scanner = broadcast_model(docs.sparkSession, SecretScanner(read_ranks(ranks_path)))
    redacted = apply_text_udf(
        lambda texts: scanner.value.redact(texts), text_col, "string"
    )
    redacted_col = unique_name("redacted")
    updates = {text_col: F.coalesce(redacted_col, text_col)}
    if length_col:
        updates[length_col] = F.coalesce(F.length(redacted_col), length_col)
    return (
        docs.withColumn(redacted_col, redacted).withColumns(updates).drop(redacted_col)
    )


class SecretScanner:
    """Detects secrets in texts using a given tokenizer vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._encoding = tiktoken.Encoding(
            "secret_scan",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans of each text, prefiltering with Arrow's linear-time regex."""
        spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[match.lastindex]) >= min_length:
                    spans_by_row[row].append(
                        (kind, *match.span(), match.start(match.lastindex))
                    )
        for row, match in _iter_matches(texts, _CANDIDATE_PATTERN):
            offset = match.start()
            for start, end in self._random_spans(match[0]):
                spans_by_row[row].append(
                    ("random", offset + start, offset + end, offset + start)
                )
        return pa.array(
            [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_row],
            pa.list_(_SPAN_TYPE),
        )

    def redact(self, texts: pa.Array) -> pa.Array:
        """Return each text with its secrets redacted, or null if it has none."""
        texts_with_spans = zip(texts, self.scan(texts).to_pylist())
        return pa.array(
            [_redact_spans(text, spans) for text, spans in texts_with_spans],
            pa.string(),
        )

    def is_random(self, candidate: str) -> bool:
        """Return whether a string tokenizes like noise, ignoring allowlisted parts and separators."""
        parts = re.findall(r"[A-Za-z0-9]+", _ALLOWLIST.sub("", candidate))
        stripped = "".join(parts)
        if len(stripped) < max(_MIN_CANDIDATE_CHARS, 4 * len(parts)):
            return False
        may_be_word = stripped.isalpha() and (
            stripped.isupper() or stripped[1:].islower()
        )
        if (
            may_be_word
            and len(candidate) < _MIN_INFORMATIVE_LETTERS
            and _has_high_vowel_ratio(stripped)
        ):
            return False
        n_tokens = sum(len(self._encoding.encode_ordinary(part)) for part in parts)
        return len(stripped) / n_tokens < (
            LETTERS_RATIO if may_be_word else MIXED_RATIO
        )

    def _random_spans(self, candidate: str) -> Iterator[tuple[int, int]]:
        """Yield random spans, trying the whole candidate, runs between words, then single parts.

        Words in a path or prefix would otherwise raise the ratio and hide an adjacent key.
        """
        if self.is_random(candidate):
            yield 0, len(candidate)
            return
        masked = _ALLOWLIST.sub(lambda match: "-" * len(match[0]), candidate)
        for is_word, run in groupby(
            _PART.finditer(masked), lambda part: self._is_word(part[0])
        ):
            spans = [part.span() for part in run]
            start, end = spans[0][0], spans[-1][1]
            if not is_word and self.is_random(masked[start:end]):
                yield start, end
            else:
                yield from (
                    span for span in spans if self.is_random(masked[slice(*span)])
                )

    def _is_word(self, part: str) -> bool:
        is_word_like = bool(_WORD.fullmatch(part))
        return is_word_like and len(part) >= WORD_RATIO * len(
            self._encoding.encode_ordinary(part)
        )


def _has_high_vowel_ratio(letters: str) -> bool:
    return sum(letter in "aeiou" for letter in letters.lower()) >= 0.3 * len(letters)


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _sort_and_deduplicate_spans(spans: list[tuple]) -> Iterator[tuple]:
    """Sort spans by start and drop ``random`` spans contained in another span."""
    max_end = 0
    for kind, start, end, value_start in sorted(spans, key=lambda span: span[1]):
        if kind != "random" or end > max_end:
            yield kind, start, end, value_start
        max_end = max(max_end, end)


def _redact_spans(text: pa.Scalar, spans: list[dict]) -> str | None:
    if not spans:
        return None
    original, parts, cursor = text.as_py(), [], 0
    for start, end in sorted((span["value_start"], span["end"]) for span in spans):
        if start > cursor or not parts:
            parts += [original[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, original[cursor:]])
