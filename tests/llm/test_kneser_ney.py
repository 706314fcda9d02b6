"""Tests for the Kneser-Ney language model, using a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from parcelpledge.llm import hash_arrays, kneser_ney
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    generate_text,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed % 45, 120) for seed in range(50)),
    *[generate_text(7, 30)] * 2,
]
EVAL_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(3, 120),
    generate_text(900, 20_000),
    "UNSEEN Words É é THE",
]


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNey:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.words = Counter(word for text in texts for word in tokenize(text))
        self.after = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(counts.values())
            discounts = kneser_ney.estimate_discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            )
            self.discounts[length] = (0, *discounts)
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {context: self._masses(context) for context in self.after}

    def _masses(self, context: tuple) -> tuple[int, float]:
        counts = self.after[context].values()
        discounts = self.discounts[len(context) + 1]
        return sum(counts), sum(discounts[min(count, 3)] for count in counts)

    def grams(self, text: str | None) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.masses:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.after[ngram[:-1]][ngram[-1]],
            self.masses[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total


def test_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(60, 20, 10, 5) == pytest.approx(
        (0.6, 1.1, 1.8)
    )
    assert kneser_ney.estimate_discounts(9, 0, 1, 1) == kneser_ney.FALLBACK_DISCOUNTS
    assert kneser_ney.estimate_discounts(90, 1, 50, 1) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize(
    "context", [("start", "start"), (b"the", b"of"), (b"new", b"the")]
)
def test_reference_probabilities_sum_to_one(context):
    model = ReferenceKneserNey(TRAINING_TEXTS, 3)
    total = sum(
        model.probability((*context, word)) for word in [*model.words, "unknown"]
    )
    assert total == pytest.approx(1)


@pytest.fixture
def as_if_huge(relays, monkeypatch):
    monkeypatch.setattr(hash_arrays, "FEW_FILES", 4)


@pytest.mark.parametrize(
    ("order", "layout"),
    [*((order, "small_blocks") for order in (1, 3, 4)), (2, "as_if_huge")],
)
def test_scores_match_reference_model(spark, root, order, layout, request):
    request.getfixturevalue(layout)
    model = kneser_ney.train_language_model(
        create_documents_df(spark, TRAINING_TEXTS), root, order
    )
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    assert (model.n_tokens, model.n_words) == (
        reference.words.total(),
        len(reference.words),
    )

    rows = sorted(
        kneser_ney.score_texts(create_documents_df(spark, EVAL_TEXTS), model).collect()
    )
    for row, text in zip(rows, EVAL_TEXTS, strict=True):
        counts = [reference.words[word] for word in tokenize(text)]
        score = sum(
            math.log10(reference.probability(ngram)) for ngram in reference.grams(text)
        )
        base_score = sum(
            math.log10((n + 1) / (model.n_tokens + model.n_words + 1)) for n in counts
        )
        assert (row.n_tokens, row.n_known, row.id) == (
            len(counts),
            sum(map(bool, counts)),
            "extra",
        )
        expected = (score, base_score, 10 ** (-score / len(counts)))
        assert (row.score, row.base_score, row.perplexity) == pytest.approx(
            expected, rel=1e-9
        )


def test_saved_model_scores_identically_when_copied_to_executors(spark, root):
    trained_model = kneser_ney.train_language_model(
        create_documents_df(spark, TRAINING_TEXTS), root, order=2
    )
    assert kneser_ney.load_language_model(spark, root) == trained_model
    copied_model = kneser_ney.load_language_model(spark, root, copy_to_executors=True)
    docs_df = create_documents_df(
        spark, [TRAINING_TEXTS[-1], " ".join(reversed(TRAINING_TEXTS[-1].split()))]
    )
    scores = [
        collect_column_by_id(kneser_ney.score_texts(docs_df, model), "score")
        for model in (trained_model, copied_model)
    ]
    assert scores[0] == scores[1]
    assert scores[0][0] > scores[0][1]


def test_model_trained_on_empty_input_scores_zero(spark, root):
    model = kneser_ney.train_language_model(
        create_documents_df(spark, []), root, 2, copy_to_executors=True
    )
    row = kneser_ney.score_texts(
        create_documents_df(spark, ["two words"]), model
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
