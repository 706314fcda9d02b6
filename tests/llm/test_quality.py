"""Tests for the compression-based quality classifier, including held-out evaluation."""

import pytest
from pyspark.sql import functions as F

from parcelpledge.llm import quality, queries
from parcelpledge.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    create_documents_df,
    generate_text,
)


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate synthetic low-quality text: uppercase words separated by exclamation marks."""
    return "!! ".join(generate_text(seed, n_words).upper().split())


def create_labels_df(spark, labels: list[tuple]):
    return spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        (
            generate_text(doc_id, 150)
            if doc_id % 4
            else generate_low_quality_text(doc_id, 150)
        )
        for doc_id in range(80)
    ]
    return create_documents_df(spark, texts), [
        (doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return quality.train_quality_model(
        examples[0], create_labels_df(spark, examples[1])
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_sample_dir):
    labels_df = read_table(spark, large_sample_dir, "labels")
    held_out_df = queries.quality_scores(spark, large_sample_dir).where("held_out")
    scores_pdf = held_out_df.join(labels_df, "doc_id").toPandas()
    recall = (
        (scores_pdf.predicted == scores_pdf.quality).groupby(scores_pdf.quality).mean()
    )
    assert recall[1] > 0.98 and recall[0] > 0.85
    assert scores_pdf.score.mean() == pytest.approx(scores_pdf.quality.mean(), abs=0.02)
    assert ((scores_pdf.score - scores_pdf.quality) ** 2).mean() < 0.02


def test_filter_scores_full_text_not_just_prefix(spark, model):
    texts = [
        generate_text(100, 30_000),
        generate_text(100, 300) + generate_low_quality_text(101, 30_000),
    ]
    texts += [generate_low_quality_text(101, 300) + generate_text(9, 30_000)]
    docs_df = create_documents_df(spark, texts)
    assert (
        quality.filter_by_quality(docs_df, model, 0.3).collect()
        == docs_df.where("doc_id != 1").collect()
    )


def test_edge_case_scores_are_in_range_and_empty_texts_get_class_prior(spark, model):
    scores = collect_column_by_id(
        quality.score_quality(create_documents_df(spark, EDGE_CASE_TEXTS), model),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:2] == pytest.approx([61 / 82] * 2)


def test_training_ignores_invalid_and_duplicate_labels(spark, examples, model):
    docs_df, labels = examples
    noisy_docs_df = docs_df.union(docs_df).union(
        create_documents_df(spark, [(500, "a"), (501, "b"), (None, "c")])
    )
    noisy_labels = [
        (500, 0),
        (500, 1),
        (501, None),
        (501, 7),
        (None, 1),
        (999, 0),
        *labels,
    ]
    assert (
        quality.train_quality_model(
            noisy_docs_df, create_labels_df(spark, labels + noisy_labels)
        )
        == model
    )


@pytest.mark.parametrize(
    ("marks", "share"), [([], 1 / 2), ([(1, 1), (2, 1), (3, 1)], 4 / 5)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, examples, marks, share
):
    model = quality.train_quality_model(examples[0], create_labels_df(spark, marks))
    assert collect_column_by_id(
        quality.score_quality(examples[0], model), "score"
    ) == pytest.approx([share] * 80)


def test_model_trained_on_small_sample_separates_classes(spark, examples):
    config = quality.TrainingConfig(
        docs_per_label=9, pieces_per_label=4, dictionary_bytes=1_500
    )
    model = quality.train_quality_model(
        examples[0], create_labels_df(spark, examples[1]), config
    )
    assert len(model.good_dictionary) <= 1_500
    filtered_df = quality.filter_by_quality(examples[0], model, 0.5)
    assert filtered_df.agg(F.count("*"), F.min(F.col("doc_id") % 4)).first() == (60, 1)
