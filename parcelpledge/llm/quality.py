"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. A document is compressed with each,
and its *margin* is (bad size - good size) / uncompressed size. Documents are compressed in short
segments, because on long inputs back-references into the text itself would replace the dictionary.

Platt scaling, fitted on labelled documents held out from dictionary training, converts the margin
into the probability of being good. It uses the margin's percentile: obvious junk produces such
extreme outliers that a linear fit on raw margins would be too flat near the decision boundary.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpledge.llm.execution import apply_text_udf, store, sanitize_text
from parcelpledge.sources.scratch import release

SEGMENT_BYTES = 512
_COMPRESSION_LEVEL = 1

# Margins of short texts are noisy, so each is smoothed with this many extra bytes of typical text.
_SMOOTHING_BYTES = 48

_PERCENTILES = np.linspace(0, 1, 51)

# L2 regularization keeps the coefficients finite when the labelled sample is perfectly separable.
# The intercept is barely penalized, since a penalty on it would shift the decision boundary.
_RIDGE = np.diag([1e-9, 1e-4])


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the labelled sample, which is selected by hash and is therefore deterministic.

    Up to ``docs_per_label`` documents are sampled per label, and a third are held out for calibration.
    The rest supply up to ``pieces_per_label`` segments to a dictionary of up to ``dictionary_bytes``.
    """

    docs_per_label: int = 6_000
    pieces_per_label: int = 8_000
    dictionary_bytes: int = 32 * 1024


@dataclass(frozen=True)
class QualityModel:
    """The two compression dictionaries, the prior probability of good text and optional calibration.

    The calibration consists of margin quantiles and a linear model from percentile to log odds.
    """

    bad_dictionary: bytes
    good_dictionary: bytes
    good_share: float
    margins: tuple[float, ...] = ()
    intercept: float = 0.0
    slope: float = 0.0

    def score(self, text_col: str) -> Column:
        """Return the probability that the text is good. Empty or null text gets the prior, ``good_share``."""
        if not self.margins:
            return F.lit(self.good_share)
        return apply_text_udf(self._scores, text_col, "double")

    def savings(self, texts: pa.Array) -> pa.Array:
        """Return the total bytes saved per text by using the good dictionary instead of the bad one."""
        compressors = [
            _build_compressor(self.bad_dictionary),
            _build_compressor(self.good_dictionary),
        ]
        savings = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            segment_size = (
                math.ceil(len(text) / max(1, round(len(text) / SEGMENT_BYTES))) or 1
            )
            segments = [
                text[start : start + segment_size]
                for start in range(0, len(text), segment_size)
            ]
            bad_size, good_size = (
                sum(map(len, map(compressor.compress, segments)))
                for compressor in compressors
            )
            savings.append(bad_size - good_size)
        return pa.array(savings, pa.int64())

    def _scores(self, texts: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).to_numpy()
        margins = _margins(
            self.savings(texts).to_numpy(), sizes, np.median(self.margins)
        )
        logits = self.intercept + self.slope * np.interp(
            margins, self.margins, _PERCENTILES
        )
        return pa.array(np.where(sizes > 0, _logistic(logits), self.good_share))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a classifier on the documents that ``labels`` marks 1 (good) or 0 (bad).

    Null or invalid labels, ids with conflicting labels and ids without a document are ignored, and
    each id counts once. If either class has no examples, every text is scored with the smoothed prior.
    """
    raw_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    mean_labels = (
        raw_labels.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    valid_labels = store(
        mean_labels.where("label IN (0, 1)").join(texts, "id", "left_semi"), "labels"
    )
    label_counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("label").count().collect())

    bad_ids, good_ids = (
        _sample_ids(valid_labels, label, config.docs_per_label) for label in (0, 1)
    )
    grouped_texts = texts.join(F.broadcast(bad_ids.union(good_ids)), "id").groupBy(
        "id", "label", "calibrates"
    )
    sample = store(grouped_texts.agg(F.max("text").alias("text")), "labelled_sample")
    dictionaries = [
        _train_dictionary(sample.where("NOT calibrates"), label, config)
        for label in (0, 1)
    ]
    model = QualityModel(
        *dictionaries,
        good_share=(label_counts[1] + 1) / (label_counts[0] + label_counts[1] + 2),
    )

    metric_cols = [
        apply_text_udf(model.savings, "text", "long"),
        F.octet_length("text"),
    ]
    calibration_data = sample.where("calibrates AND text != ''").select(
        "label", *metric_cols
    )
    model = _calibrate(
        model, np.reshape(sorted(calibration_data.collect()), (-1, 3)), label_counts
    )
    release(valid_labels, sample)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability that the row's full text is good."""
    return docs.withColumn("score", model.score(text_col))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.where(model.score(text_col) >= min_score)


def _margins(savings: np.ndarray, sizes: np.ndarray, prior_margin: float) -> np.ndarray:
    return (savings + _SMOOTHING_BYTES * prior_margin) / (sizes + _SMOOTHING_BYTES)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample_ids(labels: DataFrame, label: int, max_ids: int) -> DataFrame:
    """Sample up to ``max_ids`` ids with the given label, flagging every third as ``calibrates``."""
    hash_order = [F.xxhash64("id"), "id"]
    sampled_ids = (
        labels.where(F.col("label") == label).orderBy(*hash_order).limit(max_ids)
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy(*hash_order))
    return sampled_ids.withColumn("calibrates", row_number % 3 == 2)


def _train_dictionary(sample: DataFrame, label: int, config: TrainingConfig) -> bytes:
    """Train a dictionary on hash-shuffled segments, drawn round-robin from the label's documents."""
    data = F.col("text").cast("binary")
    starts = F.sequence(F.lit(1), F.octet_length(data), F.lit(SEGMENT_BYTES))
    shuffled_starts = F.array_sort(
        F.transform(starts, lambda start: F.array(F.hash("id", start), start))
    )
    exploded = F.posexplode(
        F.transform(
            shuffled_starts, lambda pair: F.substring(data, pair[1], SEGMENT_BYTES)
        )
    )
    label_docs = sample.where((F.col("label") == label) & (F.col("text") != ""))
    segments = label_docs.select(exploded).orderBy("pos", F.xxhash64("col"))
    samples = [bytes(row.col) for row in segments.take(config.pieces_per_label)]
    try:
        size = config.dictionary_bytes
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to using them as a raw content dictionary.
        return b"".join(samples)[: config.dictionary_bytes]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _calibrate(
    model: QualityModel, calibration_data: np.ndarray, label_counts: dict
) -> QualityModel:
    """Fit Platt scaling with damped Newton steps, reweighting each class to its true proportion."""
    labels, savings, sizes = calibration_data.T.astype(int)
    sample_counts = np.bincount(labels, minlength=2)
    if not sample_counts.all():
        return model
    margins = _margins(savings, sizes, np.median(savings / sizes))
    knots = np.quantile(margins, _PERCENTILES)
    features = np.column_stack(
        [np.ones(len(labels)), np.interp(margins, knots, _PERCENTILES)]
    )
    weights = (
        np.array([label_counts[0], label_counts[1]])
        / sum(label_counts.values())
        * len(labels)
        / sample_counts
    )[labels]

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + coefs @ _RIDGE @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(50):
        scores = _logistic(features @ coefs)
        hessian = (features.T * weights * scores * (1 - scores)) @ features + _RIDGE
        neg_gradient = features.T @ (weights * (labels - scores)) - _RIDGE @ coefs
        step = np.linalg.solve(hessian, neg_gradient)
        coefs = min(
            (coefs + step / 4**n_backtracks for n_backtracks in range(6)), key=loss
        )
    intercept, slope = coefs.tolist()
    return replace(
        model, margins=tuple(knots.tolist()), intercept=intercept, slope=slope
    )
