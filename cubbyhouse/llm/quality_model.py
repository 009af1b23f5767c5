"""A quality classifier over document statistics: kernel ridge regression with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the
fit linear. Each partition computes partial sums of the normal equations, whose size is independent of
the data, so all labelled documents are used. Isotonic regression then calibrates the ridge scores into
probabilities. It is fitted on leave-one-out scores, so no holdout set is needed.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    width_bucket,
)

from cubbyhouse.llm.batches import Batches, make_batch_udf
from cubbyhouse.llm.documents import text_or_empty
from cubbyhouse.llm.stop_words import STOP_WORDS
from cubbyhouse.sources.scratch import materialize

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,",
    "other_punctuation": "!\"'()-:;?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "vocabulary_growth",
    "compressed",
    "stop_words",
    "top_word",
    "duplicate_lines",
    *_BYTE_CLASSES,
)
# Statistics are clipped to this many standard deviations, so outliers stay close to the training data.
MAX_DEVIATIONS = 4
CALIBRATION_STEPS = 256
ROWS_PER_BLOCK = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(
                (statistics - self.centre) / self.spread,
                -MAX_DEVIATIONS,
                MAX_DEVIATIONS,
            )
            @ self.frequencies
        )
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            self.frequencies.shape[1]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a monotonic calibration curve mapping raw scores (``knots``) to probabilities (``chances``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability that a document with these ``text_statistics`` is high quality."""

        def predict_proba(column: pa.Array) -> pa.Array:
            raw_scores = [
                self.features(block) @ self.weights for _, block in _iter_blocks(column)
            ]
            return pa.array(
                np.interp(np.concatenate([[], *raw_scores]), self.knots, self.chances)
            )

        return arrow_udf(predict_proba, "double")(statistics)


def text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` over the full text. All values are 0 for a null or empty text."""
    class_masks = np.array(
        [
            [chr(byte) in chars for byte in range(256)]
            for chars in _BYTE_CLASSES.values()
        ],
        np.int64,
    )
    stop_words = [word.encode() for word in STOP_WORDS]

    def compute_statistics(data: bytes, compressed: bytes) -> list[float]:
        word_counts = Counter(data.lower().split())
        lines = [line for line in data.split(b"\n") if line.strip()]
        n_words = word_counts.total()
        n_bytes = max(len(data), 1)
        ratios = [
            sum(word_counts.get(word, 0) for word in stop_words) / max(n_words, 1),
            max(word_counts.values(), default=0) / max(n_words, 1),
            (sum(map(len, lines)) - sum(map(len, set(lines)))) / n_bytes,
            *class_masks
            @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            / n_bytes,
        ]
        return [
            math.log1p(n_words),
            math.log1p(len(data) / max(n_words, 1)),
            math.log1p(n_words / max(len(lines), 1)),
            math.log1p(len(word_counts)) / math.log(n_words + 2),
            min(len(compressed), len(data)) / n_bytes,
            *map(math.sqrt, ratios),
        ]

    def compute_batch_statistics(texts: list[bytes]) -> list[list[float]]:
        return list(
            map(
                compute_statistics,
                texts,
                map(zstandard.ZstdCompressor(level=1).compress, texts),
            )
        )

    return make_batch_udf(compute_batch_statistics, "array<double>")(
        coalesce(text, lit("")).cast("binary")
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each document."""
    return docs.select("doc_id", text_statistics(text_or_empty()).alias("statistics"))


def fit(
    doc_stats: DataFrame,
    labels: DataFrame,
    frequencies: int = 160,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on the ``compute_document_statistics`` rows that have a ``quality`` of 0 or 1 in ``labels``.

    Null labels and ids are ignored, and multiple labels for one id are averaged. With no labels, every
    score is 0.5; with a single class, every score is that class. ``bandwidth`` is in standard deviations.
    """
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    examples = materialize(
        doc_stats.join(targets, "doc_id").select("statistics", "target")
    )
    moments = examples.agg(
        *[
            _aggregate_elementwise(name, "statistics", len(STATISTICS))
            for name in ("avg", "stddev_pop")
        ]
    )
    mean, std = np.nan_to_num(np.array(moments.first(), float))
    projection = np.random.default_rng(seed).normal(
        scale=1 / bandwidth, size=(len(STATISTICS), frequencies)
    )
    feature_map = FourierFeatures(mean, np.maximum(std, 0.05), projection)

    gram, rhs = _compute_normal_equations(examples, feature_map, 2 * frequencies)
    inverse = np.linalg.inv(gram + penalty * np.eye(len(gram)))
    weights = inverse @ rhs

    def compute_leave_one_out_scores(batches: Batches) -> Batches:
        for vectors, target in _iter_training_blocks(batches, feature_map):
            leverage = ((vectors @ inverse) * vectors).sum(axis=1)
            yield pa.record_batch(
                {
                    "raw": (vectors @ weights - leverage * target) / (1 - leverage),
                    "target": target,
                }
            )

    score_bin = width_bucket("raw", lit(-0.5), lit(1.5), lit(CALIBRATION_STEPS))
    binned = examples.mapInArrow(
        compute_leave_one_out_scores, "raw double, target double"
    ).groupBy(score_bin)
    bin_totals = sorted(binned.agg(count("*"), F.sum("raw"), F.sum("target")).collect())
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic([row[1:] for row in bin_totals] or [(1, 0.0, 0.5)]),
    )


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model to ``labels`` and return ``doc_id`` and ``score`` for every row. Texts are read once, in full.

    The score depends only on the text, so duplicate rows get the same score and null is scored as empty
    text. Other columns are ignored, and empty input returns no rows.
    """
    doc_stats = materialize(compute_document_statistics(docs))
    return doc_stats.select(
        "doc_id", fit(doc_stats, labels).score(col("statistics")).alias("score")
    )


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged. Does not shuffle."""
    return docs.filter(model.score(text_statistics(text_or_empty())) >= min_score)


def fit_isotonic(bins: list[tuple[int, float, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators in sorted ``(count, score sum, target sum)`` bins; return mean scores and mean targets."""
    pools: list[np.ndarray] = []
    for pool in np.array(bins, float):
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, target_sums = np.transpose(pools)
    return score_sums / counts, target_sums / counts


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``Z.T @ Z`` and ``Z.T @ y``. Per-partition partial sums are shuffled and combined by matrix row."""

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros((n_features, n_features + 1))
        for vectors, target in _iter_training_blocks(batches, feature_map):
            sums += vectors.T @ np.column_stack([vectors, target])
        yield pa.record_batch({"row": range(n_features), "cells": list(sums)})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "row long, cells array<double>"
    ).groupBy("row")
    augmented_matrix = np.zeros((n_features, n_features + 1))
    for row_index, row_values in partial_sums.agg(
        _aggregate_elementwise("sum", "cells", n_features + 1)
    ).collect():
        augmented_matrix[row_index] = row_values
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def _iter_training_blocks(
    batches: Batches, feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        targets = batch["target"].to_numpy()
        for offset, block in _iter_blocks(batch["statistics"]):
            yield feature_map(block), targets[offset : offset + len(block)]


def _iter_blocks(statistics: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    matrix = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
    return (
        (offset, matrix[offset : offset + ROWS_PER_BLOCK])
        for offset in range(0, len(matrix), ROWS_PER_BLOCK)
    )


def _aggregate_elementwise(agg_func: str, column: str, size: int) -> Column:
    return expr(
        "array("
        + ", ".join(f"{agg_func}({column}[{index}])" for index in range(size))
        + ")"
    )
