import math
import random
import re
import zlib
from itertools import groupby

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col

from cubbyhouse.llm import quality_model
from cubbyhouse.llm.documents import read_table
from cubbyhouse.llm.queries import quality_scores
from cubbyhouse.llm.stop_words import STOP_WORDS
from tests.llm.support import (
    add_edge_cases,
    make_documents_df,
    assign_doc_ids,
    prose,
    add_clashing_columns,
)
from tests.support import to_multiset

# Synthetic documents; every fourth one is low quality.
ROWS = assign_doc_ids(
    prose(seed).replace(" ", "$$ ") if seed % 4 == 0 else prose(seed)
    for seed in range(120)
)
LABELS = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(90)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def reference_statistics(text: str | None) -> list[float]:
    """Compute each document statistic in a separate pass over the text's bytes."""
    data = (text or "").encode()
    words = re.findall(rb"\S+", data.lower())
    lines = [line for line in data.split(b"\n") if re.search(rb"\S", line)]
    n_words, n_bytes = len(words) or 1, len(data) or 1
    char_classes = [
        rb"[A-Z]",
        rb"[0-9]",
        rb"[.,]",
        rb"[!\"'():;?-]",
        rb"[#-&*+/<=>@\[-`{-~]",
    ]
    return [
        math.log(1 + len(words)),
        math.log(1 + len(data) / n_words),
        math.log(1 + len(words) / (len(lines) or 1)),
        math.log(1 + len(set(words)), len(words) + 2),
        min(len(zstandard.compress(data, 1)), len(data)) / n_bytes,
        math.sqrt(sum(word.decode() in STOP_WORDS for word in words) / n_words),
        math.sqrt(max(map(words.count, words), default=0) / n_words),
        math.sqrt(
            sum(len(line) for i, line in enumerate(lines) if line in lines[:i])
            / n_bytes
        ),
        *[
            math.sqrt(len(re.findall(char_class, data)) / n_bytes)
            for char_class in char_classes
        ],
    ]


def reference_calibration(
    scores: np.ndarray, targets: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit isotonic regression to binned scores with the max-min formula and return the knots and probabilities."""
    bins = np.clip(np.floor((scores + 0.5) / 2 * 256), -1, 256)
    nonempty_bins = sorted(set(bins))
    means = {
        (a, b): targets[(a <= bins) & (bins <= b)].mean()
        for a in nonempty_bins
        for b in nonempty_bins
        if a <= b
    }
    fitted = {
        i: max(
            min(means[a, b] for b in nonempty_bins if b >= i)
            for a in nonempty_bins
            if a <= i
        )
        for i in nonempty_bins
    }
    pools = {
        probability: np.isin(bins, list(pool))
        for probability, pool in groupby(nonempty_bins, fitted.get)
    }
    return [scores[mask].mean() for mask in pools.values()], list(pools)


def test_scores_match_leave_one_out_refitting(spark, many_tasks):
    # Add label noise so that the calibration has steps between 0 and 1.
    rng = random.Random(3)
    noisy_labels = [(doc_id, label ^ (rng.random() < 0.15)) for doc_id, label in LABELS]
    rows = assign_doc_ids(text for _, text in add_edge_cases(ROWS))
    docs_df = make_documents_df(spark, rows)
    statistics = np.array([reference_statistics(text) for _, text in rows])
    statistics_df = quality_model.compute_document_statistics(docs_df)
    assert np.array(
        [row.statistics for row in statistics_df.sort("doc_id").collect()]
    ) == pytest.approx(statistics)

    train_statistics = statistics[: len(noisy_labels)]
    targets = np.array([label for _, label in noisy_labels], float)
    projection = np.random.default_rng(0).normal(
        scale=1 / 3, size=(statistics.shape[1], 160)
    )
    features = quality_model.FourierFeatures(
        train_statistics.mean(0), np.maximum(train_statistics.std(0), 0.05), projection
    )(statistics)
    kernel = features @ features.T
    train_indices = np.arange(len(noisy_labels))

    def compute_ridge_scores(indices: np.ndarray) -> np.ndarray:
        return kernel[:, indices] @ np.linalg.solve(
            kernel[np.ix_(indices, indices)] + 0.1 * np.eye(len(indices)),
            targets[indices],
        )

    leave_one_out_scores = np.array(
        [compute_ridge_scores(np.delete(train_indices, i))[i] for i in train_indices]
    )
    knots, probabilities = reference_calibration(leave_one_out_scores, targets)
    actual = (
        quality_model.score_documents(docs_df, labels(spark, noisy_labels))
        .sort("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        np.interp(compute_ridge_scores(train_indices), knots, probabilities), abs=1e-6
    )
    assert len(knots) > 2


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 3))
    features = quality_model.FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000))
    )(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_distributed_fit_matches_closed_form_ridge_solution(spark, many_tasks):
    statistics_df = quality_model.compute_document_statistics(
        make_documents_df(spark, ROWS[:90])
    )
    model = quality_model.fit(
        statistics_df, labels(spark, LABELS), frequencies=8, penalty=0.5
    )
    features = model.features(
        np.array([row.statistics for row in statistics_df.orderBy("doc_id").collect()])
    )
    expected_weights = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(16),
        features.T @ [label for _, label in LABELS],
    )
    assert model.weights == pytest.approx(expected_weights)
    assert all(np.diff(model.knots) > 0) and all(np.diff(model.chances) > 0)


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = quality_model.fit_isotonic(
        [(1, 0.0, 0), (1, 1.0, 1), (3, 6.0, 0), (2, 6.0, 2)]
    )
    assert knots.tolist() == [0, 1.75, 3] and probabilities.tolist() == [0, 0.25, 1]


def test_held_out_sample_has_high_recall_and_low_brier_score(spark, larger_source):
    scores_df = quality_scores(spark, larger_source)
    rows = (
        scores_df.join(read_table(spark, larger_source, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [row.predicted == quality for row in rows if row.quality == quality]
            )
            >= 0.9
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.03


def test_edge_cases_are_scored_and_held_out_labels_do_not_leak(spark, make_corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    rows = add_edge_cases([*ROWS, (500, prose(500, 40_000))])
    docs_df = add_clashing_columns(make_documents_df(spark, rows))
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in LABELS
    ] * 2 + [(None, 1), (100, None), (999, 0)]
    corpora = [
        make_corpus(documents=docs_df, labels=labels(spark, label_rows))
        for label_rows in (LABELS, flipped_labels)
    ]
    baseline_rows, flipped_rows = (
        quality_scores(spark, corpus).sort("doc_id", "score").collect()
        for corpus in corpora
    )
    assert len(baseline_rows) == len(rows)
    assert [row.score for row in baseline_rows] == pytest.approx(
        [row.score for row in flipped_rows]
    )
    for row in baseline_rows:
        assert (
            0 <= row.score <= 1
            and row.predicted == (row.score >= 0.5)
            and row.held_out == is_held_out(row.doc_id)
        )


def test_filter_keeps_unseen_high_quality_rows_unchanged(spark):
    docs_df = add_clashing_columns(make_documents_df(spark, ROWS))
    model = quality_model.fit(
        quality_model.compute_document_statistics(docs_df), labels(spark, LABELS)
    )
    assert to_multiset(
        quality_model.drop_low_quality_documents(docs_df, model)
    ) == to_multiset(docs_df.filter(col("doc_id") % 4 != 0))


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, known, score):
    scores_df = quality_model.score_documents(
        make_documents_df(spark, ROWS[:5]), labels(spark, known)
    )
    assert [row.score for row in scores_df.collect()] == [score] * 5


def test_empty_input_returns_no_scores(spark):
    assert (
        quality_model.score_documents(
            make_documents_df(spark, []), labels(spark, LABELS)
        ).collect()
        == []
    )
