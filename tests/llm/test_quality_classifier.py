"""Tests for the quality classifier's kernel approximation, distributed training and calibration."""

import re
import string
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fieldwright.llm.quality_classifier import (
    NUM_STATISTICS,
    RandomFourierFeatures,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
)
from fieldwright.llm.texts import matrix_to_list_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_column,
    generate_text,
    whitespace_words,
)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = RandomFourierFeatures.draw(bandwidths, 20_000, seed=1)(
        matrix_to_list_array(points)
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_adjacent_violators():
    levels, probabilities = fit_isotonic_regression(
        [(0.9, 2, 2), (0.1, 4, 0), (0.3, 1, 1), (0.5, 3, 1)]
    )
    assert levels == pytest.approx([0.1, 0.45, 0.9]) and probabilities.tolist() == [
        0,
        0.5,
        1,
    ]


def test_distributed_fit_matches_global_ridge_solution_and_learns_circular_boundary(
    spark,
):
    points = np.zeros((900, NUM_STATISTICS))
    points[:, :2] = np.random.default_rng(1).normal(size=(900, 2))
    in_circle = (np.hypot(points[:, 0], points[:, 1]) < 1.2).astype(int)
    labels = pa.array(in_circle, mask=np.arange(900) >= 700)
    table = pa.table(
        {
            "doc_id": range(900),
            "statistics": matrix_to_list_array(points),
            "quality": labels,
        }
    )
    examples_df = spark.createDataFrame(table).repartition(5)
    model = fit_quality_model(examples_df, kernel_width=1.0, ridge=0.1)

    features = model.fourier(matrix_to_list_array(points[:700]))
    gradient = (
        features.T @ (features @ model.weights - in_circle[:700]) + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-6
    scores = np.array(
        collect_ordered_column(score_quality(examples_df, model), "score")
    )
    assert ((scores >= 0.5) == in_circle)[700:].mean() > 0.95
    assert abs(scores[700:].mean() - in_circle[700:].mean()) < 0.05


def statistics_by_hand(text):
    words = whitespace_words(text)
    lines = [line for line in (text or "").split("\n") if whitespace_words(line)]
    chars = "".join(words)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    char_classes = ("[A-Z]", "[0-9]", "[.?]", "[-,;:'\"()]", "!", "[#*$%&|<>]")
    sizes = [(len(words), [text]), (len(chars), words), (len(words), lines)]
    fractions = [
        *((len(re.findall(char_class, chars)), chars) for char_class in char_classes),
        (len(set(words)), words),
        (sum(a == b for a, b in pairwise(words)), words),
        (len(repeated_positions), words),
        (
            sum(
                word.strip(string.punctuation).lower() in ("home", "login")
                for word in words
            ),
            words,
        ),
        (len(lines) - len(set(lines)), lines),
        (
            sum(line.rstrip().rstrip(')"').endswith(tuple(".?!")) for line in lines),
            lines,
        ),
    ]
    sizes, fractions = (
        [n / max(len(items), 1) for n, items in ratios] for ratios in (sizes, fractions)
    )
    return [*np.log1p(sizes), *np.sqrt(fractions)]


def test_document_statistics_match_reference(spark):
    rng = Random(8)
    words = 'a a b Éa, 42 (end.) "Why?" NO! #|> [Home] login ~'.split() + ["\n"] * 4
    texts = [" ".join(rng.choices(words, k=rng.randrange(80))) for _ in range(100)]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS).withColumn(
        "statistics", compute_document_statistics("text")
    )
    expected = list(map(statistics_by_hand, texts + EDGE_CASE_TEXTS))
    assert np.allclose(collect_ordered_column(docs_df, "statistics"), expected)


def test_calibration_matches_leave_one_out_refit_and_min_max_formula(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(60, NUM_STATISTICS))
    labels = (points[:, 0] + rng.normal(size=60) > 0).astype(int)
    examples_df = spark.createDataFrame(
        pa.table({"statistics": matrix_to_list_array(points), "quality": labels})
    )
    model = fit_quality_model(examples_df, features=16, ridge=0.1)

    def leave_one_out_score(row):
        features = model.fourier(matrix_to_list_array(points))
        train_features = np.delete(features, row, axis=0)
        train_labels = np.delete(labels, row)
        inverse = np.linalg.pinv(
            train_features.T @ train_features + 0.1 * np.eye(17), hermitian=True
        )
        return (features[row] @ inverse @ train_features.T @ train_labels).round(3)

    scores = np.array([leave_one_out_score(row) for row in range(60)])

    def mean_label(low, high):
        return labels[(scores >= low) & (scores <= high)].mean()

    def reference_isotonic_fit(score):
        upper_bounds = scores[scores >= score]
        return max(
            min(mean_label(low, high) for high in upper_bounds)
            for low in scores[scores <= score]
        )

    fitted = np.array([reference_isotonic_fit(score) for score in scores])
    assert sorted(set(model.chances)) == pytest.approx(sorted(set(fitted)))
    for level, probability in zip(model.levels, model.chances):
        pooled_scores = scores[np.isclose(fitted, probability)]
        assert pooled_scores.min() <= level.round(6) <= pooled_scores.max()


def test_corrupted_texts_score_low_and_edge_cases_get_valid_scores(spark):
    rng = Random(5)
    corruptions = [
        str.upper,
        lambda t: t.replace(" ", " | "),
        lambda t: f"{t[:6]} " * 90,
    ]
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(240)]
    texts = [
        rng.choice(corruptions)(text) if n % 3 == 0 else text
        for n, text in enumerate(texts)
    ]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS).withColumn(
        "statistics", compute_document_statistics("text")
    )
    labelled_df = docs_df.selectExpr(
        "*", "if(doc_id < 150, int(doc_id % 3 > 0), NULL) AS quality"
    )
    scores = collect_ordered_column(
        score_quality(docs_df, fit_quality_model(labelled_df)), "score"
    )
    assert [score >= 0.3 for score in scores[150:240]] == [
        n % 3 > 0 for n in range(150, 240)
    ]
    assert all(0 <= score <= 1 for score in scores) and len(set(scores[240:243])) == 1


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, ["a", None]).withColumn(
        "statistics", compute_document_statistics("text")
    )
    model = fit_quality_model(docs_df.selectExpr("*", "NULL AS quality"))
    assert collect_ordered_column(score_quality(docs_df, model), "score") == [0.5, 0.5]
