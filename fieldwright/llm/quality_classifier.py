"""Score document quality with kernel ridge regression over text statistics.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, so training
needs only aggregates whose size depends on the number of features, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
)

from fieldwright.functions.columns import ColumnOrName
from fieldwright.llm.line_counts import compute_line_stats, share
from fieldwright.llm.texts import map_text_batches, matrix_to_list_array, segment_sums
from fieldwright.scratch import materialize
from fieldwright.session import register_pickle_by_value

# Document size and ratio statistics, as (numerator, denominator) pairs of summed line counts.
_SIZE_FEATURES = (("words", "documents"), ("chars", "words"), ("words", "filled"))
_RATIO_FEATURES = (
    *(
        (name, "chars")
        for name in ("upper", "digits", "stops", "commas", "bangs", "symbols")
    ),
    *(
        (name, "words")
        for name in ("new_words", "stutters", "repeat_words", "navigation")
    ),
    *((name, "filled") for name in ("duplicate", "sentence_ended")),
)
NUM_STATISTICS = len(_SIZE_FEATURES) + len(_RATIO_FEATURES)
# Prevents scaling from amplifying noise in near-constant statistics.
_MIN_STDDEV = 0.05
# For calibration, ridge scores are clipped to this range and rounded to three decimals.
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class RandomFourierFeatures:
    """A feature map whose dot product approximates a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, features: int, seed: int
    ) -> RandomFourierFeatures:
        """Sample a feature map for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = (
            statistics.flatten()
            .to_numpy()
            .reshape(len(statistics), len(self.frequencies))
        )
        fourier_features = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([fourier_features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` over Fourier features, with an isotonic calibration curve.

    The curve maps raw scores (`levels`) to probabilities (`chances`).
    """

    fourier: RandomFourierFeatures
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray


def compute_document_statistics(text: ColumnOrName) -> Column:
    """Compute the classifier's input vector: log-transformed sizes and square roots of ratios.

    The statistics cover length, character classes and repetition over the full, untruncated text.
    They are all 0 for null or empty text.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        counts, first_line = compute_line_stats(texts)
        totals = {
            name: segment_sums(values, first_line) for name, values in counts.items()
        }
        totals["documents"] = np.ones(len(texts))
        sizes = [
            np.log1p(share(totals[numerator], totals[denominator]))
            for numerator, denominator in _SIZE_FEATURES
        ]
        ratios = [
            np.sqrt(share(totals[numerator], totals[denominator]))
            for numerator, denominator in _RATIO_FEATURES
        ]
        return matrix_to_list_array(np.column_stack(sizes + ratios))

    return map_text_batches(compute_batch, pa.list_(pa.float64()), text)


def fit_quality_model(
    examples: DataFrame,
    features: int = 256,
    kernel_width: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
    statistics: str = "statistics",
    label: str = "quality",
) -> QualityModel:
    """Fit the classifier on rows with `compute_document_statistics` and a label (1 good, 0 bad).

    `kernel_width` is measured in standard deviations, computed over both labeled and unlabeled
    rows. Each partition accumulates its own normal equations, and only their sum is collected.
    Calibration uses closed-form leave-one-out scores to avoid in-sample bias. Duplicate rows are
    counted separately. If no rows are labeled, every document scores 0.5.
    """
    register_pickle_by_value()
    dataset = materialize(
        examples.select(
            col(statistics).alias("x"), col(label).cast("double").alias("y")
        )
    )
    stddevs = dataset.agg(
        *(stddev_pop(col("x")[i]) for i in range(NUM_STATISTICS))
    ).first()
    scales = np.array([max(round(stddev or 0, 6), _MIN_STDDEV) for stddev in stddevs])
    feature_map = RandomFourierFeatures.draw(kernel_width * scales, features, seed)

    labeled_df = dataset.dropna()
    gram = _compute_gram_matrix(labeled_df, feature_map)
    # Avoid `inv`: OpenBLAS's threaded LU can deadlock in a process that has forked to start Spark.
    gram_inverse = np.linalg.pinv(
        gram[:-1, :-1] + ridge * np.eye(features + 1), hermitian=True
    )
    weights = gram_inverse @ gram[:-1, -1]
    bins = _bin_leave_one_out_scores(labeled_df, feature_map, weights, gram_inverse)
    return QualityModel(
        feature_map, weights, *fit_isotonic_regression(bins or [(0.0, 1, 0.5)])
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    statistics: str = "statistics",
    output: str = "score",
) -> DataFrame:
    """Add the probability that each document is good, given its `compute_document_statistics`.

    No shuffle is required. Null or empty text scores the same as any text without words. Identical
    statistics, and therefore duplicate rows, get identical scores. Null statistics are treated as
    all zeros. Empty input produces empty output. Other columns are preserved; an existing `output`
    column is overwritten.
    """
    register_pickle_by_value()

    def score_batch(inputs: pa.Array) -> pa.Array:
        raw_scores = model.fourier(inputs) @ model.weights
        return pa.array(np.interp(raw_scores, model.levels, model.chances).round(6))

    input_col = coalesce(statistics, array_repeat(lit(0.0), NUM_STATISTICS))
    return docs.withColumn(output, arrow_udf(score_batch, "double")(input_col))


def fit_isotonic_regression(
    bins: Sequence[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to bins of (score, row count, positive count).

    Uses the pool adjacent violators algorithm (PAVA). Each pool becomes one point at its mean score.
    """
    pools: list[np.ndarray] = []
    for score, n_rows, n_positives in sorted(bins):
        pool = np.array([score * n_rows, n_rows, n_positives], float)
        while pools and pools[-1][2] * pool[1] > pool[2] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, n_rows, n_positives = np.array(pools).T
    return score_sums / n_rows, n_positives / n_rows


def _compute_gram_matrix(
    labeled_df: DataFrame, feature_map: RandomFourierFeatures
) -> np.ndarray:
    """Compute the Gram matrix of the features, with the label appended as the last column."""
    dim = len(feature_map.phases) + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            augmented = np.column_stack(
                [feature_map(batch["x"]), batch["y"].to_numpy()]
            )
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": gram.ravel()[flat_indices]}
        )

    partial_sums = labeled_df.mapInArrow(
        aggregate_partition, "cell bigint, value double"
    ).groupBy("cell")
    flat_indices, values = (
        column.to_numpy() for column in partial_sums.sum("value").toArrow().columns
    )
    upper_triangle = np.bincount(flat_indices, values, dim * dim).reshape(dim, dim)
    return upper_triangle + np.triu(upper_triangle, 1).T


def _bin_leave_one_out_scores(
    labeled_df: DataFrame,
    feature_map: RandomFourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, int, float]]:
    def compute_loo_scores(inputs: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = feature_map(inputs)
        leverage = ((design_matrix @ gram_inverse) * design_matrix).sum(axis=1)
        scores = (design_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(scores.clip(*_SCORE_RANGE).round(3))

    scored_df = labeled_df.select(
        arrow_udf(compute_loo_scores, "double")("x", "y").alias("level"), "y"
    )
    return [
        tuple(row)
        for row in scored_df.groupBy("level").agg(count("*"), F.sum("y")).collect()
    ]
