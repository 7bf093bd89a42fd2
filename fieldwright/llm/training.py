"""Training utilities: holdout splits, deterministic sampling and small-scale optimization."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fieldwright.functions.columns import ColumnOrName, as_column
from fieldwright.scratch import materialize


def is_held_out(key: ColumnOrName, num_folds: int = 5) -> Column:
    """Return whether the key hashes to the holdout fold. Null keys are never held out."""
    return coalesce(crc32(as_column(key).cast("string")) % num_folds == 0, lit(False))


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> DataFrame:
    """Return up to `max_rows` distinct rows with the lowest content hashes, materialized for reuse.

    The sample is independent of partitioning and duplicate rows. The first pass oversamples by
    about 2x; it is retried with a larger fraction only if most rows are duplicates.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), struct(*df.columns)), 1)
    fraction = 2 * max_rows / max(df.count(), 1)
    while True:
        candidates = materialize(df.filter(row_hash <= fraction * 2.0**63).distinct())
        lowest_hashes = (
            candidates.select(row_hash.alias("draw")).orderBy("draw").limit(max_rows)
        )
        sample_size, max_hash = lowest_hashes.agg(count("*"), F.max("draw")).first()
        if sample_size == max_rows or fraction >= 1:
            return candidates.filter(row_hash <= lit(max_hash))
        fraction *= 2 * max_rows / max(sample_size, 1)


def minimize_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Find the minimizer of a smooth function with BFGS. `loss_fn` returns (value, gradient)."""
    params = initial_params
    identity = np.eye(len(initial_params))
    loss, gradient = loss_fn(params)
    inverse_hessian = identity / max(np.linalg.norm(gradient), 1)
    for _ in range(max_iter):
        step = -inverse_hessian @ gradient
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        gradient_delta = trial[1] - gradient
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement < 1e-6:
            break
        if (curvature := gradient_delta @ step) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params
