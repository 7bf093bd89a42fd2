"""Vector compression with product quantization (Jégou et al., TPAMI 2011).

Codebooks are trained with k-means (Lloyd's algorithm). Subvectors are stored by assigned centroid
in a table bucketed by (position, entry, salt). Partial sums for each cluster therefore need no
shuffle, and after each update only the subvectors whose assignment changed are shuffled. All
arithmetic is on integers, so results are independent of partitioning and task retries.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    expr,
    flatten,
    floor,
    forall,
    from_json,
    lit,
    pmod,
    posexplode,
    size,
    transform,
    xxhash64,
    zip_with,
)

from fieldwright.llm.texts import matrix_to_list_array, to_struct_array
from fieldwright.scratch import scratch_path, scratch_scope
from fieldwright.session import register_pickle_by_value

CLUSTER_KEY = ("position", "entry", "salt")


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Subvector centroids, as `entries[position, entry]`, with x quantized to floor(scale * x)."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    components_per_bucket: int = 32_000_000,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Codebooks:
    """Train one codebook for each of `parts` contiguous, equal-length subvectors, using all rows.

    Centroids are initialized from the `entries` vectors with the smallest keys, or from all vectors
    if there are fewer. Each iteration assigns every subvector to its nearest centroid, then sets
    each centroid to its cluster mean, rounded down. Centroids of empty clusters are unchanged.
    Salting spreads each cluster across buckets, so skewed cluster sizes are safe.

    Vectors that are null or contain a null or non-finite component are skipped. The dimension is
    the most common length divisible by `parts` (the shorter on ties); other lengths are skipped
    too. Null keys sort last, equal keys are ordered by vector, and duplicate rows are each counted.
    The codebooks are empty if there are no valid vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite_df = vectors.filter(_is_finite(vector))
    quantized_df = finite_df.select(
        col(key).alias("key"), _quantize(vector, scale).alias("vector")
    )
    length_counts = quantized_df.groupBy(size("vector").alias("length")).count()
    valid_lengths = length_counts.filter(f"length > 0 AND length % {parts} = 0")
    dimension, num_vectors = valid_lengths.orderBy(desc("count"), "length").first() or (
        0,
        0,
    )
    if not num_vectors:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    quantized_df = quantized_df.filter(size("vector") == dimension)
    subvector_dim = dimension // parts

    seeds = quantized_df.orderBy(asc_nulls_last("key"), "vector").take(entries)
    seeds = np.array([seed.vector for seed in seeds], np.int64).reshape(
        -1, parts, subvector_dim
    )
    codebooks = Codebooks(seeds.swapaxes(0, 1).copy(), scale)

    num_buckets = max(
        num_vectors * dimension // components_per_bucket,
        spark.sparkContext.defaultParallelism,
    )
    slices = array(
        *(
            F.slice("vector", 1 + position * subvector_dim, subvector_dim)
            for position in range(parts)
        )
    )
    salt = pmod(xxhash64("key"), lit(num_buckets)).alias("salt")
    subvectors_df = quantized_df.select(
        salt, posexplode(slices).alias("position", "part")
    )
    with scratch_scope(spark), ExitStack() as cleanup:
        for _ in range(rounds):
            table_name = f"members_{uuid4().hex}"
            cleanup.callback(spark.sql, f"DROP TABLE IF EXISTS {table_name}")
            subvectors_df = write_cluster_assignments(
                subvectors_df, codebooks, table_name, num_buckets
            )
            codebooks = _update_centroids(
                codebooks, aggregate_clusters(subvectors_df, subvector_dim)
            )
    return codebooks


def encode_vectors(
    vectors: DataFrame,
    codebooks: Codebooks,
    vector: str = "embedding",
    output: str = "encoded",
) -> DataFrame:
    """Add each vector's `codes` (the nearest centroid per subvector) and total squared `error`.

    Runs in a single pass without a shuffle. Ties resolve to the lowest centroid index. Rows are
    dropped if the vector is null, contains a null or non-finite component, or does not match the
    codebook dimension. Duplicate rows get identical codes, and empty input yields empty output.
    Other columns are preserved; an existing `output` column is overwritten.
    """
    register_pickle_by_value()
    num_subvectors, _, subvector_dim = codebooks.entries.shape

    def encode_batch(batch: pa.Array) -> pa.Array:
        subvectors = (
            batch.flatten()
            .to_numpy()
            .reshape(-1, num_subvectors, subvector_dim)
            .swapaxes(0, 1)
        )
        codes, errors = zip(
            *map(_find_nearest_centroids, subvectors, codebooks.entries)
        )
        total_error = pa.array(sum(errors), pa.int64())
        return to_struct_array(
            codes=matrix_to_list_array(np.column_stack(codes).astype(np.int32)),
            error=total_error,
        )

    is_valid = (
        _is_finite(vector)
        & (size(vector) == codebooks.dimension)
        & lit(subvector_dim > 0)
    )
    encode_udf = arrow_udf(encode_batch, "codes array<int>, error bigint")
    return vectors.filter(is_valid).withColumn(
        output, encode_udf(_quantize(vector, codebooks.scale))
    )


def decode_vectors(codes: Column, codebooks: Codebooks) -> Column:
    """Reconstruct vectors at the midpoint of each quantization step. Null codes decode to null."""
    codebooks_col = from_json(
        lit(str(codebooks.entries.tolist())), "array<array<array<bigint>>>"
    )
    components = flatten(
        zip_with(codebooks_col, codes, lambda codebook, code: codebook[code])
    )
    return transform(components, lambda component: (component + 0.5) / codebooks.scale)


def write_cluster_assignments(
    subvectors_df: DataFrame, codebooks: Codebooks, table_name: str, num_buckets: int
) -> DataFrame:
    """Assign (salt, position, part) rows to their nearest centroids and write a new bucketed table.

    Rows that already have an `entry` are written to their current bucket, and only those whose
    nearest centroid changed are shuffled. The table is stored in the shared scratch directory, so
    it survives executor loss.
    """
    spark = subvectors_df.sparkSession

    def create_table(df: DataFrame) -> None:
        writer = df.write.format("parquet").bucketBy(num_buckets, *CLUSTER_KEY)
        writer.saveAsTable(table_name, path=scratch_path(spark, "members"))

    def reassign_and_repartition(df: DataFrame) -> DataFrame:
        return df.withColumn("entry", col("nearest")).repartition(
            num_buckets, *CLUSTER_KEY
        )

    assigned_df = subvectors_df.withColumn(
        "nearest", _assign_nearest_centroid(codebooks)
    )
    if "entry" in subvectors_df.columns:
        create_table(assigned_df)
        reassign_and_repartition(
            spark.table(table_name).filter("entry != nearest")
        ).write.insertInto(table_name)
    else:
        create_table(reassign_and_repartition(assigned_df))
    return spark.table(table_name).filter("entry = nearest")


def aggregate_clusters(subvectors_df: DataFrame, subvector_dim: int) -> DataFrame:
    """Compute `count` and elementwise `sums` per salted cluster key. Bucketing avoids a shuffle."""
    return subvectors_df.groupBy(*CLUSTER_KEY).agg(
        F.count("*").alias("count"), _elementwise_sum("part", subvector_dim)
    )


def _update_centroids(codebooks: Codebooks, partial_sums_df: DataFrame) -> Codebooks:
    centroids = codebooks.entries.copy()
    agg_exprs = [F.sum("count"), _elementwise_sum("sums", centroids.shape[2])]
    # Collects at most one row per centroid to the driver.
    for position, entry, count, sums in (
        partial_sums_df.groupBy("position", "entry").agg(*agg_exprs).collect()
    ):
        centroids[position, entry] = np.array(sums) // count
    return replace(codebooks, entries=centroids)


def _elementwise_sum(column: str, length: int) -> Column:
    return expr(
        f"array({', '.join(f'sum({column}[{i}])' for i in range(length))}) AS sums"
    )


def _assign_nearest_centroid(codebooks: Codebooks) -> Column:
    register_pickle_by_value()

    def assign_batch(positions: pa.Array, batch: pa.Array) -> pa.Array:
        subvectors = batch.flatten().to_numpy().reshape(len(batch), -1)
        assignments = np.zeros(len(subvectors), np.int32)
        for position, codebook in enumerate(codebooks.entries):
            mask = positions.to_numpy() == position
            assignments[mask], _ = _find_nearest_centroids(subvectors[mask], codebook)
        return pa.array(assignments)

    return arrow_udf(assign_batch, "int")("position", "part")


def _find_nearest_centroids(
    parts: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subvector's nearest centroid index and its squared distance to that centroid.

    Falls back to Python integers when float64 arithmetic could lose precision.
    """
    max_abs = max(
        np.abs(values, dtype=float).max(initial=0) for values in (parts, codebook)
    )
    is_float_exact = parts.shape[1] * (2 * max_abs) ** 2 < 2**53
    subvectors, centroids = (
        values.astype(float if is_float_exact else object)
        for values in (parts, codebook)
    )
    nearest_indices = (
        (centroids * centroids).sum(axis=1) - 2 * subvectors @ centroids.T
    ).argmin(axis=1)
    squared_distances = ((subvectors - centroids[nearest_indices]) ** 2).sum(axis=1)
    return nearest_indices, (
        squared_distances.astype(np.int64) if is_float_exact else squared_distances
    )


def _is_finite(vector: str) -> Column:
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _quantize(vector: str, scale: int) -> Column:
    return transform(vector, lambda x: floor(x.cast("double") * scale))
