"""Cluster cost centres by the product types they request."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, from_json, lit
from pyspark.sql.types import StructType

from fieldwright.operators.keyed import lookup
from fieldwright.operators.ordered import assign_ids
from fieldwright.scratch import materialize
from fieldwright.session import run_concurrently
from fieldwright.sources.erp import requisition_items
from fieldwright.sources.store import Store
from fieldwright.tables import PRODUCTS

NUM_SEGMENTS = 6
MIN_LINES = 10
# k-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 4


def segment_cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cost centres with similar material profiles into segments for joint stock planning.

    A profile is the share of a cost centre's items in each product type. `distance` is the
    Euclidean distance from the profile to its segment's centroid.
    """
    shares = materialize(_compute_type_shares(Store(spark, data_dir)))
    assignments = materialize(_cluster_profiles(shares))
    return _compute_centroid_distances(
        lookup(shares, assignments, ["cost_center"]), assignments
    )


def _compute_type_shares(store: Store) -> DataFrame:
    """Return profiles in long format, with one row per cost centre and requested product type."""
    product_types = store.read(PRODUCTS).selectExpr(
        "product_id AS catalog_product_id", "product_type_id"
    )
    counts = (
        lookup(
            requisition_items(store, "cost_center"),
            product_types,
            ["catalog_product_id"],
            "inner",
        )
        .dropna(subset=["cost_center", "product_type_id"])
        .groupBy("cost_center", "product_type_id")
        .count()
    )
    totals = counts.groupBy("cost_center").agg(F.sum("count").alias("lines"))
    eligible_counts = lookup(
        counts, totals.filter(col("lines") >= MIN_LINES), ["cost_center"], "inner"
    )
    return eligible_counts.selectExpr(
        "cost_center", "lines", "product_type_id", "count / lines AS share"
    )


def _cluster_profiles(shares: DataFrame) -> DataFrame:
    """Assign each cost centre a `segment`, using sparse vectors with one dimension per type."""
    distinct_types = shares.select("product_type_id").distinct()
    type_indices = assign_ids(
        distinct_types, ["product_type_id"], "dimension", start_after=-1
    )
    num_dimensions = type_indices.count()
    if not num_dimensions:
        return shares.select("cost_center", lit(0).alias("segment"))
    # No built-in function creates a sparse vector, but `from_json` can parse its storage fields.
    sparse_fields = "entries.dimension AS indices, entries.share AS values"
    vector_json = expr(
        f"to_json(struct(struct(0 AS type, {num_dimensions} AS size, {sparse_fields}) vector))"
    )
    vector = from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
    profiles = materialize(
        lookup(shares, type_indices, ["product_type_id"])
        .groupBy("cost_center")
        .agg(expr("sort_array(collect_list(struct(dimension, share))) AS entries"))
        .select("cost_center", vector.alias("features"))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=NUM_SEGMENTS,
            seed=seed,
            maxIter=100,
            solver="row",
            predictionCol="segment",
        )
        return kmeans.fit(profiles)

    models = run_concurrently(
        shares.sparkSession, [partial(fit_kmeans, seed) for seed in range(NUM_RESTARTS)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).select("cost_center", "segment")


def _compute_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each profile to its segment's centroid.

    Profiles are sparse, so each absent type contributes the square of the segment's mean share.
    Both broadcast tables have only one row per segment.
    """
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("members"))
    centroids = materialize(
        shares.groupBy("segment", "product_type_id")
        .agg(F.sum("share").alias("total"))
        .join(broadcast(segment_sizes), "segment")
        .selectExpr("segment", "product_type_id", "total / members AS mean")
    )
    # Sum as decimals so the squares cancel exactly when a profile has all its segment's types.
    sum_squared_means = F.sum(F.pow("mean", 2).cast("decimal(28,20)"))
    squared_norms = centroids.groupBy("segment").agg(
        sum_squared_means.alias("all_types")
    )
    return (
        lookup(shares, centroids, ["segment", "product_type_id"])
        .groupBy("cost_center", "lines", "segment")
        .agg(
            expr("sum(pow(share - mean, 2)) AS own"),
            sum_squared_means.alias("own_types"),
        )
        .join(broadcast(squared_norms), "segment")
        .withColumn("distance", expr("sqrt(own + (all_types - own_types))"))
        .select("cost_center", "lines", "segment", "distance")
    )
