"""Tests for product quantization against a pure-Python, integer version of Lloyd's algorithm."""

import math
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fieldwright.llm.queries import compressed_vectors
from fieldwright.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    aggregate_clusters,
    write_cluster_assignments,
)
from tests.llm.corpus import get_explain_output
from tests.support.compare import assert_same_rows, collect_records, values

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def nearest(subvector, codebook):
    distances = [
        sum((a - b) ** 2 for a, b in zip(subvector, centroid)) for centroid in codebook
    ]
    return distances.index(min(distances)), min(distances)


def reference_lloyd_kmeans(vectors, num_subvectors, num_centroids, num_iterations):
    """Return the codebooks and, per vector, each subvector's (centroid index, squared distance)."""
    width = len(vectors[0]) // num_subvectors
    codebooks = []
    assignments = []
    for start in range(0, num_subvectors * width, width):
        subvectors = [
            [math.floor(1024 * x) for x in vector[start : start + width]]
            for vector in vectors
        ]
        codebook = subvectors[:num_centroids]
        for _ in range(num_iterations):
            labels = [nearest(subvector, codebook)[0] for subvector in subvectors]
            for cluster_id in set(labels):
                members = [
                    subvector
                    for subvector, label in zip(subvectors, labels)
                    if label == cluster_id
                ]
                codebook[cluster_id] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        assignments.append([nearest(subvector, codebook) for subvector in subvectors])
    return codebooks, list(zip(*assignments))


def write_embeddings(spark, rows, folder):
    conflicting_columns = dict.fromkeys(
        ["key", "vector", "part", "entry", "error", "encoded"], lit("x")
    )
    spark.createDataFrame(rows, EMBEDDING_SCHEMA).withColumns(
        conflicting_columns
    ).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_query_matches_reference_kmeans_on_edge_case_rows(spark, tmp_path):
    rng = Random(13)
    value_pool = [n / 300 for n in range(-9, 9)]
    valid_rows = [
        (n, rng.choices(value_pool, k=8), rng.choice([1, 2, None])) for n in range(400)
    ]
    valid_rows += [(n, valid_rows[0][1], 1) for n in range(400, 600)] + [
        (None, [0.5] * 8, None)
    ]
    valid_rows.insert(5, valid_rows[5])
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [0.0] * 7,
        *([x] * 8 for x in (None, math.nan, -math.inf)),
    ]
    rows = valid_rows + [(-1, vector, 1) for vector in invalid_vectors]
    rng.shuffle(rows)

    codebooks, assignments = reference_lloyd_kmeans(
        [vector for _, vector, _ in valid_rows], 4, 256, 4
    )
    components = ",".join(
        str(x) for codebook in codebooks for centroid in codebook for x in centroid
    )
    errors = [sum(error for _, error in assignment) for assignment in assignments]
    label_errors = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        label_errors[label] += error
    expected = [
        {
            "vec_id": vec_id,
            "code": "".join(f"{cluster_id:02x}" for cluster_id, _ in assignment),
            "error": error,
            "label_error": label_errors[label],
            "codebooks_sha256": sha256(components.encode()).hexdigest(),
        }
        for (vec_id, _, label), assignment, error in zip(
            valid_rows, assignments, errors
        )
    ]
    result_df = compressed_vectors(spark, write_embeddings(spark, rows, tmp_path))
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [], 1), (3, [1.0], None)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert (
        collect_records(
            compressed_vectors(spark, write_embeddings(spark, rows, tmp_path))
        )
        == []
    )


def test_distances_are_exact_beyond_float_precision(spark):
    vectors = [[2.0**20 + n / 1024, -(2.0**20)] for n in (0, 9, 1, 2, 5, 7, 8)]
    df = spark.createDataFrame(
        [(n, vector, 0) for n, vector in enumerate(vectors)], EMBEDDING_SCHEMA
    )
    codebooks = fit_codebooks(df, parts=1, entries=2, rounds=2)
    expected, assignments = reference_lloyd_kmeans(vectors, 1, 2, 2)
    assert codebooks.entries.tolist() == expected
    encoded_rows = (
        encode_vectors(df, codebooks).orderBy("vec_id").select("encoded.*").collect()
    )
    assert [((row.codes[0], row.error),) for row in encoded_rows] == assignments


def test_fewer_vectors_than_centroids_round_trip_within_half_quantization_step(spark):
    df = spark.createDataFrame(
        [(1, [0.3, -0.7], 0), (2, [-0.0001, 5.0], 0)], EMBEDDING_SCHEMA
    )
    codebooks = fit_codebooks(df, parts=2, rounds=1)
    decoded_col = decode_vectors(col("encoded.codes"), codebooks)
    for vector, decoded in (
        encode_vectors(df, codebooks).select("embedding", decoded_col).collect()
    ):
        assert decoded == pytest.approx(vector, abs=0.5 / 1024)


def test_only_reassigned_subvectors_move_and_aggregation_avoids_shuffle(spark, capsys):
    members_df = spark.range(10).selectExpr(
        "id % 2 AS salt", "0 AS position", "array(id) AS part"
    )
    try:
        for table, centroids in [
            ("first_homes", [[0], [9]]),
            ("second_homes", [[0], [5]]),
        ]:
            members_df = write_cluster_assignments(
                members_df, Codebooks(np.array([centroids]), 1), table, 4
            )
        assert values(spark.table(table).filter("entry != nearest"), "part") == [
            [3],
            [4],
        ]
        sums_df = aggregate_clusters(members_df, 1)
        expected = [(0, 0, [2]), (0, 1, [1]), (1, 0, [18]), (1, 1, [24])]
        assert values(sums_df, "entry", "salt", "sums") == expected
        assert "Exchange" not in get_explain_output(sums_df, capsys)
    finally:
        for table in ("first_homes", "second_homes"):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
