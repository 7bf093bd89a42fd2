"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from fieldwright.llm.hamming import build_similarity_edges
from fieldwright.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from fieldwright.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    collect_ordered_column,
    get_explain_output,
    generate_text,
    whitespace_words,
)
from tests.support.compare import values


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text, shingle_size=3):
    words = whitespace_words(lowercase_ascii(text))
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return to_signed_int64(
        sum(1 << b for b in range(64) if 2 * (hashes >> b & 1).sum() > len(hashes))
    )


def compute_groups(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference(spark, size):
    texts = [*EDGE_CASE_TEXTS, "a tie of two", "A  tie\tOF\ntwo"]
    fingerprints_df = documents(spark, texts).withColumn(
        "bits", fingerprint("text", size)
    )
    assert collect_ordered_column(fingerprints_df, "bits") == [
        reference_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    "distance, bucket_size", [(0, 1024), (1, 1024), (3, 1024), (3, 16), (4, 32)]
)
def test_similarity_edges_match_brute_force_components(spark, distance, bucket_size):
    rng = Random(distance)
    fingerprints = {0, -1, 1 << 62, -(1 << 63)}
    for cluster_size, bit_positions in [
        (150, range(64)),
        (90, range(32, 64)),
        *[(3, range(64))] * 150,
    ]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(
                bit_positions, rng.randint(0 if cluster_size == 3 else 2, 4)
            )
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    fingerprints_df = spark.createDataFrame(pa.table({"bits": sorted(fingerprints)}))
    edges = values(
        build_similarity_edges(fingerprints_df, distance, bucket_size), "a", "b"
    )
    assert compute_groups(fingerprints, edges) == compute_groups(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_group_near_duplicates_handles_skewed_fingerprints(spark, as_if_large):
    rng = Random(4)
    base_words = generate_text(rng, 1500).split(" ")
    near_duplicates = [
        " ".join([*base_words[:i], "edit", *base_words[i:]]) for i in range(0, 1200, 10)
    ]
    unrelated_texts = [generate_text(rng, 40) for _ in range(70)]
    texts = [
        *unrelated_texts,
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        *[unrelated_texts[3].upper()] * 100,
    ]
    rng.shuffle(texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    groups = compute_groups(fingerprints, find_close_pairs(set(fingerprints), 3))
    assert max(map(len, groups.values())) > 5
    expected = [
        (doc_id, fp, min(map(fingerprints.index, groups[fp])))
        for doc_id, fp in enumerate(fingerprints)
    ]
    groups_df = group_near_duplicates(documents(spark, texts))
    assert values(groups_df, "doc_id", "fingerprint", "component_id") == expected


def test_dense_cluster_is_connected_by_few_edges(spark):
    fingerprints = sorted(
        {to_signed_int64(1 << a | 1 << b) for a in range(64) for b in range(64)}
    )
    fingerprints_df = spark.createDataFrame(pa.table({"bits": fingerprints}))
    edges = values(build_similarity_edges(fingerprints_df, 3), "a", "b")
    assert set(compute_groups(fingerprints, edges).values()) == {
        frozenset(fingerprints)
    }
    assert len(edges) < 9 * len(fingerprints)


def test_signatures_are_not_broadcast(spark, monkeypatch, capsys):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_explain_output(df, capsys))
        return materialize(df)

    monkeypatch.setattr(
        "fieldwright.llm.hamming.materialize", capture_plan_and_materialize
    )
    edges_df = build_similarity_edges(materialize(spark.range(32)), 3, bucket_size=16)
    assert set(compute_groups(range(32), values(edges_df, "a", "b")).values()) == {
        frozenset(range(32))
    }
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)


def test_dropping_few_duplicates_does_not_shuffle_text(spark, as_if_large):
    deduplicated_df = drop_near_duplicates(
        spark.range(9).selectExpr("id AS doc_id", "string(id % 7) AS text")
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(7))
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_drop_near_duplicates_keeps_one_row_per_group(spark, max_broadcast_bytes):
    rows = [
        (7, "a b c", "repeated"),
        (7, "a b c", "repeated"),
        (9, "A B C", "copy"),
        (None, "a b c", "copy without an id"),
        (None, "d e f", "alone without an id"),
        (7, "g h i", "same id"),
        (2, None, None),
        (3, " ", "blank"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    deduplicated_df = drop_near_duplicates(
        docs_df, max_broadcast_bytes=max_broadcast_bytes
    )
    assert values(deduplicated_df, "doc_id", "text", "key") == [
        rows[4],
        rows[6],
        rows[0],
        rows[5],
    ]
