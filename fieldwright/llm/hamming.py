"""Link 64-bit fingerprints within a small Hamming distance, using deletion-variant signatures.

Each fingerprint is split into d // 2 + 1 segments. If two fingerprints differ in at most d bits,
some segment differs in at most one bit, so it matches either exactly or with that bit as a
wildcard. The pair therefore shares a *bucket*: the set of fingerprints that agree on all bits of a
`mask`, where the mask is a segment or a one-wildcard variant of it.

All joins in this module are sort-merge joins. Spark estimates the size of exploded rows from the
compressed fingerprints they come from, and would otherwise broadcast many millions of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count

from fieldwright.llm.texts import prefix_sums, slice_by_size
from fieldwright.operators.graphs import union_components
from fieldwright.operators.keyed import lookup
from fieldwright.scratch import materialize
from fieldwright.session import register_pickle_by_value

MAX_DISTANCE = 10
# Number of bucket members a task verifies at a time, which bounds its memory use.
_MEMBERS_PER_BATCH = 250_000
_BUCKET_KEY = ["mask", "masked"]


def build_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int = 1024
) -> DataFrame:
    """Return edges (a, b) that connect all distinct fingerprints within `max_distance` bits.

    The edges give the same connected components as the full set of similar pairs, without
    enumerating those pairs: each bucket emits fewer edges than it has members. Buckets larger than
    `bucket_size` are split without losing matches, so it affects the plan but never the components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE}")
    if bucket_size < 2**max_distance:
        raise ValueError(f"buckets cannot be split below {2**max_distance} members")
    register_pickle_by_value()
    members_df = _with_bucket_sizes(
        _assign_signature_buckets(fingerprints_df.toDF("bits"), max_distance // 2 + 1)
    )
    small_bucket_dfs = [members_df.filter(f"size <= {bucket_size}")]
    while not (oversized_df := members_df.filter(f"size > {bucket_size}")).isEmpty():
        members_df = _with_bucket_sizes(_split_buckets(oversized_df, max_distance + 1))
        small_bucket_dfs.append(members_df.filter(f"size <= {bucket_size}"))
    buckets_df = (
        reduce(DataFrame.union, small_bucket_dfs)
        .groupBy(*_BUCKET_KEY)
        .agg(collect_list("bits"))
    )
    return buckets_df.drop(*_BUCKET_KEY).mapInArrow(
        partial(_verify_candidates, max_distance), "a bigint, b bigint"
    )


def _assign_signature_buckets(fingerprints_df: DataFrame, n_segments: int) -> DataFrame:
    """Pair each fingerprint with the masks of its segments and of the variants it shares.

    Variants are indexed once per distinct segment value. A variant matches only two values, with a
    0 or a 1 at the wildcard, so the join between those two sides cannot have a hot key.
    """
    segments = np.array_split(np.arange(64), n_segments)
    masks = [int(np.bitwise_or.reduce(1 << segment)) for segment in segments]
    mask_literals = ", ".join(
        f"{mask}L" for mask, segment in zip(masks, segments) for _ in segment
    )
    mask_expr = f"array({mask_literals})[wildcard]"
    bit_expr = "shiftleft(1L, wildcard)"

    segment_members_df = fingerprints_df.selectExpr(
        "bits", f"explode(array_distinct(array({mask_literals}))) AS mask"
    )
    segment_members_df = segment_members_df.selectExpr(
        "bits", "mask", "bits & mask AS masked"
    )
    variants_df = (
        segment_members_df.select(*_BUCKET_KEY)
        .distinct()
        .selectExpr("*", "explode(sequence(0, 63)) AS wildcard")
        .filter(f"mask & {bit_expr} != 0")
        .selectExpr(
            "wildcard",
            f"masked & ~{bit_expr} AS variant",
            f"masked & {bit_expr} != 0 AS has_one",
        )
    )
    zeros_df, ones_df = (
        variants_df.filter(condition).drop("has_one")
        for condition in ("NOT has_one", "has_one")
    )
    shared_df = zeros_df.join(
        ones_df.hint("merge"), ["wildcard", "variant"]
    ).selectExpr(
        "wildcard",
        f"{mask_expr} AS mask",
        f"explode(array(variant, variant | {bit_expr})) AS masked",
    )
    variant_members_df = lookup(
        segment_members_df, materialize(shared_df).hint("merge"), _BUCKET_KEY, "inner"
    )
    return segment_members_df.select("bits", "mask").union(
        variant_members_df.selectExpr("bits", f"mask ^ {bit_expr}")
    )


def _split_buckets(members_df: DataFrame, n_parts: int) -> DataFrame:
    """Split buckets by distributing the bits outside each mask round-robin into `n_parts` parts.

    By the pigeonhole principle, similar members match exactly on at least one part.
    """
    free_bits_expr = "filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), bit -> mask & bit = 0)"
    part_bits_expr = f"filter({free_bits_expr}, (bit, i) -> i % {n_parts} = part)"
    extended_mask_expr = (
        f"aggregate({part_bits_expr}, mask, (so_far, bit) -> so_far | bit)"
    )
    masks_expr = f"transform(sequence(0, {n_parts - 1}), part -> {extended_mask_expr})"
    return (
        members_df.selectExpr("bits", f"explode({masks_expr}) AS wider")
        .toDF("bits", "mask")
        .distinct()
    )


def _with_bucket_sizes(members_df: DataFrame) -> DataFrame:
    """Add each member's bucket `size` and drop singleton buckets."""
    keyed_df = members_df.selectExpr("bits", "mask", "bits & mask AS masked")
    sizes_df = (
        keyed_df.groupBy(*_BUCKET_KEY).agg(count("*").alias("size")).filter("size > 1")
    )
    return materialize(lookup(keyed_df, sizes_df.hint("merge"), _BUCKET_KEY, "inner"))


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify distances within buckets and link each member to its component root once per chunk."""
    for batch in batches:
        sizes = batch.column(0).value_lengths().to_numpy()
        for chunk in slice_by_size(sizes, _MEMBERS_PER_BATCH):
            fingerprints = batch.column(0)[chunk].flatten().to_numpy()
            bucket_roots = fingerprints[
                _find_bucket_components(
                    fingerprints.view(np.uint64), sizes[chunk], max_distance
                )
            ]
            is_non_root = bucket_roots != fingerprints
            nodes, endpoints = np.unique(
                np.append(fingerprints[is_non_root], bucket_roots[is_non_root]),
                return_inverse=True,
            )
            roots = nodes[
                union_components(np.arange(len(nodes)), *np.split(endpoints, 2))
            ]
            yield pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def _find_bucket_components(
    fingerprints: np.ndarray, sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the index of each member's component root (its first member) for contiguous buckets.

    Runs a breadth-first search in all buckets at once. Each iteration compares a bucket's next
    queued member with its unvisited members only, so already connected members are never compared.
    """
    bucket_starts = prefix_sums(sizes)[:-1]
    roots = np.arange(len(fingerprints))
    unvisited = np.arange(len(fingerprints))
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    # Each bucket's queue occupies its own slice of the array, from `head` to `tail`.
    queue = np.zeros(len(fingerprints), np.int64)
    head = bucket_starts.copy()
    tail = bucket_starts.copy()
    while len(unvisited):
        starts_component = (head == tail) & (head < bucket_starts + sizes)
        queue[head[starts_component]] = unvisited[
            unvisited.searchsorted(bucket_starts[starts_component])
        ]
        current = queue.take(head, mode="clip")
        is_match = (
            np.bitwise_count(
                fingerprints[unvisited] ^ fingerprints[current][bucket_ids]
            )
            <= max_distance
        )
        matches = unvisited[is_match]
        match_buckets = bucket_ids[is_match]
        roots[matches] = roots[current[match_buckets]]
        queue[
            tail[match_buckets]
            + np.arange(len(matches))
            - match_buckets.searchsorted(match_buckets)
        ] = matches
        head = head + 1
        tail = tail + np.bincount(match_buckets, minlength=len(sizes))
        unvisited = unvisited[~is_match]
        bucket_ids = bucket_ids[~is_match]
    return roots
