"""Near-duplicate detection and removal with SimHash fingerprints (Charikar, STOC 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fieldwright.functions.columns import ColumnOrName
from fieldwright.llm.hamming import build_similarity_edges
from fieldwright.llm.texts import (
    LOWERCASE_WHITESPACE_TABLE,
    WordBatch,
    map_text_batches,
)
from fieldwright.operators.graphs import connected_components
from fieldwright.operators.keyed import lookup
from fieldwright.scratch import materialize

_HASH_SEED = 42
# Memory overhead per broadcast key, excluding the key value itself.
_BYTES_PER_KEY = 100
# Row v holds the eight bits of byte value v, least significant first.
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash: the bitwise strict majority of its shingles' XXH64 hashes.

    A shingle is `shingle_words` consecutive whitespace-delimited words, joined by spaces, with A-Z
    lowercased. Duplicate shingles are counted. A shorter text forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts, LOWERCASE_WHITESPACE_TABLE)
        starts, ends = words.windows(shingle_words)
        shingle_slices = map(
            slice, words.bounds[starts].tolist(), (words.bounds[ends] - 1).tolist()
        )
        digests = map(
            xxh64_intdigest,
            map(words.joined.__getitem__, shingle_slices),
            repeat(_HASH_SEED),
        )
        hashes = np.fromiter(digests, "<u8", len(starts))
        return pa.array(_majority_bits(hashes, words.text_of[starts], len(texts)))

    return map_text_batches(compute_fingerprints, pa.int64(), text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the `key`, `fingerprint` and near-duplicate `component_id` of each input row.

    Groups are the connected components of the graph linking fingerprints within Hamming distance
    `max_distance`. The `component_id` is the group's minimum key, or null if all its keys are null.
    Null, empty and blank texts have fingerprint 0, so they share a group. Text is never truncated,
    duplicate rows are preserved, and empty input returns an empty DataFrame. Other columns are not
    read, so their names cannot conflict.
    """
    fingerprints_df = docs.select(
        col(key).alias("key"), fingerprint(text, shingle_words).alias("bits")
    )
    fingerprints_df = materialize(fingerprints_df)
    grouped_df = lookup(
        fingerprints_df,
        _find_component_min_keys(fingerprints_df, max_distance),
        ["bits"],
    )
    return grouped_df.select("key", "bits", "smallest").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Deduplicate to exactly one row per `group_near_duplicates` group, preserving all columns.

    The row with the minimum key is kept. Null keys sort last, and ties are broken by text hash. If
    several rows share both key and text, only one is kept. Empty input returns an empty DataFrame.

    Only the keys of rows to drop are joined back to the input. They are broadcast if they fit in
    `max_broadcast_bytes`, which avoids shuffling the text. Otherwise a shuffle hash join produces
    the same result.
    """
    row_key = struct(isnull(key), col(key), xxhash64(text)).alias("key")
    fingerprints_df = materialize(
        docs.select(row_key, fingerprint(text, shingle_words).alias("bits"))
    )
    canonical_keys_df = (
        _find_component_min_keys(fingerprints_df, max_distance)
        .selectExpr("smallest AS key")
        .distinct()
    )
    key_counts_df = fingerprints_df.groupBy("key").count()
    flagged_df = key_counts_df.join(
        canonical_keys_df.withColumn("wins", lit(True)), "key", "left"
    )
    duplicate_keys_df = materialize(
        flagged_df.filter("wins IS NULL OR count > 1").selectExpr(
            "key", "wins IS NOT NULL AS one_stays"
        )
    )
    key_bytes = octet_length(col("key").cast("string")) + _BYTES_PER_KEY
    total_bytes, has_duplicate_canonical_keys = duplicate_keys_df.agg(
        F.sum(key_bytes), bool_or("one_stays")
    ).first()
    join_strategy = (
        "broadcast" if (total_bytes or 0) <= max_broadcast_bytes else "shuffle_hash"
    )

    keyed_df = docs.select(row_key, struct("*").alias("row"))
    keyed_df = lookup(keyed_df, duplicate_keys_df.hint(join_strategy), ["key"])
    deduplicated_df = keyed_df.filter("one_stays IS NULL")
    if has_duplicate_canonical_keys:
        deduplicated_df = deduplicated_df.union(
            keyed_df.filter("one_stays").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def _find_component_min_keys(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return each distinct fingerprint with its component's minimum key, as `smallest`.

    Identical fingerprints are deduplicated before indexing.
    """
    distinct_df = materialize(
        fingerprints_df.groupBy("bits").agg(F.min("key").alias("own"))
    )
    components_df = connected_components(
        build_similarity_edges(distinct_df.select("bits"), max_distance)
    )
    members_df = materialize(
        components_df.toDF("bits", "component").join(distinct_df.hint("merge"), "bits")
    )
    min_keys_df = members_df.groupBy("component").agg(F.min("own").alias("shared"))
    member_min_keys_df = lookup(members_df, min_keys_df, ["component"]).select(
        "bits", "shared"
    )
    return distinct_df.join(member_min_keys_df, "bits", "left").select(
        "bits", coalesce("shared", "own").alias("smallest")
    )


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes from per-byte histograms."""
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(text_indices * 256 + column, minlength=num_texts * 256)
        for column in byte_columns
    )
    set_bit_counts = np.hstack(
        [histogram.reshape(num_texts, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    majority = (
        2 * set_bit_counts > np.bincount(text_indices, minlength=num_texts)[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
