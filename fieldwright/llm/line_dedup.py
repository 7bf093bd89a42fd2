"""Remove boilerplate lines shared by many documents, such as menus, footers and cookie notices.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are identified by a
128-bit hash. The `high` half selects a shard, whose minimal perfect hash maps the key to a slot.
The slot stores the `low` half as a fingerprint, along with the key's document frequency.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from fieldwright.llm.perfect_hash import PerfectHash
from fieldwright.llm.texts import (
    to_list_array,
    map_text_batches,
    prefix_sums,
    to_struct_array,
)
from fieldwright.operators.keyed import lookup
from fieldwright.scratch import materialize

_MIN_SHARDS = 8

_LINE_KEY_TYPE = pa.struct(
    {"line": pa.int64(), "is_first": pa.bool_(), "high": pa.int64(), "low": pa.int64()}
)
_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "level_words": pa.list_(pa.int64()),
        "bits": pa.binary(),
        "fingerprints": pa.binary(),
        "counts": pa.binary(),
    }
)
_DEDUP_RESULT_TYPE = pa.struct(
    {"n_lines": pa.int64(), "n_dropped": pa.int64(), "text": pa.string()}
)


@dataclass(frozen=True)
class LineIndex:
    """A sharded line-frequency index, with one row per non-empty shard and its build thresholds."""

    shards: DataFrame
    n_shards: int
    min_documents: int
    min_length: int


def build_line_index(
    docs: DataFrame,
    min_documents: int = 1,
    min_length: int = 1,
    keys_per_shard: int = 500_000,
    text: str = "text",
) -> LineIndex:
    """Index line keys of at least `min_length` code points found in at least `min_documents` rows.

    The index uses about ten bytes per key. Only hashes are shuffled, after map-side aggregation,
    so a line that appears in every document does not cause skew.

    A key is counted once per row, and duplicate rows are counted separately. Null or empty text is
    treated as one empty line. Empty input produces an empty index. Other columns are ignored.
    """
    keys = docs.select(inline(_extract_line_keys(text, min_length))).where("is_first")
    counts = keys.groupBy("high", "low").count()
    counts = materialize(counts.where(col("count") >= min_documents))
    n_shards = max(counts.count() // keys_per_shard + 1, _MIN_SHARDS)
    by_shard = counts.withColumn("shard", pmod("high", lit(n_shards))).groupBy("shard")
    shards = materialize(
        by_shard.applyInArrow(_build_shard, from_arrow_schema(_SHARD_SCHEMA))
    )
    return LineIndex(shards, n_shards, min_documents, min_length)


def drop_common_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int,
    max_broadcast_bytes: int = 128 << 20,
    probes_per_task: int = 2_000_000,
    text: str = "text",
    output: str = "deduped",
) -> DataFrame:
    """Remove lines whose document frequency in `index` is at least `min_documents`.

    Adds a struct column with `n_lines`, `n_dropped` and the `text` of the remaining lines, verbatim.

    An index of up to `max_broadcast_bytes` is broadcast and probed in a single pass with no
    shuffle. For a larger index, the hashes are shuffled to their shards instead, with the same
    result; each shard is replicated once per `probes_per_task` probes.

    Null or empty text is treated as one empty line, and dropping every line leaves an empty string.
    Text is never truncated, and duplicate rows get identical results. Empty input produces empty
    output. Other columns are preserved; an existing `output` column is overwritten.
    """
    if min_documents < index.min_documents:
        raise ValueError(
            f"the index lacks the lines of under {index.min_documents} documents"
        )
    index_bytes = expr("sum(length(bits) + length(fingerprints) + length(counts))")
    if (index.shards.agg(index_bytes).first()[0] or 0) <= max_broadcast_bytes:
        return docs.withColumn(
            output, _probe_broadcast_index(index, min_documents, text)
        )

    digest_col, dropped_col = (
        f"{name}_{uuid4().hex}" for name in ("digest", "dropped")
    )
    keyed_docs = docs.withColumn(digest_col, sha2(coalesce(text, lit("")), 256))
    probes = keyed_docs.select(
        col(digest_col).alias("digest"),
        inline(_extract_line_keys(text, index.min_length)),
    )
    line_counts = _probe_partitioned_index(
        probes.drop("is_first").distinct(), index, probes_per_task
    )
    common_lines = line_counts.where(col("count") >= min_documents).groupBy(
        col("digest").alias(digest_col)
    )
    joined = lookup(
        keyed_docs,
        common_lines.agg(collect_list("line").alias(dropped_col)),
        [digest_col],
    )

    def drop_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
        lines = _LineBatch(texts)
        doc_offsets = lines.first[pc.list_parent_indices(line_numbers).to_numpy()]
        return lines.without(doc_offsets + line_numbers.flatten().to_numpy())

    deduped = map_text_batches(drop_lines, _DEDUP_RESULT_TYPE, text, col(dropped_col))
    return joined.withColumn(output, deduped).drop(digest_col, dropped_col)


class _LineBatch:
    """The flattened lines of a batch of texts. Text t spans `lines[first[t]:first[t + 1]]`."""

    def __init__(self, texts: pa.Array) -> None:
        line_lists = pc.split_pattern(texts, "\n")
        self.lines = line_lists.flatten()
        self.first = line_lists.offsets.to_numpy()

    def keys(self, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (line indices, key IDs, hashes by key ID) for keys of at least `min_length`."""
        keys = pc.ascii_lower(pc.ascii_trim(self.lines, string.whitespace))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        encoded = keys.take(line_indices).cast(pa.binary()).dictionary_encode()
        digests = map(
            xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(digests, "V16").view("<i8").reshape(-1, 2)
        return line_indices, encoded.indices.to_numpy(), hashes

    def without(self, line_indices: np.ndarray) -> pa.Array:
        keep_mask = np.ones(len(self.lines), bool)
        keep_mask[line_indices] = False
        output_offsets = prefix_sums(keep_mask)[self.first]
        return to_struct_array(
            n_lines=np.diff(self.first),
            n_dropped=np.diff(self.first - output_offsets),
            text=pc.binary_join(
                to_list_array(self.lines.filter(keep_mask), output_offsets), "\n"
            ),
        )


class _IndexShard:
    """An index shard deserialized for lookups."""

    def __init__(self, row: Mapping) -> None:
        self._hash = PerfectHash(row["level_words"], np.frombuffer(row["bits"], "<u8"))
        self._fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        itemsize = len(row["counts"]) // len(self._fingerprints)
        self._counts = np.frombuffer(row["counts"], f"<u{itemsize}")

    def counts_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each key's document frequency, or 0 if the key is not in the shard."""
        slots = self._hash.slots(hashes.view("<u8"))
        is_present = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        return np.where(is_present, self._counts[slots], 0).astype(np.int64)


def _build_shard(keys: pa.Table) -> pa.Table:
    hashes = _to_hash_matrix(keys)
    counts = keys["count"].to_numpy()
    perfect_hash = PerfectHash.build(hashes.view("<u8"))
    slot_order = np.argsort(perfect_hash.slots(hashes.view("<u8")))
    count_dtype = f"<u{np.min_scalar_type(counts.max()).itemsize}"
    row = {
        "shard": keys["shard"][0].as_py(),
        "level_words": perfect_hash.level_words,
        "bits": perfect_hash.bits.tobytes(),
        "fingerprints": hashes[slot_order, 1].tobytes(),
        "counts": counts[slot_order].astype(count_dtype).tobytes(),
    }
    return pa.Table.from_pylist([row], _SHARD_SCHEMA)


def _to_hash_matrix(keys: pa.Table) -> np.ndarray:
    return np.column_stack([keys["high"].to_numpy(), keys["low"].to_numpy()])


def _extract_line_keys(text: str, min_length: int) -> Column:
    """Return each eligible line's number, first-occurrence flag within its text, and key hash."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        lines = _LineBatch(texts)
        line_indices, key_ids, hashes = lines.keys(min_length)
        doc_indices = lines.first.searchsorted(line_indices, "right") - 1
        is_first = np.zeros(len(line_indices), bool)
        is_first[
            np.unique(doc_indices * len(hashes) + key_ids, return_index=True)[1]
        ] = True
        high, low = hashes[key_ids].T
        keys = to_struct_array(
            line=line_indices - lines.first[doc_indices],
            is_first=is_first,
            high=high,
            low=low,
        )
        return to_list_array(keys, line_indices.searchsorted(lines.first))

    return map_text_batches(extract_batch, pa.list_(_LINE_KEY_TYPE), text)


def _probe_broadcast_index(index: LineIndex, min_documents: int, text: str) -> Column:
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    n_shards = index.n_shards
    min_length = index.min_length
    shard_cache: dict[int, _IndexShard] = {}

    def deduplicate_batch(texts: pa.Array) -> pa.Array:
        if not shard_cache:
            shard_cache.update(
                (row["shard"], _IndexShard(row)) for row in broadcast_shards.value
            )
        lines = _LineBatch(texts)
        line_indices, key_ids, hashes = lines.keys(min_length)
        shard_ids = hashes[:, 0] % n_shards
        counts = np.zeros(len(hashes), np.int64)
        for shard_id, shard in shard_cache.items():
            shard_key_ids = np.flatnonzero(shard_ids == shard_id)
            counts[shard_key_ids] = shard.counts_of(hashes[shard_key_ids])
        return lines.without(line_indices[counts[key_ids] >= min_documents])

    return map_text_batches(deduplicate_batch, _DEDUP_RESULT_TYPE, text)


def _probe_partitioned_index(
    probes: DataFrame, index: LineIndex, probes_per_task: int
) -> DataFrame:
    """Look up the `count` of each (digest, line), salting and replicating hot shards to limit skew."""
    probes = materialize(probes.withColumn("shard", pmod("high", lit(index.n_shards))))
    replica_counts = probes.groupBy("shard").agg(
        ceil(count("*") / probes_per_task).alias("copies")
    )
    salted_probes = lookup(probes, replica_counts, ["shard"], "inner").withColumn(
        "copy", expr("pmod(xxhash64(digest, line), copies)")
    )
    replicated_shards = index.shards.join(
        materialize(replica_counts), "shard"
    ).withColumn("copy", expr("explode(sequence(0L, copies - 1))"))

    def probe_shard(keys: pa.Table, shard_table: pa.Table) -> pa.Table:
        counts = np.zeros(len(keys), np.int64)
        for row in shard_table.to_pylist():
            counts = _IndexShard(row).counts_of(_to_hash_matrix(keys))
        return keys.select(["digest", "line"]).append_column("count", [counts])

    cogrouped = salted_probes.groupBy("shard", "copy").cogroup(
        replicated_shards.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        probe_shard, "digest string, line bigint, count bigint"
    )
