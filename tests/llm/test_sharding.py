"""Tests for the consistent-hashing lookup table and shard assignment."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import expr

from fieldwright.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpus import get_explain_output
from tests.support.compare import values


def reference_shard_table(shards, slots, seed):
    preferences = {}
    for shard in sorted(shards):
        digest = sha256(f"{seed}:{shard}".encode()).hexdigest()
        offset, step = int(digest[:16], 16), int(digest[16:32], 16) % (slots - 1) + 1
        preferences[shard] = [(offset + rank * step) % slots for rank in range(slots)]
    table = [None] * slots
    while None in table:
        for shard, preferred_slots in preferences.items():
            for slot in [slot for slot in preferred_slots if table[slot] is None][:1]:
                table[slot] = shard
    return table


@pytest.mark.parametrize(
    "shards, slots, seed", [([5], 2, 0), ([9, 2, 4], 7, 0), (range(9), 97, 3)]
)
def test_lookup_table_matches_maglev_reference(shards, slots, seed):
    assert build_lookup_table(shards, slots, seed) == reference_shard_table(
        shards, slots, seed
    )


@pytest.mark.parametrize("shards, slots", [(1, 2), (7, 7), (10, 1009), (64, 65_537)])
def test_slots_are_balanced_across_shards(shards, slots):
    slot_counts = Counter(build_lookup_table(range(shards), slots))
    assert set(slot_counts) == set(range(shards)) and slot_counts.total() == slots
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(64))
    after = build_lookup_table(set(range(64)) - {17})
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_assign_shards_maps_hash_slots_to_shards_with_broadcast_join(spark, capsys):
    docs_df = spark.range(4000).selectExpr("if(id < 3, NULL, id) AS doc_id")
    sharded_df = assign_shards(docs_df, [5, 2, 9], slots=1009)
    plan = get_explain_output(sharded_df, capsys)
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("hashpartitioning", "Python", "Arrow", "RDD")
    )
    table = build_lookup_table([2, 5, 9], 1009)
    rows = values(sharded_df, expr("pmod(xxhash64(0, doc_id), 1009)"), "shard")
    assert len(rows) == 4000 and all(table[slot] == shard for slot, shard in rows)
    assert min(Counter(shard for _, shard in rows).values()) > 1200


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(spark.range(200).toDF("doc_id"), range(4), slots=401)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(stored_df, "doc_id", "shard") == values(sharded_df, "doc_id", "shard")
