"""Document sharding with Maglev consistent hashing.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (NSDI 2016).
Lookup table slots are distributed almost evenly across shards, and adding or removing a shard
reassigns close to the minimum number of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

DEFAULT_SLOTS = 65_537
# The lookup table is broadcast, so its size is capped. The size is independent of the data.
MAX_SLOTS = 2_000_003


def build_lookup_table(
    shards: Iterable[int], slots: int = DEFAULT_SLOTS, seed: int = 0
) -> list[int]:
    """Map slots to shards round-robin, giving each shard the next free slot in its permutation."""
    shard_ids = sorted(set(shards))
    if not 1 <= len(shard_ids) <= slots <= MAX_SLOTS:
        raise ValueError(f"need 1 <= shards <= slots <= {MAX_SLOTS}")
    if slots < 2 or any(slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)):
        raise ValueError(f"the number of slots must be prime, which {slots} is not")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, slots, seed)) for shard in shard_ids]
    )
    for shard, permutation in islice(round_robin, slots):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(slots)]


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
    seed: int = 0,
    output: str = "shard",
) -> DataFrame:
    """Add a shard column by hashing each row's `keys` to a slot in a broadcast lookup table.

    No shuffle is needed. Assignment depends only on the keys, not on text content or length. Rows
    with equal keys, including duplicate rows, get the same shard, and null is a valid key. Empty
    input returns an empty DataFrame. Other columns are preserved; an existing `output` column is
    overwritten.

    Set `slots` to at least 100 times the number of shards, and keep it constant across runs.
    """
    slot_col, shard_col = (f"{prefix}_{uuid4().hex}" for prefix in ("slot", "owner"))
    shard_array = split(
        lit(",".join(map(str, build_lookup_table(shards, slots, seed)))), ","
    )
    single_row_df = docs.sparkSession.range(1, numPartitions=1)
    lookup_df = single_row_df.select(
        posexplode(shard_array.cast("array<int>")).alias(slot_col, shard_col)
    )
    target_slot = pmod(xxhash64(lit(seed), *keys), lit(slots))
    joined_df = docs.join(broadcast(lookup_df), target_slot == col(slot_col))
    return joined_df.withColumn(output, col(shard_col)).drop(slot_col, shard_col)


def write_shards(sharded_df: DataFrame, path: str, shard: str = "shard") -> None:
    """Write Parquet partitioned by shard to a new `path`, splitting large shards across tasks."""
    sharded_df.hint("rebalance", shard).write.partitionBy(shard).parquet(path)


def _slot_permutation(shard: int, slots: int, seed: int) -> Iterator[int]:
    """Return the shard's slot permutation. `slots` is prime, so any step size visits every slot."""
    digest = sha256(f"{seed}:{shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
