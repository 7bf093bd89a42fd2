"""Partitioning, pruning and compaction of the Parquet folders (parts) that store a target table.

Every stored row records the number and action of the change that wrote it. Rows can therefore move
between parts without affecting readers, which allows the small files from many polls to be
compacted. A compacted part covers a time range, and hence an id range. Internally, it is
hash-partitioned on the table's first lookup column, so a lookup reads only the partitions that can
contain its keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal
from uuid import uuid4
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fieldwright import files
from fieldwright.tables import Table

# Session settings that affect the file layout but never results: the target size of a hash
# partition, and the maximum bytes compacted per table in one commit.
PARTITION_SETTING = "spark.fieldwright.partitionBytes"
MAX_MERGE_SETTING = "spark.fieldwright.maxMergeBytes"
_DEFAULTS = {PARTITION_SETTING: 64 * 1024**2, MAX_MERGE_SETTING: 1024**3}
# Number of single-change parts in a table that triggers compaction.
MERGE_FROM = 8

CHANGE_METADATA_DDL = "_change bigint, _action string"
SUPERSEDING_ACTIONS = ("upsert", "update", "delete")
# Action recorded for rows copied from the base or the input.
COPY_ACTION = "copy"

# Keep row groups and pages small, since they are the units of data skipping for key lookups.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 100_000,
    "parquet.page.row.count.limit": 1_000,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 512 * 1024,
}
# Set per lookup column. The writer picks the smallest of ten candidate sizes that meets this
# false positive rate.
_BLOOM_FILTER_OPTIONS = {"enabled": True, "fpp": 0.0001, "candidates.number": 10}
# String and timestamp min/max statistics are truncated to this length (seconds, for timestamps).
_MAX_BOUND_LENGTH = 19


@dataclass(frozen=True, eq=False)
class ColumnPredicate:
    """A filter on one column, with the `values` or range that matching rows must fall within."""

    column: str
    condition: Column
    values: Sequence | None = None
    low: object = None
    high: object = None

    def overlaps(self, low: int | str | None, high: int | str | None) -> bool:
        if low is None:
            return False
        ranges = (
            [(self.low, self.high)]
            if self.values is None
            else zip(self.values, self.values)
        )
        return any(
            (start is None or _to_stats_bound(start) <= high)
            and (end is None or _to_stats_bound(end) >= low)
            for start, end in ranges
        )


@dataclass(frozen=True)
class Part:
    """Metadata for a folder with one `change`, several `merged` ones, or half of a table rewrite.

    A rewrite produces a `current` part and a `superseded` part. `last_changes` maps each writer to
    its latest change number in the part. `altered` lists the only columns in which the part's rows
    may differ from the older rows they supersede. `bounds` holds each lookup column's min and max.
    """

    role: Literal["change", "merged", "current", "superseded"]
    first_change: int
    last_changes: Mapping[str, int]
    actions: Sequence[str]
    altered: Sequence[str]
    path: str = ""
    size: int = 0
    partitions: int = 1
    bounds: Mapping[str, Sequence] = field(default_factory=dict)

    @classmethod
    def covering(cls, parts: Sequence[Part]) -> Part:
        """Build the metadata for a merged part that contains all rows of `parts`."""
        changes = sorted(
            (n, writer) for part in parts for writer, n in part.last_changes.items()
        )
        return cls(
            role="merged",
            first_change=min(part.first_change for part in parts),
            last_changes={writer: change_number for change_number, writer in changes},
            actions=sorted({action for part in parts for action in part.actions}),
            altered=sorted({column for part in parts for column in part.altered}),
        )

    @property
    def last_change(self) -> int:
        return max(self.last_changes.values(), default=0)

    @property
    def is_rewritten(self) -> bool:
        return self.role in ("current", "superseded")

    @property
    def has_copies(self) -> bool:
        return COPY_ACTION in self.actions

    @property
    def adds_rows(self) -> bool:
        return any(action != "delete" for action in self.actions)

    @property
    def hides_older_rows(self) -> bool:
        return any(action in SUPERSEDING_ACTIONS for action in self.actions)

    def may_hold(self, predicate: ColumnPredicate | None) -> bool:
        bounds = predicate and self.bounds.get(predicate.column)
        return not bounds or predicate.overlaps(*bounds)


@dataclass(frozen=True)
class TableFiles:
    """Reads and writes the parts of one table in a target folder."""

    spark: SparkSession
    folder: str
    table: Table

    @property
    def partition_bytes(self) -> int:
        return self._setting(PARTITION_SETTING)

    def scan(
        self, parts: Sequence[Part], predicate: ColumnPredicate | None = None
    ) -> DataFrame:
        """Read the rows matching `predicate`, with change metadata, pruning parts and partitions."""
        paths = [
            path
            for p in parts
            if p.may_hold(predicate)
            for path in self._paths(p, predicate)
        ]
        if not paths:
            return add_change_metadata(self.table.empty(self.spark), 0, "")
        reader = self.spark.read.schema(f"{self.table.ddl}, {CHANGE_METADATA_DDL}")
        rows = reader.option("recursiveFileLookup", True).parquet(*paths)
        return rows.filter(predicate.condition) if predicate else rows

    def write(self, rows: DataFrame, part: Part, *partition_columns: str) -> Part:
        """Write rows with change metadata to a new folder, invisible to readers until committed."""
        path = f"{self.table.name}/{part.role}-{part.last_change}-{uuid4().hex[:12]}"
        write_options = _PARQUET_WRITE_OPTIONS | {
            f"parquet.bloom.filter.{option}#{column}": value
            for column in self.table.lookup_columns
            for option, value in _BLOOM_FILTER_OPTIONS.items()
        }
        rows.write.options(**write_options).parquet(
            f"{self.folder}/{path}",
            partitionBy=partition_columns,
            compression=self.table.compression,
        )
        return replace(
            part,
            path=path,
            size=files.get_folder_size(self.spark, f"{self.folder}/{path}"),
        )

    def write_as_it_comes(self, rows: DataFrame, part: Part) -> Part:
        """Write to a single partition folder, so that empty input yields no file and a size of 0."""
        return self.write(rows.withColumn("key_hash", lit(0)), part, "key_hash")

    def write_partitioned(self, rows: DataFrame, part: Part, size: int) -> Part:
        """Write rows hash-partitioned and sorted for lookups. `size` is their estimated bytes."""
        sort_columns = self.table.lookup_columns or list(self.table.columns)[:1]
        part = replace(part, partitions=size // self.partition_bytes + 1)
        if part.partitions == 1:
            return self.measure(
                self.write(
                    rows.repartition(1).sortWithinPartitions(*sort_columns), part
                )
            )
        partition_key = coalesce(col(sort_columns[0]).cast("string"), lit(""))
        hashed_df = rows.withColumn(
            "key_hash", F.crc32(partition_key) % part.partitions
        )
        # Rebalance to split a hot key's skewed partition across several tasks.
        hashed_df = hashed_df.hint("rebalance", "key_hash").sortWithinPartitions(
            "key_hash", *sort_columns
        )
        return self.measure(self.write(hashed_df, part, "key_hash"))

    def measure(self, part: Part) -> Part:
        """Return the written part with min/max statistics for each lookup column."""
        bound_exprs = {
            column: (
                f"`{column}`"
                if self.table.columns[column] in ("int", "bigint")
                else f"left(string(`{column}`), {_MAX_BOUND_LENGTH})"
            )
            for column in self.table.lookup_columns
        }
        min_max_exprs = [
            f"array(min({sql}), max({sql})) AS `{name}`"
            for name, sql in bound_exprs.items()
        ]
        if not min_max_exprs:
            return part
        return replace(
            part, bounds=self.scan([part]).selectExpr(*min_max_exprs).first().asDict()
        )

    def merge(self, parts: Sequence[Part]) -> Part:
        size = sum(part.size for part in parts)
        return self.write_partitioned(self.scan(parts), Part.covering(parts), size)

    def tidy(self, parts: Sequence[Part]) -> list[Part]:
        """Compact the single-change parts once there are `MERGE_FROM`, and return the new part list.

        A previously merged part is included only if it is very small or at most twice the size of
        the parts selected so far. This limits write amplification and leaves large parts untouched.
        """
        if sum(part.role == "change" for part in parts) < MERGE_FROM:
            return list(parts)
        small_part_bytes = self.partition_bytes // 64
        max_bytes = self._setting(MAX_MERGE_SETTING)
        selected, size = [], 0
        for part in sorted(parts, key=lambda part: (part.role != "change", part.size)):
            is_small = (
                part.size <= max(2 * size, small_part_bytes)
                and size + part.size <= max_bytes
            )
            if part.role == "change" or (part.role == "merged" and is_small):
                selected.append(part)
                size += part.size
        return [*(part for part in parts if part not in selected), self.merge(selected)]

    def _paths(self, part: Part, predicate: ColumnPredicate | None) -> list[str]:
        path = f"{self.folder}/{part.path}"
        is_partition_key = (
            predicate and predicate.column in self.table.lookup_columns[:1]
        )
        if part.partitions == 1 or not is_partition_key or predicate.values is None:
            return [path]
        hashes = {
            crc32(str(value).encode()) % part.partitions for value in predicate.values
        }
        folders = (f"{path}/key_hash={key_hash}" for key_hash in sorted(hashes))
        return [folder for folder in folders if files.exists(self.spark, folder)]

    def _setting(self, name: str) -> int:
        return int(self.spark.conf.get(name, str(_DEFAULTS[name])))


def add_change_metadata(rows: DataFrame, change_number: int, action: str) -> DataFrame:
    return rows.selectExpr(
        "*", f"{change_number}L AS _change", f"'{action}' AS _action"
    )


def drop_change_metadata(rows: DataFrame) -> DataFrame:
    return rows.drop("_change", "_action")


def _to_stats_bound(value: object) -> int | str:
    return value if isinstance(value, int) else str(value)[:_MAX_BOUND_LENGTH]
