"""A folder of Parquet tables that supports atomic multi-table commits.

An input folder holds one `NAME.parquet` per table. A target folder never modifies its input: a job
writes only new and changed rows, each change to its own folder, and then publishes one small
commit file that lists those folders. Readers use the latest commit file, so a job that fails
partway through has no visible effect.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fieldwright import files
from fieldwright.files import DataFile
from fieldwright.functions.times import timestamp_ntz_lit
from fieldwright.operators.keyed import union_by_name
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.session import run_concurrently
from fieldwright.sources.changes import Change, describe_changes
from fieldwright.sources.inputs import InputTable
from fieldwright.sources.parts import (
    COPY_ACTION,
    SUPERSEDING_ACTIONS,
    MERGE_FROM,
    Part,
    TableFiles,
    ColumnPredicate,
    add_change_metadata,
    drop_change_metadata,
)
from fieldwright.tables import Table

logger = logging.getLogger(__name__)

# A table's version: its last change number in this store and in each base, then its input's marker.
# A reader that streams the input directly sets the last element to None.
VersionMarker = list[int | str | None]

# A change number is the commit version followed by this many bits for its position in the commit.
_POSITION_BITS = 16
# Rows inherited from the base or input are treated as change 0.
_BASE_ROWS_PART = Part("change", 0, {}, [COPY_ACTION], [])


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the folder after this one read it."""


class Store:
    """A snapshot of a folder's tables at its latest commit, layered over a `base` folder.

    The base is recorded in the first commit and may itself be a job's target. A streaming job
    passes its name as `writer` to distinguish its own changes from those of other jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base: str | None = None,
        writer: str = "",
    ) -> None:
        self.spark, self.writer = spark, writer
        self.folder = files.qualify_path(spark, folder)
        self.version = self._latest_version()
        base = base and files.qualify_path(spark, base)
        commit = self._read_commit(self.version) if self.version else {"base": base}
        if base == self.folder:
            raise ValueError(f"{folder} cannot be both input and target")
        if base and base != commit["base"]:
            raise ValueError(f"{folder} was built on {commit['base']}, not on {base}")
        self._base = Store(spark, commit["base"]) if commit["base"] else None
        self._inputs: dict[Table, InputTable] = {}
        self._highest_ids: dict[str, dict] = commit.get("highest_ids", {})
        self._follow(commit)

    def has_written(self, table: Table) -> bool:
        return table.name in self._parts

    def holds(self, table: Table) -> bool:
        if self.has_written(table):
            return True
        return self._base.holds(table) if self._base else self._input(table).exists

    def input_path(self, table: Table) -> str | None:
        """Return the table's input path, or None if it is missing or a job has written to it."""
        if self.has_written(table) or not self.holds(table):
            return None
        return self._base.input_path(table) if self._base else self._input(table).path

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows."""
        return drop_change_metadata(self._current(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Like `read`, but allow a missing table, for jobs that ingest a supplied table."""
        return self.read(table) if self.holds(table) else table.empty(self.spark)

    def read_from(self, table: Table, column: str, start: datetime) -> DataFrame:
        """Return the current rows whose timestamp in `column` is at or after `start`."""
        if not self.holds(table):
            return table.empty(self.spark)
        predicate = ColumnPredicate(
            column, col(column) >= timestamp_ntz_lit(start), low=start
        )
        return drop_change_metadata(self._current(table, predicate))

    def read_matching(
        self,
        table: Table,
        column: str,
        key_filter: KeyFilter,
        all_versions: bool = False,
    ) -> DataFrame:
        """Return a superset of the current rows, or all versions, whose `column` matches a key."""
        if not self.holds(table) or key_filter.values == []:
            return table.empty(self.spark)
        read_fn = self._all_versions if all_versions else self._current
        if not key_filter.is_short and not key_filter.pays_off_on(
            self._all_versions(table)
        ):
            return drop_change_metadata(read_fn(table))
        return key_filter.sift(
            drop_change_metadata(
                read_fn(table, _build_key_predicate(column, key_filter))
            ),
            column,
        )

    def read_all_versions(self, table: Table) -> DataFrame:
        """Return both current and superseded rows. This requires no join."""
        return drop_change_metadata(self._all_versions(table))

    def read_appended(self, table: Table, after_version: int = 0) -> DataFrame:
        """Return the rows appended by commits after `after_version`, as originally written."""
        first_change = (after_version + 1) << _POSITION_BITS
        newer_parts = [
            part for part in self._parts_of(table) if part.last_change >= first_change
        ]
        df = self._scan(
            table, [part for part in newer_parts if "append" in part.actions]
        )
        return drop_change_metadata(
            df.filter(f"_action = 'append' AND _change >= {first_change}")
        )

    def mark(self, table: Table) -> VersionMarker:
        """Return a version marker that changes with the table's rows, but not on compaction."""
        last_change = max(
            (part.last_change for part in self._parts_of(table)), default=0
        )
        return [last_change, *self._mark_below(table)]

    def read_foreign(
        self, table: Table, since: VersionMarker, column: str, key_filter: KeyFilter
    ) -> DataFrame:
        """Return a superset of the matching row versions that other writers added after `since`."""
        added_dfs = self._added_since(
            table, since, _build_key_predicate(column, key_filter), ignoring=self.writer
        )
        return (
            key_filter.select(union_by_name(added_dfs), column)
            if added_dfs
            else table.empty(self.spark)
        )

    def highest_id(self, column: str, *tables: Table) -> int:
        """Return the maximum value an ID column has ever had in any of the tables, or 0 if none.

        The next commit persists the result, so later calls read only the rows added since.
        """
        cache_key = " ".join([column, *(table.name for table in tables)])
        cached = self._highest_ids.get(
            cache_key, {"id": None, "marks": [[]] * len(tables)}
        )
        new_id_dfs = [
            df.select(column)
            for table, marker in zip(tables, cached["marks"])
            for df in self._added_since(table, marker)
        ]
        ids = [cached["id"]]
        if new_id_dfs:
            ids += union_by_name(new_id_dfs).agg(F.max(column)).first()
        max_id = max((value for value in ids if value is not None), default=None)
        self._highest_ids[cache_key] = {
            "id": max_id,
            "marks": list(map(self.mark, tables)),
        }
        return max_id or 0

    def commit(
        self, changes: Sequence[Change], progress: Mapping[str, int] | None = None
    ) -> None:
        """Atomically apply the changes in order and record a stream's `progress` with them.

        Small parts that earlier commits left in the same tables are compacted concurrently.
        """
        tables = list({change.table.name: change.table for change in changes}.values())
        numbered_changes = enumerate(
            changes, start=(self.version + 1) << _POSITION_BITS
        )
        writes = [
            partial(self._part_to_list, change, number)
            for number, change in numbered_changes
        ]
        compactions = [
            partial(self._files(table).tidy, self._parts_of(table)) for table in tables
        ]
        results = run_concurrently(self.spark, [*writes, *compactions])

        parts = {
            table.name: compacted
            for table, compacted in zip(tables, results[len(writes) :])
        }
        base_markers = {}
        for change, part in zip(changes, results):
            if change.action == "replace":
                parts[change.table.name], base_markers[change.table.name] = [], None
            if part is not None:
                parts[change.table.name].append(part)
        self._publish(parts, base_markers, progress or {})
        logger.info(
            "Commit %d to %s: %s", self.version, self.folder, describe_changes(changes)
        )

    def rewrite(self, tables: Sequence[Table]) -> None:
        """Rewrite each table, including its base rows, partitioned for lookups, in one commit.

        Query results are unchanged: superseded and deleted rows move to a separate part. Files
        added to the input later are read alongside the copy. If the base table changes in any
        other way, the copy is ignored and the base is read again.
        """
        tables_to_copy = [table for table in tables if not self._is_replaced(table)]
        for table in tables_to_copy:
            self._input(table).freeze()
        base_markers = {table.name: self._mark_below(table) for table in tables_to_copy}
        new_parts = run_concurrently(
            self.spark, [partial(self._rewritten, table) for table in tables]
        )
        self._publish(
            {table.name: parts for table, parts in zip(tables, new_parts)},
            base_markers,
            {},
        )
        logger.info(
            "Commit %d to %s: %d tables rewritten",
            self.version,
            self.folder,
            len(tables),
        )

    def take_in(self, tables: Sequence[Table]) -> None:
        """Copy input files into partitions if they are too many or too large to scan per lookup.

        Each file is copied once, and query results are unchanged. As with `rewrite`, the copy
        stays valid as long as the input is append-only.
        """
        for table in tables:
            if self._taken_from_below.get(table.name) and not self._has_fresh_copy(
                table
            ):
                logger.warning(
                    "The base's %s has changed; compact to copy it again", table.name
                )
        pending = {
            table: new_files
            for table in tables
            if (new_files := self._worth_copying(table))
        }
        if not pending:
            return
        results = run_concurrently(
            self.spark, [partial(self._with_copy, *item) for item in pending.items()]
        )
        parts = {
            table.name: table_parts for table, table_parts in zip(pending, results)
        }
        self._publish(
            parts, {table.name: self._mark_below(table) for table in pending}, {}
        )
        logger.info(
            "Commit %d to %s: took in %s", self.version, self.folder, ", ".join(parts)
        )

    def write_part(self, change: Change, change_number: int) -> Part:
        """Write a change's rows, which are not visible to readers until a commit lists them."""
        table = change.table
        updated_columns = change.updated_columns
        if change.action in ("upsert", "delete"):
            updated_columns = [
                column for column in table.columns if column not in table.key
            ]
        part = Part(
            "change",
            change_number,
            {self.writer: change_number},
            [change.action],
            updated_columns,
        )
        df = add_change_metadata(change.rows, change_number, change.action)
        return self._files(table).write_as_it_comes(df, part)

    def _part_to_list(self, change: Change, change_number: int) -> Part | None:
        """Write a change and return its part, or None if it is empty.

        Large parts skip deferred compaction. Streaming jobs partition them for later lookups.
        """
        part = self.write_part(change, change_number)
        table_files = self._files(change.table)
        if part.size > table_files.partition_bytes:
            part = replace(part, role="merged")
            needs_partitioning = self.writer and not change.table.is_log
            return (
                table_files.merge([part])
                if needs_partitioning
                else table_files.measure(part)
            )
        return part if part.size else None

    def _worth_copying(self, table: Table) -> list[DataFile]:
        if table.name in self._taken_from_below:
            new_files = self._uncopied(table) or []
        else:
            new_files = self._input(table).listing if self._lies_on_input(table) else []
        is_large = _total_bytes(new_files) > self._files(table).partition_bytes
        return new_files if is_large or len(new_files) >= MERGE_FROM else []

    def _with_copy(self, table: Table, new_files: list[DataFile]) -> list[Part]:
        """Copy the files to a new part and return all parts. Small copies compact like changes."""
        table_files = self._files(table)
        size = _total_bytes(new_files)
        (df,) = self._input(table).read(new_files)
        part = replace(
            _BASE_ROWS_PART,
            role="merged" if size > table_files.partition_bytes else "change",
        )
        copied_part = table_files.write_partitioned(
            add_change_metadata(df, 0, COPY_ACTION), part, size
        )
        return table_files.tidy([*self._parts_of(table), copied_part])

    def _rewritten(self, table: Table) -> list[Part]:
        table_files = self._files(table)
        size = self._size(table)
        current_df = self._current(table)
        combined_part = Part.covering([_BASE_ROWS_PART, *self._parts_of(table)])
        dfs_by_role = {"current": current_df}
        if self._may_hide_rows(table):
            dfs_by_role["superseded"] = self._superseded(table, current_df)
        return [
            table_files.write_partitioned(df, replace(combined_part, role=role), size)
            for role, df in dfs_by_role.items()
        ]

    def _superseded(self, table: Table, current_df: DataFrame) -> DataFrame:
        """Return the stored rows not in `current_df`: tombstones and superseded versions."""
        versions_df = self._all_versions(table, with_deletes=True)
        if self._base is not None and self._base._may_hide_rows(table):
            # All base rows have change number 0, so they can only be distinguished by value.
            return versions_df.exceptAll(current_df)
        superseding_parts = [
            part for part in self._parts_of(table) if part.hides_older_rows
        ]
        is_obsolete = "older._change < later._change OR older._action = 'delete'"
        return versions_df.alias("older").join(
            self._hiding_rows(table, superseding_parts, None, versions_df).alias(
                "later"
            ),
            expr(f"{_build_key_join_condition(table)} AND ({is_obsolete})"),
            "left_semi",
        )

    def _current(
        self, table: Table, predicate: ColumnPredicate | None = None
    ) -> DataFrame:
        """Union the parts with the base, excluding rows superseded by a later change to their key."""
        parts = self._parts_of(table)
        base_dfs = self._below(table, Store._current, predicate)
        live_parts = [
            p
            for p in parts
            if p.adds_rows and p.role != "superseded" and p.may_hold(predicate)
        ]
        min_change = (
            0
            if base_dfs
            else min((part.first_change for part in live_parts), default=float("inf"))
        )
        # A rewrite has already applied its changes, except to base rows that it did not include.
        has_new_base_rows = base_dfs or any(
            part.has_copies and not part.is_rewritten for part in live_parts
        )
        superseding_parts = [
            part
            for part in parts
            if part.hides_older_rows and part.last_change > min_change
            if has_new_base_rows or not part.is_rewritten
            if part.may_hold(predicate) or predicate.column in part.altered
        ]
        if not superseding_parts:
            return self._stack(table, base_dfs, live_parts, predicate)
        max_change = max(part.last_change for part in superseding_parts)
        older_df = self._stack(
            table,
            base_dfs,
            [p for p in live_parts if p.first_change < max_change],
            predicate,
        )
        retained_df = older_df.alias("older").join(
            self._hiding_rows(table, superseding_parts, predicate, older_df).alias(
                "later"
            ),
            expr(
                f"{_build_key_join_condition(table)} AND older._change < later._change"
            ),
            "left_anti",
        )
        return self._stack(
            table,
            [retained_df],
            [p for p in live_parts if p.first_change >= max_change],
            predicate,
        )

    def _hiding_rows(
        self,
        table: Table,
        parts: list[Part],
        predicate: ColumnPredicate | None,
        older_df: DataFrame,
    ) -> DataFrame:
        """Return a superset of the rows that supersede the matching rows in `older_df`.

        Parts that may update the predicate's column cannot be filtered on it. If they are large,
        they are filtered by key instead.
        """
        updating_parts = [
            part for part in parts if predicate and predicate.column in part.altered
        ]
        df = self._scan(
            table, [part for part in parts if part not in updating_parts], predicate
        )
        if (
            sum(part.size for part in updating_parts)
            > self._files(table).partition_bytes
        ):
            key = table.key[0]
            has_no_null_keys = older_df.filter(col(key).isNull()).isEmpty()
            key_predicate = (
                _build_key_predicate(key, KeyFilter(older_df.select(key)))
                if has_no_null_keys
                else None
            )
            df = df.union(self._scan(table, updating_parts, key_predicate))
        elif updating_parts:
            df = df.union(self._scan(table, updating_parts))
        return df.filter(col("_action").isin(*SUPERSEDING_ACTIONS))

    def _all_versions(
        self,
        table: Table,
        predicate: ColumnPredicate | None = None,
        with_deletes: bool = False,
    ) -> DataFrame:
        parts = self._parts_of(table)
        base_dfs = self._below(table, Store._all_versions, predicate)
        if with_deletes:
            return reduce(DataFrame.union, base_dfs, self._scan(table, parts))
        return self._stack(
            table, base_dfs, [part for part in parts if part.adds_rows], predicate
        )

    def _added_since(
        self,
        table: Table,
        marker: VersionMarker,
        predicate: ColumnPredicate | None = None,
        ignoring: str | None = None,
    ) -> list[DataFrame]:
        """Return DataFrames containing at least the rows written after `marker`.

        An empty marker selects the full history. The list is empty if nothing was written.
        """
        last_seen, *base_marker = marker or [0]
        newer_parts = [
            part
            for part in self._parts_of(table)
            if any(
                n > last_seen
                for writer, n in part.last_changes.items()
                if writer != ignoring
            )
        ]
        added_dfs = []
        if newer_parts:
            added_dfs.append(
                drop_change_metadata(
                    self._stack(table, [], newer_parts, predicate).filter(
                        f"_change > {last_seen}"
                    )
                )
            )
        include_input = None not in base_marker
        if self._is_replaced(table) or (
            include_input and base_marker == self._mark_below(table)
        ):
            return added_dfs
        if include_input and predicate and self._has_fresh_copy(table):
            # Files keep accumulating after an old marker, whereas the copy allows partition pruning.
            return [
                *added_dfs,
                drop_change_metadata(
                    self._all_versions(table, predicate).filter("_change = 0")
                ),
            ]
        if self._base is not None:
            return added_dfs + self._base._added_since(table, base_marker, predicate)
        if include_input:
            source = self._input(table)
            added_dfs += source.read(
                source.added_since(*base_marker) if base_marker else None
            )
        return added_dfs

    def _below(
        self,
        table: Table,
        read_fn: Callable[..., DataFrame],
        predicate: ColumnPredicate | None,
    ) -> list[DataFrame]:
        """Return the inherited rows, if any, from the input or from the base using `read_fn`."""
        if self._is_replaced(table):
            return []
        if table.supplied and not self.holds(table):
            raise FileNotFoundError(
                f"no table {table.name} in {(self._base or self).folder}"
            )
        if self._base is None or self._has_fresh_copy(table):
            base_dfs = self._input(table).read(self._uncopied(table))
            base_dfs = [
                df.filter(predicate.condition) if predicate else df for df in base_dfs
            ]
        else:
            base_dfs = (
                [drop_change_metadata(read_fn(self._base, table, predicate))]
                if self._base.holds(table)
                else []
            )
        return [add_change_metadata(df, 0, COPY_ACTION) for df in base_dfs]

    def _stack(
        self,
        table: Table,
        base_dfs: list[DataFrame],
        parts: list[Part],
        predicate: ColumnPredicate | None,
    ) -> DataFrame:
        if base_dfs and not parts:
            return base_dfs[0]
        added_df = self._scan(table, parts, predicate)
        if any("delete" in part.actions for part in parts):
            added_df = added_df.filter("_action != 'delete'")
        return reduce(DataFrame.union, [*base_dfs, added_df])

    def _scan(
        self, table: Table, parts: list[Part], predicate: ColumnPredicate | None = None
    ) -> DataFrame:
        df = self._files(table).scan(parts, predicate)
        has_stale_copy = any(p.has_copies for p in parts) and not self._has_fresh_copy(
            table
        )
        return df.filter("_change > 0") if has_stale_copy else df

    def _is_replaced(self, table: Table) -> bool:
        return self._taken_from_below.get(table.name, []) is None

    def _has_fresh_copy(self, table: Table) -> bool:
        return self._uncopied(table) is not None

    def _uncopied(self, table: Table) -> list[DataFile] | None:
        """Return the input files added since this store's copy, or None if no valid copy exists."""
        copy_marker = self._taken_from_below.get(table.name)
        if copy_marker is None:
            return None
        if copy_marker == self._mark_below(table):
            return []
        return (
            self._input(table).added_since(copy_marker[-1])
            if self._lies_on_input(table)
            else None
        )

    def _lies_on_input(self, table: Table) -> bool:
        """Return whether no intermediate base has written to the table."""
        return self._base is None or self._base.input_path(table) is not None

    def _may_hide_rows(self, table: Table) -> bool:
        has_superseding_parts = any(
            part.hides_older_rows for part in self._parts_of(table)
        )
        return has_superseding_parts or (
            self._base is not None and self._base._may_hide_rows(table)
        )

    def _size(self, table: Table) -> int:
        parts_size = sum(part.size for part in self._parts_of(table))
        if self._is_replaced(table):
            return parts_size
        if self._has_fresh_copy(table):
            return parts_size + _total_bytes(self._uncopied(table))
        if self._base is not None:
            return parts_size + self._base._size(table)
        return parts_size + _total_bytes(self._input(table).listing)

    def _mark_below(self, table: Table) -> VersionMarker:
        return self._base.mark(table) if self._base else [self._input(table).mark]

    def _input(self, table: Table) -> InputTable:
        """Return the input table at the root of the chain of bases."""
        if self._base is not None:
            return self._base._input(table)
        if table not in self._inputs:
            self._inputs.setdefault(table, InputTable(self.spark, self.folder, table))
        return self._inputs[table]

    def _parts_of(self, table: Table) -> list[Part]:
        return self._parts.get(table.name, [])

    def _files(self, table: Table) -> TableFiles:
        return TableFiles(self.spark, self.folder, table)

    def _publish(
        self,
        parts: dict[str, list[Part]],
        base_markers: dict[str, VersionMarker | None],
        progress: Mapping,
    ) -> None:
        commit = {
            "base": self._base and self._base.folder,
            "parts": {
                name: list(map(asdict, table_parts))
                for name, table_parts in (self._parts | parts).items()
            },
            "taken_from_below": self._taken_from_below | base_markers,
            "highest_ids": self._highest_ids,
            "progress": {**self.progress, **progress},
        }
        try:
            files.publish_text(
                self.spark, self._commit_file(self.version + 1), json.dumps(commit)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.folder} has moved past commit {self.version}"
            ) from error
        self.version += 1
        self._follow(commit)

    def _follow(self, commit: dict) -> None:
        serialized_parts = commit.get("parts", {})
        self._parts = {
            name: [Part(**part) for part in parts]
            for name, parts in serialized_parts.items()
        }
        # Maps a rewritten table to the marker of its copied base rows, and a replaced table to None.
        self._taken_from_below: dict[str, VersionMarker | None] = commit.get(
            "taken_from_below", {}
        )
        self.progress: Mapping[str, int] = commit.get("progress", {})

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _read_commit(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._commit_file(version)))

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:08d}.json"


def _total_bytes(data_files: Sequence[DataFile]) -> int:
    return sum(file.size for file in data_files)


def _build_key_join_condition(table: Table) -> str:
    return " AND ".join(f"older.`{name}` <=> later.`{name}`" for name in table.key)


def _build_key_predicate(column: str, key_filter: KeyFilter) -> ColumnPredicate:
    return ColumnPredicate(
        column, key_filter.condition(column), key_filter.values, *key_filter.range
    )
