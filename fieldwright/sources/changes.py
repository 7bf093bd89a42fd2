"""Table change definitions. A job builds a list of changes and a target commits it atomically."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame

from fieldwright.operators.narrowing import KeyFilter
from fieldwright.tables import Table


@dataclass(frozen=True)
class Change:
    table: Table
    action: Literal["append", "upsert", "update", "delete", "replace"]
    rows: DataFrame
    updated_columns: tuple[str, ...] = ()


class Target(Protocol):
    """A set of tables that supports atomic commits: a Parquet folder or a SQL database."""

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows."""

    def read_matching(
        self, table: Table, column: str, keys: KeyFilter, all_versions: bool = False
    ) -> DataFrame:
        """Return the current rows whose `column` matches one of `keys`, using a pruned read.

        The result may include some non-matching rows. With `all_versions`, it also includes any
        superseded or deleted rows that the target still retains.
        """

    def highest_id(self, column: str, *tables: Table) -> int:
        """Return a high-water mark for the id column across `tables`, for assigning new ids."""

    def commit(self, changes: Sequence[Change]) -> None:
        """Apply the changes atomically, in order."""


def describe_changes(changes: Sequence[Change]) -> str:
    return (
        ", ".join(f"{change.action} {change.table.name}" for change in changes)
        or "no changes"
    )


def append_rows(table: Table, rows: DataFrame) -> Change:
    return Change(table, "append", table.conform(rows))


def upsert_rows(table: Table, rows: DataFrame) -> Change:
    """Build a change that upserts `rows` by key. Keys must be unique within `rows`."""
    return Change(table, "upsert", table.conform(rows))


def update_rows(table: Table, rows: DataFrame, columns: Sequence[str]) -> Change:
    """Build a change that updates `columns`. `rows` must be full rows with the new values."""
    return Change(table, "update", table.conform(rows), tuple(columns))


def delete_rows(table: Table, keys: DataFrame) -> Change:
    """Build a change that deletes the rows matching `keys`, which must be distinct."""
    return Change(table, "delete", table.conform(keys, table.key))


def replace_rows(table: Table, rows: DataFrame) -> Change:
    """Build a change that overwrites the entire table with `rows`."""
    return Change(table, "replace", table.conform(rows))
