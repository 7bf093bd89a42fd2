"""Read tables from an input folder and detect new files for incremental loads."""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from fieldwright import files
from fieldwright.files import DataFile
from fieldwright.session import shared_property
from fieldwright.tables import Table


class InputTable:
    """A table's Parquet file or folder, which external writers may append to or overwrite."""

    def __init__(self, spark: SparkSession, folder: str, table: Table) -> None:
        self.spark, self.table = spark, table
        self.path = f"{folder}/{table.name}.parquet"
        self.exists = files.exists(spark, self.path)
        self._paths = (self.path,) if self.exists else ()
        self._frames: dict[tuple[str, ...], DataFrame] = {}
        self._added: dict[str, list[DataFile] | None] = {}

    @shared_property
    def listing(self) -> list[DataFile]:
        """The table's data files, oldest first, cached on first access."""
        return files.data_files(self.spark, self.path) if self.exists else []

    @shared_property
    def mark(self) -> str:
        """A fingerprint of the file listing, or an empty string if there are no files."""
        return _fingerprint_files(self.listing)

    def added_since(self, fingerprint: str) -> list[DataFile] | None:
        """Return the files added since `fingerprint`, an earlier value of `mark`.

        Return None if a fingerprinted file was modified or deleted, or if a new file predates one.
        """
        if fingerprint not in self._added:
            file_count = int(fingerprint.partition(" ")[0] or 0)
            is_unchanged = _fingerprint_files(self.listing[:file_count]) == fingerprint
            self._added[fingerprint] = (
                self.listing[file_count:] if is_unchanged else None
            )
        return self._added[fingerprint]

    def freeze(self) -> None:
        """Pin subsequent reads to the listed files, so that a copy matches `mark` exactly."""
        self._paths = tuple(file.path for file in self.listing)

    def read(self, data_files: Sequence[DataFile] | None = None) -> list[DataFrame]:
        """Read `data_files` (default: all) into a list of one DataFrame, empty if there are none."""
        paths = (
            self._paths
            if data_files is None
            else tuple(file.path for file in data_files)
        )
        if paths and paths not in self._frames:
            self._frames[paths] = self.table.conform(self._open(paths))
        return [self._frames[paths]] if paths else []

    def _open(self, paths: tuple[str, ...]) -> DataFrame:
        reader = self.spark.read.schema(self.table.ddl)
        if paths == (self.path,):
            return reader.parquet(self.path)
        # Spark treats paths as glob patterns, so escape the special characters.
        escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        return reader.option("basePath", self.path).parquet(*escaped_paths)


def _fingerprint_files(listing: Sequence[DataFile]) -> str:
    manifest = "\n".join(f"{file.modified} {file.size} {file.path}" for file in listing)
    return (
        f"{len(listing)} files {sha256(manifest.encode()).hexdigest()}"
        if listing
        else ""
    )
