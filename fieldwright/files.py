"""Small-file and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """File metadata, with the modification time in epoch milliseconds."""

    modified: int
    path: str
    size: int


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """List the files that Spark would read at a path, oldest first, without opening them."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return [DataFile(status.getModificationTime(), path, status.getLen())]
    files_df = spark.read.load(path, "binaryFile").coalesce(
        spark.sparkContext.defaultParallelism
    )
    metadata_df = files_df.selectExpr("unix_millis(modificationTime)", "path", "length")
    return sorted(map(DataFile._make, metadata_df.collect()))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a text file. The path must not already exist."""
    folder, name = path.rsplit("/", 1)
    temp_path = f"{folder}/_{name}.{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, destination)
    if fs.exists(hadoop_path):
        raise FileExistsError(destination)
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {destination}")


class ManagedFolder:
    """A newly created directory with a unique name. This library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid4().hex}"
        self._fs, self._located = _get_fs_and_path(spark, self.path)
        self._fs.mkdirs(self._located)

    def remove(self) -> None:
        self._fs.delete(self._located, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
