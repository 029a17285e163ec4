"""Helpers for listing folders and managing small marker files on any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_MOST_FOOTERS = 8


class FileInfo(NamedTuple):
    """A file's URI, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.isFile(fs_path)


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    resolved = [_get_fs_and_path(spark, p) for p in (path, other)]
    return len({fs.makeQualified(fs_path).toString() for fs, fs_path in resolved}) == 1


def list_files(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """Recursively list the files at ``path``, yielding nothing if it does not exist."""
    fs, fs_path = _get_fs_and_path(spark, path)
    folders = [fs_path] if fs.exists(fs_path) else []
    while folders:
        for status in fs.listStatus(folders.pop()):
            if status.isDirectory():
                folders.append(status.getPath())
            else:
                yield FileInfo(
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def source_row_count(df: DataFrame) -> int | None:
    """Return the total row count of the input files of ``df`` from their Parquet footers.

    Return None if there are no input files, more than ``_MOST_FOOTERS``, or any non-Parquet files.
    """
    spark = df.sparkSession
    uris = df._jdf.inputFiles()
    if not 0 < len(uris) <= _MOST_FOOTERS or not all(
        uri.endswith(".parquet") for uri in uris
    ):
        return None
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    count = 0
    for uri in uris:
        _, fs_path = _get_fs_and_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
        with closing(
            reader_cls.open(spark._jsc.hadoopConfiguration(), fs_path)
        ) as reader:
            count += reader.getRecordCount()
    return count


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, fs_path = _get_fs_and_path(spark, path)
    if not fs.exists(fs_path):
        return None
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, fs_path = _get_fs_and_path(spark, path)
    stream = fs.create(fs_path)
    try:
        stream.write(content)
    finally:
        stream.close()


class ManagedFolder:
    """A folder that this object creates and owns, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return self._system.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class TemporaryFolder(ManagedFolder):
    """A new folder under ``parent`` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, join_path(parent, f"scratch-{uuid.uuid4().hex}"))
        self._system.deleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path):
    """Return the Hadoop FileSystem and Path for ``path``, as PySpark has no file system API."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path
