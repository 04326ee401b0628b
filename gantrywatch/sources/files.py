"""Hadoop file system operations that Spark's readers and writers do not expose.

The library only deletes directories created by the current run: a ``StagingFolder``, or one passed to ``mark_owned``.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop exceptions that indicate a missing or partially written file.
_INCOMPLETE = ("FileNotFoundException", "ChecksumException", "EOFException")

_made_by_this_run: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a URI with Spark's default scheme and authority, for readers with different defaults."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Like ``qualify_uri``, but without percent-encoding, which is the form Spark expects."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily list the names of a directory's direct children. A missing directory yields nothing."""
    return (status.getPath().getName() for status in _list_statuses(spark, folder))


def get_parquet_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each Parquet file directly under a directory."""
    return [
        status.getLen()
        for status in _list_statuses(spark, folder)
        if status.getPath().getName().endswith(".parquet")
    ]


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_small_file(spark: SparkSession, path: str) -> str:
    """Return a small file's text, or '' if it is missing or fails its checksum. Other errors propagate."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() not in _INCOMPLETE:
            raise
        return ""


def mark_owned(folder: str) -> None:
    """Record that the current run created a directory and all of its contents."""
    _made_by_this_run.add(folder)


def move_owned_folder(
    spark: SparkSession, own_folder: str, name: str, target: str
) -> None:
    """Move a subdirectory of an owned directory to ``target``, which must not exist, and mark it as owned."""
    if own_folder not in _made_by_this_run:
        raise ValueError(f"{own_folder} was not made by this run.")
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, f"{own_folder}/{name}"
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"{own_folder}/{name} cannot be moved to {target}.")
    mark_owned(target)


def discard_if_claimed(spark: SparkSession, folder: str) -> None:
    """Delete a directory if the current run owns it; otherwise do nothing."""
    if folder in _made_by_this_run:
        _made_by_this_run.remove(folder)
        _delete_recursively(spark, folder)


@dataclass(frozen=True)
class StagingFolder:
    """A uniquely named staging directory that the current run creates under ``parent``."""

    spark: SparkSession
    parent: str
    name: str = field(init=False, default_factory=lambda: uuid.uuid4().hex)

    @property
    def path(self) -> str:
        return f"{self.parent}/{self.name}"

    def discard(self) -> None:
        """Delete the directory and its contents."""
        _delete_recursively(self.spark, self.path)


def _delete_recursively(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _list_statuses(spark: SparkSession, folder: str) -> Iterator[JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next()


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
