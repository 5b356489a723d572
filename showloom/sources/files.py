"""Hadoop FileSystem helpers for small files on HDFS, object stores or local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, target = _resolve(spark, path)
    return fs.exists(target)


def _matches(spark: SparkSession, pattern: str):
    fs, path = _resolve(spark, pattern)
    return fs.globStatus(path) or []


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files that match a glob pattern."""
    return len(_matches(spark, pattern))


def list_matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return [match.getPath().toString() for match in _matches(spark, pattern)]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if none match."""
    matches = _matches(spark, pattern)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, source = _resolve(spark, path)
    stream = fs.open(source)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by renaming a temp file. Never overwrites an existing file."""
    fs, target = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        fs.delete(temp_path, False)
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, failing if the destination already exists."""
    fs, source = _resolve(spark, path)
    _, target = _resolve(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def _create_folder(spark: SparkSession, parent: str):
    fs, path = _resolve(spark, f"{parent.rstrip('/')}/showloom-{uuid.uuid4().hex}")
    fs.mkdirs(path)
    return fs, path


def create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    fs, path = _create_folder(spark, parent)
    fs.deleteOnExit(path)
    return path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory that is deleted when the context exits."""
    fs, path = _create_folder(spark, parent)
    try:
        yield path.toString()
    finally:
        fs.delete(path, True)
