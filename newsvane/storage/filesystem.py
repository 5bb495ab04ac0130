"""File utilities built on the Hadoop FileSystem API, so they accept any path Spark can read."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    jpath = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, jpath = _resolve_path(spark, path)
    return fs.exists(jpath)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is only accessible through Hadoop."""
    fs, jpath = _resolve_path(spark, path)
    uri = fs.makeQualified(jpath).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, jpath = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jpath) or ()]


def disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a path's recursive file count and total size in bytes."""
    fs, jpath = _resolve_path(spark, path)
    summary = fs.getContentSummary(jpath)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, jpath = _resolve_path(spark, path)
    fs.mkdirs(jpath)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. It must not already exist."""
    fs, jpath = _resolve_path(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    fs.mkdirs(jpath)
    fs.deleteOnExit(jpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, jpath = _resolve_path(spark, source)
    if not fs.rename(jpath, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file, possibly across file systems, and return the fully qualified target path."""
    target_fs, jpath = _resolve_path(spark, target)
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    copy(
        *_resolve_path(spark, source),
        target_fs,
        jpath,
        False,
        spark._jsc.hadoopConfiguration(),
    )
    return target_fs.makeQualified(jpath).toString()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Callers must only pass paths they created in this application."""
    fs, jpath = _resolve_path(spark, path)
    fs.delete(jpath, True)
    fs.cancelDeleteOnExit(jpath)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, jpath = _resolve_path(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as model metadata."""
    write_bytes(spark, path, text.encode())


def temp_sibling_path(path: str) -> str:
    """Return a unique temporary path in the same directory, hidden from Spark's readers."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    temp_path = temp_sibling_path(path)
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, jpath = _resolve_path(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
