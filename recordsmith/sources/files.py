"""Folders on the file system that Spark reads and writes, local or shared."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as Spark names the files that it reads."""
    fs, at = _at(spark, path)
    return fs.makeQualified(at).toUri().toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, at = _at(spark, path)
    return fs.exists(at)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none if there is no such folder."""
    fs, at = _at(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else []


def committed(spark: SparkSession, path: str) -> list[str]:
    """The subfolders of `path` that a write has finished, sorted; half-written ones are left out."""
    return [f"{path}/{name}" for name in names(spark, path) if exists(spark, f"{path}/{name}/_SUCCESS")]


def remove_if_empty(spark: SparkSession, path: str) -> None:
    """Remove a folder without any files; anything else stays."""
    fs, at = _at(spark, path)
    if fs.exists(at) and not fs.listStatus(at):
        fs.delete(at, False)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this program has made, with all that it holds."""
    fs, at = _at(spark, path)
    fs.delete(at, True)


def add_missing_parts(spark: SparkSession, path: str, parts: int) -> None:
    """Add an empty file for each of `parts` numbered part files that a write has left out."""
    present = {name[:10] for name in names(spark, path)}
    for number in range(parts):
        if f"part-{number:05d}" not in present:
            fs, at = _at(spark, f"{path}/part-{number:05d}-empty.txt")
            fs.create(at, False).close()
