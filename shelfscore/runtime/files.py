"""Hadoop FileSystem helpers that handle local, HDFS and object-store paths uniformly."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``. A missing path yields none, and a file yields its own name."""
    fs, path = resolve_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, path = resolve_path(spark, target)
    fs.mkdirs(fs.makeQualified(path).getParent())
    if not fs.rename(resolve_path(spark, source)[1], path):
        raise OSError(f"{source} could not be moved to {target}")
