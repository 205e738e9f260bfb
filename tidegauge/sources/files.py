"""Path utilities backed by the same Hadoop file systems that Spark uses for reads and writes."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"cannot move {path} to {new_path}")


def create_marker(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def iter_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> Iterator[str]:
    """Yield the names of the subdirectories of ``parent`` that contain a ``marker`` file, in descending order.

    Markers are checked lazily, so finding the last few directories needs only one listing.
    """
    fs, pattern = _resolve_hadoop_path(spark, f"{escape_glob(parent)}/*")
    for status in reversed(fs.globStatus(pattern) or []):
        name = status.getPath().getName()
        if exists(spark, f"{parent}/{name}/{marker}"):
            yield name
