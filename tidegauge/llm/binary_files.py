"""Write whole files and read byte ranges from Spark tasks, on any file system supported by Arrow."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tidegauge.sources import files


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder, which must not already exist, and return its fully qualified path for use on any node."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    files.create_folder(spark, path)
    return qualify_path(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and host, in the format reported by Spark's readers."""
    return unquote(files.qualified(spark, path)).rstrip("/")


def _resolve(name: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = re.fullmatch(
        r"(?:([\w+.-]+):(?://([^/]*))?)?(.*)", name, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}{quote(path)}"
    )


def open_random_access(name: str) -> pa.NativeFile:
    """Open a file for random access through ``size()`` and ``read_at(length, offset)``."""
    filesystem, path = _resolve(name)
    return filesystem.open_input_file(path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    data = file.read_at(length, offset)
    if len(data) != length:
        raise ValueError(f"the file ends within bytes {offset} to {offset + length}")
    return data


@contextmanager
def publish(name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temp file that is moved to ``name`` on success, so a failed task exposes no partial file."""
    filesystem, path = _resolve(name)
    folder, _, file_name = path.rpartition("/")
    temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
