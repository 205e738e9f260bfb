"""Read and write folders of UTF-8 text files as rows of ``folder, file_name, line_no, text``."""

import codecs
import shutil
import string
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from pathlib import PurePosixPath
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import materialize, new_run_folder, get_shuffle_parallelism
from tidegauge.operators.running import with_row_numbers
from tidegauge.sources import files

# Paths that Spark's text reader skips, cannot open, or treats as compressed.
_NATIVE_UNSUPPORTED_PATH_PATTERN = (
    r"(^|/)_|:|\._COPYING_$|(?i:\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$)"
)
# Magic bytes used to detect compression regardless of the file extension.
_CODECS_BY_MAGIC_BYTES = {b"\x1f\x8b\x08": "gzip", b"\x28\xb5\x2f\xfd": "zstd"} | {
    b"BZh%d1AY&SY" % n: "bz2" for n in range(1, 10)
}
_CHUNK_BYTES = 4 * 1024 * 1024


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=string.punctuation)
    )
    return fs, path.rstrip("/")


def _list_files(
    spark: SparkSession, root: str, folders: Sequence[str] | None
) -> DataFrame:
    """Return the ``path`` (relative to ``root``) and ``size`` of each non-hidden, non-empty file.

    The directory tree is traversed breadth-first, with each level's folders distributed across tasks.
    """

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _resolve_filesystem(root)
        for folder in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            entries = fs.get_file_info(FileSelector(f"{base}/{folder}".rstrip("/")))
            visible = [
                entry
                for entry in entries
                if entry.base_name[0] != "." and (entry.size or not entry.is_file)
            ]
            if sizes := {
                entry.path[len(base) + 1 :]: entry.size if entry.is_file else None
                for entry in visible
            }:
                yield pa.record_batch(
                    {"path": list(sizes), "size": pa.array(sizes.values(), pa.int64())}
                )

    pending = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(folders or [""]))).alias("path")
    )
    levels = []
    while not levels or not pending.isEmpty():
        repartitioned = pending.repartition(spark.sparkContext.defaultParallelism)
        level = materialize(
            repartitioned.mapInArrow(list_entries, "path string, size bigint")
        )
        levels.append(level.filter("size IS NOT NULL"))
        pending = level.filter("size IS NULL").select("path")
    return reduce(lambda acc, df: acc.union(df), levels)


def _scan_natively(
    spark: SparkSession, root: str, folders: Sequence[str] | None, path_filter: Column
) -> DataFrame:
    paths = [files.escape_glob(f"{root}/{folder}") for folder in folders or [""]]
    depth = len(PurePosixPath(urlsplit(files.qualified(spark, root)).path).parts) - 1
    relative_path = F.regexp_extract(
        "_metadata.file_path", f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)", 1
    )
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        # Paths are percent-encoded. Escape literal plus signs, which url_decode would turn into spaces.
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
    )
    return lines.filter(path_filter).withColumn("nth", F.monotonically_increasing_id())


def _read_split_lines(
    file: pa.NativeFile, start: int, end: float
) -> Iterator[list[bytes]]:
    """Yield batches of lines starting in byte range ``[start, end)``. The first split reads all of a compressed file."""
    header = file.read_at(16, 0)
    codec = next(
        (
            name
            for magic, name in _CODECS_BY_MAGIC_BYTES.items()
            if header.startswith(magic)
        ),
        None,
    )
    if codec and start:
        return
    position = file.seek(max(start - 1, 0))
    stream, end, remainder = (
        (pa.CompressedInputStream(file, codec), float("inf"), b"")
        if codec
        else (file, end, b"")
    )
    while position < end and (
        chunk := stream.read(_CHUNK_BYTES) or (remainder and b"\n")
    ):
        *complete_lines, remainder = (remainder + chunk).split(b"\n")
        split_lines = []
        for line in complete_lines:
            if start <= position < end:
                split_lines.append(
                    line if position else line.removeprefix(codecs.BOM_UTF8)
                )
            position += len(line) + 1
        yield split_lines


def _scan_by_ranges(listing: DataFrame, root: str, split_bytes: int) -> DataFrame:
    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _resolve_filesystem(root)
        for path, split in chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        ):
            with fs.open_input_file(f"{base}/{path}") as file:
                for lines in _read_split_lines(file, split, split + split_bytes):
                    metadata_columns = [
                        pa.repeat(value, len(lines)) for value in (path, split)
                    ]
                    yield pa.record_batch(
                        [*metadata_columns, pa.array(lines, pa.binary())],
                        ["path", "split", "value"],
                    )

    offsets = F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))
    splits = listing.select("path", F.explode(offsets).alias("split")).repartition(
        get_shuffle_parallelism(listing.sparkSession)
    )
    lines = splits.mapInArrow(read_splits, "path string, split bigint, value binary")
    return lines.withColumns(
        {"nth": F.monotonically_increasing_id(), "value": F.col("value").cast("string")}
    )


def scan_text_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] | None = None,
    split_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Return one row per line of the files under ``root``, optionally limited to ``folders``, without shuffling lines.

    Lines end with LF or CRLF. ``file_name`` is relative to ``folder``, which is empty for files directly under
    ``root``. ``line_id`` is the sort key within a file: it holds the byte offset of the line's ``split`` and an ID that
    increases monotonically within the split. Only hidden (dot-prefixed) files and folders are skipped.

    Files are read with Spark's text reader unless it would mishandle their names, e.g. ``_notes.txt``, ``a:b.txt`` or
    plain text named ``log.gz``. Only those are read in ranges of ``split_bytes``, detecting compression from content.
    """
    uri = files.qualified(spark, root)
    needs_fallback = F.col("path").rlike(_NATIVE_UNSUPPORTED_PATH_PATTERN)
    fallback_files = _list_files(spark, uri, folders).filter(needs_fallback)
    # The filter depends only on file metadata, so Spark prunes unsupported files before opening any.
    lines = _scan_natively(spark, root, folders, ~needs_fallback)
    if not fallback_files.isEmpty():
        lines = lines.unionByName(_scan_by_ranges(fallback_files, uri, split_bytes))
    parts = F.split("path", "/", 2)
    text = F.col("value")
    return lines.select(
        F.when(F.size(parts) == 2, parts[0]).otherwise("").alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
        F.struct("split", "nth").alias("line_id"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("text"),
    )


def read_text_folders(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None, **options: int
) -> DataFrame:
    """Read lines with :func:`scan_text_folders` and assign a zero-based ``line_no`` within each file.

    Large files are read by multiple tasks, so their splits are used as the slices for row numbering.
    """
    lines = scan_text_folders(spark, root, folders, **options)
    file_keys = ["folder", "file_name"]
    numbered = with_row_numbers(
        lines, file_keys, ["line_id"], "line_no", slices=F.col("line_id.split")
    )
    return numbered.select(*file_keys, "line_no", "text")


def _write_file_atomically(
    root: str, path: str, sources: Iterable[pa.NativeFile]
) -> None:
    """Concatenate ``sources`` into a temp file and rename it, so failed or retried tasks expose no partial output."""
    fs, base = _resolve_filesystem(root)
    folder = f"{base}/{path}".rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as output:
        for source in sources:
            with source:
                header = source.read(len(codecs.BOM_UTF8))
                # Readers strip a leading byte order mark, so duplicate it if the text itself starts with one.
                output.write(
                    header * 2
                    if header == codecs.BOM_UTF8 and output.tell() == 0
                    else header
                )
                shutil.copyfileobj(source, output)
    fs.move(temp_path, f"{base}/{path}")


def _iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the path and concatenated lines for each run of consecutive rows with the same path in a batch."""
    for batch in batches:
        paths = pc.run_end_encode(batch["path"])
        lines = batch["line"].to_pylist()
        ends = paths.run_ends.to_pylist()
        for path, start, end in zip(paths.values.to_pylist(), [0, *ends], ends):
            yield path, b"".join(lines[start:end])


def _write_sorted_partition(
    batches: Iterator[pa.RecordBatch], root: str, staging: str
) -> Iterator[pa.RecordBatch]:
    """Write small files fully contained in this partition directly, and stage a part file for each of the others."""
    fs, base = _resolve_filesystem(staging)

    def stage_part(path: str, chunks: Iterable[bytes]) -> pa.RecordBatch:
        name = uuid.uuid4().hex
        with fs.open_output_stream(f"{base}/{name}", compression=None) as output:
            output.writelines(chunks)
        return pa.record_batch(
            {"path": [path], "task": [TaskContext.get().partitionId()], "name": [name]}
        )

    pending_file = None
    for file_index, (path, group) in enumerate(
        groupby(_iter_file_chunks(batches), itemgetter(0))
    ):
        if pending_file:
            _write_file_atomically(
                root, pending_file[0], map(pa.BufferReader, pending_file[1])
            )
        chunks, buffered_chunks, buffered_bytes = map(itemgetter(1), group), [], 0
        while buffered_bytes <= _CHUNK_BYTES and (chunk := next(chunks, None)):
            buffered_chunks.append(chunk)
            buffered_bytes += len(chunk)
        pending_file = (
            (path, buffered_chunks)
            if file_index and buffered_bytes <= _CHUNK_BYTES
            else None
        )
        if not pending_file:
            yield stage_part(path, chain(buffered_chunks, chunks))
    if pending_file:
        yield stage_part(*pending_file)


def write_text_folders(lines: DataFrame, root: str, order: str = "line_no") -> None:
    """Write ``text`` to ``{root}/{folder}/{file_name}`` as LF-terminated lines sorted by ``order``.

    ``root`` must not exist. Most files are written in a single sorted pass. Large files and those at partition
    boundaries are first staged as part files in the shared folder, then concatenated as byte streams.
    """
    spark = lines.sparkSession
    if files.exists(spark, root):
        raise FileExistsError(f"{root} exists already")
    staging = new_run_folder(spark, "text-parts")
    for folder in (root, staging):
        files.create_folder(spark, folder)
    root, staging = files.qualified(spark, root), files.qualified(spark, staging)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _resolve_filesystem(staging)
        for batch in batches:
            for file in batch.to_pylist():
                _write_file_atomically(
                    root,
                    file["path"],
                    (fs.open_input_file(f"{base}/{name}") for name in file["names"]),
                )
            yield batch

    path = F.concat_ws("/", F.nullif("folder", F.lit("")), "file_name").alias("path")
    rows = lines.select(
        path,
        F.col(order).alias("place"),
        F.concat("text", F.lit("\n")).cast("binary").alias("line"),
    )
    sorted_rows = (
        rows.repartitionByRange("path", "place")
        .sortWithinPartitions("path", "place")
        .drop("place")
    )
    write_partition = partial(_write_sorted_partition, root=root, staging=staging)
    parts = sorted_rows.mapInArrow(
        write_partition, "path string, task bigint, name string"
    )
    parts_by_file = parts.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("task", "name")))["name"].alias("names")
    )
    parts_by_file.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        merge_parts, parts_by_file.schema
    ).count()
