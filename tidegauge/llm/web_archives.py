"""Read and write WACZ packages: ZIP files with WARC files under ``archive/`` and indexes under ``indexes/``.

WARC members are stored rather than deflated, so each record is addressable by byte range. Reading has two steps:
:func:`read_index` parses the ZIP directories and indexes into a DataFrame of byte ranges, which can be filtered, and
:func:`read_records` distributes those ranges across the cluster and reads only them. Packages are never extracted.
"""

import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.cluster import write_staging_table, get_shuffle_parallelism
from tidegauge.llm.arrays import runs
from tidegauge.llm.batches import SLICE_BYTES, map_batches, slice_batches, text_or_empty
from tidegauge.llm.binary_files import (
    create_folder,
    open_random_access,
    publish,
    read_range,
)
from tidegauge.llm.warc_records import (
    RECORD_SCHEMA,
    format_index_line,
    format_record,
    parse_index_line,
    parse_record,
)
from tidegauge.llm.zip_directory import (
    STORED,
    ZipMember,
    read_data_offset,
    inflate,
    read_member,
    read_members,
)
from tidegauge.operators.lookup import join_lookup
from tidegauge.sources import files

_ARCHIVES, _INDEXES = "archive/", "indexes/"
_ARCHIVE_NAME = "data.warc.gz"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_INDEX_SCHEMA = "package string, offset bigint, length bigint, url string, mime string, digest string"
_INDEX_BATCH_ROWS = 10_000
_READ_BYTES, _TASK_BYTES = 1 << 20, 64 << 20


def _write_package(package_path: str, pages: Iterator[dict], date: str) -> int:
    """Write one package and return its record count. Only the index is buffered in memory."""
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    with publish(package_path) as stream, zipfile.ZipFile(stream, "w") as package:
        with package.open(
            zipfile.ZipInfo(_ARCHIVES + _ARCHIVE_NAME), "w", force_zip64=True
        ) as archive:
            for page in pages:
                record = format_record(page, date)
                index_lines.append(
                    format_index_line(page, date, _ARCHIVE_NAME, size, len(record))
                )
                size += archive.write(record)
                digest.update(record)
        index = "".join(sorted(index_lines)).encode()
        index_name = f"{_INDEXES}index.cdxj"
        package.writestr(zipfile.ZipInfo(index_name), index, zipfile.ZIP_DEFLATED)
        members = [
            (_ARCHIVES + _ARCHIVE_NAME, size, digest),
            (index_name, len(index), hashlib.sha256(index)),
        ]
        resources = [
            {
                "name": path.partition("/")[2],
                "path": path,
                "bytes": length,
                "hash": f"sha256:{hasher.hexdigest()}",
            }
            for path, length, hasher in members
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(index_lines)


def write_packages(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    package_records: int = 100_000,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per ``page_id, url, html`` row to a new ``folder`` and return the record count.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated across
    packages: the row with the lowest ID is written as a response, and the rest as revisits that reference it.

    Null URLs are written as ``about:blank``. Rows with a null ID are never referenced. Rows tied for the lowest ID are
    all responses. Other columns are ignored, and empty input produces a folder with no packages. A retried task
    overwrites its own packages; ``_SUCCESS`` marks the output as complete.
    """
    if package_records < 1:
        raise ValueError("package_records must be 1 or more")
    spark = pages_df.sparkSession
    folder = create_folder(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )

    first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
    candidates_df = hashed_df.filter(F.octet_length("payload") >= min_revisit_bytes)
    digests_df = candidates_df.groupBy("digest").agg(
        first_page.alias("original"), F.count("*").alias("copies")
    )
    originals_df = write_staging_table(
        digests_df.filter("copies > 1").drop("copies"), "original-pages"
    )
    revisit_target = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    records_df = join_lookup(hashed_df, originals_df, ["digest"]).withColumn(
        "original", revisit_target
    )

    def write_partition(batches: Iterator[pa.RecordBatch]):
        rows = chain.from_iterable(
            batch.to_pylist()
            for batch in slice_batches(batches, SLICE_BYTES, "payload")
        )
        for package_no, first_row in zip(count(), rows):
            package_path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{package_no:04d}.wacz"
            yield [
                [
                    _write_package(
                        package_path,
                        chain([first_row], islice(rows, package_records - 1)),
                        date,
                    )
                ]
            ]

    total = (
        map_batches(records_df, write_partition, "records bigint")
        .agg(F.zeroifnull(F.sum("records")))
        .first()[0]
    )
    files.create_marker(spark, f"{folder}/_SUCCESS")
    return total


def _read_index_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    chunks = read_member(file, member)
    partial_line = b""
    for chunk in (
        inflate(chunks, 16 + zlib.MAX_WBITS) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_index_rows(package: str) -> Iterator[tuple]:
    with open_random_access(package) as file:
        members = list(read_members(file))
        archives = {
            member.name.removeprefix(_ARCHIVES): (
                read_data_offset(file, member),
                member.stored_size,
            )
            for member in members
            if member.name.startswith(_ARCHIVES) and member.method == STORED
        }
        indexes = [
            m
            for m in members
            if m.name.startswith(_INDEXES) and m.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise ValueError("it has no index")
        for line in chain.from_iterable(
            _read_index_lines(file, index) for index in indexes
        ):
            if entry := parse_index_line(line):
                if entry["filename"] not in archives:
                    raise ValueError(
                        f"the archive {entry['filename']} is missing, or deflated instead of stored"
                    )
                (start, size), offset, length = (
                    archives[entry["filename"]],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                if not 0 <= offset < offset + length <= size:
                    raise ValueError(f"the index points outside {entry['filename']}")
                yield package, start + offset, length, entry.get("url"), entry.get(
                    "mime"
                ), entry.get("digest")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read ``package, offset, length, url, mime, digest`` per indexed record of the ``.wacz`` and ``.zip`` files.

    ``offset`` is relative to the start of the package. Indexes may be stored, deflated or gzipped. The read fails if a
    package under ``path`` is corrupt, has no index, or its index references a missing or deflated archive.
    """
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )

    def read_partition(batches: Iterator[pa.RecordBatch]):
        for package in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            rows = _read_index_rows(package)
            try:
                while batch_rows := list(islice(rows, _INDEX_BATCH_ROWS)):
                    yield list(zip(*batch_rows))
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(f"cannot read {package}: {error}") from error

    return write_staging_table(
        map_batches(files_df.select("path"), read_partition, _INDEX_SCHEMA),
        "archive-index",
    )


def _read_ranges(
    package: str, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[list]:
    """Parse the records at ascending byte ranges, coalescing contiguous ranges into reads of up to about 1 MiB."""
    ends = offsets + lengths
    starts_new_read = (offsets[1:] != ends[:-1]) | (
        np.diff(offsets // _READ_BYTES) != 0
    )
    with open_random_access(package) as file:
        for group in np.split(
            np.arange(len(offsets)), np.flatnonzero(starts_new_read) + 1
        ):
            start, end = int(offsets[group[0]]), int(ends[group[-1]])
            try:
                data = read_range(file, start, end - start)
                records = [
                    parse_record(data[offsets[row] - start : ends[row] - start])
                    for row in group
                ]
            except (ValueError, OSError, EOFError, zlib.error) as error:
                raise ValueError(
                    f"cannot read bytes {start} to {end} of {package}: {error}"
                ) from error
            yield list(zip(*records))


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the record for each :func:`read_index` row into a DataFrame with :data:`RECORD_SCHEMA`.

    Ranges are partitioned by 1 MiB block, so a large package is read in parallel. Revisits have an empty payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            packages = batch["package"].to_numpy(zero_copy_only=False)
            offsets = batch["offset"].to_numpy()
            lengths = batch["length"].to_numpy()
            for start, size in zip(*runs(packages)):
                yield from _read_ranges(
                    packages[start],
                    offsets[start : start + size],
                    lengths[start : start + size],
                )

    total_bytes = index_df.agg(F.zeroifnull(F.sum("length"))).first()[0]
    num_partitions = max(
        total_bytes // _TASK_BYTES, get_shuffle_parallelism(index_df.sparkSession)
    )
    block_no = F.expr(f"offset div {_READ_BYTES}")
    partitioned_df = index_df.select("package", "offset", "length").repartition(
        num_partitions, "package", block_no
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("package", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame, **measures: Column) -> DataFrame:
    """Return ``page_id, url, record_type, refers_to`` for each record, plus ``measures`` of its resolved payload.

    A measure is an expression over ``payload``, such as its length or the payload itself. A revisit inherits the
    referenced record's measures, with that record's page ID as ``refers_to``; all are null if it is not in the input.
    """
    base_cols = ["page_id", "url", "record_type"]
    measures_col = F.struct(
        *[measure.alias(name) for name, measure in measures.items()]
    ).alias("own")
    staged_df = write_staging_table(
        records_df.select(*base_cols, "record_id", "refers_to_record", measures_col),
        "records",
    )

    is_revisit = F.col("record_type") == "revisit"
    referenced_ids_df = (
        staged_df.filter(is_revisit)
        .select(F.col("refers_to_record").alias("record_id"))
        .distinct()
    )
    targets_df = staged_df.filter(~is_revisit).join(
        referenced_ids_df, "record_id", "left_semi"
    )
    by_id = targets_df.groupBy(F.col("record_id").alias("refers_to_record"))
    originals_df = write_staging_table(
        by_id.agg(F.min(F.struct("page_id", "own")).alias("original")),
        "revisited-records",
    )

    resolved_measures = F.when(is_revisit, F.col("original.own")).otherwise(
        F.col("own")
    )
    refers_to = F.when(is_revisit, F.col("original.page_id")).alias("refers_to")
    resolved_df = join_lookup(staged_df, originals_df, ["refers_to_record"])
    return resolved_df.select(
        *base_cols,
        refers_to,
        *[resolved_measures[name].alias(name) for name in measures],
    )
