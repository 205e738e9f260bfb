"""Versioned folders for results that must survive a restart: models, ledgers, merged counts and micro-batches.

Each write goes to its own folder and becomes visible only once its commit marker exists. Readers therefore never
see partial writes, earlier versions stay readable, and nothing is overwritten or deleted.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from tidegauge.sources import files
from tidegauge.sources.tables import conform_to_schema, create_empty_df

_COMMIT_MARKER = "_COMMITTED"


class Version(NamedTuple):
    number: int
    label: str
    path: str


def iter_versions_newest_first(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield the committed versions in ``root``, newest first, deduplicated by version number."""
    for number, names in groupby(
        files.iter_folders_with_marker(spark, root, _COMMIT_MARKER),
        lambda name: int(name.split("-")[0]),
    ):
        name = min(names)
        yield Version(number, unquote(name.split("-", 2)[2]), f"{root}/{name}")


def list_versions(spark: SparkSession, root: str) -> list[Version]:
    """Return all committed versions in ``root``, oldest first."""
    return sorted(iter_versions_newest_first(spark, root))


def get_next_version_number(spark: SparkSession, root: str) -> int:
    return next(
        (version.number + 1 for version in iter_versions_newest_first(spark, root)), 0
    )


@contextmanager
def new_version(
    spark: SparkSession, root: str, number: int | None = None, label: str = ""
) -> Iterator[Version]:
    """Yield a version with a unique output path, and commit it if the block exits without an exception."""
    number = get_next_version_number(spark, root) if number is None else number
    version = Version(
        number,
        label,
        f"{root}/{number:08d}-{uuid.uuid4().hex[:12]}-{quote(label, safe='')}",
    )
    yield version
    files.create_marker(spark, f"{version.path}/{_COMMIT_MARKER}")


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table with a fixed schema, read as a snapshot via ``latest`` or in full as a log."""

    spark: SparkSession
    root: str
    schema: str

    def versions(self) -> list[Version]:
        return list_versions(self.spark, self.root)

    def add(
        self, df: DataFrame, number: int | None = None, label: str = ""
    ) -> DataFrame:
        """Write ``df`` as version ``number`` (the next one by default) and return the stored rows."""
        with new_version(self.spark, self.root, number, label) as version:
            conform_to_schema(df, self.schema).write.parquet(version.path)
        return self.read([version])

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        selected_versions = self.versions() if versions is None else versions
        if not selected_versions:
            return create_empty_df(self.spark, self.schema)
        paths = [files.escape_glob(version.path) for version in selected_versions]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version, numbered below ``before`` if given. Return an empty DataFrame if none exists."""
        candidates = (
            version
            for version in iter_versions_newest_first(self.spark, self.root)
            if before is None or version.number < before
        )
        return self.read(list(islice(candidates, 1)))
