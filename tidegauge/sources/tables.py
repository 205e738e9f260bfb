"""Partitioned output tables, stored at a path or in the catalog and updated by partition overwrite."""

import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.cluster import materialize, session_settings
from tidegauge.sources import files
from tidegauge.sources.inputs import (
    PACKED_OPTIONAL_COLUMNS,
    SCHEMAS,
    is_path,
    read_catalog_table,
)

PSI_SCHEMA = "feature_index string, psi_between string, psi_score double, ds bigint, source string"

# Pipe-delimited Hive text format.
_PSI_TEXT_OPTIONS = {"sep": "|", "nullValue": "\\N", "header": "false"}

# Settings that enable dynamic partition overwrite for inserts into both Spark and Hive tables.
_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
_DYNAMIC_PARTITION_CONF = {
    _OVERWRITE_MODE_KEY: "dynamic",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}
_INSERT_LOCK = threading.Lock()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name)
        for column in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).filter(F.lit(False))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to the declared types."""
    return df.select(
        *[
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(schema)
        ]
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(path))


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table that is created on first write. Partition values are never null."""

    spark: SparkSession
    location: str
    schema: str
    partition_by: Sequence[str]
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    one_file_per_partition: bool = False
    optional: Collection[str] = ()

    def exists(self) -> bool:
        if is_path(self.location):
            return files.exists(self.spark, self.location)
        return self.spark.catalog.tableExists(self.location)

    def _scan_path(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(**self.options)
        return reader.load(files.escape_glob(self.location), self.format)

    def read(self, required: bool = False) -> DataFrame:
        """Read the table. If it does not exist, return an empty DataFrame, or raise when ``required`` is set."""
        if not self.exists():
            if required:
                raise FileNotFoundError(f"there is no table at {self.location}")
            return create_empty_df(self.spark, self.schema)
        if is_path(self.location):
            df = self._scan_path()
        else:
            df = read_catalog_table(
                self.spark, self.location, self.schema, self.optional
            )
        # Spark stores an empty partition value as null.
        return conform_to_schema(df, self.schema).fillna("", list(self.partition_by))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, so that reruns are idempotent."""
        df = conform_to_schema(df, self.schema)
        if self.one_file_per_partition:
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partition_by
            )
        writer = (
            df.write.format(self.format)
            .options(**self.options)
            .partitionBy(*self.partition_by)
        )
        if is_path(self.location):
            writer.option("partitionOverwriteMode", "dynamic").save(
                self.location, mode="overwrite"
            )
        elif self.exists():
            self._insert(df)
        else:
            writer.saveAsTable(self.location)

    def replace_with_nothing(self, partitions_df: DataFrame) -> None:
        """Truncate the listed partitions, for use when a rerun no longer produces rows for them.

        :meth:`replace_partitions` cannot do this, since dynamic overwrite only touches partitions present in its input.
        """
        partition_cols = list(self.partition_by)
        if not self.exists() or partitions_df.isEmpty():
            return
        stale_df = materialize(
            self.read()
            .select(*partition_cols)
            .distinct()
            .join(partitions_df, partition_cols, "left_semi")
        )
        for partition in stale_df.toLocalIterator():
            if is_path(self.location):
                view = f"table_{uuid.uuid4().hex}"
                self._scan_path().createTempView(view)
                self._insert_nothing(view, partition.asDict())
                self.spark.catalog.dropTempView(view)
            else:
                self._insert_nothing(self.location, partition.asDict())

    def _insert_nothing(self, table: str, partition: dict) -> None:
        spec = ", ".join(
            f"{name} = " + ("NULL" if value == "" else f"{{{name}}}")
            for name, value in partition.items()
        )
        nulls = ", ".join(
            ["NULL"] * (len(self.spark.table(table).columns) - len(partition))
        )
        with _INSERT_LOCK, session_settings(
            self.spark, {_OVERWRITE_MODE_KEY: "static"}
        ):
            self.spark.sql(
                f"INSERT OVERWRITE {table} PARTITION ({spec}) SELECT {nulls} WHERE false",
                **partition,
            )

    def _insert(self, df: DataFrame) -> None:
        """Insert ``df`` into the catalog table using dynamic partition overwrite.

        ``insertInto`` matches columns by position and reads the overwrite mode from the session. Inserts hold a lock:
        if one restored the mode while another was running, the latter would overwrite its entire table.
        """
        with _INSERT_LOCK, session_settings(self.spark, _DYNAMIC_PARTITION_CONF):
            aligned_df = df.select(*self.spark.table(self.location).columns)
            aligned_df.write.insertInto(self.location, overwrite=True)


def quantile_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the ORC table of bin boundaries, with one row per feature in each partition."""
    return PartitionedTable(
        spark,
        location,
        SCHEMAS["bin_edges"],
        ("ds", "source_name"),
        "orc",
        one_file_per_partition=True,
    )


def psi_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the delimited-text table of PSI scores, with one row per feature and compared month in each partition."""
    return PartitionedTable(
        spark,
        location,
        PSI_SCHEMA,
        ("ds", "source"),
        "csv",
        _PSI_TEXT_OPTIONS,
        one_file_per_partition=True,
    )


def get_packed_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the packed feature table, partitioned by month and source."""
    return PartitionedTable(
        spark,
        location,
        SCHEMAS["packed_features"],
        ("ds", "source"),
        optional=PACKED_OPTIONAL_COLUMNS,
    )


def get_packed_quarantine_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the quarantine table of rejected packed rows and their rejection ``reason``."""
    return PartitionedTable(
        spark,
        location,
        SCHEMAS["packed_features"] + ", reason string",
        ("ds", "source"),
    )


def get_sparse_row_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of monthly features per user, in the LIBSVM-style format used for training and scoring."""
    schema = "user_id bigint, ds bigint, source_count int, libsvm_feature string"
    return PartitionedTable(spark, location, schema, ["ds"])
